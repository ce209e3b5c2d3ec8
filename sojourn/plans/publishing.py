"""Persist intervals and their summaries.

Writes are idempotent: only missing keys are inserted, and existing rows are never modified. A job that
fails at any point, including between the two table writes, can be recovered by rerunning it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, min_by, struct

from sojourn.functions.times import inclusive_seconds
from sojourn.operators.runs import assess_runs
from sojourn.operators.scaling import choose_join_strategy
from sojourn.operators.totals import deduplicate_intervals, summarise_dwell
from sojourn.scratch import checkpointed
from sojourn.sinks.append_table import AppendTable
from sojourn.sinks.database_table import DatabaseTable
from sojourn.sinks.layout import Layout
from sojourn.sources.database import Database
from sojourn.sources.tables import SCHEMAS

INTERVALS = Layout(
    SCHEMAS["stored_intervals"], ("run_id", "rule_id", "start_time"), "run_id"
)
SUMMARIES = Layout(SCHEMAS["stored_summaries"], ("run_id", "rule_id"), "run_id")

ResultTable = AppendTable | DatabaseTable


@dataclass(frozen=True)
class ResultTables:
    """The two output tables of a dwell report, with the ``INTERVALS`` and ``SUMMARIES`` layouts."""

    intervals: ResultTable
    summaries: ResultTable

    @classmethod
    def at_paths(
        cls, spark: SparkSession, intervals_path: str, summaries_path: str
    ) -> "ResultTables":
        """Use Parquet tables at the given paths, which need not exist yet."""
        return cls(
            AppendTable(spark, intervals_path, INTERVALS),
            AppendTable(spark, summaries_path, SUMMARIES),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "ResultTables":
        """Use Parquet tables in the ``intervals`` and ``summaries`` subdirectories of ``folder``."""
        return cls.at_paths(spark, f"{folder}/intervals", f"{folder}/summaries")

    @classmethod
    def in_database(
        cls, database: Database, intervals_table: str, summaries_table: str
    ) -> "ResultTables":
        """Use two existing database tables. Columns are matched by position."""
        return cls(
            DatabaseTable(database, intervals_table, INTERVALS),
            DatabaseTable(database, summaries_table, SUMMARIES),
        )


def publish_results(
    intervals: DataFrame, runs: DataFrame, targets: ResultTables
) -> None:
    """Write newly classified intervals and then their summaries, computing the intervals only once."""
    intervals = checkpointed(intervals.select(INTERVALS.columns))
    targets.intervals.insert_absent(intervals)
    targets.summaries.insert_absent(summarise_dwell(intervals, runs))


def publish_pending_intervals(pending: DataFrame, target: ResultTable) -> None:
    """Write pending intervals, keeping the earliest sent per key and breaking ties by shortest duration."""
    first_sent_end_time = min_by("end_time", struct("sent_at", "end_time")).alias(
        "end_time"
    )
    target.insert_absent(pending.groupBy(*INTERVALS.key).agg(first_sent_end_time))


def publish_pending_summaries(
    pending: DataFrame, runs: DataFrame, target: ResultTable
) -> None:
    """Deduplicate pending intervals and write their summaries."""
    target.insert_absent(
        checkpointed(summarise_dwell(deduplicate_intervals(pending), runs))
    )


def publish_pending(
    pending: DataFrame,
    production_runs: DataFrame,
    equipment: DataFrame,
    targets: ResultTables,
) -> None:
    """Write pending intervals and their summaries for runs whose unit is in ``equipment``."""
    matched_runs = assess_runs(production_runs, equipment).filter(
        "status != 'no_equipment'"
    )
    runs = checkpointed(matched_runs.select("run_id", "op_hour"))
    pending = pending.join(runs.hint(choose_join_strategy(runs)), "run_id", "left_semi")
    publish_pending_intervals(pending, targets.intervals)
    publish_pending_summaries(pending, runs, targets.summaries)


def repair_summaries(
    intervals: DataFrame, runs: DataFrame, target: ResultTable
) -> DataFrame:
    """Backfill missing summaries from stored ``intervals`` and return them. No sensor data is needed."""
    summaries = summarise_dwell(intervals, runs).select(SUMMARIES.columns)
    missing = checkpointed(
        summaries.join(target.read(), list(SUMMARIES.key), "left_anti")
    )
    target.insert_absent(missing)
    return missing


def with_origin(table: ResultTable, snapshot: DataFrame) -> DataFrame:
    """Read ``table`` and add ``origin``: ``stored`` if the key is in the earlier ``snapshot``, else ``added``."""
    join_keys = list(table.layout.key)
    existing_keys = snapshot.select(*join_keys, lit("stored").alias("origin"))
    return (
        table.read().join(existing_keys, join_keys, "left").fillna({"origin": "added"})
    )


def with_interval_counts(summaries: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``interval_count``, the number of stored intervals for each summary (0 if there are none)."""
    join_keys = list(SUMMARIES.key)
    counts = intervals.groupBy(join_keys).agg(count("*").alias("interval_count"))
    return summaries.join(counts, join_keys, "left").fillna({"interval_count": 0})


def join_intervals_to_summaries(tables: ResultTables) -> DataFrame:
    """Return each stored interval with its ``duration_s`` and the stored summary for its run and rule."""
    totals = tables.summaries.read().withColumnRenamed("duration_s", "total_s")
    intervals = tables.intervals.read().withColumn("duration_s", inclusive_seconds())
    return intervals.join(totals, list(SUMMARIES.key), "left")


def summarize_stored_by_run(tables: ResultTables) -> DataFrame:
    """Aggregate interval count, duration and time range per run and rule, then full outer join the summaries."""
    join_keys = list(SUMMARIES.key)
    totals = (
        tables.intervals.read()
        .groupBy(join_keys)
        .agg(
            count("*").alias("interval_count"),
            F.sum(inclusive_seconds()).alias("interval_s"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
    )
    return totals.join(tables.summaries.read(), join_keys, "full").fillna(
        0, ["interval_count", "interval_s"]
    )


def summarize_stored_by_rule(tables: ResultTables) -> DataFrame:
    """Return each rule's row count in each table and its total summary duration in seconds."""
    intervals = tables.intervals.read().selectExpr(
        "rule_id", "false AS is_summary", "0L AS duration_s"
    )
    summaries = tables.summaries.read().selectExpr(
        "rule_id", "true AS is_summary", "duration_s"
    )
    return (
        intervals.union(summaries)
        .groupBy("rule_id")
        .agg(
            expr("count_if(NOT is_summary) AS interval_rows"),
            count_if("is_summary").alias("summary_rows"),
            F.sum("duration_s").alias("total_s"),
        )
    )
