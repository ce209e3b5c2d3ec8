"""Dwell time aggregations: how long each condition was active in a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from sojourn.functions.times import inclusive_seconds
from sojourn.functions.values import percent_of_hours


def deduplicate_intervals(intervals: DataFrame) -> DataFrame:
    """Remove exact duplicate intervals per run and rule. Intervals that only overlap are kept."""
    return intervals.select("run_id", "rule_id", "start_time", "end_time").distinct()


def aggregate_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Compute ``interval_count`` and total ``duration_s`` per key. Rules that never matched are omitted."""
    return intervals.groupBy(*keys).agg(
        count("*").alias("interval_count"),
        F.sum(inclusive_seconds()).alias("duration_s"),
    )


def summarize_rule_activity(intervals: DataFrame) -> DataFrame:
    """Compute the run count, interval count, total duration and time range of each rule that matched."""
    return intervals.groupBy("rule_id").agg(
        count_distinct("run_id").alias("run_count"),
        count("*").alias("interval_count"),
        F.sum(inclusive_seconds()).alias("duration_s"),
        F.min("start_time").alias("first_time"),
        F.max("end_time").alias("last_time"),
    )


def summarise_dwell(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply ``aggregate_intervals`` per run and rule and add ``occur_pct``, the percentage of operating time.

    The percentage is relative to the run's recorded ``op_hour``, not its elapsed time. It can exceed 100,
    and is null for unknown runs and runs without recorded hours.
    """
    return (
        aggregate_intervals(intervals, "run_id", "rule_id")
        .join(runs.select("run_id", "op_hour"), "run_id", "left")
        .withColumn("occur_pct", percent_of_hours("duration_s"))
        .drop("op_hour")
    )
