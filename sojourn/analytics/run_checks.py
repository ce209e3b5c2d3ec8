"""Data quality checks for runs: unevaluated or double-counted seconds, and stale summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_set, count, explode, expr, struct, when

from sojourn.functions.literals import typed_literal
from sojourn.functions.times import epoch_second
from sojourn.functions.values import percent_of_hours
from sojourn.operators.alignment import day_grids
from sojourn.operators.runs import join_run_days, whole_second_bounds
from sojourn.operators.scaling import prepare_lookup, repartition_by_keys
from sojourn.operators.totals import aggregate_intervals
from sojourn.signals import REQUIRED_SIGNALS, are_present

# Grid cells with more runs than this are salted to spread their overlap join across several tasks.
RUNS_PER_CELL = 256


def compute_run_coverage(
    readings: DataFrame, tags: DataFrame, runs: DataFrame
) -> DataFrame:
    """Break down each run's whole seconds, ``run_s``, by evaluation status.

    ``evaluated_s`` were classified. ``skipped_s`` fall on a day missing a required signal, ``cut_s``
    after the earliest-ending sensor's last sample, and ``no_data_s`` where nothing was logged. The counts
    are derived from each day's bounds, without building frames.
    """

    def overlap_seconds(start: str, end: str) -> Column:
        return expr(
            f"greatest(least(last_second, {end}) - greatest(first_second, {start}) + 1, 0)"
        )

    grid_s = overlap_seconds("grid_start", "grid_end")
    is_complete = are_present(*REQUIRED_SIGNALS)
    days_by_run = join_run_days(runs, day_grids(readings, tags)).groupBy("run_id")
    totals = days_by_run.agg(
        F.sum(when(is_complete, grid_s).otherwise(0)).alias("evaluated_s"),
        F.sum(when(is_complete, 0).otherwise(grid_s)).alias("skipped_s"),
        F.sum(overlap_seconds("grid_end + 1", "latest_end")).alias("cut_s"),
    )
    first, last = whole_second_bounds()
    coverage = (
        runs.select("run_id", (last - first + 1).alias("run_s"))
        .join(totals, "run_id", "left")
        .fillna(0)
    )
    return coverage.selectExpr(
        "*", "run_s - evaluated_s - skipped_s - cut_s AS no_data_s"
    )


def find_summary_mismatches(
    summaries: DataFrame, intervals: DataFrame, production_runs: DataFrame
) -> DataFrame:
    """Reconcile stored summaries with interval totals for each run and rule in either result table.

    ``finding`` is the first that applies: ``unknown_run``, ``no_summary``, ``no_intervals``,
    ``other_duration``, ``other_share`` (the booked hours have changed) and ``consistent``.
    """
    interval_totals = aggregate_intervals(
        intervals, "run_id", "rule_id"
    ).withColumnRenamed("duration_s", "interval_s")
    finding_sql = """
        CASE WHEN listed IS NULL THEN 'unknown_run'
             WHEN duration_s IS NULL THEN 'no_summary'
             WHEN interval_s IS NULL THEN 'no_intervals'
             WHEN duration_s != interval_s THEN 'other_duration'
             WHEN isnull(occur_pct) != isnull(interval_pct)
                  OR abs(occur_pct - interval_pct) > 1e-6 THEN 'other_share'
             ELSE 'consistent' END AS finding"""
    return (
        summaries.join(interval_totals, ["run_id", "rule_id"], "full")
        .join(
            production_runs.selectExpr("run_id", "op_hour", "true AS listed"),
            "run_id",
            "left",
        )
        .withColumn("interval_pct", percent_of_hours("interval_s"))
        .selectExpr(
            "run_id",
            "rule_id",
            "duration_s",
            "occur_pct",
            "interval_s",
            "interval_pct",
            finding_sql,
        )
    )


def find_overlapping_runs(production_runs: DataFrame) -> DataFrame:
    """Return each pair of overlapping runs on the same unit, with the inclusive bounds of the overlap.

    Two runs overlap if the later start lies within the earlier run. Each run is binned into a time grid
    whose cells are about as long as the run, so it covers at most two cells, and each start is
    looked up in the few grids in use. The cost therefore scales with the number of overlaps, regardless of
    how many runs a unit has or how their lengths vary.
    """
    runs = production_runs.filter("code IS NOT NULL AND op_start <= op_end").select(
        "code",
        struct("op_start", "run_id", "op_end").alias("run"),
        epoch_second("op_start").alias("first_second"),
        epoch_second("op_end").alias("last_second"),
    )
    sized_runs = runs.selectExpr(
        "*", "2 * int(ceil(log(4, last_second - first_second + 1))) AS cell_bits"
    )
    grid_levels = sized_runs.agg(collect_set("cell_bits")).first()[0]

    cell_key = ["code", "cell_bits", "cell"]
    covered_cells_sql = "sequence(first_second >> cell_bits, last_second >> cell_bits)"
    spans = sized_runs.selectExpr(
        "code", "cell_bits", f"explode({covered_cells_sql}) AS cell", "run AS earlier"
    )
    starts = runs.withColumn(
        "cell_bits", explode(typed_literal(grid_levels, "array<int>"))
    ).selectExpr(
        "code", "cell_bits", "first_second >> cell_bits AS cell", "run AS later"
    )

    salt_count = ceil(count("*") / RUNS_PER_CELL).alias("parts")
    skewed_cells = prepare_lookup(
        spans.groupBy(cell_key).agg(salt_count).filter("parts > 1")
    )
    salt_sql = "pmod(hash(earlier), coalesce(parts, 1))"
    all_salts_sql = "sequence(0, coalesce(parts, 1) - 1)"
    spans = spans.join(skewed_cells, cell_key, "left").withColumn(
        "part", expr(salt_sql)
    )
    starts = starts.join(skewed_cells, cell_key, "left").withColumn(
        "part", explode(expr(all_salts_sql))
    )
    return (
        repartition_by_keys(starts, *cell_key, "part")
        .join(
            repartition_by_keys(spans, *cell_key, "part").hint("shuffle_hash"),
            [*cell_key, "part"],
        )
        .filter("earlier < later AND later.op_start <= earlier.op_end")
        .selectExpr(
            "least(earlier.run_id, later.run_id) AS run_a",
            "greatest(earlier.run_id, later.run_id) AS run_b",
            "code",
            "later.op_start AS overlap_start",
            "least(earlier.op_end, later.op_end) AS overlap_end",
            "earlier.op_start = later.op_start AND earlier.op_end = later.op_end AS same_span",
        )
    )
