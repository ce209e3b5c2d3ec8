"""Views of the stored results across runs, units and plants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    zeroifnull,
)

from sojourn.functions.times import (
    HOUR_S,
    MINUTE_S,
    floor_div,
    from_epoch_second,
    inclusive_seconds,
    month_label,
)
from sojourn.functions.values import rule_category
from sojourn.operators.coverage import union_minute_masks
from sojourn.operators.scaling import (
    with_overlapping_blocks,
    with_positions,
    with_running_maxima,
)
from sojourn.scratch import checkpointed

ALL = "ALL"

RUNS_PER_BLOCK = 10_000

# 2**14 registers give a standard error of 0.8 percent in 16 KB.
HLL_LG_CONFIG_K = 14


def roll_up_dwell_time(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Roll up dwell time per category by plant, unit and month, labelling rolled-up levels ``ALL``.

    Each run belongs to one group per level, so runs are counted once at the finest grain and only those
    few pre-aggregated rows are expanded by the rollup.
    """
    dimensions = ["plant", "code", "run_month"]
    run_dimensions = runs.select(
        "run_id",
        expr("string(plant_no) AS plant"),
        "code",
        month_label("op_start").alias("run_month"),
    )
    duration = F.sum("duration_s").alias("duration_s")
    group_total = F.sum("duration_s").over(Window.partitionBy(dimensions))
    return (
        summaries.groupBy("run_id", rule_category().alias("category"))
        .agg(duration)
        .join(run_dimensions, "run_id")
        .groupBy(*dimensions, "category")
        .agg(duration, count("*").alias("run_count"))
        .rollup("category", *dimensions)
        .agg(duration, F.sum("run_count").alias("run_count"))
        .filter("category IS NOT NULL")
        .fillna(ALL, dimensions)
        .select(*dimensions, "category", "duration_s", "run_count")
        .withColumn("share_pct", try_divide("duration_s", group_total) * 100)
    )


def rank_runs(
    summaries: DataFrame, production_runs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` runs per rule, ranked by the share of run time spent in the rule's condition.

    Spark applies the limit to each input partition before the shuffle, so a common rule doesn't
    cause skew.
    """
    rank_window = Window.partitionBy("rule_id").orderBy(
        desc("occur_pct"), desc("duration_s"), "run_id"
    )
    return (
        summaries.filter("occur_pct IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(production_runs, "run_id", "left")
        .select("rule_id", "place", "run_id", "code", "duration_s", "occur_pct")
    )


def compare_to_rolling_baseline(
    summaries: DataFrame, production_runs: DataFrame, lookback_runs: int = 5
) -> DataFrame:
    """Compare each summarised run to a rolling baseline, for every rule that has fired on its unit.

    ``baseline_s`` is the mean duration over the unit's previous ``lookback_runs`` runs, including zeros.
    ``streak`` is the number of consecutive runs, ending with this one, in which the rule fired.
    """
    valid_runs = production_runs.filter("code IS NOT NULL AND op_start IS NOT NULL")
    summarised_runs = valid_runs.select("run_id", "code", "op_start").join(
        summaries, "run_id", "left_semi"
    )
    unit_rules = (
        summaries.join(valid_runs, "run_id").select("code", "rule_id").distinct()
    )
    history = checkpointed(
        with_positions(summarised_runs, ["code"], ["op_start", "run_id"])
        .join(unit_rules, "code")
        .join(summaries, ["run_id", "rule_id"], "left")
        .select("run_id", "rule_id", "code", "position", "duration_s")
    )

    partition_keys = ["code", "rule_id"]
    baseline_window = (
        Window.partitionBy(*partition_keys, "block")
        .orderBy("position")
        .rowsBetween(-lookback_runs, -1)
    )
    with_baseline = (
        with_overlapping_blocks(
            history, "position", RUNS_PER_BLOCK, behind=lookback_runs
        )
        .withColumn("baseline_s", avg(zeroifnull("duration_s")).over(baseline_window))
        .filter("is_own")
    )
    streak_reset_position = expr("IF(duration_s IS NULL, position, 0)")
    return with_running_maxima(
        with_baseline, partition_keys, ["position"], last_clear=streak_reset_position
    ).selectExpr(
        "run_id",
        "rule_id",
        "code",
        "coalesce(duration_s, 0) AS duration_s",
        "baseline_s",
        "position - last_clear AS streak",
    )


def aggregate_dwell_by_shift(
    intervals: DataFrame,
    production_runs: DataFrame,
    first_shift_hour: int = 6,
    shift_hours: int = 8,
) -> DataFrame:
    """Count the distinct seconds covered by any interval, per unit, category and work shift."""
    run_units = production_runs.filter("code IS NOT NULL").select("run_id", "code")
    unit_intervals = intervals.join(run_units, "run_id").withColumn(
        "category", rule_category()
    )
    offset_s = first_shift_hour * HOUR_S
    shift_s = shift_hours * HOUR_S
    shift_start = (
        floor_div(col("minute") * MINUTE_S - offset_s, shift_s) * shift_s + offset_s
    )
    return (
        union_minute_masks(unit_intervals, "code", "category")
        .groupBy(
            "code", "category", from_epoch_second(shift_start).alias("shift_start")
        )
        .agg(F.sum(bit_count("mask")).alias("dwell_s"))
    )


def compute_duration_quantiles(
    intervals: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute the maximum and approximate quantiles of interval duration per rule.

    The quantiles have a relative rank error of at most ``1 / accuracy``.
    """
    duration = inclusive_seconds()
    quantiles = percentile_approx(
        duration, [percentile / 100 for percentile in percentiles], accuracy
    )
    return intervals.groupBy("rule_id").agg(
        count("*").alias("interval_count"),
        F.max(duration).alias("max_s"),
        *[
            quantiles[index].alias(f"p{percentile:02d}_s")
            for index, percentile in enumerate(percentiles)
        ],
    )


def build_monthly_sketches(
    intervals: DataFrame, production_runs: DataFrame
) -> DataFrame:
    """Count intervals and build HyperLogLog sketches of runs and units, per category and month.

    The sketches are small and mergeable, so any period can be reported without rescanning the intervals.
    """
    group_cols = [
        rule_category().alias("category"),
        month_label("start_time").alias("period_name"),
    ]
    return (
        intervals.groupBy("run_id", *group_cols)
        .count()
        .join(production_runs, "run_id", "left")
        .groupBy("category", "period_name")
        .agg(
            F.sum("count").alias("interval_count"),
            hll_sketch_agg("run_id", HLL_LG_CONFIG_K).alias("runs"),
            hll_sketch_agg("code", HLL_LG_CONFIG_K).alias("units"),
        )
    )


def estimate_affected_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct runs and units per category from ``build_monthly_sketches``, monthly and for ``ALL``."""
    return (
        sketches.withColumn("period_name", explode(array("period_name", lit(ALL))))
        .groupBy("category", "period_name")
        .agg(
            F.sum("interval_count").alias("interval_count"),
            hll_sketch_estimate(hll_union_agg("runs")).alias("run_estimate"),
            hll_sketch_estimate(hll_union_agg("units")).alias("unit_estimate"),
        )
    )
