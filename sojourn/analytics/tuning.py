"""Sensitivity analysis for thresholds and sample alignment options."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    isnan,
    lit,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from sojourn.functions.times import floor_div, inclusive_seconds
from sojourn.functions.values import rule_category
from sojourn.operators.alignment import (
    ALIGNED_SERIES_KEY,
    Alignment,
    align_runs_per_alignment,
)
from sojourn.operators.classify import classify_timeline
from sojourn.operators.coverage import build_minute_masks
from sojourn.operators.hunting import (
    find_change_points,
    group_hits,
    is_hit,
    lookback_micros,
    with_window_min,
)
from sojourn.operators.timeline import RUN_DAY_KEY
from sojourn.rules import Rule
from sojourn.signals import REQUIRED_SIGNALS

COMPARED_ALIGNMENTS = {
    "default": Alignment(),
    "no_fill": Alignment(zero_fill=False),
    "latest_end": Alignment(until_latest=True),
}


def sweep_hunting(
    frames: DataFrame,
    lookbacks: Sequence[float] = (5, 10, 20, 40),
    jump_thresholds: Sequence[float] = (3, 5, 8),
) -> DataFrame:
    """Count hunting hits, segments and seconds per unit, lookback minutes (``dpl1``) and jump threshold (``dpl2``)."""
    sweep_key = ["code", "dpl1", "dpl2"]
    lookback_structs = [
        struct(
            lit(minutes).alias("dpl1"), lit(lookback_micros(minutes)).alias("lookback")
        )
        for minutes in lookbacks
    ]
    exploded_lookbacks = inline(array(*lookback_structs))
    exploded_jumps = explode(lit(list(jump_thresholds))).alias("dpl2")

    points = find_change_points(frames, copies=len(lookbacks)).select(
        "*", exploded_lookbacks
    )
    points = with_window_min(points, [*RUN_DAY_KEY, "dpl1"])
    hits = points.select("*", exploded_jumps).filter(is_hit(col("dpl2")))
    parameter_grid = (
        frames.select("code")
        .distinct()
        .select("*", exploded_lookbacks)
        .select("*", exploded_jumps)
    )
    return (
        group_hits(hits, [*RUN_DAY_KEY, *sweep_key])
        .unionByName(parameter_grid, allowMissingColumns=True)
        .groupBy(sweep_key)
        .agg(
            zeroifnull(F.sum("hit_count")).alias("hit_count"),
            count("start_time").alias("segment_count"),
            zeroifnull(F.sum(inclusive_seconds())).alias("hunting_s"),
        )
    )


def rule_set_agreement(
    intervals: DataFrame,
    left_rule_set: str = "initial",
    right_rule_set: str = "operating",
) -> DataFrame:
    """Count the seconds covered by both rule sets and by only one of them, per run and category.

    If the intervals come from ``classify_frames`` with their ``log_day``, the comparison reuses their partitioning
    and only the totals are shuffled.
    """
    series_key = RUN_DAY_KEY if "log_day" in intervals.columns else ["run_id"]
    masks = build_minute_masks(
        intervals.withColumn("category", rule_category()),
        *series_key,
        "category",
        "rule_set",
    )
    mask_aggs = [
        bit_or(when(col("rule_set") == name, col("mask")).otherwise(0)).alias(side)
        for side, name in (("one", left_rule_set), ("other", right_rule_set))
    ]
    return (
        masks.groupBy(*series_key, "category", "minute")
        .agg(*mask_aggs)
        .groupBy("run_id", "category")
        .agg(
            expr("sum(bit_count(one & other))").alias("both_s"),
            expr("sum(bit_count(one & ~other))").alias(f"{left_rule_set}_only_s"),
            expr("sum(bit_count(other & ~one))").alias(f"{right_rule_set}_only_s"),
            expr(
                "try_divide(sum(bit_count(one & other)), sum(bit_count(one | other))) AS agreement"
            ),
        )
    )


def compute_dwell_by_alignment(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    rules: Sequence[Rule],
    alignments: Mapping[str, Alignment] = COMPARED_ALIGNMENTS,
) -> DataFrame:
    """Compute dwell seconds per run and rule, with one ``<name>_s`` column per alignment."""
    timelines = align_runs_per_alignment(
        readings, tags, runs, alignments, REQUIRED_SIGNALS
    )
    dwell_aggs = [
        F.sum(when(col("alignment") == name, col("duration_s")).otherwise(0)).alias(
            f"{name}_s"
        )
        for name in alignments
    ]
    intervals = classify_timeline(timelines, rules, [*ALIGNED_SERIES_KEY, "alignment"])
    return intervals.groupBy("run_id", "rule_id").agg(*dwell_aggs)


def compute_dwell_histogram(
    frames: DataFrame,
    signals: Sequence[str] = ("temp1", "temp2", "dp_level"),
    bin_width: int = 5,
) -> DataFrame:
    """Compute the seconds spent in each value bin and the percentage at or above it, per unit and signal."""
    value = col("value")
    raw_bin_start = try_multiply(floor_div("value", bin_width), lit(bin_width))
    # Floating-point division can round up for a value just below a bin edge.
    bin_start = when(raw_bin_start > value, raw_bin_start - bin_width).otherwise(
        raw_bin_start
    )
    signal_window = Window.partitionBy("code", "signal_name")
    at_or_above_s = F.sum("dwell_s").over(signal_window.orderBy(desc("band_low")))
    return (
        frames.unpivot("code", list(signals), "signal_name", "value")
        .filter(value.isNotNull() & ~isnan(value))
        .groupBy("code", "signal_name", bin_start.alias("band_low"))
        .agg(count("*").alias("dwell_s"))
        .withColumn(
            "at_or_above_pct",
            at_or_above_s * 100 / F.sum("dwell_s").over(signal_window),
        )
    )
