"""Temporal analysis of stored intervals: episodes, overlap and succession.

As in the rest of the package, intervals fall within a single date and include both endpoints.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    when,
)

from sojourn.functions.times import (
    DAY_S,
    day_of,
    epoch_second,
    floor_div,
    from_epoch_second,
)
from sojourn.functions.values import percent_of_hours
from sojourn.operators.coverage import union_minute_masks
from sojourn.operators.timeline import RUN_DAY_KEY, series_window, cumulative_window


def merge_into_episodes(intervals: DataFrame, max_gap_s: int = 100) -> DataFrame:
    """Merge intervals per run and rule when one starts within ``max_gap_s`` of the latest preceding end.

    Intervals are merged within each day first. Only episodes near midnight are then merged across
    days, which keeps tasks small even for very long runs.
    """
    spans = _to_epoch_intervals(intervals).selectExpr(
        "*", "1L AS interval_count", "last_second - second + 1 AS active_s"
    )
    since_midnight = pmod("second", lit(DAY_S))
    until_midnight = DAY_S - pmod("last_second", lit(DAY_S))
    is_far_from_midnight = (since_midnight > max_gap_s) & (until_midnight > max_gap_s)
    daily_episodes = _merge_intervals(spans, max_gap_s).withColumn(
        "log_day", when(is_far_from_midnight, col("log_day"))
    )
    return _merge_intervals(daily_episodes, max_gap_s).select(
        "run_id",
        "rule_id",
        from_epoch_second("second").alias("start_time"),
        from_epoch_second("last_second").alias("end_time"),
        "interval_count",
        "active_s",
    )


def compute_condition_durations(
    intervals: DataFrame, production_runs: DataFrame
) -> DataFrame:
    """Compute each run's seconds with at least one and at least two active rules, and its peak concurrency."""
    partition_keys = [*RUN_DAY_KEY, "rule_id"]
    disjoint_intervals = (
        _to_epoch_intervals(intervals)
        .withColumn(
            "second", greatest("second", _max_preceding_end(partition_keys) + 1)
        )
        .filter("second <= last_second")
    )
    return (
        disjoint_intervals.selectExpr(
            *RUN_DAY_KEY, "stack(2, second, 1, last_second + 1, -1) AS (second, change)"
        )
        .groupBy(*RUN_DAY_KEY, "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("active", F.sum("change").over(cumulative_window(RUN_DAY_KEY)))
        .withColumn(
            "length", lead("second").over(series_window(RUN_DAY_KEY)) - col("second")
        )
        .groupBy("run_id")
        .agg(
            expr("sum(IF(active >= 1, length, 0)) AS any_s"),
            expr("sum(IF(active >= 2, length, 0)) AS multi_s"),
            F.max("active").alias("peak_rules"),
        )
        .join(production_runs, "run_id", "left")
        .select(
            "run_id",
            "any_s",
            "multi_s",
            "peak_rules",
            percent_of_hours("any_s").alias("any_pct"),
        )
    )


def compute_rule_overlap(intervals: DataFrame) -> DataFrame:
    """Compute the overlap duration and Jaccard index for each pair of rules that overlap within a run.

    Joins per-minute bitmasks instead of intervals, so rules are only paired for minutes in which both
    are active. A rule's overlap with itself gives its total coverage.
    """
    minute_masks = union_minute_masks(intervals, "run_id", "rule_id")
    left, right = (
        minute_masks.selectExpr(
            "run_id", "minute", f"rule_id AS rule_{side}", f"mask AS mask_{side}"
        )
        for side in "ab"
    )
    pair_overlaps = (
        left.join(right.hint("shuffle_hash"), ["run_id", "minute"])
        .filter("rule_a <= rule_b AND (mask_a & mask_b) != 0")
        .groupBy("rule_a", "rule_b")
        .agg(
            expr("sum(bit_count(mask_a & mask_b)) AS overlap_s"),
            count_distinct("run_id").alias("run_count"),
        )
    )
    size_a, size_b = (
        F.max("overlap_s").over(Window.partitionBy(f"rule_{side}")) for side in "ab"
    )
    overlap = col("overlap_s")
    return pair_overlaps.withColumn(
        "jaccard", overlap / (size_a + size_b - overlap)
    ).filter("rule_a < rule_b")


def compute_rule_succession(intervals: DataFrame, max_lag_s: int = 300) -> DataFrame:
    """Compute how often another rule starts within ``max_lag_s`` after each rule ends, and the mean lag.

    Start times are collected per rule into buckets of that width, each also holding the next bucket's starts.
    Each interval end then joins to one short list per rule instead of every interval in its run.
    """
    spans = _to_epoch_intervals(intervals)
    bucket = floor_div("second", max_lag_s)
    starts_by_bucket = (
        spans.withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy("run_id", "slot", col("rule_id").alias("next_rule_id"))
        .agg(collect_list("second").alias("starts"))
    )
    lag = expr("array_min(filter(starts, start -> start > last_second)) - last_second")
    return (
        spans.withColumn("slot", floor_div("last_second", max_lag_s))
        .join(starts_by_bucket.hint("shuffle_hash"), ["run_id", "slot"])
        .filter("rule_id != next_rule_id")
        .withColumn("lag_s", lag)
        .filter(col("lag_s") <= max_lag_s)
        .groupBy("rule_id", "next_rule_id")
        .agg(count("*").alias("followed_count"), avg("lag_s").alias("mean_lag_s"))
        .join(intervals.groupBy("rule_id").count(), "rule_id")
        .selectExpr(
            "rule_id",
            "next_rule_id",
            "followed_count",
            "followed_count / count AS followed_share",
            "mean_lag_s",
        )
    )


def _to_epoch_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.select(
        "run_id",
        "rule_id",
        day_of("start_time").alias("log_day"),
        epoch_second("start_time").alias("second"),
        epoch_second("end_time").alias("last_second"),
    )


def _max_preceding_end(partition_keys: Sequence[str]) -> Column:
    return F.max("last_second").over(
        series_window(partition_keys).rowsBetween(Window.unboundedPreceding, -1)
    )


def _merge_intervals(intervals: DataFrame, max_gap_s: int) -> DataFrame:
    partition_keys = [*RUN_DAY_KEY, "rule_id"]
    return (
        intervals.withColumn(
            "pause", col("second") - _max_preceding_end(partition_keys)
        )
        .withColumn(
            "episode",
            count_if(col("pause") > max_gap_s).over(cumulative_window(partition_keys)),
        )
        .groupBy(*partition_keys, "episode")
        .agg(
            F.min("second").alias("second"),
            F.max("last_second").alias("last_second"),
            F.sum("interval_count").alias("interval_count"),
            expr("sum(greatest(active_s + least(pause - 1, 0), 0)) AS active_s"),
        )
    )
