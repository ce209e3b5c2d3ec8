"""Detect operating intervals from a unit's current draw and measure the time not covered by booked runs.

The dwell report only includes booked runs, so unbooked operation goes unreported. Samples are downsampled to one
per second before the shuffle, and each window partition holds at most one unit-day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from sojourn.functions.times import HOUR_S, at_second
from sojourn.operators.alignment import UNIT_DAY_KEY
from sojourn.operators.runs import join_run_days
from sojourn.operators.samples import build_forward_filled_spans
from sojourn.operators.timeline import cumulative_window
from sojourn.scratch import checkpointed

OPERATING_AMP = 10.0


def find_operating_intervals(
    readings: DataFrame, tags: DataFrame, min_amp: float = OPERATING_AMP
) -> DataFrame:
    """Return the intervals per unit and day in which the forward-filled current is at least ``min_amp``.

    ``start`` and ``end`` are seconds of the day. If several tags logged current on the same day, the highest tag
    id is used. A null sample ends an interval.
    """
    spans = build_forward_filled_spans(
        readings, tags.filter("signal_name = 'current_amp'"), UNIT_DAY_KEY
    )
    source_tag_id = F.max("tag_id").over(Window.partitionBy(*UNIT_DAY_KEY))
    source_spans = spans.withColumn("supplier", source_tag_id).filter(
        "tag_id = supplier AND second <= last_second"
    )
    idle_before = col("last_second") - F.sum(expr("last_second - second + 1")).over(
        cumulative_window(UNIT_DAY_KEY)
    )
    return (
        source_spans.filter(col("num_value") >= min_amp)
        .withColumn("idle_before", idle_before)
        .groupBy(*UNIT_DAY_KEY, "idle_before")
        .agg(F.min("second").alias("start"), F.max("last_second").alias("end"))
        .drop("idle_before")
    )


def match_intervals_to_runs(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    """Match each operating interval to the usable run with the largest overlap, and compute ``unbooked_s``.

    ``intervals`` is the output of ``find_operating_intervals``. Ties are broken by smallest ``run_id``, which is
    null if no run overlaps. Seconds covered by several runs count once. The join key includes the hour to avoid
    pairing every interval with every run on a busy day.
    """
    intervals = checkpointed(intervals)
    bookings = _get_booked_intervals(runs, intervals.select(*UNIT_DAY_KEY).distinct())
    joined = _explode_by_hour(intervals, "start", "end").join(
        _explode_by_hour(bookings, "first", "last"), [*UNIT_DAY_KEY, "hour"], "left"
    )

    def overlap_seconds(start_col: str) -> Column:
        """Return the overlap in seconds, counting a pair that matches in several hours only in the first."""
        seconds = expr(f"least(end, last) - greatest(start, {start_col}) + 1")
        is_first_hour = expr(f"hour = greatest(start, first) div {HOUR_S}")
        return when(isnotnull("run_id") & is_first_hour & (seconds > 0), seconds)

    sort_key = when(
        overlap_seconds("first") > 0, struct(-overlap_seconds("first"), "run_id")
    )
    duration = col("end") - col("start") + 1
    return (
        joined.groupBy(*UNIT_DAY_KEY, "start", "end")
        .agg(
            F.min(sort_key)["run_id"].alias("run_id"),
            zeroifnull(F.sum(overlap_seconds("first_new"))).alias("booked_s"),
        )
        .select(
            "code",
            at_second("log_day", "start").alias("start_time"),
            at_second("log_day", "end").alias("end_time"),
            duration.alias("duration_s"),
            "run_id",
            (duration - col("booked_s")).alias("unbooked_s"),
        )
    )


def _get_booked_intervals(runs: DataFrame, unit_days: DataFrame) -> DataFrame:
    """Return the distinct booked intervals from ``first`` to ``last``.

    ``first_new`` is the start after trimming any overlap with preceding intervals.
    """
    spans = join_run_days(runs, unit_days).selectExpr(
        *UNIT_DAY_KEY, "run_id", "first_second first", "last_second last"
    )
    spans = (
        spans.filter("first <= last")
        .groupBy(*UNIT_DAY_KEY, "first", "last")
        .agg(F.min("run_id").alias("run_id"))
    )
    preceding_window = (
        Window.partitionBy(*UNIT_DAY_KEY)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "first_new", greatest("first", F.max("last").over(preceding_window) + 1)
    )


def _explode_by_hour(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return spans.withColumn(
        "hour",
        expr(f"explode(sequence({start_col} div {HOUR_S}, {end_col} div {HOUR_S}))"),
    )
