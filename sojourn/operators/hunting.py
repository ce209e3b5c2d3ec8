"""Detect *hunting*: a liquid level that oscillates instead of settling.

1. Each series is reduced to its *change points*, which undoes the one-second forward fill.
2. A point's *lookback window* starts at the point nearest to the next point's time minus the lookback
   duration, with ties going to the earlier point. It ends just before the current point.
3. A point is a *hit* if it differs from the minimum level in its lookback window by more than the jump
   threshold. The last point is never a hit, and neither are warm-up points: those whose next point
   precedes the point nearest to the series start plus the lookback duration.
4. Hits at most ``SEGMENT_GAP_S`` apart are grouped into a *segment*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from sojourn.functions.times import DAY_S, MICROS_PER_SECOND, MINUTE_S, at_second
from sojourn.operators.scaling import spread_by_size
from sojourn.operators.timeline import (
    RUN_DAY_KEY,
    series_window,
    to_timeline,
    cumulative_window,
)
from sojourn.signals import are_present

LEVEL_SIGNAL = "dp_level"
LOOKBACK_MINUTES = 40
JUMP_THRESHOLD = 5
SEGMENT_GAP_S = 100


def lookback_micros(minutes: float) -> int:
    """Convert a lookback duration to microseconds, capped at one day because series end at midnight."""
    return round(
        min(max(minutes * MINUTE_S * MICROS_PER_SECOND, 1), DAY_S * MICROS_PER_SECOND)
    )


def is_change_point(series_key: Sequence[str], signal: str = LEVEL_SIGNAL) -> Column:
    """Return true on a series' first row, when the value changes, or when it or the previous value is null."""
    previous_value = lag(signal).over(series_window(series_key))
    return coalesce(col(signal) != previous_value, lit(True))


def find_change_points(
    frames: DataFrame, signal: str = LEVEL_SIGNAL, copies: int = 1
) -> DataFrame:
    """Return the timeline rows where ``signal`` changes, with their ``row_no`` within the run and day.

    Triggers a count of ``frames`` to size the partitions for each row being replicated ``copies`` times.
    """
    marker_columns = {
        "is_point": is_change_point(RUN_DAY_KEY, signal),
        "row_no": row_number().over(series_window(RUN_DAY_KEY)),
    }
    timeline = to_timeline(frames).filter(are_present(signal))
    timeline = spread_by_size(timeline, frames.count() * copies, *RUN_DAY_KEY)
    return timeline.withColumns(marker_columns).filter("is_point").drop("is_point")


def find_hits(
    frames: DataFrame,
    lookback_minutes: float = LOOKBACK_MINUTES,
    jump: float = JUMP_THRESHOLD,
    signal: str = LEVEL_SIGNAL,
) -> DataFrame:
    """Return the change points that are hits, with the ``window_min`` each was compared against."""
    points = find_change_points(frames, signal).withColumn(
        "lookback", lit(lookback_micros(lookback_minutes))
    )
    return with_window_min(points, RUN_DAY_KEY, signal).filter(
        is_hit(lit(jump), signal)
    )


def is_hit(jump: Column, signal: str = LEVEL_SIGNAL) -> Column:
    """Return true where ``signal`` differs from the ``with_window_min`` minimum by more than ``jump``."""
    return coalesce(F.abs(col(signal) - col("window_min")) > jump, lit(False))


def group_hits(
    hits: DataFrame,
    series_key: Sequence[str] = RUN_DAY_KEY,
    max_gap_s: int = SEGMENT_GAP_S,
) -> DataFrame:
    """Sessionize hits into segments with first and last hit times, ``hit_count`` and ``flagged_rows`` spanned."""
    gap_s = col("second") - lag("second").over(series_window(series_key))
    return (
        hits.withColumn("after_pause", gap_s > max_gap_s)
        .withColumn(
            "segment", count_if("after_pause").over(cumulative_window(series_key))
        )
        .groupBy(*series_key, "segment")
        .agg(
            at_second("log_day", F.min("second")).alias("start_time"),
            at_second("log_day", F.max("second")).alias("end_time"),
            count("*").alias("hit_count"),
            expr("max(row_no) - min(row_no) + 1L AS flagged_rows"),
        )
        .drop("segment")
    )


def with_window_min(
    points: DataFrame, series_key: Sequence[str], signal: str = LEVEL_SIGNAL
) -> DataFrame:
    """Add ``window_min``, the minimum over each point's lookback window; null for warm-up and last points.

    ``points`` must have a ``lookback`` column in microseconds that is constant within a series.

    A sliding window frame would rescan up to thousands of points per row and requires a literal width.
    Instead, time is split into blocks of the lookback duration (van Herk, 1992; Gil and Werman, 1993).
    Each lookback window is then the *tail* of one block plus the *head* of the next, both computed as
    running minima. The cost is independent of the lookback duration, which may differ between series.

    ``handover`` is the midpoint between a point and the next, after which it is no longer the nearest point.
    A point is therefore in a lookback window exactly when ``handover`` >= ``reach``, the window's nominal start.
    """
    ordered_window = series_window(series_key)
    half_second_micros = f"{MICROS_PER_SECOND // 2}L"
    with_bounds = points.select(
        "*",
        first("second").over(cumulative_window(series_key)).alias("origin"),
        lead("second", 1).over(ordered_window).alias("next"),
        lead("second", 2).over(ordered_window).alias("after_next"),
    ).selectExpr(
        "*",
        f"(second + next) * {half_second_micros} AS handover",
        f"2 * next * {half_second_micros} - lookback AS reach",
        f"""next IS NOT NULL
            AND ((next + after_next - 2 * origin) * {half_second_micros} < lookback) IS NOT TRUE AS judged""",
    )

    def block_index(time_column: str) -> Column:
        return expr(f"({time_column} + lookback) div lookback")

    # Only a block's last point can have its window start (``reach``) in the same block. That window has
    # no head, and its tail must exclude the point itself.
    head_window = (
        Window.partitionBy(*series_key, block_index("handover"))
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_head_min = with_bounds.select(
        "*",
        (block_index("handover") > block_index("reach")).alias("has_head"),
        F.min(signal).over(head_window).alias("head_min"),
    )

    # Emit two events per point: its value at ``handover`` and a query for the tail minimum at ``reach``.
    events = with_head_min.selectExpr(
        "*", "stack(2, handover, false, reach, true) AS (instant, asks)"
    ).withColumn("offer", when(~col("asks"), col(signal)))
    tail_window = (
        Window.partitionBy(*series_key, "block")
        .orderBy(desc("instant"), "asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    window_min_sql = "CASE WHEN judged THEN IF(has_head, least(tail_min, head_min), short_tail_min) END"
    return (
        events.withColumn("block", block_index("instant"))
        .select(
            "*",
            F.min("offer").over(tail_window).alias("tail_min"),
            expr("min(IF(has_head, offer, NULL))")
            .over(tail_window)
            .alias("short_tail_min"),
        )
        .filter("asks")
        .select(*points.columns, expr(window_min_sql).alias("window_min"))
    )


def narrow_to_segments(edges: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Convert a phase's edges to the edges of the hunting segments within that phase.

    ``edges`` is the output of ``find_flag_edges`` with level changes marked ``notable``, plus ``lookback``
    and ``jump`` columns. A phase's rows are treated as one series across gaps, but segments are reported
    only while the phase is active. Series with a null ``lookback`` pass through unchanged, so that
    threshold and hunting rules share one query plan and one shuffle.
    """
    is_hunting_rule = col("lookback").isNotNull()
    points = edges.withColumn("is_point", is_hunting_rule & is_change_point(series_key))
    edges_and_hits = (
        with_window_min(points, [*series_key, "is_point"])
        .withColumn("hit", col("is_point") & is_hit(col("jump")))
        .filter("opens OR closes OR hit")
    )

    ordered_window = series_window(series_key)
    # Merge segments separated only by missing seconds, since there is no unflagged row between them.
    merges_previous = (
        f"second - previous_hit <= {SEGMENT_GAP_S} OR previous_hit = previous_row"
    )
    merges_next = f"next_hit - second <= {SEGMENT_GAP_S} OR (next_hit = next_row AND last_second = second)"
    starts_segment, ends_segment = (
        f"hit AND ({predicate}) IS NOT TRUE"
        for predicate in (merges_previous, merges_next)
    )
    return (
        edges_and_hits.select(
            "*",
            expr("lag(IF(hit, second, NULL)) IGNORE NULLS")
            .over(ordered_window)
            .alias("previous_hit"),
            expr("lead(IF(hit, second, NULL)) IGNORE NULLS")
            .over(ordered_window)
            .alias("next_hit"),
        )
        .filter(
            f"lookback IS NULL OR hit OR next_hit - previous_hit <= {SEGMENT_GAP_S}"
        )
        .withColumns(
            {
                "opens": expr(f"opens OR {starts_segment}"),
                "closes": expr(f"closes OR {ends_segment}"),
                "last_second": expr(f"IF({ends_segment}, second, last_second)"),
            }
        )
    )
