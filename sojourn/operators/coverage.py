"""Represent sets of seconds as one bitmask per minute.

Union, intersection and size of interval sets become ``bit_or``, ``&`` and ``bit_count``. These need
no sorting and allow map-side aggregation, so overlapping intervals and hot keys add no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, explode, expr, sequence

from sojourn.functions.times import MINUTE_S, epoch_second, floor_div


def build_minute_masks(intervals: DataFrame, *keys: str) -> DataFrame:
    """Explode each interval into one row per epoch ``minute`` that it overlaps, retaining ``keys``.

    Bit *n* of ``mask`` is set if the interval contains second *n* of that minute.
    """
    minutes = sequence(
        floor_div("first_second", MINUTE_S), floor_div("last_second", MINUTE_S)
    )
    first_bit = f"int(greatest(first_second - minute * {MINUTE_S}, 0))"
    last_bit = f"int(least(last_second - minute * {MINUTE_S}, {MINUTE_S - 1}))"
    return (
        intervals.select(
            *keys,
            epoch_second("start_time").alias("first_second"),
            epoch_second("end_time").alias("last_second"),
        )
        .withColumn("minute", explode(minutes))
        .select(
            *keys,
            "minute",
            expr(f"shiftleft(2L, {last_bit}) - shiftleft(1L, {first_bit}) AS mask"),
        )
    )


def union_minute_masks(intervals: DataFrame, *keys: str) -> DataFrame:
    """Return the union of each key's intervals as one ``mask`` per key and ``minute``."""
    return (
        build_minute_masks(intervals, *keys)
        .groupBy(*keys, "minute")
        .agg(bit_or("mask").alias("mask"))
    )
