"""Aggregate numeric samples into hourly statistics and quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    max_by,
    percentile_approx,
)

from sojourn.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    at_second,
    micros_between,
    midnight,
)
from sojourn.operators.samples import SENSOR_DAY_KEY

_HOUR_MICROS = HOUR_S * MICROS_PER_SECOND


def compute_hourly_stats(samples: DataFrame) -> DataFrame:
    """Compute the time-weighted mean, minimum and maximum per sensor and hour.

    Each sample is forward-filled until the next one on the same day. Hours are first aggregated
    independently. The duration of each hour's last sample is then split across the hours it overlaps.
    """
    partial_stats = _forward_fill_hours(_aggregate_by_hour(samples)).selectExpr(
        *SENSOR_DAY_KEY,
        "tail_hour",
        f"""stack(2, IF(tail_hour = hour, covered, 0), value_hours, low, high,
                     tail, tail / {_HOUR_MICROS} * last_value, last_value, last_value)
            AS (covered, value_hours, low, high)""",
    )
    return (
        partial_stats.filter("covered > 0")
        .groupBy(
            *SENSOR_DAY_KEY,
            at_second("log_day", col("tail_hour") * HOUR_S).alias("hour_start"),
        )
        .agg(
            (F.sum("covered") / MICROS_PER_SECOND).alias("covered_s"),
            (F.sum("value_hours") / (F.sum("covered") / _HOUR_MICROS)).alias(
                "mean_value"
            ),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
        .drop("log_day")
    )


def _aggregate_by_hour(samples: DataFrame) -> DataFrame:
    """Aggregate each sensor-hour from its first sample to its last. Times are microseconds since midnight."""
    sensor_hour_key = [*SENSOR_DAY_KEY, "hour"]
    next_in_hour = lead("at").over(Window.partitionBy(sensor_hour_key).orderBy("at"))
    return (
        samples.withColumn("at", micros_between(midnight("log_day"), "ts"))
        .selectExpr(
            *SENSOR_DAY_KEY, "at", "num_value", f"at div {_HOUR_MICROS} AS hour"
        )
        .withColumn("held", next_in_hour - col("at"))
        .groupBy(sensor_hour_key)
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            max_by("num_value", "at").alias("last_value"),
            expr("sum(IF(num_value IS NULL, 0, held)) AS covered"),
            expr(f"sum(held / {_HOUR_MICROS} * num_value) AS value_hours"),
            expr("min(IF(held > 0, num_value, NULL)) AS low"),
            expr("max(IF(held > 0, num_value, NULL)) AS high"),
        )
    )


def _forward_fill_hours(hourly_stats: DataFrame) -> DataFrame:
    """Explode each hour into one row per ``tail_hour`` that its last sample is forward-filled into.

    ``tail`` is the sample's duration within that hour.
    """
    next_at = lead("first_at").over(Window.partitionBy(*SENSOR_DAY_KEY).orderBy("hour"))
    hour_start = f"tail_hour * {_HOUR_MICROS}"
    hour_end = f"(tail_hour + 1) * {_HOUR_MICROS}"
    tail_expr = f"IF(last_value IS NULL, 0, least(next_at, {hour_end}) - greatest(last_at, {hour_start})) AS tail"
    return (
        hourly_stats.withColumn("next_at", coalesce(next_at, "last_at"))
        .selectExpr(
            "*", f"explode(sequence(hour, next_at div {_HOUR_MICROS})) AS tail_hour"
        )
        .selectExpr("*", tail_expr)
    )


def compute_signal_quantiles(
    samples: DataFrame, percentiles: Sequence[int] = (5, 50, 95), accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate quantiles per unit and signal, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "num_value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        samples.filter("num_value IS NOT NULL")
        .groupBy("code", "signal_name")
        .agg(
            count("*").alias("sample_count"),
            *[
                quantiles[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
