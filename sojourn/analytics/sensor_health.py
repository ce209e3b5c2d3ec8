"""Sensor data quality checks: invalid log lines, reporting gaps and stuck values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    when,
)

from sojourn.functions.literals import typed_literal
from sojourn.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    at_second,
    epoch_hour,
    epoch_second,
    floor_div,
    micros_between,
    midnight,
)
from sojourn.functions.values import blank_to_null
from sojourn.operators.alignment import UNIT_DAY_KEY, day_grids
from sojourn.operators.runs import join_run_days
from sojourn.operators.samples import SENSOR_DAY_KEY, is_late, is_on_day
from sojourn.operators.scaling import prepare_lookup
from sojourn.signals import SIGNALS

# Sentinel value that a logger writes when it fails to read its sensor.
ERROR_MARKER = "System.__error"


def profile_sensors(readings: DataFrame, resolved_tags: DataFrame) -> DataFrame:
    """Count each sensor's rows, distinct log lines, and lines with each kind of quality issue.

    Line numbers are dense, so distinct lines are counted with 64-bit bitmaps, which shrinks the data
    by that factor before the shuffle. A line is superseded if its timestamp is written again, so the
    superseded count is the lines with a valid timestamp minus the distinct timestamps.
    """
    raw_value = col("raw_value")
    sensor_key = ["code", "tag_id"]
    predicates = {
        "line_count": lit(True),
        "bad_time_lines": ~is_on_day(),
        "blank_lines": blank_to_null(raw_value).isNull(),
        "error_lines": raw_value == ERROR_MARKER,
        "late_lines": is_on_day() & is_late(),
    }
    line_bit = expr("shiftleft(1L, int(seq & 63))")
    line_counts = (
        readings.groupBy(*SENSOR_DAY_KEY, shiftright("seq", 6))
        .agg(
            count("*").alias("row_count"),
            *[
                bit_or(when(predicate, line_bit).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            ],
        )
        .groupBy(sensor_key)
        .agg(
            F.sum("row_count").alias("row_count"),
            *[F.sum(bit_count(name)).alias(name) for name in predicates],
        )
    )
    timestamp_counts = (
        readings.filter(is_on_day())
        .groupBy(sensor_key)
        .agg(count_distinct("ts").alias("times"))
    )
    return (
        line_counts.join(timestamp_counts, sensor_key, "left")
        .join(resolved_tags, "tag_id", "left")
        .selectExpr(
            *sensor_key,
            "coalesce(status, 'unknown') AS catalog_status",
            "row_count",
            "line_count",
            "bad_time_lines",
            "blank_lines",
            "error_lines",
            "line_count - bad_time_lines - coalesce(times, 0) AS superseded_lines",
            "late_lines",
        )
    )


def get_source_tags(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the source ``tag_id`` for each unit, day and rule signal, or null if there is none."""
    signal_tags = arrays_zip(typed_literal(SIGNALS, "array<string>"), "suppliers")
    return day_grids(readings, tags).select(
        *UNIT_DAY_KEY, inline(signal_tags).alias("signal_name", "tag_id")
    )


def find_reporting_gaps(
    readings: DataFrame, runs: DataFrame, gap_threshold_s: int = 600
) -> DataFrame:
    """Find reporting gaps for each sensor with samples in a run, including gaps at the run's start and end.

    Only gaps longer than ``gap_threshold_s`` count, so none fits inside a time bucket of that width. Each bucket
    is therefore reduced to its first and last sample before the shuffle, and only those are sorted. Runs are joined
    to samples by hour, on days with readings only, so a run left open for years costs no more than others.
    """
    logged_days = join_run_days(runs, readings.select(*UNIT_DAY_KEY).distinct())
    first_hour = epoch_hour(greatest("op_start", midnight("log_day")))
    last_hour = epoch_hour(at_second("log_day", "last_second"))
    run_hours = logged_days.select(
        "run_id",
        "code",
        "op_start",
        "op_end",
        explode(sequence(first_hour, last_hour)).alias("hour"),
    )
    window = Window.partitionBy("run_id", "tag_id").orderBy("first_ts")
    return (
        readings.filter(is_on_day())
        .withColumn("second", epoch_second("ts"))
        .withColumn("hour", floor_div("second", HOUR_S))
        .join(prepare_lookup(run_hours), ["code", "hour"])
        .filter("ts >= op_start AND ts <= op_end")
        .groupBy(
            "run_id",
            "tag_id",
            "op_start",
            "op_end",
            floor_div("second", gap_threshold_s),
        )
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("heard_before", coalesce(lag("last_ts").over(window), "op_start"))
        .withColumn(
            "run_end", when(lead("first_ts").over(window).isNull(), col("op_end"))
        )
        .selectExpr(
            "run_id",
            "tag_id",
            "stack(2, heard_before, first_ts, last_ts, run_end) AS (gap_start, gap_end)",
        )
        .withColumn("gap_s", micros_between("gap_start", "gap_end") / MICROS_PER_SECOND)
        .filter(col("gap_s") > gap_threshold_s)
    )


def find_stuck_values(
    samples: DataFrame, min_samples: int = 10, min_span_s: int = 600
) -> DataFrame:
    """Find intervals within a day in which a sensor reported a constant value. A null sample ends an interval.

    Intervals are first found per hour. Only those that are long enough or are the first or last of their hour
    are then merged across hours, so a high-frequency sensor's full day is never sorted in one task.
    """
    is_long_enough = expr(
        f"sample_count >= {min_samples:d} AND end_time - start_time >= INTERVAL {min_span_s:d} SECONDS"
    )
    sensor_hour_key = [*SENSOR_DAY_KEY, "hour"]
    sample_intervals = samples.selectExpr(
        "*",
        "hour(ts) AS hour",
        "ts AS start_time",
        "ts AS end_time",
        "1L AS sample_count",
        "true AS may_join",
    )
    hourly_intervals = (
        _merge_adjacent_equal_values(sample_intervals, sensor_hour_key)
        .withColumn("may_join", col("stretch") == 1)
        .withColumn(
            "ends_hour",
            col("stretch")
            == F.max("stretch").over(Window.partitionBy(sensor_hour_key)),
        )
        .filter(col("may_join") | col("ends_hour") | is_long_enough)
    )
    return (
        _merge_adjacent_equal_values(hourly_intervals, SENSOR_DAY_KEY)
        .filter(is_long_enough & col("num_value").isNotNull())
        .select(
            "code",
            "tag_id",
            "start_time",
            "end_time",
            "signal_name",
            "sample_count",
            "num_value",
        )
    )


def _merge_adjacent_equal_values(
    intervals: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Merge each interval flagged ``may_join`` into the previous one if their values are equal."""
    window = Window.partitionBy(*series_key).orderBy("start_time")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extends_previous = col("may_join") & (
        col("num_value") == lag("num_value").over(window)
    )
    return (
        intervals.withColumn("joins", extends_previous)
        .withColumn("stretch", expr("count_if(joins IS NOT TRUE)").over(running_window))
        .groupBy(*series_key, "signal_name", "stretch")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("sample_count").alias("sample_count"),
            F.max("num_value").alias("num_value"),
        )
    )
