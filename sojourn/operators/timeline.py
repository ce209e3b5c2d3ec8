"""Frames and timelines, the two wide-format representations of a run's aligned signals.

A *frame* has one row per second: ``run_id``, ``ts``, a column per signal, and ``present``, the array
of signals that were logged that day. Callers who prepare their own data provide frames.

A *timeline* is the input to rule evaluation. It has ``log_day``, ``second`` and ``last_second`` in
place of ``ts``, and each row covers that inclusive range of seconds. Sensors report every few seconds
or minutes, so a timeline can be far smaller than its frame.

Each day is evaluated independently. A *series*, the rows of one run and day, therefore has at most
86,400 rows, which bounds the window partition size regardless of run length or data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import explode, expr, sequence
from pyspark.sql.types import DoubleType, FloatType

from sojourn.functions.literals import typed_literal
from sojourn.functions.times import at_second, day_of, second_of_day
from sojourn.functions.values import nan_to_null
from sojourn.signals import SIGNALS, STATE_SIGNALS

RUN_DAY_KEY = ("run_id", "log_day")


def to_timeline(frames: DataFrame) -> DataFrame:
    """Convert frames to a timeline of one-second rows, replacing NaN with null.

    If the frames have no ``present`` column, every signal that has a column is treated as logged.
    """
    if "present" not in frames.columns:
        missing_cols = {
            name: typed_literal(None, "string" if name in STATE_SIGNALS else "double")
            for name in SIGNALS
            if name not in frames.columns
        }
        frames = frames.withColumns(
            missing_cols | {"present": typed_literal(frames.columns, "array<string>")}
        )
    float_cols = [
        field.name
        for field in frames.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    second = second_of_day("ts")
    time_cols = {"log_day": day_of("ts"), "second": second, "last_second": second}
    return frames.withColumns(
        {name: nan_to_null(name) for name in float_cols} | time_cols
    )


def to_frames(timeline: DataFrame) -> DataFrame:
    """Explode a timeline into one row per second, with a ``ts`` column."""
    bounds = [at_second("log_day", name) for name in ("second", "last_second")]
    timestamps = sequence(*bounds, expr("INTERVAL 1 SECOND"))
    return timeline.withColumn("ts", explode(timestamps)).drop("second", "last_second")


def series_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``series_keys`` and ordered by ``second``."""
    return Window.partitionBy(*series_keys).orderBy("second")


def cumulative_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return a window from the first row of a series to the current row."""
    return series_window(series_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
