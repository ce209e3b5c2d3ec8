"""Convert logger lines to clean samples.

*Readings* are logger lines: ``code``, ``log_day`` and ``tag_id`` identify the file, ``seq`` is the line
number, and ``ts`` and ``raw_value`` are the fields read from the line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lead,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from sojourn.functions.times import (
    at_second,
    day_of,
    effective_second,
    epoch_hour,
    second_of_day,
)
from sojourn.functions.values import blank_to_null, parse_number, recode_valve
from sojourn.operators.scaling import (
    join_lookup_partitioned,
    join_lookup,
    repartition_by_keys,
)
from sojourn.signals import STATE_SIGNALS

SENSOR_DAY_KEY = ("code", "log_day", "tag_id")


def is_on_day() -> Column:
    """Return whether a reading has a valid timestamp on its file's ``log_day``. Never null."""
    return day_of("ts").eqNullSafe(col("log_day"))


def is_late(hours: int = 24) -> Column:
    """Return whether a reading was ingested more than ``hours`` after its timestamp. Never null."""
    return expr(f"(landed_at - ts > INTERVAL {hours:d} HOURS) IS TRUE")


def deduplicate_lines(readings: DataFrame) -> DataFrame:
    """Keep the last line per sensor and timestamp. ``line_count`` is the number of lines before deduplication."""
    return (
        readings.filter(is_on_day())
        .groupBy(*SENSOR_DAY_KEY, "ts")
        .agg(
            F.max("seq").alias("seq"),
            max_by("raw_value", "seq").alias("raw_value"),
            count_distinct("seq").alias("line_count"),
        )
    )


def clean_samples(
    readings: DataFrame, tags: DataFrame, whole_days: bool = False
) -> DataFrame:
    """Return one typed sample per timestamp and sensor in ``tags``, keeping the last of any duplicate lines.

    State signals populate ``state_value`` and all others ``num_value``. An unparseable value is kept as a
    null sample because it ends the validity of the previous value. Values are parsed before the shuffle,
    so a caller that needs only numbers gets a hash aggregation without strings. See ``get_typed_lines``
    for ``whole_days``.
    """
    return (
        get_typed_lines(readings, tags, whole_days)
        .groupBy(*SENSOR_DAY_KEY, "ts", "signal_name", *["part"] * whole_days)
        .agg(
            max_by("num_value", "seq").alias("num_value"),
            max_by("state_value", "seq").alias("state_value"),
        )
    )


def get_numeric_samples(
    readings: DataFrame,
    tags: DataFrame,
    signals: Sequence[str] | None = None,
    whole_days: bool = False,
) -> DataFrame:
    """Return ``clean_samples`` for ``signals`` (default: all numeric signals), without ``state_value``."""
    signal_name = col("signal_name")
    signal_filter = (
        ~signal_name.isin(*STATE_SIGNALS)
        if signals is None
        else signal_name.isin(list(signals))
    )
    return clean_samples(readings, tags.filter(signal_filter), whole_days).drop(
        "state_value"
    )


def forward_fill_per_second(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Resample each numeric sensor in ``tags`` to whole seconds using forward fill.

    Each day's series runs from its first sample to its last. ``sample_ts`` is the timestamp of the
    source sample. Null samples are forward-filled like any other value.
    """
    return (
        build_forward_filled_spans(readings, tags)
        .filter("second <= last_second")
        .withColumn("second", explode(sequence("second", "last_second")))
        .select(
            "code",
            "tag_id",
            at_second("log_day", "second").alias("ts"),
            "sample_ts",
            "num_value",
        )
    )


def build_forward_filled_spans(
    readings: DataFrame, tags: DataFrame, partition_keys: Sequence[str] = SENSOR_DAY_KEY
) -> DataFrame:
    """Like ``forward_fill_per_second``, but return one row per sample, spanning ``second`` to ``last_second``.

    Both bounds are seconds of the day. A final sample between two whole seconds has an empty span, with
    ``last_second < second``. The result is partitioned by ``partition_keys``, a subset of ``SENSOR_DAY_KEY``.
    """
    latest = F.max(struct("ts", "seq", "num_value")).alias("sample")
    samples = (
        get_typed_lines(readings, tags)
        .groupBy(*SENSOR_DAY_KEY, effective_second("ts").alias("second"))
        .agg(latest)
    )
    next_second = lead("second").over(
        Window.partitionBy(*SENSOR_DAY_KEY).orderBy("second")
    )
    return repartition_by_keys(samples, *partition_keys).select(
        *SENSOR_DAY_KEY,
        "second",
        coalesce(next_second - 1, second_of_day("sample.ts")).alias("last_second"),
        col("sample.ts").alias("sample_ts"),
        "sample.num_value",
    )


def get_typed_lines(
    readings: DataFrame, tags: DataFrame, whole_days: bool = False
) -> DataFrame:
    """Return lines for ``tags`` that pass ``is_on_day``, with ``signal_name``, ``num_value`` and ``state_value``.

    With ``whole_days``, the result is partitioned by ``tag_id`` and ``part``, a hash of the unit and day. Each
    sensor-day is then processed by a single task, so callers should exclude days with excessive row counts.
    """
    lines = readings.filter(is_on_day())
    if whole_days:
        lines = lines.withColumn("part", xxhash64("code", "log_day"))
        joined = join_lookup_partitioned(lines, tags, ["tag_id"], readings.count())
    else:
        joined = join_lookup(lines, tags, ["tag_id"], epoch_hour("ts"))
    return with_typed_values(joined)


def with_typed_values(lines: DataFrame) -> DataFrame:
    """Add ``num_value`` and ``state_value`` to lines that already have a ``signal_name``."""
    raw_value = col("raw_value")
    signal_name = col("signal_name")
    is_state = signal_name.isin(*STATE_SIGNALS)
    state = when(signal_name == "valve", recode_valve(raw_value)).when(
        is_state, raw_value
    )
    return lines.withColumns(
        {
            "num_value": parse_number(when(~is_state, raw_value)),
            "state_value": blank_to_null(state),
        }
    )
