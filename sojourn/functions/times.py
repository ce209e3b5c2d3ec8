"""Arithmetic on plant-local timestamps, which have no time zone.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` through the session
time zone and are off by an hour inside a daylight-saving gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, substring, unix_date

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide and round toward negative infinity, so buckets have the same width before and after 1970."""
    return floor(_to_column(dividend) / divisor)


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of ``time``."""
    return _to_column(time).cast("date")


def midnight(time: ColumnOrName) -> Column:
    """Return the start of the day for a date or timestamp."""
    return day_of(time).cast("timestamp_ntz")


def month_label(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM``."""
    return substring(day_of(time).cast("string"), 1, 7)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating any fraction."""
    return (_to_column(end) - _to_column(start)).cast("long")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def inclusive_seconds(
    start: ColumnOrName = "start_time", end: ColumnOrName = "end_time"
) -> Column:
    """Return the interval length in seconds, including both endpoints."""
    return seconds_between(start, end) + 1


def plus_seconds(time: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to ``time``."""
    return _to_column(time) + expr("INTERVAL 1 SECOND") * _to_column(seconds)


def second_of_day(time: ColumnOrName) -> Column:
    """Return the seconds since midnight, rounded down (0 to 86,399)."""
    return seconds_between(midnight(time), time)


def effective_second(time: ColumnOrName) -> Column:
    """Return the seconds since midnight, rounded up (0 to 86,400)."""
    return seconds_between(
        midnight(time), _to_column(time) + expr("INTERVAL 999999 MICROSECONDS")
    )


def at_second(day: ColumnOrName, offset_seconds: ColumnOrName) -> Column:
    """Return the timestamp ``offset_seconds`` after the start of ``day``."""
    return plus_seconds(midnight(day), offset_seconds)


def epoch_second(time: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 in plant-local time, rounded down."""
    return unix_date(day_of(time)).cast("long") * DAY_S + second_of_day(time)


def epoch_hour(time: ColumnOrName) -> Column:
    """Return the hours since 1970-01-01 in plant-local time, rounded down."""
    return floor_div(epoch_second(time), HOUR_S)


def from_epoch_second(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``epoch_second``."""
    return plus_seconds(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), seconds)
