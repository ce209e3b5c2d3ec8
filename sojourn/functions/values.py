"""Parse logged strings into typed values. Malformed input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    nullif,
    substring_index,
    to_timestamp_ntz,
    try_divide,
    try_to_timestamp,
    when,
)

from sojourn.functions.times import HOUR_S

# Spark's casts also accept strings such as 'NaN', '12.5f' and '2024-1-1', so validate the format first.
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Maps logged process valve positions to the state names used in rules.
VALVE_STATES = {"OPEN": "ON", "CLOSE": "OFF"}


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for blanks, error markers and other invalid input."""
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Modulo infinity turns an overflow into NaN. A comparison would parse the string twice.
    return nan_to_null(number % float("inf"))


def parse_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse ``text`` as a plant-local timestamp, returning null if it is invalid.

    The input must match the Spark datetime pattern ``time_format``, or by default ``yyyy-MM-dd HH:mm:ss``
    with up to six fractional digits.
    """
    if time_format:
        pattern = lit(time_format)
        return when(
            try_to_timestamp(text, pattern).isNotNull(), to_timestamp_ntz(text, pattern)
        )
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would exceed every threshold."""
    return nanvl(number, lit(None))


def recode_valve(state: Column) -> Column:
    """Map a logged valve position to ON or OFF. Other values pass through unchanged."""
    recoded = [
        when(state == raw_state, rule_state)
        for raw_state, rule_state in VALVE_STATES.items()
    ]
    return coalesce(*recoded, state)


def rule_category(rule_id: Column | str = "rule_id") -> Column:
    """Extract the category, which is the part of the rule ID before the first hyphen."""
    return substring_index(rule_id, "-", 1)


def percent_of_hours(seconds: Column | str, hours: str = "op_hour") -> Column:
    """Return ``seconds`` as an uncapped percentage of ``hours``, or null if ``hours`` is null or 0."""
    return try_divide(seconds, col(hours) * HOUR_S) * 100
