"""The nine standard process signals used by rules."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sojourn.functions.literals import sql_literal

SIGNALS = (
    "current_amp",
    "amp_sum",
    "valve",
    "temp1",
    "temp2",
    "cw_cv",
    "level_l",
    "level_ll",
    "dp_level",
)

# Signals with string values such as ON and OFF. All other signals are numeric.
STATE_SIGNALS = ("valve", "level_l", "level_ll")

# These are needed to determine a run's phase, so a day missing any of them isn't classified.
REQUIRED_SIGNALS = ("current_amp", "amp_sum", "valve")


def are_present(*signals: str) -> Column:
    """Return a predicate that is true where the ``present`` array contains all of ``signals``.

    A signal is absent when nothing was logged for it that day. This differs from a null value,
    which indicates a sample that couldn't be parsed.
    """
    return expr(presence_sql(*signals))


def presence_sql(*signals: str) -> str:
    """Return the ``are_present`` predicate as a SQL string."""
    return (
        " AND ".join(
            f"array_contains(present, {sql_literal(name)})" for name in signals
        )
        or "true"
    )
