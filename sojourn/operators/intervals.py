"""Collapse flagged timeline rows into intervals (gaps and islands).

Any number of flags are tracked in one pass using the boolean array column ``flags``. Adjacency is
row-based: seconds missing from a series don't split an interval, and count toward its duration.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    when,
)

from sojourn.functions.literals import LiteralValue, typed_literal
from sojourn.functions.times import at_second
from sojourn.operators.timeline import RUN_DAY_KEY, series_window, cumulative_window

INTERVAL_COLUMNS = ("start_time", "end_time", "duration_s")


def track_flags(
    timeline: DataFrame,
    flags: Mapping[str, Column],
    series_key: Sequence[str] = RUN_DAY_KEY,
) -> DataFrame:
    """Return one row per series, ``flag_name`` and interval of consecutive rows where the flag is true."""
    flagged = timeline.select(
        *series_key, "second", "last_second", flag_array(list(flags.values()))
    )
    return pair_edges(find_flag_edges(flagged, series_key), series_key).select(
        *series_key,
        value_for_flag(list(flags), "string").alias("flag_name"),
        *INTERVAL_COLUMNS,
    )


def flag_array(conditions: Sequence[Column]) -> Column:
    """Build the ``flags`` array from ``conditions``, treating null as false."""
    flags = [coalesce(condition, lit(False)) for condition in conditions]
    return array(*flags).cast("array<boolean>").alias("flags")


def value_for_flag(values: Sequence[LiteralValue], value_type: str) -> Column:
    """Look up the element of ``values`` at a row's ``flag_no``."""
    return get(typed_literal(values, f"array<{value_type}>"), "flag_no")


def explode_active_flags(flagged: DataFrame) -> DataFrame:
    """Explode ``flags`` into one row per active flag, with its zero-based index in ``flag_no``."""
    exploded_flags = posexplode("flags").alias("flag_no", "is_set")
    return flagged.select("*", exploded_flags).filter("is_set").drop("flags", "is_set")


def find_flag_edges(
    flagged: DataFrame, series_key: Sequence[str], notable: Column | None = None
) -> DataFrame:
    """Return the rows where a flag's interval ``opens`` or ``closes``, one per flag.

    Interior rows are dropped before the flags are exploded, so downstream steps process only a few
    rows per interval. Rows matching ``notable`` are retained and marked in the column of that name.
    ``previous_row`` and ``next_row`` hold the nearest seconds of the adjacent rows in the unfiltered series.
    """
    ordered_window = series_window(series_key)
    context_columns = {
        "before": lag("flags").over(ordered_window),
        "after": lead("flags").over(ordered_window),
        "previous_row": lag("last_second").over(ordered_window),
        "next_row": lead("second").over(ordered_window),
        "notable": lit(False) if notable is None else notable,
    }
    candidate_edges = flagged.withColumns(context_columns).filter(
        "notable OR flags IS DISTINCT FROM before OR flags IS DISTINCT FROM after"
    )
    return (
        explode_active_flags(candidate_edges)
        .withColumns(
            {
                "opens": expr("before[flag_no] IS NOT TRUE"),
                "closes": expr("after[flag_no] IS NOT TRUE"),
            }
        )
        .filter("opens OR closes OR notable")
        .drop("before", "after")
    )


def pair_edges(edges: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Pair each closing edge with its opening edge, returning ``flag_no`` and ``INTERVAL_COLUMNS``."""
    previous_second = lag("second").over(series_window([*series_key, "flag_no"]))
    return (
        edges.filter("opens OR closes")
        .withColumn(
            "first_second", when(col("opens"), col("second")).otherwise(previous_second)
        )
        .filter("closes")
        .select(
            *series_key,
            "flag_no",
            *_interval_columns(col("first_second"), col("last_second")),
        )
    )


def find_flag_islands(flagged: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Apply ``explode_active_flags`` and add an ``island`` id shared by a flag's consecutive rows.

    Retains every flagged row, for metrics that need more than an interval's endpoints.
    """
    numbered = flagged.withColumn(
        "row_no", row_number().over(series_window(series_key))
    )
    flag_row_no = row_number().over(series_window([*series_key, "flag_no"]))
    return (
        explode_active_flags(numbered)
        .withColumn("island", col("row_no") - flag_row_no)
        .drop("row_no")
    )


def value_stretches(
    timeline: DataFrame, column: str, series_key: Sequence[str] = RUN_DAY_KEY
) -> DataFrame:
    """Collapse consecutive rows with the same value in ``column`` into intervals, each with a ``row_count``."""
    value_changed = ~col(column).eqNullSafe(lag(column).over(series_window(series_key)))
    return (
        timeline.withColumn("changed", value_changed)
        .withColumn("island", count_if("changed").over(cumulative_window(series_key)))
        .groupBy(*series_key, "island", column)
        .agg(
            *_interval_columns(F.min("second"), F.max("last_second")),
            count("*").alias("row_count"),
        )
        .drop("island")
    )


def _interval_columns(first_second: Column, last_second: Column) -> list[Column]:
    return [
        at_second("log_day", first_second).alias("start_time"),
        at_second("log_day", last_second).alias("end_time"),
        (last_second - first_second + 1).alias("duration_s"),
    ]
