"""Map production runs to plants, validate them and find the days they span."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from sojourn.functions.times import (
    DAY_S,
    day_of,
    effective_second,
    epoch_second,
    midnight,
    second_of_day,
)

PLANTS = (3, 4)

# Maximum number of rows a run is exploded into before it is joined to the logged days.
PROBES_PER_RUN = 32


def map_units_to_plants(equipment: DataFrame) -> DataFrame:
    """Map each unit's ``code`` to a ``plant_no``: 4 if ``plant_id`` is exactly ``P04``, otherwise 3."""
    return equipment.selectExpr("code", "IF(plant_id = 'P04', 4, 3) AS plant_no")


def assess_runs(production_runs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return every run with its ``plant_no`` and validation ``status``.

    The status is the first that applies of ``no_equipment``, ``no_time``, ``reversed`` and ``usable``.
    Unit codes may be numeric in the run table, so they are cast to strings for the join.
    """
    status_expr = """
        CASE WHEN plant_no IS NULL THEN 'no_equipment'
             WHEN op_start IS NULL OR op_end IS NULL THEN 'no_time'
             WHEN op_end < op_start THEN 'reversed'
             ELSE 'usable' END AS status"""
    return (
        production_runs.withColumn("code", col("code").cast("string"))
        .join(map_units_to_plants(equipment), "code", "left")
        .selectExpr(
            "run_id", "code", "plant_no", "op_start", "op_end", "op_hour", status_expr
        )
    )


def get_usable_runs(production_runs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return the runs that have a known unit and a valid time range, with their ``plant_no``."""
    return (
        assess_runs(production_runs, equipment)
        .filter("status = 'usable'")
        .drop("status")
    )


def explode_run_days(runs: DataFrame) -> DataFrame:
    """Explode each usable run into one row per date it spans. To join to data, use ``join_run_days`` instead.

    ``first_second`` and ``last_second`` bound the whole seconds of ``log_day`` that fall within the run.
    If there are none, ``first_second`` is ``last_second + 1``.
    """
    return _with_second_bounds(
        runs.withColumn(
            "log_day", explode(sequence(day_of("op_start"), day_of("op_end")))
        )
    )


def join_run_days(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Join each run's dates to ``days`` on ``code``, ``log_day`` and, if ``days`` has it, ``plant_no``.

    Equivalent to joining the output of ``explode_run_days``. A run that was never closed may end in the year
    9999, so this uses a range join whose cost scales with the logged days rather than the date range. Short
    runs join on each of their dates. Long runs join on buckets of the date modulo ``PROBES_PER_RUN``, which
    matches every logged day of the unit once and distributes the work across tasks.
    """
    start_day, end_day, day = (
        unix_date(day_of(name)) for name in ("op_start", "op_end", "log_day")
    )
    is_long = day_count() > PROBES_PER_RUN
    buckets = when(is_long, sequence(lit(0), lit(PROBES_PER_RUN - 1))).otherwise(
        sequence(start_day, end_day)
    )
    probes = runs.select(
        "*", is_long.alias("by_remainder"), explode(buckets).alias("cell")
    )
    bucketed = days.withColumn("by_remainder", explode(array(lit(False), lit(True))))
    bucketed = bucketed.withColumn(
        "cell", when(col("by_remainder"), pmod(day, lit(PROBES_PER_RUN))).otherwise(day)
    )

    unit_keys = [name for name in ("plant_no", "code") if name in days.columns]
    joined = probes.join(bucketed, [*unit_keys, "by_remainder", "cell"]).filter(
        day.between(start_day, end_day)
    )
    return _with_second_bounds(joined.drop("by_remainder", "cell"))


def filter_days_in_runs(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Return the distinct rows of ``days`` that match any of ``runs``. See ``join_run_days``."""
    return join_run_days(runs, days.distinct()).select(days.columns).distinct()


def get_candidate_days(runs: DataFrame, days: DataFrame) -> DataFrame:
    """Return a superset of ``filter_days_in_runs``, reading ``days`` only if a run is too long to explode."""
    is_long = day_count() > PROBES_PER_RUN
    short_run_days = explode_run_days(runs.filter(~is_long)).select(days.columns)
    long_runs = runs.filter(is_long)
    return (
        short_run_days
        if long_runs.isEmpty()
        else short_run_days.union(filter_days_in_runs(long_runs, days))
    )


def day_count() -> Column:
    """Return the number of dates a usable run spans."""
    return datediff(day_of("op_end"), day_of("op_start")).cast("long") + 1


def whole_second_bounds() -> tuple[Column, Column]:
    """Return the first and last whole ``epoch_second`` of a usable run. If it has none, first is last + 1."""
    return epoch_second(midnight("op_start")) + effective_second(
        "op_start"
    ), epoch_second("op_end")


def collect_day_ranges(runs: DataFrame) -> list[range]:
    """Collect the dates spanned by usable ``runs`` as sorted, merged ranges of epoch days.

    There is at most one range per start date, so the list stays small regardless of run count or length.
    """
    start_day, end_day = (unix_date(day_of(name)) for name in ("op_start", "op_end"))
    ranges = []
    for start, stop in sorted(
        runs.groupBy(start_day).agg(F.max(end_day) + 1).collect()
    ):
        if ranges and start <= ranges[-1].stop:
            ranges[-1] = range(ranges[-1].start, max(ranges[-1].stop, stop))
        else:
            ranges.append(range(start, stop))
    return ranges


def get_first_run_day(runs: DataFrame) -> date | None:
    """Return the earliest start date of ``runs``. Older data cannot affect them."""
    return runs.agg(day_of(F.min("op_start"))).first()[0]


def filter_runs_by_unit_days(runs: DataFrame, unit_days: DataFrame) -> DataFrame:
    """Return the usable runs that overlap a (``code``, ``log_day``) pair in ``unit_days``."""
    matched = join_run_days(runs, unit_days.select("code", "log_day").distinct())
    return runs.join(matched.select("run_id"), "run_id", "left_semi")


def _with_second_bounds(days: DataFrame) -> DataFrame:
    day = col("log_day")
    return days.withColumns(
        {
            "first_second": when(
                day == day_of("op_start"), effective_second("op_start")
            ).otherwise(0),
            "last_second": when(
                day == day_of("op_end"), second_of_day("op_end")
            ).otherwise(DAY_S - 1),
        }
    )
