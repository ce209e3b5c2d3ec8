"""Provisional dwell times for runs that have a start but no end.

The dwell report excludes these runs, whether they are still in progress or were left open by mistake. Here each is
assumed to last until its unit's next run starts, or indefinitely if there is none. The results change as data
arrives, so they are informational and never persisted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct, unix_date, when

from sojourn.functions.times import day_of, micros_between
from sojourn.operators.alignment import STANDARD_ALIGNMENT, UNIT_DAY_KEY, Alignment
from sojourn.operators.runs import assess_runs, collect_day_ranges, join_run_days
from sojourn.operators.scaling import with_running_maxima
from sojourn.operators.totals import aggregate_intervals
from sojourn.plans.dwell_report import find_intervals
from sojourn.rules import Rule
from sojourn.scratch import checkpointed
from sojourn.sinks.layout import filter_by_day_ranges
from sojourn.sources.metadata import Metadata

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def get_unclosed_runs(production_runs: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return the unclosed runs of units in ``equipment``, with ``op_end`` imputed as just before ``next_start``.

    ``next_start`` is the unit's earliest later start, or null. It is computed with a running maximum in reverse
    time order, partitioned by day to tolerate skew in the number of runs per unit.
    """
    started = assess_runs(production_runs, equipment).filter(
        "plant_no IS NOT NULL AND op_start IS NOT NULL"
    )
    reverse_order = {
        "countdown": micros_between("op_start", expr(_MAX_TIMESTAMP)),
        "block": -unix_date(day_of("op_start")),
    }
    events = started.withColumns(reverse_order).withColumn(
        "is_start", expr("explode(IF(op_end IS NULL, array(false, true), array(true)))")
    )
    start_event = when(col("is_start"), struct("countdown", "op_start"))
    with_next_start = with_running_maxima(
        events, ["code"], ["countdown", "is_start"], next=start_event
    )
    return with_next_start.filter("NOT is_start").selectExpr(
        *("run_id", "code", "plant_no", "op_start", "op_hour"),
        f"coalesce(next.op_start - INTERVAL 1 MICROSECOND, {_MAX_TIMESTAMP}) AS op_end",
        "next.op_start AS next_start",
    )


def compute_provisional_dwell(
    readings: DataFrame,
    metadata: Metadata,
    rules: Sequence[Rule],
    alignment: Alignment = STANDARD_ALIGNMENT,
) -> DataFrame:
    """Return the interval count and duration so far per unclosed run and rule, with the run's ``logged_days``.

    A run in which no rule fired has a single row with a null ``rule_id``.
    """
    runs = checkpointed(get_unclosed_runs(metadata.production_runs, metadata.equipment))
    readings = filter_by_day_ranges(readings, collect_day_ranges(runs))
    run_days = join_run_days(runs, readings.select(*UNIT_DAY_KEY).distinct())
    totals = aggregate_intervals(
        find_intervals(readings, metadata.tags, runs, rules, alignment),
        "run_id",
        "rule_id",
    )
    return (
        runs.select("run_id", "code", "op_start", "next_start")
        .join(
            run_days.groupBy("run_id").agg(count("*").alias("logged_days")),
            "run_id",
            "left",
        )
        .join(totals, "run_id", "left")
        .fillna(0, ["logged_days", "interval_count", "duration_s"])
    )
