"""Count how many of a plant's units were in the same condition concurrently.

Many affected units suggest a shared cause, such as cooling water, while a single one suggests a problem with that
unit. All counts use a sweep line over interval and run endpoints, so cost is independent of duration. The sweep
is partitioned by day and then offset by the totals of earlier days, so no task processes an entire plant,
category or unit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack, zeroifnull

from sojourn.functions.times import (
    DAY_S,
    epoch_hour,
    epoch_second,
    floor_div,
    from_epoch_second,
)
from sojourn.functions.values import rule_category
from sojourn.operators.runs import whole_second_bounds
from sojourn.operators.scaling import join_lookup, with_running_sums
from sojourn.scratch import checkpointed

_CONDITION_KEY = ["plant_no", "category"]


def count_affected_units(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the maximal intervals with a constant, positive ``affected_units`` count per plant and category.

    Only intervals of usable ``runs`` are included, and a unit counts once even if its intervals overlap. Output
    intervals are not split at midnight or when one unit replaces another. ``running_units`` is the number of the
    plant's units with an active run at the start of the interval.
    """
    run_units = runs.select("run_id", "plant_no", "code")
    unit_intervals = join_lookup(
        intervals, run_units, ["run_id"], epoch_hour("start_time")
    ).withColumn("category", rule_category())
    deltas = _compute_unit_count_deltas(
        unit_intervals,
        _CONDITION_KEY,
        epoch_second("start_time"),
        epoch_second("end_time"),
    )
    affected_counts = _with_event_running_sums(
        deltas, _CONDITION_KEY, affected_units=col("change"), number=lit(1)
    )

    # Each change in the count starts a new interval and ends the previous one.
    endpoints_expr = "stack(2, number, second, NULL, affected_units, number - 1, NULL, second - 1, NULL)"
    affected_intervals = (
        affected_counts.selectExpr(
            *_CONDITION_KEY,
            f"{endpoints_expr} AS (number, second, last_second, affected_units)",
        )
        .groupBy(*_CONDITION_KEY, "number")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("second", "last_second", "affected_units")
            ]
        )
        .filter("affected_units > 0")
    )
    events = affected_intervals.unionByName(
        _compute_unit_count_deltas(runs, ["plant_no"], *whole_second_bounds()),
        allowMissingColumns=True,
    )
    events_with_counts = _with_event_running_sums(
        events, ["plant_no"], ["affected_units"], running_units=zeroifnull("change")
    )
    return events_with_counts.filter("affected_units IS NOT NULL").select(
        *_CONDITION_KEY,
        from_epoch_second("second").alias("start_time"),
        from_epoch_second("last_second").alias("end_time"),
        "affected_units",
        "running_units",
    )


def _compute_unit_count_deltas(
    spans: DataFrame, keys: list[str], start: Column, end: Column
) -> DataFrame:
    """Return each nonzero ``change`` in the number of active units, per key and ``second``.

    A unit is active from ``start`` to ``end`` (inclusive) of any of its spans.
    """
    endpoints = stack(lit(2), start, lit(1), end + 1, lit(-1)).alias("second", "step")
    span_deltas = (
        spans.select(*keys, "code", endpoints)
        .groupBy(*keys, "code", "second")
        .agg(F.sum("step").alias("step"))
    )
    open_span_counts = _with_event_running_sums(
        span_deltas, [*keys, "code"], depth=col("step")
    )
    unit_delta = expr("sum(int(depth > 0) - int(depth - step > 0)) AS change")
    return (
        open_span_counts.groupBy(*keys, "second").agg(unit_delta).filter("change != 0")
    )


def _with_event_running_sums(
    events: DataFrame,
    keys: list[str],
    tiebreakers: Sequence[str] = (),
    **sum_exprs: Column,
) -> DataFrame:
    bucketed_events = checkpointed(
        events.withColumn("block", floor_div("second", DAY_S))
    )
    return with_running_sums(
        bucketed_events, keys, ["second", *tiebreakers], **sum_exprs
    )
