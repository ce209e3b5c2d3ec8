"""Tests that open runs give the same results as closed runs, at a cost proportional to their logged days."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from sojourn.analytics.run_checks import compute_run_coverage
from sojourn.analytics.sensor_health import find_reporting_gaps
from sojourn.operators.runs import (
    PROBES_PER_RUN,
    collect_day_ranges,
    join_run_days,
    explode_run_days,
)
from sojourn.plans.publishing import SUMMARIES
from sojourn.plans.refresh import refresh_summaries
from sojourn.plans.unclosed import compute_provisional_dwell
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.streaming.live_tables import open_received_lines_table
from tests.builders import MIDNIGHT, at, make_single_unit_metadata, rules, table
from tests.support import assert_rows, collect_rows
from tests.test_jobs import DAY_S, make_day_readings

FAR_FUTURE_S = int((datetime(9999, 12, 31) - MIDNIGHT).total_seconds())

# Exploding these runs by day would produce six billion rows, so tests that use them would never finish.
OPEN_RUN_COUNT = 2_000
LOGGED_DAY_STARTS = (0, 400 * DAY_S)


def test_range_join_matches_join_on_exploded_days(spark):
    rng = random.Random(0)
    durations = [
        0,
        0.5,
        *(
            days * DAY_S
            for days in (1, PROBES_PER_RUN - 1, PROBES_PER_RUN, PROBES_PER_RUN + 1, 500)
        ),
    ]
    starts = [
        rng.choice([0, -19_800 * DAY_S]) + rng.randrange(-60 * DAY_S, 60 * DAY_S) + 0.25
        for _ in range(70)
    ]
    runs = make_single_unit_metadata(
        spark, *[(start, start + rng.choice(durations)) for start in starts]
    ).runs
    dates = {at(start + rng.randrange(-9, 99) * DAY_S).date() for start in starts * 3}
    day_rows = [
        (plant, code, day)
        for day in dates
        for plant, code in [(3, "101"), (4, "101"), (3, "102")]
    ]
    days = table(spark, "plant_no int, code string, log_day date", day_rows)

    for day_keys in (days, days.drop("plant_no").distinct()):
        expected = explode_run_days(runs).join(day_keys, day_keys.columns)
        assert_rows(
            join_run_days(runs, day_keys).select(expected.columns),
            collect_rows(expected),
        )


def test_run_days_are_merged_into_ranges(spark):
    runs = make_single_unit_metadata(
        spark,
        (0, DAY_S),
        (5, 6),
        (2 * DAY_S, 2 * DAY_S),
        (9 * DAY_S, FAR_FUTURE_S),
        (20 * DAY_S, 21 * DAY_S),
    ).runs
    first_day = (MIDNIGHT.date() - date(1970, 1, 1)) // timedelta(days=1)
    assert collect_day_ranges(runs) == [
        range(first_day, first_day + 3),
        range(first_day + 9, first_day + FAR_FUTURE_S // DAY_S + 1),
    ]


def test_late_sample_refreshes_open_runs_from_logged_days(spark, tmp_path):
    received_lines = open_received_lines_table(spark, f"{tmp_path}/lines")
    summaries = KeyedTable(spark, f"{tmp_path}/sums", SUMMARIES)
    lines = [
        row
        for start in (-DAY_S, *LOGGED_DAY_STARTS)
        for row in make_day_readings(start)
    ]
    received_lines.insert_absent(table(spark, "sensor_readings", lines))
    metadata = make_single_unit_metadata(spark, *[(0, FAR_FUTURE_S)] * OPEN_RUN_COUNT)
    refresh_summaries(
        received_lines,
        table(spark, "sensor_readings", lines[-1:]),
        metadata,
        rules("D_TI"),
        summaries,
    )
    assert_rows(summaries.read().groupBy("duration_s").count(), [(6, OPEN_RUN_COUNT)])


def test_run_with_null_end_extends_to_next_run_or_is_unbounded(spark):
    run_bounds = [(0, None), (0, at(9)), (5, None), (500 * DAY_S, None), (-9, at(-8))]
    runs = [
        (run_id, "101", at(start), end, None)
        for run_id, (start, end) in enumerate(run_bounds, start=1)
    ]
    runs += [(6, "101", None, None, None), (7, "999", at(1), None, None)]
    metadata = replace(
        make_single_unit_metadata(spark),
        production_runs=table(spark, "production_runs", runs),
    )
    lines = [
        row
        for start in (*LOGGED_DAY_STARTS, 300 * DAY_S)
        for row in make_day_readings(start)
    ]
    assert_rows(
        compute_provisional_dwell(
            table(spark, "sensor_readings", lines), metadata, rules("D_TI")
        ).drop("code", "op_start"),
        [
            (1, at(5), 1, "D_TI", 1, 2),
            (3, at(500 * DAY_S), 3, "D_TI", 3, 7),
            (4, None, 0, None, 0, 0),
        ],
    )
