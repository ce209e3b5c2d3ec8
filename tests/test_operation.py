"""Tests for operation outside recorded runs and for plant-wide conditions, using hand-computed cases."""

from sojourn.analytics.bookings import match_intervals_to_runs, find_operating_intervals
from sojourn.analytics.concurrence import count_affected_units
from sojourn.operators.runs import get_usable_runs
from tests.builders import at, make_single_unit_metadata, make_reading_rows, table
from tests.support import assert_rows
from tests.test_jobs import DAY_S
from tests.test_open_runs import FAR_FUTURE_S


def test_operating_intervals_are_matched_to_overlapping_runs(spark):
    samples = [
        (0.5, "10"),
        (8_000, "12"),
        (9_000, "oops"),
        (20_000, "15"),
        (20_010, "9.9"),
        (30_000, "11"),
    ]
    lines = make_reading_rows(
        "b", [*samples, (30_004.5, "11")]
    ) * 2 + make_reading_rows("a", [(40_000, "20"), (40_009, "20")])
    # On the next day, the highest tag ID covers no whole second but still takes precedence over the other tag.
    lines += make_reading_rows("b", [(DAY_S + 0.5, "20")]) + make_reading_rows(
        "a", [(DAY_S, "20"), (DAY_S + 9, "20")]
    )
    tags = table(
        spark,
        "tag_id string, signal_name string",
        [("a", "current_amp"), ("b", "current_amp")],
    )
    run_bounds = [
        (3_000, 3_999),
        (100.5, 3_700.5),
        (100.5, 3_700.5),
        (20_007, 20_500),
        (19_000, 20_002),
        (0.2, 0.8),
    ]
    intervals = find_operating_intervals(table(spark, "sensor_readings", lines), tags)
    assert_rows(
        match_intervals_to_runs(
            intervals, make_single_unit_metadata(spark, *run_bounds).runs
        ),
        [
            ("101", at(1), at(8_999), 8_999, 2, 8_999 - 3_899),
            ("101", at(20_000), at(20_009), 10, 4, 4),
            ("101", at(30_000), at(30_004), 5, None, 5),
        ],
    )


def test_counts_distinct_units_and_merges_intervals_across_midnight_and_unit_changes(
    spark,
):
    runs = [
        (1, "1", 0, FAR_FUTURE_S),
        (2, "1", 0, 50),
        (3, "2", 15.5, 21.5),
        (4, "2", 9, 0),
        (5, "4", 0, 5),
    ]
    usable_runs = get_usable_runs(
        table(
            spark,
            "production_runs",
            [
                (run_id, code, at(start), at(end), 1.0)
                for run_id, code, start, end in runs
            ],
        ),
        table(spark, "equipment", [("1", "P03"), ("2", None), ("4", "P04")]),
    )
    interval_rows = [
        (1, "X-1", 10, 20),
        (2, "X-2", 12, 14),
        (3, "X", 15, 30),
        (1, "X-1", 31, DAY_S - 1),
        (3, "X", DAY_S, DAY_S + 5),
    ]
    interval_rows += [
        (4, "X", 0, 99),
        (9, "X", 0, 99),
        (5, "X", 10, 20),
        (1, "x", 0, 0),
    ]
    intervals = table(
        spark,
        "stored_intervals",
        [
            (run_id, rule_id, at(start), at(end))
            for run_id, rule_id, start, end in interval_rows
        ],
    )
    assert_rows(
        count_affected_units(intervals, usable_runs),
        [
            (3, "X", at(10), at(14), 1, 1),
            (3, "X", at(15), at(20), 2, 1),
            (3, "X", at(21), at(DAY_S + 5), 1, 2),
            (3, "x", at(0), at(0), 1, 1),
            (4, "X", at(10), at(20), 1, 0),
        ],
    )
    assert_rows(count_affected_units(intervals.limit(0), usable_runs), [])
