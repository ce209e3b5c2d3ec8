"""Tests for rule-based classification of signal frames, using hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col, lit

from sojourn import (
    Category,
    classify_frames,
    route_by_plant,
    summarise_dwell,
    usable_rules,
)
from sojourn.functions.times import seconds_between
from sojourn.operators.classify import flag_seconds, assess_rule_readiness
from sojourn.operators.hunting import find_hits, group_hits
from sojourn.operators.queries import rule_flag_matrix
from tests.builders import MIDNIGHT, at, make_frame_row, rules, table
from tests.support import assert_rows, connect

TRUTH_COLUMNS = (
    "amp_sum",
    "current_amp",
    "valve",
    "temp1",
    "temp2",
    "cw_cv",
    "level_l",
    "level_ll",
)
TRUTH_TABLE = [
    ((50, 0, "ON", 55, 70, 60, "OFF", "OFF"), ["B_CWO", "B_TD"]),
    ((50, 0, "ON", 55, None, 50, "ON", "OFF"), ["B_LLU", "B_TD"]),
    ((50, 0, "ON", None, 95, 0, "OFF", "OFF"), ["B_TI"]),
    ((50, 0, "OFF", 55, 95, 60, "ON", "ON"), []),
    ((50, 5, "ON", 55, 95, 60, "ON", "ON"), []),
    ((80, 10, "ON", 55, 70, 0, "OFF", "OFF"), ["D_TD"]),
    ((90, 20, "ON", 55, 95, 0, "OFF", "OFF"), ["D_TD", "D_TI"]),
    ((95, 15, "ON", 60, 90, 0, "OFF", "OFF"), []),
    ((100, 0, "ON", 55, 70, 60, "OFF", "OFF"), ["E_TD"]),
    ((100, 0, "OFF", 55, 95, 0, "OFF", "ON"), ["E_LLU"]),
    ((120, 0, "ON", 55, 95, 0, "OFF", "OFF"), ["E_TD", "E_TI"]),
    ((None, 0, "ON", 55, 95, 60, "ON", "ON"), []),
    ((math.nan, 0, "ON", 55, 95, 60, "ON", "ON"), []),
    ((50, 0, "ON", math.nan, math.nan, math.nan, "on", "ON "), []),
]

# Each case is ({second: level} change points, expected hit seconds) for a one-minute lookback and a jump threshold of 5.
HUNTING_CASES = {
    "rises and falls": (
        {0: 10, 20: 11, 40: 12, 60: 20, 80: 21, 100: 12, 120: 13},
        [60, 80, 100],
    ),
    "the last point is never a hit": ({0: 10, 30: 11, 60: 12, 90: 99}, []),
    "a tie takes the earlier point": ({0: 0, 20: 10, 40: 11, 70: 12}, [40]),
    "the jump must be exceeded": ({0: 10, 30: 15, 60: 16}, []),
    "sparse points have no look-back": ({0: 0, 500: 50, 1000: 0, 1500: 50}, []),
    "the minimum skips nulls": ({0: 10, 39: None, 40: 20, 60: 21}, [40]),
    "the look-back can be longer than set": ({0: 0, 30: 10, 50: 11, 65: 12}, [50]),
    "warm-up hides early jumps": ({0: 0, 10: 50, 20: 1, 40: 2, 60: 3}, []),
    "a series shorter than its warm-up is judged at its end": (
        {0: 0, 1: 50, 2: 9, 3: 8},
        [2],
    ),
}


def spans(spark, rows, rule_set, **options):
    intervals_df = classify_frames(
        table(spark, "signal_frames", rows), rule_set, **options
    )
    origin = lit(str(MIDNIGHT)).cast("timestamp_ntz")
    offset_columns = [
        seconds_between(origin, column) for column in ("start_time", "end_time")
    ]
    return intervals_df.select("rule_id", *offset_columns, "duration_s")


@pytest.fixture
def truth_frames(spark):
    rows = [
        make_frame_row(second, **dict(zip(TRUTH_COLUMNS, row)))
        for second, (row, _) in enumerate(TRUTH_TABLE)
    ]
    return table(spark, "signal_frames", rows)


def test_threshold_categories_match_truth_table(truth_frames):
    expected = [
        (at(second), rule_id)
        for second, (_, rule_ids) in enumerate(TRUTH_TABLE)
        for rule_id in rule_ids
    ]
    assert_rows(flag_seconds(truth_frames, rules()).select("ts", "rule_id"), expected)


@pytest.mark.parametrize(
    ("op_hour", "share"), [(0.01, 200 / 36), (0.0, None), (None, None)]
)
def test_dwell_is_percentage_of_operating_hours(spark, truth_frames, op_hour, share):
    runs_df = table(spark, "run_id bigint, op_hour double", [(1, op_hour)])
    summary_df = summarise_dwell(
        classify_frames(truth_frames, rules("B_TD", "E_TD")), runs_df
    )
    assert_rows(summary_df, [(1, "B_TD", 1, 2, share), (1, "E_TD", 2, 2, share)])


def test_intervals_span_missing_seconds_and_split_at_midnight(spark):
    rows = [
        make_frame_row(second, temp1=55)
        for second in (86_390, 86_391, 86_399, 86_400, 86_401)
    ]
    expected = [("B_TD", 86_390, 86_399, 10), ("B_TD", 86_400, 86_401, 2)]
    assert_rows(spans(spark, rows, rules("B_TD")), expected)


def test_absent_signal_disables_rule_but_null_value_does_not(spark):
    rows = [
        make_frame_row(0, run_id=1, temp1=55, temp2=None),
        make_frame_row(1, run_id=2, temp1=55, absent=["temp2"]),
        make_frame_row(2, run_id=3, amp_sum=100, level_l="ON", absent=["valve"]),
    ]
    rule_set = rules("B_TD", "E_LLU")
    assert_rows(spans(spark, rows, rule_set), [("B_TD", 0, 0, 1)])
    assert_rows(
        spans(spark, rows, rule_set, required=()),
        [("B_TD", 0, 0, 1), ("E_LLU", 2, 2, 1)],
    )


def test_accepts_frames_with_missing_signal_columns(spark):
    signal_schema = (
        "current_amp int, amp_sum int, valve string, temp1 double, cw_cv int"
    )
    frames_df = table(
        spark,
        f"run_id bigint, ts timestamp_ntz, {signal_schema}",
        [(1, at(0), 0, 50, "ON", 55.0, 60)],
    )
    assert_rows(classify_frames(frames_df, rules()).select("rule_id"), [("B_CWO",)])


def test_rule_strings_are_not_interpreted_as_sql(spark):
    state = "O'N\\ ${x} {y}"
    rows = [make_frame_row(0, temp1=55, valve=state), make_frame_row(1, temp1=55)]
    assert_rows(spans(spark, rows, rules("B_TD-`'", pv=state)), [("B_TD-`'", 0, 0, 1)])


def test_empty_rules_or_frames_return_no_rows(spark):
    assert_rows(spans(spark, [make_frame_row(0)], []), [])
    assert_rows(spans(spark, [], rules()), [])
    assert_rows(
        assess_rule_readiness(table(spark, "signal_frames", [make_frame_row(0)]), []),
        [],
    )


def test_many_rules_are_evaluated_independently(spark):
    rule_set = [
        rule
        for threshold in range(150)
        for rule in rules(f"B_TI-{threshold}", tz1=threshold + 0.5)
    ]
    rows = [make_frame_row(second, temp1=second) for second in range(151)]
    expected = [
        (f"B_TI-{threshold}", threshold + 1, 150, 150 - threshold)
        for threshold in range(150)
    ]
    assert_rows(spans(spark, rows, rule_set), expected)


def test_supports_plant_specific_categories(spark):
    categories = {
        "X_DIFF": Category(("abs(temp1 - temp2) > {spread}",), ("temp1", "temp2"))
    }
    routed_rules = route_by_plant(
        {3: rules("B_TD"), 4: usable_rules('{"X_DIFF": {"spread": 3}}', "", categories)}
    )
    frames_df = table(
        spark,
        "signal_frames",
        [make_frame_row(0, run_id, temp1=55) for run_id in (3, 4)],
    )
    intervals_df = classify_frames(
        frames_df.withColumn("plant_no", col("run_id")), routed_rules
    )
    assert_rows(intervals_df.select("run_id", "rule_id"), [(3, "B_TD"), (4, "X_DIFF")])


def test_hunting_hits(spark):
    rows = [
        make_frame_row(second, run_id, case, dp_level=level)
        for run_id, (case, (points, _)) in enumerate(HUNTING_CASES.items())
        for second, level in points.items()
    ]
    hits_df = find_hits(table(spark, "signal_frames", rows), lookback_minutes=1, jump=5)
    expected = [
        (case, at(second))
        for case, (_, seconds) in HUNTING_CASES.items()
        for second in seconds
    ]
    assert_rows(hits_df.select("code", "ts"), expected)


def test_segment_gap_threshold_is_inclusive(spark):
    rows = [(1, MIDNIGHT.date(), second, second) for second in (0, 100, 201)]
    hits_df = table(
        spark, "run_id bigint, log_day date, second bigint, row_no int", rows
    )
    segments_df = group_hits(hits_df).select(
        "start_time", "end_time", "hit_count", "flagged_rows"
    )
    assert_rows(segments_df, [(at(0), at(100), 2, 101), (at(201), at(201), 1, 1)])


def test_phase_change_splits_hunting_segment(spark):
    rows = [
        make_frame_row(
            second, dp_level=second, current_amp=15 if 100 <= second < 120 else 0
        )
        for second in range(161)
    ]
    assert_rows(
        spans(spark, rows, rules("B_PLH", "E_PLH")),
        [("B_PLH", 59, 99, 41), ("B_PLH", 120, 159, 40)],
    )


def test_segments_on_adjacent_rows_merge_into_one_interval(spark):
    rows = [
        make_frame_row(second, dp_level=second) for second in (0, 100, 300, 450, 460)
    ]
    five_minute_rules = rules("B_PLH", dpl1=5)
    assert_rows(spans(spark, rows, five_minute_rules), [("B_PLH", 100, 450, 351)])
    split_rows = [*rows, make_frame_row(400, dp_level=300)]
    assert_rows(
        spans(spark, split_rows, five_minute_rules),
        [("B_PLH", 100, 300, 201), ("B_PLH", 450, 450, 1)],
    )
