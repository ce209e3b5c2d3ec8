"""Tests that approximate queries stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sojourn.analytics import deadband, queries
from sojourn.definitions import load_sql_definition
from tests.support import connect, collect_rows


def group_by_key(rows, key_length):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_length]].append(row[key_length:])
    return groups


def assert_quantiles(values, estimates, probabilities, rank_error):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= probability + rank_error
        assert (values <= estimate).mean() >= probability - rank_error


def test_signal_quantiles(spark, plant):
    samples_sql = f"""
        SELECT code, signal_name, num_value FROM ({load_sql_definition("clean_readings")})
        WHERE num_value IS NOT NULL"""
    groups = group_by_key(connect(plant).execute(samples_sql).fetchall(), 2)
    actual = collect_rows(queries.approx_signal_quantiles(spark, plant))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        assert_quantiles(np.array(groups[row[:2]]), row[3:], [0.05, 0.5, 0.95], 0.01)


@pytest.mark.parametrize("folder", ["awkward_plant", "larger_plant"])
def test_duration_quantiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    durations_sql = "SELECT rule_id, date_diff('second', start_time, end_time) + 1 FROM stored_intervals"
    groups = group_by_key(connect(folder).execute(durations_sql).fetchall(), 1)
    actual = collect_rows(queries.approx_duration_quantiles(spark, folder))
    expected = [(*key, len(values), *max(values)) for key, values in groups.items()]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert_quantiles(np.array(groups[row[:1]]), row[3:], [0.5, 0.9, 0.99], 0.005)


@pytest.mark.parametrize("folder", ["awkward_plant", "larger_plant"])
def test_affected_runs_and_units(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = connect(folder).execute(load_sql_definition("affected_units")).fetchall()
    actual = collect_rows(queries.approx_affected_units(spark, folder))
    for approx_row, exact_row in zip(sorted(actual), sorted(expected), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def iter_deadband_positions(values, anchor_value):
    for position, value in enumerate(values):
        if not (value == anchor_value or abs(value - anchor_value) <= 0.55):
            anchor_value = value
            yield position


_VALUES = st.integers(0, 40).map(lambda steps: steps / 20) | st.just(math.inf)


@given(st.lists(_VALUES, min_size=1, max_size=70), _VALUES)
def test_candidate_anchors_give_final_anchor_for_any_initial_value(
    values, initial_value
):
    final_anchor_by_first = dict(
        zip(*deadband.find_candidate_anchors(np.array(values), 0.55))
    )
    positions = list(iter_deadband_positions(values, initial_value))
    assert not positions or final_anchor_by_first[positions[0]] == positions[-1]


@pytest.mark.parametrize("flood_lines", [deadband.FLOOD_LINES, 40])
def test_compression_matches_sequential_deadband_filter(
    spark, plant, monkeypatch, flood_lines
):
    monkeypatch.setattr(deadband, "FLOOD_LINES", flood_lines)
    monkeypatch.setattr(deadband, "BLOCK_S", 120)
    samples_sql = f"""
        SELECT code, tag_id, log_day, ts, num_value FROM ({load_sql_definition("clean_readings")})
        WHERE signal_name NOT IN ('valve', 'level_l', 'level_ll') ORDER BY ts"""
    expected = []
    for (code, tag_id, _), series in group_by_key(
        connect(plant).execute(samples_sql).fetchall(), 3
    ).items():
        retained = series[:1]
        for sample in series[1:]:
            anchor_value, value = retained[-1][1], sample[1]
            in_deadband = anchor_value == value or (
                None not in (anchor_value, value) and abs(anchor_value - value) <= 0.55
            )
            retained += [] if in_deadband and sample is not series[-1] else [sample]
        expected += [(code, tag_id, *sample) for sample in retained]
    assert sorted(collect_rows(queries.compress_series(spark, plant))) == sorted(
        expected
    )
