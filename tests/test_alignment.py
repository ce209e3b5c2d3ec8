"""Tests for aligning sensor samples into wide frames, using hand-computed expected values."""

import pytest

from sojourn import Alignment, TagPolicy
from sojourn.operators.catalog import resolve_tags
from sojourn.plans.wide_frames import build_wide_frames
from tests.builders import at, make_single_unit_metadata, make_reading_rows, table
from tests.support import assert_rows

READINGS = [
    *make_reading_rows("current_amp", [(0, "1"), (0, "2"), (2.5, "4"), (6, "5")]),
    *make_reading_rows("temp1", [(2, "70"), (4, ""), (5, "71")]),
]


def frame(spark, runs, alignment=Alignment()):
    metadata = make_single_unit_metadata(spark, *runs)
    frames_df = build_wide_frames(
        table(spark, "sensor_readings", READINGS),
        metadata.tags,
        metadata.runs,
        alignment=alignment,
    )
    return frames_df.select("run_id", "ts", "current_amp", "temp1", "temp2")


def rows(run_id, first_second, currents, temperatures):
    values = enumerate(zip(currents, temperatures, strict=True), first_second)
    return [
        (run_id, at(second), current, temperature, None)
        for second, (current, temperature) in values
    ]


def test_samples_are_forward_filled_and_clipped_to_each_run(spark):
    full_run_rows = rows(
        1, 0, [2.0, 2.0, 2.0, 4.0, 4.0, 4.0], [0.0, 0.0, 70.0, 70.0, None, 71.0]
    )
    nested_run_rows = rows(2, 3, [4.0, 4.0], [70.0, None])
    assert_rows(
        frame(spark, [(-100, 100), (2.1, 4.9), (6, 9)]), full_run_rows + nested_run_rows
    )


def test_forward_fill_uses_samples_before_run_start(spark):
    assert_rows(frame(spark, [(3, 3)]), rows(1, 3, [4.0], [70.0]))


def test_alignment_can_keep_leading_nulls_and_extend_to_latest_sample(spark):
    expected = rows(
        1,
        0,
        [2.0, 2.0, 2.0, 4.0, 4.0, 4.0, 5.0],
        [None, None, 70.0, 70.0, None, 71.0, 71.0],
    )
    assert_rows(
        frame(spark, [(0, 100)], Alignment(zero_fill=False, until_latest=True)),
        expected,
    )


def test_tag_policy_determines_tag_status_and_signal_name(spark):
    policy = TagPolicy(
        code_prefix="2",
        code_range=(200, 250),
        excluded_prefixes=("spare",),
        denied_names=("col1",),
        aliases={"I": "Amps"},
        filler_words=("Tank",),
        signal_names={"Amps": "current_amp"},
    )
    cases = {
        ("101", "Amps"): ("foreign", None),
        ("299", "Amps"): ("foreign", None),
        ("201", "spare 2"): ("excluded", None),
        ("201", "col 1"): ("excluded", None),
        ("201", " I"): ("kept", "current_amp"),
        ("201", "Tank Amps"): ("kept", "current_amp"),
        ("201", "Tank I"): ("kept", "I"),
    }
    catalog_df = table(
        spark, "tag_catalog", [(code, code + name, name) for code, name in cases]
    )
    assert_rows(
        resolve_tags(catalog_df, policy),
        [("".join(key), *expected) for key, expected in cases.items()],
    )
