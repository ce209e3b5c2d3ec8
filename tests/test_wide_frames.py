"""Tests for shuffle cost and skew handling when pivoting all logged signals into wide frames."""

import pytest

from sojourn.plans import wide_frames
from tests.builders import at, make_reading_rows, table
from tests.support import assert_rows
from tests.test_scaling import count_shuffles_above_scans

FRAMES = [
    (0, 0.0, 7.0),
    (1, 0.0, 7.0),
    (2, 3.0, 7.0),
    (3, 3.0, 8.0),
    (4, None, 8.0),
    (5, 5.0, 9.0),
]


@pytest.fixture
def unit(spark, tmp_path):
    """Return readings, tags and runs. ``B`` takes precedence over ``A`` for temperature; ``X`` isn't in the catalog."""
    samples_by_tag = {
        "A": [(0, "99"), (5, "99")],
        "B": [(1.5, "1"), (2, "2"), (2, "3"), (4, "error"), (5, "5")],
        "V": [(0, "7"), (2.5, "8"), (5, "9")],
        "X": [(1, "0")] * 5,
    }
    rows = [
        row
        for tag_id, samples in samples_by_tag.items()
        for row in make_reading_rows(tag_id, samples)
    ]
    table(spark, "sensor_readings", rows * 2).write.parquet(f"{tmp_path}/lines")
    tags_df = table(
        spark,
        "tag_id string, signal_name string",
        [("A", "temp1"), ("B", "temp1"), ("V", "voltage")],
    )
    runs_df = table(spark, "production_runs", [(1, "101", at(0), at(9), 1.0)])
    return spark.read.parquet(f"{tmp_path}/lines"), tags_df, runs_df


def test_build_signal_spans_shuffles_readings_once(unit, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert count_shuffles_above_scans(wide_frames.build_signal_spans(*unit)) == [1]


@pytest.mark.parametrize("flood_lines", [6, 100])
def test_high_volume_sensor_handling_does_not_change_full_frames(
    unit, monkeypatch, flood_lines
):
    monkeypatch.setattr(wide_frames, "FLOOD_LINES", flood_lines)
    frames_df = wide_frames.build_full_frames(*unit, separator=",").select(
        "ts", "temp1", "others.voltage", "present"
    )
    assert_rows(
        frames_df, [(at(second), *values, "temp1") for second, *values in FRAMES]
    )
