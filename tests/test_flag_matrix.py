"""Tests that the flag matrix lookup runs in tasks of bounded size."""

from sojourn.operators import scaling
from sojourn.operators.classify import build_flag_matrix
from tests.builders import at, make_frame_row, rules, table
from tests.support import assert_rows
from tests.test_scaling import get_executed_plan
from tests.test_task_sizes import get_fixed_partition_counts


def test_mask_lookup_partition_count_scales_with_frame_count(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1)
    seconds = range(86_390, 86_410)
    frames = table(
        spark,
        "signal_frames",
        [make_frame_row(second, temp1=99.0 * (second % 3 > 0)) for second in seconds],
    )
    matrix = build_flag_matrix(frames, rules("B_TI"))
    assert [
        count >= len(seconds)
        for count in get_fixed_partition_counts(get_executed_plan(matrix), "minute")
    ] == [True, True]
    assert "ENSURE_REQUIREMENTS" not in get_executed_plan(matrix)
    assert_rows(matrix, [(1, at(second), int(second % 3 > 0)) for second in seconds])
