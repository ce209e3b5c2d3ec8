"""Tests that multi-stage jobs clean up scratch data and resume from the last completed stage."""

from pathlib import Path

import pytest

from sojourn.scratch import new_scratch_path, run_stages, scratch_scope, written
from sojourn.storage import exists
from tests.support import assert_rows


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        scoped_path = new_scratch_path(spark, "table")
        outer_df = written(written(spark.range(2), scoped_path), outer_path)
    assert (
        not exists(spark, scoped_path)
        and Path(new_scratch_path(spark, "table")).parent != Path(scoped_path).parent
    )
    assert_rows(outer_df, [(0,), (1,)])


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path):
    def make_stage(name, expression):
        return name, lambda df: started_stages.append(name) or df.selectExpr(
            f"{expression} AS id"
        )

    def list_stored_stages():
        return sorted(
            marker.parent.name.rpartition("-")[0]
            for marker in tmp_path.glob("*/_SUCCESS")
        )

    started_stages = []
    stages = [
        make_stage("add", "id + 1"),
        make_stage("times-ten", "id * 10"),
        make_stage("add", "id + 2"),
        make_stage("negate", "-id"),
    ]
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            spark.range(2),
            [*stages[:2], make_stage("add", "id + raise_error('made-up failure')")],
            str(tmp_path),
        )
    assert list_stored_stages() == ["2-times-ten"]

    started_stages.clear()
    assert_rows(run_stages(spark.range(2), stages, str(tmp_path)), [(-12,), (-22,)])
    assert started_stages == ["add", "negate"] and list_stored_stages() == [
        "2-times-ten",
        "4-negate",
    ]
