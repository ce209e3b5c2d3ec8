"""Tests for behavior that only matters at scale: query plan shapes, skewed keys and non-broadcast joins."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from sojourn.analytics import fleet, run_checks
from sojourn.analytics import queries as analytics
from sojourn.definitions import load_sql_definition
from sojourn.learning import limits
from sojourn.learning import queries as learning
from sojourn.operators import alignment
from sojourn.operators import queries as operators
from sojourn.operators.samples import get_typed_lines
from sojourn.operators.scaling import with_positions
from sojourn.plans import queries as plans
from sojourn.scratch import new_scratch_path, staged
from sojourn.sinks.layout import prune_scan
from sojourn.streaming.live_tables import open_received_lines_table
from tests.builders import make_reading_rows, table
from tests.support import assert_matches_sql, assert_rows, connect, collect_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_plan_operators(df):
    return Counter(
        re.findall(r"^[ :+*()\d-]*(\w+)", get_executed_plan(df), re.MULTILINE)
    )


def test_all_rules_share_one_scan_and_one_shuffle(spark, given_plant):
    operator_counts = count_plan_operators(
        operators.evaluate_rule_sets(spark, given_plant)
    )
    assert (operator_counts["FileScan"], operator_counts["Exchange"]) == (1, 1)
    assert not any(
        re.search("Join|Cartesian|Python|Arrow|Pandas", name)
        for name in operator_counts
    )


def count_shuffles_above_scans(df):
    """Return the number of shuffle exchanges between each Parquet scan and the plan root."""

    def visit(node, shuffle_count):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet"):
            yield shuffle_count
        for index in range(children.size()):
            yield from visit(
                children.apply(index), shuffle_count + (name == "Exchange")
            )

    return list(visit(df._jdf.queryExecution().executedPlan().initialPlan(), 0))


def test_rule_prunes_unused_signal_columns(spark, given_plant):
    plan = get_executed_plan(operators.cooling_water_intervals(spark, given_plant))
    assert not re.search("temp1|dp_level|level_l", plan)


@pytest.mark.parametrize("query", [operators.clean_readings, analytics.sensor_gaps])
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_plant, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = query(spark, awkward_plant)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_matches_sql(
        result_df, load_sql_definition(query.__name__), connect(awkward_plant)
    )


def test_skewed_sensor_is_split_across_partitions_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    readings_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "'101' AS code",
        "DATE '2024-03-10' AS log_day",
        "IF(id % 10 = 0, string(id % 500), 'busy') AS tag_id",
        "TIMESTAMP_NTZ '2024-03-10 00:00:00' + INTERVAL 4 SECONDS * id AS ts",
        "id AS seq",
        "'1' AS raw_value",
    )
    tags_df = table(spark, "tag_id string, signal_name string", [("busy", "temp1")])
    partition_sizes = [
        count
        for _, count in collect_rows(
            get_typed_lines(readings_df, tags_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 18_000
    assert max(partition_sizes) < 18_000 / 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_frames_match_sql_for_high_volume_days(
    spark, awkward_plant, monkeypatch, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(alignment, "FLOOD_LINES", 50)
    frames_df = plans.prepare_frame(spark, awkward_plant)
    assert "partial_max" in get_executed_plan(frames_df)
    assert_matches_sql(
        frames_df, load_sql_definition("prepare_frame"), connect(awkward_plant)
    )


def test_dwell_trend_matches_sql_across_block_boundaries(
    spark, awkward_plant, monkeypatch
):
    monkeypatch.setattr(fleet, "RUNS_PER_BLOCK", 3)
    trend_df = analytics.dwell_trend(spark, awkward_plant)
    assert_matches_sql(
        trend_df, load_sql_definition("dwell_trend"), connect(awkward_plant)
    )


def test_overlaps_are_not_duplicated_in_skewed_cells(spark, awkward_plant, monkeypatch):
    monkeypatch.setattr(run_checks, "RUNS_PER_CELL", 2)
    overlaps_df = analytics.overlapping_runs(spark, awkward_plant)
    assert_matches_sql(
        overlaps_df, load_sql_definition("overlapping_runs"), connect(awkward_plant)
    )


def test_control_limits_match_sql_when_sensor_exceeds_task_size(
    spark, awkward_plant, monkeypatch
):
    monkeypatch.setattr(limits, "VALUES_PER_TASK", 8)
    limits_df = learning.clipped_control_limits(spark, awkward_plant)
    assert_matches_sql(
        limits_df, load_sql_definition("clipped_control_limits"), connect(awkward_plant)
    )


def test_positions_are_consecutive_across_blocks(spark):
    df = spark.range(300).selectExpr(
        "IF(id < 250, 'busy', 'quiet') AS key", "-id AS rank"
    )
    expected = [("busy", -n, 250 - n) for n in range(250)] + [
        ("quiet", -n, 300 - n) for n in range(250, 300)
    ]
    assert_rows(with_positions(df, ["key"], ["rank"]), expected)


def test_write_scans_only_affected_day_partitions(spark, tmp_path):
    rows = make_reading_rows("T", [(0, "1"), (86_400, "2"), (2 * 86_400, "3")])
    target = open_received_lines_table(spark, f"{tmp_path}/lines")
    target.insert_absent(table(spark, "sensor_readings", rows))
    pruned_df = prune_scan(
        target.read(), table(spark, "sensor_readings", rows[::2]), "log_day"
    )
    assert re.search(
        r"PartitionFilters: \[log_day#\d+ IN", get_executed_plan(pruned_df)
    )
    assert_rows(pruned_df, rows[::2])
    assert (
        len(target.read_near(table(spark, "sensor_readings", rows[:1])).inputFiles())
        == 1
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "probe")


def test_staged_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    scratch_root = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    assert scratch_root == Path(
        spark.conf.get("spark.checkpoint.dir", str(scratch_root)).removeprefix("file:")
    )
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == scratch_root and staging_dir.is_dir()
    assert not staging_dir.exists()
