"""Tests that task count, rather than task size, grows with the input, and that unnecessary shuffles are avoided."""

import re

import pytest

from sojourn import PlantTables
from sojourn.analytics import queries as analytics
from sojourn.analytics import staleness
from sojourn.analytics.deadband import apply_deadband
from sojourn.operators import queries as operators
from sojourn.operators import scaling
from sojourn.operators.samples import deduplicate_lines
from sojourn.plans import queries as plans
from sojourn.plans import refresh
from sojourn.plans.landing import SAMPLES, LandingZone
from sojourn.plans.publishing import INTERVALS, SUMMARIES
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import Layout
from sojourn.streaming import live_conditions, live_tables
from sojourn.streaming.feeds import Progress, read_table_stream
from tests.builders import (
    at,
    make_frame_row,
    make_single_unit_metadata,
    make_reading_rows,
    rules,
    table,
    write_files,
    make_zip,
)
from tests.support import assert_rows
from tests.test_scaling import get_executed_plan, count_shuffles_above_scans

FRAME_QUERIES = [
    analytics.hunting_sweep,
    operators.evaluate_rule_sets,
    analytics.compare_rule_sets,
    operators.plant_rule_routing,
    analytics.calibrate_hot_threshold,
    operators.rule_flag_matrix,
    operators.hunting_intervals,
    operators.classify_intervals,
    operators.active_rules,
    operators.level_hunting,
]


def get_fixed_partition_counts(plan, first_key):
    """Return the partition counts of shuffles whose keys start with ``first_key`` and that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({first_key}#.*, (\d+)\), REPARTITION_BY_NUM"
    return [int(count) for count in re.findall(shuffle_pattern, plan)]


@pytest.fixture
def frame_tasks(spark, awkward_plant, monkeypatch):
    """Lower ``ROWS_PER_TASK`` so the frames need more tasks than there are cores, and return that task count."""
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        scaling,
        "ROWS_PER_TASK",
        PlantTables(spark, awkward_plant).frames.count() // num_tasks,
    )
    return num_tasks


@pytest.mark.parametrize("query", FRAME_QUERIES, ids=lambda query: query.__name__)
def test_partition_count_scales_with_frame_count(
    spark, awkward_plant, frame_tasks, query
):
    (num_partitions,) = get_fixed_partition_counts(
        get_executed_plan(query(spark, awkward_plant)), "run_id"
    )
    assert num_partitions >= frame_tasks


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of the DataFrames written to tables during a test."""
    captured_plans = []
    original_clustered = Layout.clustered
    monkeypatch.setattr(
        Layout,
        "clustered",
        lambda layout, df: captured_plans.append(get_executed_plan(df))
        or original_clustered(layout, df),
    )
    return captured_plans


def test_rule_refresh_scales_partitions_for_both_rule_sets(
    spark, awkward_plant, frame_tasks, written_plans
):
    plans.refresh_changed_rules(spark, awkward_plant)
    assert [
        max(get_fixed_partition_counts(plan, "run_id"), default=0) >= frame_tasks
        for plan in written_plans
    ] == [True, True]


@pytest.mark.parametrize("words, most", [(scaling.SIEVE_WORDS, 510), (2, 5_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(scaling, "SIEVE_WORDS", words)
    keys_df = spark.range(0, 5_000, 10).selectExpr("int(id) AS id")
    matched_ids = [
        row.id
        for row in scaling.apply_bloom_filter(
            spark.range(5_000), keys_df.union(keys_df), ["id"]
        ).collect()
    ]
    assert set(matched_ids) >= set(range(0, 5_000, 10))
    assert len(set(matched_ids)) == len(matched_ids) <= most


def test_stored_matches_are_limited_to_same_source_files_without_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    matching_lines, other_lines = (
        make_reading_rows(tag_id, [(0, "1"), (1, "2")]) for tag_id in "AB"
    )
    stored_df, incoming_df = (
        table(spark, "sensor_readings", lines)
        for lines in (matching_lines + other_lines, matching_lines)
    )
    assert_rows(
        live_tables.RECEIVED_LINES.stored_matches(incoming_df, lambda _: stored_df),
        matching_lines,
    )


def test_refresh_filters_lines_without_shuffle(spark, tmp_path, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    captured_dfs = []
    original_find_intervals = refresh.find_intervals
    monkeypatch.setattr(
        refresh,
        "find_intervals",
        lambda df, *args: captured_dfs.append(df) or original_find_intervals(df, *args),
    )
    matching_lines, other_lines = (
        make_reading_rows("temp1", [(0, "1"), (9, "2")], code)
        for code in ("101", "102")
    )
    table(spark, "sensor_readings", matching_lines + other_lines).write.parquet(
        f"{tmp_path}/lines"
    )
    lines_df = spark.read.parquet(f"{tmp_path}/lines")
    summaries = KeyedTable(spark, f"{tmp_path}/sums", SUMMARIES)
    refresh.refresh_summaries(
        lines_df,
        lines_df,
        make_single_unit_metadata(spark, (0, 9)),
        rules("D_TI"),
        summaries,
    )
    assert count_shuffles_above_scans(captured_dfs[0]) == [0]
    assert_rows(captured_dfs[0], matching_lines)


def test_window_stats_partition_count_scales_with_input(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1)
    lines = make_reading_rows("T", [(second, "2") for second in range(20)])
    table(spark, "sensor_readings", lines * 2).write.parquet(f"{tmp_path}/feed")
    stream_df = read_table_stream(spark, f"{tmp_path}/feed", "sensor_readings")
    received = live_tables.open_received_lines_table(spark, f"{tmp_path}/received")
    stats = KeyedTable(spark, f"{tmp_path}/stats", live_tables.WINDOW_STATS)
    live_tables.maintain_window_stats(
        stream_df, received, stats, Progress(f"{tmp_path}/progress")
    ).awaitTermination()
    assert [
        min(get_fixed_partition_counts(plan, "code"), default=0) >= len(lines)
        for plan in written_plans
    ] == [True, True]
    assert_rows(
        stats.read(), [("101", at(0).date(), "T", at(0), 20, 20, 2.0, 2.0, 2.0)]
    )


def get_max_codegen_method_size(df):
    """Return the size in bytes of the largest generated method. The JVM won't JIT-compile those above 8,000."""
    codegen_output = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


def test_staleness_codegen_stays_within_jit_limit(
    spark, given_plant, configure, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        staleness, "checkpointed", lambda df: captured_dfs.append(df) or df
    )
    analytics.stale_dwell_share(spark, given_plant)
    configure("spark.sql.adaptive.enabled", "false")
    assert get_max_codegen_method_size(captured_dfs[0].select("*")) <= 8_000


def test_streaming_rule_flags_are_packed_into_few_columns(spark, tmp_path, monkeypatch):
    captured_columns = []
    original_per_series = live_conditions._per_series
    monkeypatch.setattr(
        live_conditions,
        "_per_series",
        lambda *args, **kwargs: captured_columns.append(args[2])
        or original_per_series(*args, **kwargs),
    )
    threshold_rules = [
        rule
        for threshold in range(40)
        for rule in rules(f"B_TI-{threshold}", tz1=threshold, tz2=99)
    ]
    frame_rows = [
        make_frame_row(second, temp1=40.0 - abs(second - 40)) for second in range(81)
    ]
    table(spark, "signal_frames", frame_rows).write.parquet(f"{tmp_path}/feed")
    stream_df = read_table_stream(spark, f"{tmp_path}/feed", "signal_frames")
    target = KeyedTable(spark, f"{tmp_path}/t", INTERVALS)
    live_conditions.track_thresholds(
        stream_df, threshold_rules, target, Progress(f"{tmp_path}/progress")
    ).awaitTermination()
    assert_rows(
        target.read(),
        [
            (1, f"B_TI-{threshold}", at(threshold + 1), at(79 - threshold))
            for threshold in range(40)
        ],
    )
    assert len(captured_columns[0]) == 2


def test_samples_unaffected_by_late_data_are_shuffled_once(
    spark, awkward_plant, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    merged_df = plans.merge_late_readings(spark, awkward_plant)
    assert count_shuffles_above_scans(merged_df)[0] == 0
    assert len(written_plans) == 1
    assert count_shuffles_above_scans(
        deduplicate_lines(SAMPLES.in_ranges(PlantTables(spark, awkward_plant).readings))
    ) == [1]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deadband_compression_shuffles_lines_once(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    samples = [(0, "1"), (1, "9"), (1, "1.5"), (2, "2"), (3, "2"), (4, "2")]
    codes = ("101", "102", None)
    lines = [line for code in codes for line in make_reading_rows("T", samples, code)]
    table(spark, "sensor_readings", lines).write.parquet(f"{tmp_path}/lines")
    tags_df = table(spark, "tag_id string, signal_name string", [("T", "temp1")])
    compressed_df = apply_deadband(spark.read.parquet(f"{tmp_path}/lines"), tags_df)
    assert count_shuffles_above_scans(compressed_df)[0] == 1
    expected_samples = [(at(0), 1.0), (at(2), 2.0), (at(4), 2.0)]
    assert_rows(
        compressed_df,
        [(code, "T", *sample) for code in codes for sample in expected_samples],
    )


def test_backlog_ingest_lists_empty_archives_once(spark, tmp_path, monkeypatch):
    listing_calls = []
    original_empty_archives = live_tables.empty_archives
    monkeypatch.setattr(
        live_tables,
        "empty_archives",
        lambda *args: listing_calls.append(args) or original_empty_archives(*args),
    )
    archive = make_zip([("T.dat", "2024-03-10 00:00:00,1\n")])
    files = {
        "p03/101/20240310.zip": archive,
        "p03/102/20240310.zip": archive,
        "p03/103/20240310.zip": b"",
    }
    root = write_files(tmp_path / "feed", files)
    zone = LandingZone.in_folder(spark, f"{tmp_path}/zone")
    live_tables.ingest_archives(
        spark, root, zone, Progress(f"{tmp_path}/progress"), files_per_batch=2
    ).awaitTermination()
    assert len(listing_calls) == 1
    assert_rows(zone.readings.read().select("code"), [("101",), ("102",)])
    assert_rows(
        zone.damaged_archives.read().select("file_path"), [("p03/103/20240310.zip",)]
    )
