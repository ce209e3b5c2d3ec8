"""Tests that jobs avoid redundant input scans and still count edge-case lines correctly."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from sojourn import ResultTables
from sojourn.functions.times import DAY_S
from sojourn.plans.publishing import SUMMARIES
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.streaming import live_tables
from sojourn.streaming.feeds import Progress, read_table_stream
from tests.builders import (
    make_arrow_table,
    at,
    make_single_unit_metadata,
    make_reading_rows,
    rules,
    table,
)
from tests.support import assert_rows

LOG_DAY = at(0).date()
HIGH_TEMP_VALUES = {
    "current_amp": "15",
    "amp_sum": "1",
    "valve": "OPEN",
    "temp1": "99",
    "temp2": "70",
}
HIGH_TEMP_LINES = [
    line
    for tag_id, raw_value in HIGH_TEMP_VALUES.items()
    for line in make_reading_rows(tag_id, [(0, raw_value), (9, raw_value)])
]


def make_line(second, seq, raw_value, code="101", tag_id="T"):
    return code, LOG_DAY, tag_id, at(second), seq, raw_value, at(DAY_S)


# Synthetic lines with a null key column, a duplicate sequence number, or a null or empty value.
NULL_KEY_LINES = [
    make_line(0, 1, "1", code=None),
    make_line(0, 1, "2", tag_id=None),
    make_line(1, None, "3"),
]
EDGE_CASE_LINES = [
    make_line(2, 5, "4"),
    make_line(3, 5, "8"),
    make_line(4, 6, None),
    make_line(5, 7, ""),
]


@pytest.fixture
def received(spark, tmp_path):
    return live_tables.open_received_lines_table(spark, f"{tmp_path}/received")


@pytest.fixture
def passes(spark, tmp_path):
    """Return a function that streams batches of lines one at a time and reports the scan count of each."""

    def run(batches, start_query):
        (tmp_path / "feed").mkdir()
        scan_counts = []
        for batch_id, lines in enumerate(batches):
            pq.write_table(
                make_arrow_table("sensor_readings", lines),
                tmp_path / f"feed/{batch_id}.parquet",
            )
            query = start_query(
                read_table_stream(spark, f"{tmp_path}/feed", "sensor_readings"),
                Progress(f"{tmp_path}/progress"),
            )
            query.awaitTermination()
            scan_counts.append(
                sum(progress.numInputRows for progress in query.recentProgress)
                / len(lines)
            )
        return scan_counts

    return run


def test_dwell_summaries_scan_each_batch_twice(spark, tmp_path, received, passes):
    summaries = KeyedTable(spark, f"{tmp_path}/summaries", SUMMARIES)
    query_args = (
        make_single_unit_metadata(spark, (0, 9)),
        rules("D_TI"),
        received,
        summaries,
    )
    batches = [
        HIGH_TEMP_LINES * 2,
        [
            make_line(6, 3, "70", tag_id="temp1"),
            *HIGH_TEMP_LINES,
            *NULL_KEY_LINES,
            *EDGE_CASE_LINES,
        ],
    ]
    assert passes(
        batches,
        lambda stream_df, checkpoint: live_tables.maintain_dwell_summaries(
            stream_df, *query_args, checkpoint
        ),
    ) == [2, 2]
    assert_rows(summaries.read(), [(1, "D_TI", 7, 700 / 36)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_insert_absent_gives_same_result_with_explicit_key_ranges(
    spark, tmp_path, configure, received, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    baseline = live_tables.open_received_lines_table(spark, f"{tmp_path}/unaided")
    for lines in (
        [],
        (NULL_KEY_LINES + EDGE_CASE_LINES) * 2,
        [*NULL_KEY_LINES, *EDGE_CASE_LINES, make_line(700, 5, "9")],
    ):
        df = table(spark, "sensor_readings", lines)
        baseline.insert_absent(df, drop_copies=True)
        received.insert_absent(
            df, drop_copies=True, ranges=received.layout.key_ranges(df)
        )
    for target in (baseline, received):
        assert_rows(target.read(), NULL_KEY_LINES * 2 + EDGE_CASE_LINES)


@pytest.fixture
def stats(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/stats", live_tables.WINDOW_STATS)


def test_window_stats_scan_each_batch_three_times(received, stats, passes):
    batches = [
        [make_line(0, 1, "1"), make_line(600, 3, "5")],
        [make_line(0, 1, "1"), make_line(9, 2, "3")],
    ]
    assert passes(
        batches,
        lambda stream_df, checkpoint: live_tables.maintain_window_stats(
            stream_df, received, stats, checkpoint
        ),
    ) == [3, 3]
    expected_windows = [(at(0), 2, 2, 1.0, 3.0, 2.0), (at(600), 1, 1, 5.0, 5.0, 5.0)]
    assert_rows(
        stats.read(), [("101", LOG_DAY, "T", *window) for window in expected_windows]
    )


def test_window_stats_handle_edge_case_lines(received, stats, passes):
    misdated_line = make_line(DAY_S, 9, "1")
    duplicate_seq_line = make_line(700, 5, "9")
    batches = [
        [misdated_line],
        (NULL_KEY_LINES + EDGE_CASE_LINES) * 2,
        [*NULL_KEY_LINES, *EDGE_CASE_LINES, duplicate_seq_line],
    ]
    passes(
        batches,
        lambda stream_df, checkpoint: live_tables.maintain_window_stats(
            stream_df, received, stats, checkpoint
        ),
    )
    # The line with a null seq can't be deduplicated across batches, so it is counted in both.
    assert_rows(stats.read(), [("101", LOG_DAY, "T", at(0), 6, 4, 3.0, 8.0, 4.5)])


def test_window_stats_partition_sizing_includes_stored_lines(
    spark, monkeypatch, received, stats, passes
):
    row_counts = []
    original_spread = live_tables.spread_by_size
    monkeypatch.setattr(
        live_tables,
        "spread_by_size",
        lambda *args: row_counts.append(args[1]) or original_spread(*args),
    )
    received.insert_absent(
        table(spark, "sensor_readings", [make_line(seq, seq, "2") for seq in range(20)])
    )
    passes(
        [[make_line(20, 20, "2")]],
        lambda stream_df, checkpoint: live_tables.maintain_window_stats(
            stream_df, received, stats, checkpoint
        ),
    )
    assert row_counts == [21, 21]


class FailingTable:
    def insert_absent(self, df):
        raise ConnectionError("made-up crash")


@pytest.fixture
def targets(spark, tmp_path):
    return ResultTables.in_folder(spark, f"{tmp_path}/results")
