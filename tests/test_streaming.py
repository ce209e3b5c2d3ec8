"""Tests that streaming results match batch results regardless of micro-batch boundaries, crashes and restarts."""

from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from sojourn import LandingZone, PlantTables, TimeFormats, classify_frames
from sojourn.definitions import load_sql_definition
from sojourn.operators.queries import level_hunting
from sojourn.plans.publishing import INTERVALS
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.streaming import live_conditions, live_tables
from sojourn.streaming.closing import (
    build_closing_markers,
    filter_ended_days,
    read_tracked_days,
)
from sojourn.streaming.feeds import Progress, read_frame_stream, read_table_stream
from tests.builders import (
    make_arrow_table,
    at,
    make_frame_row,
    make_reading_rows,
    rules,
    table,
    write_files,
    make_zip,
)
from tests.support import assert_matches_sql, assert_rows, connect, collect_rows


@dataclass(frozen=True)
class CrashingTable(KeyedTable):
    """A table that raises after its second write, before the stream commits that batch to its checkpoint."""

    writes: list = field(default_factory=list)

    def apply(self, changes):
        super().apply(changes)
        self.writes.append(changes)
        if len(self.writes) == 2:
            raise ConnectionError("made-up crash")


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that feeds Arrow tables one at a time to a stream that writes to a ``CrashingTable``."""

    def run(table_name, batches, layout, start_query):
        target = CrashingTable(spark, f"{tmp_path}/table", layout)
        checkpoint = Progress(f"{tmp_path}/progress")
        (tmp_path / "feed").mkdir()
        crash_count = 0
        for batch_id, batch in enumerate(batches):
            pq.write_table(batch, tmp_path / f"feed/{batch_id}.parquet")
            stream_df = read_table_stream(spark, f"{tmp_path}/feed", table_name)
            try:
                start_query(stream_df, target, checkpoint).awaitTermination()
            except StreamingQueryException:
                crash_count += 1
                start_query(stream_df, target, checkpoint).awaitTermination()
        assert crash_count == 1
        return target.read()

    return run


def split_into_batches(data_dir, table_name, sort_key, num_batches):
    sorted_table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).sort_by(
        sort_key
    )
    return [
        sorted_table.take(indices)
        for indices in np.array_split(np.arange(len(sorted_table)), num_batches)
    ]


def test_threshold_intervals(spark, awkward_plant, replay):
    operating_rules = PlantTables(spark, awkward_plant).rules()
    intervals_df = replay(
        "signal_frames",
        split_into_batches(awkward_plant, "signal_frames", "ts", 5),
        INTERVALS,
        lambda stream_df, *args: live_conditions.track_thresholds(
            stream_df, operating_rules, *args
        ),
    )
    expected_sql = f"""
        SELECT * EXCLUDE (duration_s) FROM ({load_sql_definition("classify_intervals")})
        WHERE rule_id NOT LIKE '%PLH%'"""
    assert assert_matches_sql(intervals_df, expected_sql, connect(awkward_plant))


def test_frames_near_unix_epoch_are_not_dropped_as_late(replay):
    seconds = [-1_710_028_800 + offset for offset in (-2, -1, 0)]
    intervals_df = replay(
        "signal_frames",
        [
            make_arrow_table("signal_frames", [make_frame_row(second, temp1=55)])
            for second in seconds
        ],
        INTERVALS,
        lambda stream_df, *args: live_conditions.track_thresholds(
            stream_df, rules("B_TD"), *args
        ),
    )
    first, second, third = map(at, seconds)
    assert_rows(intervals_df, [(1, "B_TD", first, second), (1, "B_TD", third, third)])


def make_time_skewed_batches():
    """Build batches where run 3 lags the others by 30 days, and runs 1 and 2 each have a frame misdated to 2100."""

    def make_frames(run_id, start, offsets):
        return [
            make_frame_row(start + n, run_id, temp1=55, dp_level=50.0 + n % 3 * 10)
            for n in offsets
        ]

    far_future_s, month_s = 2_400_000_000, 30 * 86_400
    return [
        make_frames(1, 0, range(0, 2_600, 20)) + make_frames(2, far_future_s, [0]),
        make_frames(1, 0, range(2_600, 2_800, 20))
        + make_frames(1, far_future_s, [0])
        + make_frames(3, -month_s, [0]),
        make_frames(1, 0, range(2_800, 3_000, 20))
        + make_frames(3, -month_s, range(20, 2_700, 20)),
        make_frames(3, -month_s, range(2_700, 3_000, 20)),
    ]


def test_threshold_tracking_handles_event_time_skew(spark, replay):
    batches = make_time_skewed_batches()
    low_temp_rules = rules("B_TD")
    intervals_df = replay(
        "signal_frames",
        [make_arrow_table("signal_frames", rows) for rows in batches],
        INTERVALS,
        lambda stream_df, *args: live_conditions.track_thresholds(
            stream_df, low_temp_rules, *args
        ),
    )
    expected_df = classify_frames(
        table(spark, "signal_frames", sum(batches, [])), low_temp_rules
    )
    assert_rows(
        intervals_df, expected := collect_rows(expected_df.select(INTERVALS.columns))
    )
    assert len(expected) == 4


def test_hunting_tracking_handles_event_time_skew(spark, replay, tmp_path):
    batches = [
        make_arrow_table("signal_frames", rows) for rows in make_time_skewed_batches()
    ]
    segments_df = replay(
        "signal_frames",
        batches,
        live_conditions.SEGMENTS,
        live_conditions.track_hunting,
    )
    pq.write_table(pq.read_table(tmp_path / "feed"), tmp_path / "signal_frames.parquet")
    assert_rows(
        segments_df,
        expected := collect_rows(
            level_hunting(spark, str(tmp_path)).select(segments_df.columns)
        ),
    )
    assert sorted(row[0] for row in expected) == [1, 3]


@pytest.mark.parametrize("tracker", ["thresholds", "hunting"])
def test_closing_markers_evict_state_without_data_loss(spark, tmp_path, tracker):
    layout = INTERVALS if tracker == "thresholds" else live_conditions.SEGMENTS
    target = KeyedTable(spark, f"{tmp_path}/table", layout)
    checkpoint = Progress(f"{tmp_path}/progress")

    def run_and_get_tracked_days(frame_rows, closed_days_df):
        for df in (
            table(spark, "signal_frames", frame_rows),
            build_closing_markers(closed_days_df),
        ):
            df.write.mode("append").parquet(f"{tmp_path}/feed")
        stream_df = read_frame_stream(spark, f"{tmp_path}/feed")
        if tracker == "thresholds":
            live_conditions.track_thresholds(
                stream_df, rules("B_TD"), target, checkpoint
            ).awaitTermination()
        else:
            live_conditions.track_hunting(
                stream_df, target, checkpoint
            ).awaitTermination()
        return sorted(
            (run_id, day.year)
            for run_id, day in collect_rows(read_tracked_days(spark, checkpoint))
        )

    def make_days_df(*run_offsets):
        return table(
            spark,
            "run_id bigint, log_day date",
            [(run_id, at(second).date()) for run_id, second in run_offsets],
        )

    first, second, third, fourth = batches = make_time_skewed_batches()
    assert not collect_rows(read_tracked_days(spark, checkpoint))
    assert run_and_get_tracked_days(first + second, make_days_df((9, 0))) == [
        (1, 2024),
        (1, 2100),
        (2, 2100),
        (3, 2024),
    ]
    assert run_and_get_tracked_days(third + fourth, make_days_df((1, 0), (1, 0))) == [
        (1, 2100),
        (2, 2100),
        (3, 2024),
    ]
    runs_df = table(
        spark,
        "production_runs",
        [(1, "101", at(0), at(3_000), 1.0), (2, "101", at(0), None, None)],
    )
    assert run_and_get_tracked_days(
        [], filter_ended_days(read_tracked_days(spark, checkpoint), runs_df, at(3_000))
    ) == [(2, 2100)]

    frames_df = table(spark, "signal_frames", sum(batches, []))
    frames_df.write.parquet(f"{tmp_path}/signal_frames.parquet")
    expected_df = (
        classify_frames(frames_df, rules("B_TD"))
        if tracker == "thresholds"
        else level_hunting(spark, str(tmp_path))
    )
    assert_rows(target.read(), collect_rows(expected_df.select(layout.columns)))


def test_frame_after_closing_marker_starts_with_empty_state(spark, tmp_path):
    target = KeyedTable(spark, f"{tmp_path}/table", INTERVALS)
    checkpoint = Progress(f"{tmp_path}/progress")
    for second in (0, 1):
        frames_df = table(spark, "signal_frames", [make_frame_row(second, temp1=55)])
        markers_df = build_closing_markers(
            frames_df.selectExpr("run_id", "date(ts) AS log_day")
        )
        frames_df.unionByName(markers_df, allowMissingColumns=True).write.mode(
            "append"
        ).parquet(f"{tmp_path}/feed")
        stream_df = read_frame_stream(spark, f"{tmp_path}/feed")
        live_conditions.track_thresholds(
            stream_df, rules("B_TD"), target, checkpoint
        ).awaitTermination()
    assert_rows(
        target.read(), [(1, "B_TD", at(second), at(second)) for second in (0, 1)]
    )


def test_hunting_segments(awkward_plant, replay):
    batches = split_into_batches(awkward_plant, "signal_frames", "ts", 5)
    segments_df = replay(
        "signal_frames",
        batches,
        live_conditions.SEGMENTS,
        live_conditions.track_hunting,
    )
    expected_sql = (
        f"SELECT * EXCLUDE (flagged_rows) FROM ({load_sql_definition('level_hunting')})"
    )
    assert assert_matches_sql(segments_df, expected_sql, connect(awkward_plant))


def compute_expected_segments(seconds, levels, lookback_s, jump_threshold):
    change_indices = [
        i for i in range(len(levels)) if i == 0 or levels[i] != levels[i - 1]
    ]
    times = seconds[change_indices]
    values = levels[change_indices]
    segments = []
    for end in range(np.abs(times - times[0] - lookback_s).argmin(), len(times)):
        window = values[
            np.abs(times - times[end] + lookback_s).argmin() : max(end - 1, 0)
        ]
        if (
            not np.isnan(window).all()
            and abs(values[end - 1] - np.nanmin(window)) > jump_threshold
        ):
            if not segments or times[end - 1] - segments[-1][-1] > 100:
                segments.append([])
            segments[-1].append(times[end - 1])
    return {hit_times[0]: (hit_times[-1], len(hit_times)) for hit_times in segments}


_ROWS = st.tuples(
    st.sampled_from([1, 2, 10, 50, 100, 101]), st.sampled_from([0, 5, 6, 12, np.nan])
)


@given(
    st.lists(st.lists(_ROWS, min_size=1, max_size=6), min_size=1),
    st.sampled_from([0.5, 7.5, 60, 400]),
)
def test_incremental_hunting_matches_reference_after_each_batch(batches, lookback_s):
    time_deltas, levels = np.array(
        [row for batch in batches for row in batch], dtype=float
    ).T
    seconds = time_deltas.cumsum().astype(int)
    history, emitted_segments, num_processed = (
        live_conditions.HuntingHistory.starting_at(seconds[0]),
        {},
        0,
    )
    for batch in batches:
        batch_slice = slice(num_processed, num_processed := num_processed + len(batch))
        changes, history = history.advanced(
            seconds[batch_slice], levels[batch_slice], lookback_s, 5
        )
        emitted_segments |= {
            start: (end, hit_count) for start, end, hit_count in changes
        }
        current_segments = {
            start: segment for start, segment in emitted_segments.items() if segment[1]
        }
        assert current_segments == compute_expected_segments(
            seconds[:num_processed], levels[:num_processed], lookback_s, 5
        )


LINES = make_reading_rows(
    "T", [(0, "1"), (599.5, "2"), (599.5, "6"), (600, "oops"), (600, None)]
)
MISDATED_LINES = [("101", date(2024, 3, 9), "T", at(700), 1, "9", at(0))]
MICRO_BATCHES = [
    make_arrow_table("sensor_readings", rows)
    for rows in (LINES[1:4], LINES[2:] * 2, LINES[:2] + MISDATED_LINES)
]


def test_latest_values(replay):
    latest_df = replay(
        "sensor_readings",
        MICRO_BATCHES,
        live_tables.LATEST_VALUES,
        live_tables.keep_latest_values,
    )
    assert_rows(latest_df, [("101", "T", at(600), 5, None)])


def test_window_stats(spark, replay, tmp_path):
    received = live_tables.open_received_lines_table(spark, f"{tmp_path}/received")
    stats_df = replay(
        "sensor_readings",
        MICRO_BATCHES,
        live_tables.WINDOW_STATS,
        lambda stream_df, *args: live_tables.maintain_window_stats(
            stream_df, received, *args
        ),
    )
    assert_rows(
        stats_df.select(
            "window_start",
            "line_count",
            "number_count",
            "min_value",
            "max_value",
            "mean_value",
        ),
        [(at(0), 3, 3, 1.0, 6.0, 3.0), (at(600), 2, 0, None, None, None)],
    )


def test_corrected_intervals(spark, replay, tmp_path):
    layout = live_tables.CORRECTED_INTERVALS
    existing_rows = [(run_id, "E_TI", at(0), at(99), None) for run_id in (1, 2)]
    KeyedTable(spark, f"{tmp_path}/table", layout).replace_all(
        table(spark, "pending_intervals", existing_rows)
    )
    batches = [
        make_arrow_table(
            "pending_intervals", [(1, "E_TI", at(0), at(end_s), at(sent_s))]
        )
        for end_s, sent_s in [(3, 20), (4, 20), (9, 10)]
    ]
    intervals_df = replay(
        "pending_intervals", batches, layout, live_tables.keep_latest_intervals
    )
    assert_rows(intervals_df, [(1, "E_TI", at(0), at(4), at(20)), existing_rows[1]])


def test_archives_are_ingested_incrementally(spark, tmp_path):
    zone = LandingZone.in_folder(spark, f"{tmp_path}/landed")
    checkpoint = Progress(f"{tmp_path}/progress")
    archive = make_zip([("T.dat", "2024-03-10 00:00:07,1\r\nnonsense")])
    # The second archive is deliberately truncated, and the last is nested too deeply to be ingested.
    batches = [
        {"p03/101/20240310.zip": archive, "p03/101/20240311.zip": archive[:50]},
        {"p04/1 2/20240310.zip": archive, "old/p04/103/20240310.zip": archive},
    ]
    for batch in batches:
        root = write_files(tmp_path / "watched folder", batch)
        live_tables.ingest_archives(spark, root, zone, checkpoint).awaitTermination()
    assert_rows(
        zone.tally().select("plant_no", "code", "landed_rows", "quarantined_rows"),
        [(3, "101", 1, 1), (4, "1 2", 1, 1)],
    )
    assert_rows(
        zone.damaged_archives.read().select("file_path"), [("p03/101/20240311.zip",)]
    )


def test_ingest_detects_time_format_per_archive_member(spark, tmp_path):
    zone = LandingZone.in_folder(spark, f"{tmp_path}/landed")
    checkpoint = Progress(f"{tmp_path}/progress")
    archive = make_zip(
        [("T.dat", "10/03/2024 00:00:07,1"), ("U.dat", "2024-03-10T00:00:08,1")]
    )
    root = write_files(tmp_path / "watched", {"p03/101/20240310.zip": archive})
    live_tables.ingest_archives(
        spark, root, zone, checkpoint, time_format=TimeFormats()
    ).awaitTermination()
    assert_rows(
        zone.readings.read().select("tag_id", "ts"), [("T", at(7)), ("U", at(8))]
    )


def test_empty_archive_is_reported_when_batch_has_no_data(spark, tmp_path):
    zone = LandingZone.in_folder(spark, f"{tmp_path}/landed")
    checkpoint = Progress(f"{tmp_path}/progress")
    root = write_files(
        tmp_path / "watched", {"p03/101/20240310.zip": b"", "p03/101/stray.zip": b""}
    )
    live_tables.ingest_archives(spark, root, zone, checkpoint).awaitTermination()
    assert_rows(
        zone.damaged_archives.read().select("file_path"), [("p03/101/20240310.zip",)]
    )
