"""Tests for reading daily folders and archives. All corrupt files are synthetic."""

import io
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from sojourn import LandingZone, PlantTables, RawTree, TaskFolder
from sojourn.definitions import load_sql_definition
from sojourn.plans.export import export_frames
from sojourn.plans.wide_frames import BLOCK_S, build_full_frames
from sojourn.scratch import written
from sojourn.sinks.frame_files import read_frame_files
from sojourn.sources import file_tasks, queries
from sojourn.sources.raw_data import (
    LINE_COLUMNS,
    materialize_readable_lines,
    filter_readable_lines,
    get_archive_errors,
)
from sojourn.storage import get_s3_options
from tests.builders import at, make_reading_rows, table, write_files, make_zip
from tests.plain_files import connect_with_lines
from tests.support import assert_matches_sql, assert_rows, collect_rows

EXPECTED_DAY_KEY = (3, "101", date(2024, 3, 10))
FILE_TEXT = "2024-03-10 02:30:00,4\r\n\r\n2024-03-10 02:30:01.5,71,5\nnonsense\r\n1970-01-01 00:00:00,"
EXPECTED_LINES = [
    (1, at(9_000), "4"),
    (3, at(9_001.5), "71,5"),
    (4, None, None),
    (5, at(-1_710_028_800), ""),
]


def test_folder_and_archive_yield_same_lines(spark, tmp_path):
    tags = ["data1", "_hidden", ".dot", "태그 [1]:%20*"]
    members = {f"{tag}.dat": FILE_TEXT for tag in tags} | {
        "notes.txt": FILE_TEXT,
        "old/T.dat": FILE_TEXT,
        "empty.dat": "",
    }
    files = {f"p03/101/20240310/{name}": text for name, text in members.items()}
    files |= {
        "p03/101/20240310.zip": make_zip(members.items()),
        "p03/101/20240230/T.dat": FILE_TEXT,
        "README": "",
    }
    tree = RawTree(spark, write_files(tmp_path / "raw data", files))

    expected = [
        (*EXPECTED_DAY_KEY, tag, *line) for tag in tags for line in EXPECTED_LINES
    ]
    assert_rows(tree.file_lines().select(*LINE_COLUMNS), expected)
    assert_rows(tree.archive_lines().select(*LINE_COLUMNS), expected)


def test_corrupt_archive_yields_no_lines_and_is_reported(spark, tmp_path):
    valid_zip = make_zip([("T.dat", FILE_TEXT)])
    corrupt_archives = {
        "p03/101/20240301.zip": valid_zip[:-30],
        "p03/101/20240302.zip": valid_zip[:45] + b"\x00\x00\x00" + valid_zip[48:],
        "p03/101/20240303.zip": make_zip([("T.dat", FILE_TEXT), ("U.dat", b"\xff")]),
        "p03/101/20240304.zip": b"",
    }
    valid_archives = {
        "p03/101/20240310.zip": make_zip(
            [("T.dat", b"\xff"), ("T.dat", FILE_TEXT), ("x.bin", b"\xff")]
        )
    }
    valid_archives["p03/101/20240311.zip"] = make_zip([])
    lines = RawTree(
        spark, write_files(tmp_path, corrupt_archives | valid_archives)
    ).archive_lines()
    assert_rows(
        filter_readable_lines(lines).select(*LINE_COLUMNS),
        [(*EXPECTED_DAY_KEY, "T", *line) for line in EXPECTED_LINES],
    )
    assert_rows(
        get_archive_errors(lines).select("file_path"),
        [(path,) for path in corrupt_archives],
    )


def test_reads_large_files_and_custom_timestamp_formats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "CHUNK_BYTES", 50)
    monkeypatch.setattr(RawTree, "BYTES_PER_TASK", 200)
    files = {
        "p03/101/20240310/large.dat": "".join(
            f"10.03.2024 02:30:{n:02d},{n}\r\n" for n in range(30)
        ),
        "p03/101/20240310/small.dat": "31.02.2024 00:00:00,1",
    }
    lines = RawTree(
        spark, write_files(tmp_path, files), "dd.MM.yyyy HH:mm:ss"
    ).file_lines()
    expected = [
        (*EXPECTED_DAY_KEY, "large", n + 1, at(9_000 + n), str(n)) for n in range(30)
    ]
    assert_rows(
        lines.select(*LINE_COLUMNS),
        [*expected, (*EXPECTED_DAY_KEY, "small", 1, None, "1")],
    )


def test_large_archives_are_streamed_in_whole_lines(monkeypatch):
    monkeypatch.setattr(file_tasks, "CHUNK_BYTES", 4)
    monkeypatch.setattr(file_tasks, "HELD_ARCHIVE_BYTES", 0)
    members = [("T.dat", "가나\r\nb\nc\nd\ne")]
    assert list(file_tasks.read_archive_chunks(io.BytesIO(make_zip(members)))) == [
        ("T.dat", 1, "가나\r\n", None),
        ("T.dat", 2, "b\nc\nd\n", None),
        ("T.dat", 5, "e", None),
    ]
    (error_row,) = file_tasks.read_archive_chunks(
        io.BytesIO(make_zip([*members, ("U.dat", b"\xff")]))
    )
    assert error_row[3].startswith("UnicodeDecodeError")


def test_filesystem_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, *_):
            raise OSError("connection lost")

    with pytest.raises(OSError, match="connection lost"):
        list(
            file_tasks.read_archive_chunks(
                FailingStream(make_zip([("T.dat", FILE_TEXT)]))
            )
        )


def test_landing_quarantines_invalid_lines_and_ingests_each_line_once(spark, tmp_path):
    files = {
        "p03/101/20240310/T.dat": FILE_TEXT,
        "p03/101/20240311/empty.txt": "",
        "p03/101/20240311.zip": make_zip([("hidden.dat", FILE_TEXT)]),
        "p04/102/20240310.zip": make_zip([("U.dat", "2024-03-10 00:00:07,1")]),
        "p04/102/20240311.zip": b"PK",
    }
    root = write_files(tmp_path / "raw", files)
    zone = LandingZone.in_folder(spark, f"{tmp_path}/landed")
    zone.land(RawTree(spark, root).day_lines())
    write_files(
        tmp_path / "raw",
        {"p03/101/20240310/T.dat": f"{FILE_TEXT}\n2024-03-10 03:00:00,5"},
    )
    zone.land(RawTree(spark, root).day_lines())

    assert_rows(
        zone.tally(),
        [
            (*EXPECTED_DAY_KEY, "T", "folder", 3, 2, at(9_000), at(10_800)),
            (4, "102", EXPECTED_DAY_KEY[2], "U", "zip", 1, 0, at(7), at(7)),
        ],
    )
    assert_rows(
        zone.quarantine.read().select("file_path", "seq", "line", "reason"),
        [
            ("p03/101/20240310/T.dat", 4, "nonsense", "unreadable_time"),
            ("p03/101/20240310/T.dat", 5, "1970-01-01 00:00:00,", "wrong_day"),
        ],
    )
    assert [row[0] for row in collect_rows(zone.damaged_archives.read())] == [
        "p04/102/20240311.zip"
    ]
    assert (tmp_path / "landed/readings/log_day=2024-03-10").is_dir()


def test_packed_files_match_reference_reader(spark, plant):
    raw_data = PlantTables(spark, plant).raw_data
    reference_db = connect_with_lines(plant)
    assert assert_matches_sql(
        raw_data.file_lines().select(*LINE_COLUMNS), "FROM file_lines", reference_db
    )
    assert assert_matches_sql(
        filter_readable_lines(raw_data.archive_lines()).select(*LINE_COLUMNS),
        "FROM zip_lines",
        reference_db,
    )


def test_file_audit_matches_reference_reader(spark, plant):
    assert assert_matches_sql(
        queries.raw_file_audit(spark, plant),
        load_sql_definition("audited_listing"),
        connect_with_lines(plant),
    )


def test_folder_archive_diff_matches_reference_reader(spark, awkward_plant):
    differences = queries.folder_archive_diff(spark, awkward_plant)
    assert assert_matches_sql(
        differences,
        load_sql_definition("line_differences"),
        connect_with_lines(awkward_plant),
    )


def test_wide_frames_preserve_thousands_of_signal_names(spark):
    def build_frames(num_signals):
        lines = [
            row
            for n in range(num_signals)
            for row in make_reading_rows(f"T{n}", [(0, str(n))], code=str(n // 10))
        ]
        tags = table(
            spark,
            "tag_id string, signal_name string",
            [(f"T{n}", f"name{n}") for n in range(num_signals)],
        )
        runs = table(
            spark,
            "production_runs",
            [(n, str(n), at(0), at(0), 1.0) for n in range(num_signals // 10)],
        )
        return build_full_frames(table(spark, "sensor_readings", lines), tags, runs)

    small_df = build_frames(20)
    large_df = build_frames(2_000)
    assert_rows(
        large_df.selectExpr("run_id", "explode(others)"),
        [(n // 10, f"name{n}", float(n)) for n in range(2_000)],
    )
    plan_sizes = [
        len(frames._jdf.queryExecution().optimizedPlan().toString())
        for frames in (small_df, large_df)
    ]
    assert plan_sizes[1] < 1.1 * plan_sizes[0]


def test_wide_frames_forward_fill_across_time_blocks(spark):
    start, end = 7, 3 * BLOCK_S + 5
    samples = {
        "temp1": [0, BLOCK_S - 1, BLOCK_S, end],
        "voltage": [0, 2 * BLOCK_S + 1, end],
    }
    lines = [
        row
        for name, times in samples.items()
        for row in make_reading_rows(name, [(t, str(t)) for t in times], code="1")
    ]
    tags = table(
        spark, "tag_id string, signal_name string", [(name, name) for name in samples]
    )
    runs = table(spark, "production_runs", [(1, "1", at(start), at(end), 1.0)])
    frames = build_full_frames(table(spark, "sensor_readings", lines), tags, runs)
    expected = [
        (
            at(second),
            *[
                float(max(t for t in times if t <= second))
                for times in samples.values()
            ],
        )
        for second in range(start, end + 1)
    ]
    assert_rows(frames.select("ts", "temp1", "others.voltage"), expected)


def test_export_writes_one_file_per_run_and_day_with_only_its_signals(
    spark, awkward_plant, tmp_path
):
    tables = PlantTables(spark, awkward_plant)
    reference_db = connect_with_lines(awkward_plant)
    row_counts_by_path = dict(
        collect_rows(
            export_frames(tables.raw_data, tables.metadata, f"{tmp_path}/frames")
        )
    )
    assert assert_matches_sql(
        read_frame_files(spark, f"{tmp_path}/frames"),
        load_sql_definition("value_stretches"),
        reference_db,
    )

    expected = reference_db.execute(f"""
        SELECT run_id || '/' || log_day || '.parquet', list(DISTINCT signal_name), list(DISTINCT ts)
        FROM ({load_sql_definition("signal_seconds")}) GROUP BY 1""").fetchall()
    assert row_counts_by_path == {
        path: len(timestamps) for path, _, timestamps in expected
    }
    for path, signals, timestamps in expected:
        frame = pq.ParquetFile(tmp_path / "frames" / path).read()
        assert (frame.column_names[1:], frame[0].to_pylist()) == (
            sorted(signals),
            sorted(timestamps),
        )


@dataclass(frozen=True)
class AccessLoggingFolder(TaskFolder):
    """A local folder that records every path opened or listed by tasks in the ``log`` file."""

    log: Path

    def open(self, path):
        self._note(path)
        return super().open(path)

    def entries(self, path, recursive):
        self._note(path)
        return super().entries(path, recursive)

    def _note(self, path):
        with self.log.open("a") as log_file:
            log_file.write(f"{path}\n")


@pytest.fixture
def watched(tmp_path):
    files = {f"p03/101/2024030{day}/T.dat": FILE_TEXT for day in (1, 3)}
    files |= {
        "p03/101/20240302.zip": make_zip([("T.dat", FILE_TEXT)]),
        "p03/101/20240304.zip": b"PK",
    }
    return AccessLoggingFolder(
        LocalFileSystem(), write_files(tmp_path / "raw", files), tmp_path / "log"
    )


def test_each_archive_is_opened_once(spark, watched, caplog):
    assert materialize_readable_lines(
        RawTree(spark, watched).archive_lines()
    ).count() == len(EXPECTED_LINES)
    opened_archives = [
        path for path in watched.log.read_text().split() if path.endswith(".zip")
    ]
    assert sorted(opened_archives) == ["p03/101/20240302.zip", "p03/101/20240304.zip"]
    assert "20240304.zip" in caplog.text


def test_since_prunes_earlier_days_before_listing(spark, watched):
    tree = RawTree(spark, watched, since=date(2024, 3, 3))
    listed_paths = tree.files.union(tree.archives).select("file_path")
    assert_rows(listed_paths, [("p03/101/20240303/T.dat",), ("p03/101/20240304.zip",)])
    assert sorted(watched.log.read_text().split()) == [
        "p03",
        "p03/101",
        "p03/101/20240303",
    ]


def test_task_s3_options_come_from_session_config(spark, configure):
    # The keys and endpoint are dummy values; no connection is made.
    configure("fs.s3a.access.key", "for-any-bucket")
    configure("fs.s3a.bucket.plant.access.key", "for-this-bucket")
    configure("fs.s3a.endpoint", "store.invalid")
    assert get_s3_options(spark, "plant") == {
        "access_key": "for-this-bucket",
        "endpoint_override": "store.invalid",
    }
