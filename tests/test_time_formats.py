"""Tests for per-file timestamp format inference. The corrupt archive used here is synthetic."""

import logging
import re
from datetime import date, datetime
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from sojourn import RawTree, TimeFormats
from sojourn.definitions import load_sql_definition
from sojourn.functions.time_patterns import parse_timestamp_strict
from sojourn.sources import file_tasks, queries
from sojourn.sources.inventory import summarize_formats_by_unit
from sojourn.sources.raw_data import (
    PackedRawData,
    filter_readable_lines,
    get_archive_errors,
)
from sojourn.sources.time_formats import (
    KNOWN_TIME_PATTERNS,
    KNOWN_DATE_PATTERNS,
    KNOWN_FORMATS,
    KNOWN_SEPARATORS,
    DEFAULT_FORMATS,
)
from tests.builders import make_arrow_table, at, table, write_files, make_zip
from tests.plain_files import infer_time_format, read_members
from tests.support import assert_matches_sql, assert_rows, connect, collect_rows

# Files for 10 March 2024: (raw timestamps, expected format index, is ambiguous, parsed offsets in seconds).
FORMAT_CASES = {
    "usual": (
        ["2024-03-10 00:00:00", "2024/03/10 00:00:01", "2024-03-10 00:00:02.5"],
        0,
        False,
        [0, None, 2.5],
    ),
    "iso": (["2024-03-10T02:30:00.000001", "junk"], 1, False, [9_000.000001, None]),
    "slashes": (["2024/03/10 00:00:01"], 2, False, [1]),
    "month first": (["03/10/2024 00:00:01"], 3, True, [1]),
    "day first": (["10/03/2024 00:00:01"], 4, True, [1]),
    "outvoted date": (
        ["10/03/2024 00:00:00", "03/13/2024 00:00:00"],
        3,
        False,
        [207 * 86_400, 3 * 86_400],
    ),
    "full tie": (["03/03/2024 00:00:00"], 3, True, [-7 * 86_400]),
    "half and half": (
        ["2024-03-09 00:00:00", "2024/03/10 00:00:00"],
        2,
        True,
        [None, 0],
    ),
    "unknown": (
        ["10.03.2024 00:00:00", "", "2024-02-30 00:00:00"],
        None,
        False,
        [None] * 3,
    ),
}
MEMBERS = {
    f"{tag}.dat": "".join(f"{time},1\r\n" for time in times)
    for tag, (times, *_) in FORMAT_CASES.items()
}
MEMBERS |= {"empty.dat": "", "blank.dat": "\r\n\n"}
FOLDER_FILES = {f"p03/101/20240310/{name}": text for name, text in MEMBERS.items()}
ARCHIVES = {
    "p03/101/20240310.zip": make_zip(MEMBERS.items()),
    "p03/101/20240311.zip": b"cut off",
}


@pytest.fixture(params=["tree", "tables"])
def raw(request, spark, tmp_path):
    if request.param == "tree":
        return RawTree(
            spark, write_files(tmp_path, FOLDER_FILES | ARCHIVES), TimeFormats()
        )
    packed_dfs = table(spark, "tag_files", FOLDER_FILES.items()), table(
        spark, "day_archives", ARCHIVES.items()
    )
    return PackedRawData(*packed_dfs, TimeFormats())


def test_parses_each_file_with_its_inferred_format(raw, caplog):
    with caplog.at_level(logging.WARNING):
        lines_df = raw.all_lines()
    assert "8 files fit several" in caplog.text and "2 files fit no" in caplog.text
    assert_rows(
        get_archive_errors(lines_df).select("file_path"), [("p03/101/20240311.zip",)]
    )
    assert_rows(
        filter_readable_lines(lines_df).select(
            "source_kind", "tag_id", "seq", "ts", "format_no", "ambiguous"
        ),
        [
            (
                kind,
                tag,
                seq,
                None if second is None else at(second),
                format_no,
                ambiguous,
            )
            for kind in ("folder", "zip")
            for tag, (_, format_no, ambiguous, seconds) in FORMAT_CASES.items()
            for seq, second in enumerate(seconds, start=1)
        ],
    )


def test_reports_ambiguous_unrecognized_and_unreadable_files(raw):
    formats_df = raw.file_formats().filter(
        "endswith(file_path, '.zip') AND status != 'clear' OR tag_id = 'usual'"
    )
    assert_rows(
        formats_df.drop("file_path"),
        [
            *[("usual", 3, 0, "yyyy-MM-dd HH:mm:ss", 2, "clear")] * 2,
            *[
                (tag, 1, 3, "MM/dd/yyyy HH:mm:ss", 1, "ambiguous")
                for tag in ("month first", "full tie")
            ],
            ("day first", 1, 4, "dd/MM/yyyy HH:mm:ss", 1, "ambiguous"),
            ("half and half", 2, 2, "yyyy/MM/dd HH:mm:ss", 1, "ambiguous"),
            ("unknown", 3, None, None, 0, "no_format"),
            (None, 0, None, None, 0, "unreadable"),
        ],
    )


def test_time_format_audit_matches_reference_implementation(spark, plant):
    expected = []
    for path, (*_, day), tag, lines in read_members(plant):
        format_no, is_ambiguous, times = infer_time_format(
            [line.partition(",")[0] for line in lines if line], day
        )
        status = (
            "ambiguous"
            if is_ambiguous
            else "clear" if any(times) else "no_format" if tag else "unreadable"
        )
        if times or not tag:
            expected.append(
                (path, tag, len(times), format_no, sum(map(bool, times)), status)
            )
    assert_rows(queries.time_format_audit(spark, plant).drop("time_format"), expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_last_line_disambiguates_file_split_across_tasks(
    spark, tmp_path, monkeypatch, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(file_tasks, "CHUNK_BYTES", 50)
    monkeypatch.setattr(RawTree, "BYTES_PER_TASK", 200)
    text = (
        "".join(f"03/10/2024 00:00:{n:02d},1\n" for n in range(40))
        + "13/10/2024 00:00:40,1"
    )
    lines_df = RawTree(
        spark, write_files(tmp_path, {"p03/101/20240310/T.dat": text}), TimeFormats()
    ).file_lines()
    expected = [
        (datetime(2024, 10, 3 if n < 40 else 13, 0, 0, n), 4, False) for n in range(41)
    ]
    assert_rows(lines_df.select("ts", "format_no", "ambiguous"), expected)


def test_strict_parsing_requires_exact_pattern_match(spark):
    cases = {
        "10.3.2024 at 2:30:00Z": at(9_000),
        "10.03.2024 at 02:30:00.25Z": at(9_000.25),
        **dict.fromkeys(
            [
                "10x3x2024 at 2:30:00Z",
                "10.3.2024 at 2:30:00",
                " 10.3.2024 at 2:30:00Z",
                "",
                None,
            ]
        ),
        **dict.fromkeys(
            ["30.2.2024 at 2:30:00Z", "1.1.0000 at 2:30:00Z", "1.1.2024 at 24:00:00Z"]
        ),
        **dict.fromkeys(
            [
                "1.1.2024 at 2:30:60Z",
                "1.1.2024 at 2:30:00.1234567Z",
                "1.1.2024 at 2:30:00Z\n",
            ]
        ),
    }
    input_df = table(spark, "text string", [(text,) for text in cases])
    assert_rows(
        input_df.select(
            "text", parse_timestamp_strict(col("text"), "d.M.yyyy 'at' H:mm:ss'Z'")
        ),
        cases.items(),
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    {
        "M/d/yyyy h:mm:ss a": {
            "3/10/2024 12:00:00 AM": at(0),
            "3/10/2024 2:30:00.5 am": at(9_000.5),
            "3/10/2024 12:00:01 PM": at(43_201),
            "3/10/2024 11:59:59 pm": at(86_399),
            **dict.fromkeys(
                [
                    "3/10/2024 0:00:00 AM",
                    "3/10/2024 13:00:00 PM",
                    "3/10/2024 1:00:00",
                    None,
                ]
            ),
        },
        "yyyy-MM-dd a hh:mm": {
            "2024-03-10 오전 12:01": at(60),
            "2024-03-10 오후 02:30": at(52_200),
        },
        "d-MMM-yyyy H:mm": {
            **dict.fromkeys(["10-Mar-2024 2:30", "10-MARCH-2024 02:30"], at(9_000)),
            **dict.fromkeys(
                [
                    "10-Marc-2024 2:30",
                    "30-Feb-2024 2:30",
                    "10-03-2024 2:30",
                    "10-Mar-2024 2:30:00",
                ]
            ),
        },
    }.items(),
)
def test_parses_twelve_hour_times_month_names_and_minute_precision(
    spark, pattern, cases
):
    input_df = table(spark, "text string", [(text,) for text in cases])
    assert_rows(
        input_df.select("text", parse_timestamp_strict(col("text"), pattern)),
        cases.items(),
    )


def format_timestamp(pattern, ts):
    """Format ``ts`` using the given logger timestamp pattern."""
    codes = {
        "yyyy": "%Y",
        "MMM": "%b",
        "MM": "%m",
        "dd": "%d",
        "HH": "%H",
        "mm": "%M",
        "ss": "%S",
        "a": "%p",
    }
    codes |= {
        "M": str(ts.month),
        "d": str(ts.day),
        "H": str(ts.hour),
        "h": str(ts.hour % 12 or 12),
    }
    return ts.strftime(
        re.sub(r"([yMdHhmsa])\1*", lambda match: codes[match[0]], pattern)
    )


def test_detects_known_formats_without_explicit_candidates(spark):
    patterns = [
        *map(
            "".join,
            zip(
                KNOWN_DATE_PATTERNS, cycle(KNOWN_SEPARATORS), cycle(KNOWN_TIME_PATTERNS)
            ),
        ),
        "yyyyMMddHHmmss",
    ]
    times = [at(60 * minute) for minute in range(0, 1_440, 37)]
    texts_by_format = {
        KNOWN_FORMATS.index(pattern): [
            *(format_timestamp(pattern, time) for time in times),
            "junk",
        ]
        for pattern in patterns
    }
    files = [
        (f"p03/101/20240310/{format_no}.dat", ",1\n".join(texts))
        for format_no, texts in texts_by_format.items()
    ]
    raw = PackedRawData(
        table(spark, "tag_files", files),
        table(spark, "day_archives", []),
        TimeFormats.any_known(),
    )
    expected = [
        (str(format_no), format_no, time)
        for format_no in texts_by_format
        for time in [*times, None]
    ]
    assert_rows(raw.file_lines().select("tag_id", "format_no", "ts"), expected)


def test_unit_summary_reports_format_changes(spark):
    texts_by_path = {
        "p03/101/20240310/A": ["2024-03-10 00:00:00", "junk"],
        "p03/101/20240311/A": ["2024-03-11 00:00:00"],
        "p03/101/20240312/A": ["3/12/2024 1:00 PM"],
        "p03/101/20240313/A": ["3/13/2024 1:00 PM"],
        "p03/101/20240313/B": ["1710288000"],
        "p04/101/20240313/A": ["2024-03-13 오후 1:00:00"],
    }
    files_df = table(
        spark,
        "tag_files",
        [(f"{path}.dat", "\n".join(texts)) for path, texts in texts_by_path.items()],
    )
    raw = PackedRawData(
        files_df, table(spark, "day_archives", [("p03/102/20240311.zip", b"cut off")])
    )
    dates = {day: date(2024, 3, day) for day in range(10, 14)}
    assert_rows(
        summarize_formats_by_unit(raw),
        [
            (3, "101", "yyyy-M-d H:mm:ss", dates[10], dates[11], 2, 0, 3, 2),
            (3, "101", "M/d/yyyy h:mm a", dates[12], dates[13], 2, 1, 2, 2),
            (3, "101", None, dates[13], dates[13], 1, 0, 1, 0),
            (4, "101", "yyyy-M-d a h:mm:ss", dates[13], dates[13], 1, 0, 1, 1),
        ],
    )


def test_unit_time_formats_match_reference_implementation(spark, given_plant):
    format_names = [
        re.sub(r"MM|dd|HH", lambda match: match[0][0], pattern)
        for pattern in DEFAULT_FORMATS
    ]
    inferred_rows = []
    for _, key, _, lines in read_members(given_plant):
        format_no, is_ambiguous, times = infer_time_format(
            [line.partition(",")[0] for line in lines if line], key[2]
        )
        if times:
            format_name = None if format_no is None else format_names[format_no]
            inferred_rows.append(
                (
                    *key,
                    format_name,
                    int(is_ambiguous),
                    len(times),
                    sum(map(bool, times)),
                )
            )
    conn = connect(given_plant)
    key_schema = "plant_no int, code string, log_day date"
    schema = f"{key_schema}, time_format string, ambiguous int, line_count bigint, valid_lines bigint"
    conn.register("elected", make_arrow_table(schema, inferred_rows))
    assert (
        assert_matches_sql(
            queries.unit_time_formats(spark, given_plant),
            load_sql_definition("format_usage"),
            conn,
        )
        > 0
    )


def test_candidate_screening_does_not_change_results(raw):
    candidates = (
        "d MMM yyyy H:mm",
        *DEFAULT_FORMATS,
        "yyyyMMddHHmmss",
        "dd.MM.yyyy '00:'HH:mm",
    )
    result_dfs = [
        raw.file_formats(TimeFormats(candidates, screen)) for screen in (True, False)
    ]
    assert_rows(result_dfs[0], collect_rows(result_dfs[1]))
    assert_rows(
        result_dfs[0].filter("tag_id = 'unknown'").select("format_no"), [(7,), (7,)]
    )


@pytest.mark.parametrize(
    ("text", "ballot"),
    [
        (
            "3/4/2024 1:00:00 PM,1\n2024.03.10 00:00,2",
            ["yyyy.M.d H:mm", "M/d/yyyy h:mm:ss a", "d/M/yyyy h:mm:ss a"],
        ),
        ("junk,2024/03/10 00:00:00", [KNOWN_FORMATS[0]]),
        (None, [KNOWN_FORMATS[0]]),
    ],
)
def test_prunes_candidate_formats_absent_from_input(spark, text, ballot):
    chunks_df = table(spark, "log_day date, text string", [(at(0).date(), text)])
    assert list(TimeFormats.any_known().vote(chunks_df).ballot.values()) == ballot


@pytest.mark.parametrize(
    "pattern", ["yyyy-MM-dd hh:mm:ss", "yyyy-MM-dd HH:mm:ss a", "yyyy-MM-dd HH"]
)
def test_rejects_incomplete_or_inconsistent_time_patterns(pattern):
    with pytest.raises(ValueError):
        TimeFormats((pattern,))


@pytest.mark.parametrize(
    "candidates", [(), ("yyyy-MM-dd",), ("yy-MM-dd HH:mm:ss",), ("yyyyMMddHHmmss",) * 2]
)
def test_rejects_invalid_candidates(candidates):
    with pytest.raises(ValueError):
        TimeFormats(candidates)
