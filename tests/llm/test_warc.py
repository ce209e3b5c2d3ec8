"""Tests for WARC I/O and revisit resolution. All captures and corrupt files are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from sojourn.llm import queries
from sojourn.llm.revisits import resolve_revisits
from sojourn.llm.urls import canonical_url
from sojourn.llm.warc_files import read_warc, write_warc
from tests.builders import table, write_files
from tests.support import assert_rows

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, captured_at timestamp, profile string, status int, "
    "headers array<struct<name string, value string>>, payload binary"
)
URL = "http://example.org/a"


def at(second):
    return (
        None
        if second is None
        else datetime(2024, 3, 10, 2, 30, tzinfo=UTC) + timedelta(seconds=second)
    )


def to_header_structs(headers):
    return [{"name": name, "value": value} for name, value in headers]


def response(name, second, *headers, url=URL, status=200):
    return (
        name,
        "response",
        url,
        at(second),
        None,
        status,
        to_header_structs(headers),
        f"page {name}".encode(),
    )


def revisit(name, second, *headers, url=URL):
    return (
        name,
        "revisit",
        url,
        at(second),
        "urn:revisit/server-not-modified",
        304,
        to_header_structs(headers),
        b"",
    )


def test_write_read_round_trip_preserves_records(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n" + bytes(range(256)) * 20_000
    rows = [
        (
            *response("<urn:1>", 0.25, ("Set-Cookie", "a: 1"), ("Set-Cookie", "é"))[
                :-1
            ],
            payload,
        ),
        revisit("<urn:2>", 5),
        (None, "warcinfo", None, None, None, None, None, b"software: none"),
    ]
    write_warc(
        spark.createDataFrame(rows + rows[1:2], RECORD_SCHEMA).repartition(2),
        f"{tmp_path}/crawl",
    )
    assert len(list(tmp_path.glob("crawl/*.warc.gz"))) == 2
    expected = [(*row[:5], None, None, *row[5:], None) for row in rows + rows[1:2]]
    assert_rows(read_warc(spark, f"{tmp_path}/crawl").drop("file_path"), expected)


def test_third_party_files_are_read_up_to_first_corrupt_record(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nX-Long: one\n two\n\nbody"
    record = (
        b"WARC/1.0\r\nwarc-target-uri: <http://a/>\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )
    files = {
        "members.warc.gz": gzip.compress(record) * 2,
        "deep/cut.warc": record + record[:-10],
        "cut.warc.gz": gzip.compress(record)[:30],
        "wrong.warc": b"nonsense",
        "empty.warc": b"",
        "notes.txt": b"ignored",
    }
    records_df = read_warc(spark, write_files(tmp_path, files))
    valid_row = (
        "http://a/",
        200,
        to_header_structs([("X-Long", "one two")]),
        b"body",
        False,
    )
    assert_rows(
        records_df.selectExpr(
            "file_path", "url", "status", "headers", "payload", "error IS NOT NULL"
        ),
        [
            (name, *valid_row)
            for name in ("members.warc.gz", "members.warc.gz", "deep/cut.warc")
        ]
        + [
            (name, None, None, None, None, True)
            for name in ("deep/cut.warc", "cut.warc.gz", "wrong.warc")
        ],
    )


def test_canonical_url_normalises_url_variants(spark):
    cases = [
        (
            " HTTPS://user@WWW.Example.org:443?b=2&utm_source=x&a=1#top",
            "http://example.org/?a=1&b=2",
        ),
        ("http://example.org:8080/A/?", "http://example.org:8080/A/"),
        ("not a url", "://not a url"),
        (" ", None),
        (None, None),
    ]
    assert_rows(
        table(spark, "url string, key string", cases).select(
            "url", canonical_url("url")
        ),
        cases,
    )


def test_cache_validators_determine_outcome_and_allowed_headers_are_merged(spark):
    etag = ("ETag", '"1"')
    last_modified = ("Last-Modified", "Monday")
    stored_headers = [
        ("Content-Length", "8"),
        ("Set-Cookie", "a"),
        ("Set-Cookie", "b"),
        etag,
        last_modified,
    ]
    revisit_headers = [
        ("etag", '"1"'),
        ("content-length", "0"),
        ("SET-COOKIE", "c"),
        ("Connection", "X-Hop"),
        ("X-Hop", "1"),
    ]
    rows = [
        *[
            response("old", 0),
            response("new", 10, *stored_headers),
            response("new", 10, *stored_headers),
        ],
        *[
            response("missing", 11, status=404),
            response("untimed", None),
            response(None, 12),
        ],
        *[revisit("merged", 20, *revisit_headers, url=f"{URL}#part")] * 2,
        revisit("weak", 21, ("ETag", 'W/"1"')),
        revisit("dated", 22, last_modified),
        revisit("changed", 23, ("ETag", '"2"'), last_modified),
        revisit("tied", 10, etag),
        (*revisit("headless", 5)[:5], None, None, None),
        *[
            revisit("early", -1),
            revisit("untimed", None),
            revisit("nowhere", 30, url=None),
        ],
        *[response("nowhere", 0, url=None), (None,) * 8],
    ]
    merged_headers = to_header_structs(
        [stored_headers[0], last_modified, revisit_headers[0], revisit_headers[2]]
    )
    records_df = spark.createDataFrame(rows, RECORD_SCHEMA).selectExpr(
        "*", "1 AS block", "2 AS original", "3 AS outcome"
    )
    assert_rows(
        resolve_revisits(records_df).select(
            "record_id", "original_id", "outcome", "headers", "payload"
        ),
        [
            *[("merged", "new", "validated", merged_headers, b"page new")] * 2,
            (
                "weak",
                "new",
                "validated",
                to_header_structs(
                    [*stored_headers[:3], last_modified, ("ETag", 'W/"1"')]
                ),
                b"page new",
            ),
            (
                "dated",
                "new",
                "validated",
                to_header_structs(stored_headers),
                b"page new",
            ),
            ("changed", "new", "mismatch", None, None),
            ("tied", "old", "unvalidated", to_header_structs([etag]), b"page old"),
            ("headless", "old", "unvalidated", [], b"page old"),
            *[
                (record_id, None, "no_original", None, None)
                for record_id in ("early", "untimed", "nowhere")
            ],
        ],
    )


def test_restores_only_complete_captures_and_reports_corrupt_files(spark, tmp_path):
    etag = ("ETag", '"1"')
    chunked = ("Transfer-Encoding", "Chunked")
    # Each case describes the later capture: (extra headers, body, truncation reason, segment, is_complete).
    cases = {
        "marked": ([], b"012", "length", None, False),
        "segment": ([], b"012", None, "1", False),
        "short": ([("Content-Length", "10")], b"012", None, None, False),
        "broken off": ([chunked], b"a\r\n012", None, None, False),
        "exact": ([("Content-Length", "3")], b"012", None, None, True),
        "unpacked": ([("Content-Length", "2")], b"012", None, None, True),
        "odd length": ([("Content-Length", "many")], b"012", None, None, True),
        "chunks": (
            [chunked, ("Content-Length", "99")],
            b"3\r\n\xff12\r\n0\r\nX: 1\r\n\r\n",
            None,
            None,
            True,
        ),
        "decoded": ([chunked], b"012", None, None, True),
    }
    rows = []
    expected = [(None, None, "damaged_file", None, "cut.warc")]
    for name, (headers, body, truncated, segment, is_complete) in cases.items():
        url = f"{URL}/{name}"
        rows.append(
            (
                *response(f"first {name}", 0, etag, url=url)[:-1],
                b"0123456789",
                None,
                None,
            )
        )
        rows.append(
            (
                *response(f"later {name}", 1, etag, *headers, url=url)[:-1],
                body,
                truncated,
                segment,
            )
        )
        rows.append((*revisit(name, 2, etag, url=url), None, None))
        original_id, size = (
            (f"later {name}", len(body)) if is_complete else (f"first {name}", 10)
        )
        expected.append((name, original_id, "validated", size, None))

    write_warc(
        spark.createDataFrame(
            rows, f"{RECORD_SCHEMA}, truncated string, segment string"
        ),
        f"{tmp_path}/crawl",
    )
    restored_df = queries.restored_revisits(
        spark, write_files(tmp_path / "crawl", {"cut.warc": b"WARC/1.1\r\nWARC-Ty"})
    )
    corrupt_path_expr = "if(error IS NULL, NULL, file_path)"
    assert_rows(
        restored_df.selectExpr(
            "record_id", "original_id", "outcome", "n_bytes", corrupt_path_expr
        ),
        expected,
    )


def test_skewed_url_is_resolved_across_blocks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, rows = random.Random(0), []
    for i in range(600):
        make_record = response if rng.random() < 0.02 else revisit
        rows.append(
            make_record(
                str(i),
                rng.randrange(300),
                url=rng.choice([URL] * 4 + ["http://b/", "http://c/"]),
            )
        )

    expected = []
    for record_id, record_type, url, captured_at, *_ in rows:
        prior_responses = [
            (row[3], row[0], row[-1])
            for row in rows
            if row[1:3] == ("response", url) and row[3] < captured_at
        ]
        expected += [
            (record_id, max(prior_responses)[-1] if prior_responses else None)
        ] * (record_type == "revisit")
    resolved_df = resolve_revisits(spark.createDataFrame(rows, RECORD_SCHEMA))
    assert_rows(resolved_df.select("record_id", "payload"), expected)


def test_empty_crawl_has_no_revisits(spark, tmp_path):
    write_warc(spark.createDataFrame([], RECORD_SCHEMA), f"{tmp_path}/crawl")
    assert_rows(resolve_revisits(read_warc(spark, f"{tmp_path}/crawl")), [])
