"""Read and write WARC files (ISO 28500), the archive format for web crawls."""

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    expr,
    instr,
    isnotnull,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from sojourn.operators.scaling import repartition_by_keys
from sojourn.sources.file_tasks import list_files
from sojourn.storage import TaskFolder, list_child_names, get_hadoop_path
from sojourn.tasks import flat_map

# Maps record column names to WARC header field names.
WARC_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "segment": "WARC-Segment-Number",
}

# Columns that may be missing in records from other sources.
OPTIONAL_COLUMNS = ("truncated", "segment", "file_path", "error")

_CRLF = "\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_RAW_RECORD_SCHEMA = (
    "file_path string, warc_head string, http_head string, payload binary, error string"
)


def read_warc(spark: SparkSession, folder: str | TaskFolder) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files under ``folder``, streaming each file.

    Returns:
        ``file_path``, the ``WARC_FIELDS``, ``status`` and ``headers`` (an array of ``name``/``value``
        structs) for HTTP responses, and the remaining bytes as ``payload``. A corrupt file yields the
        records before the corruption, followed by one row with only ``file_path`` and ``error`` set.
    """
    root = TaskFolder.at(spark, folder)

    def read_file(path: str) -> Iterator[tuple]:
        with root.open(path) as stream:
            is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
            try:
                for record in _iter_records(
                    gzip.GzipFile(fileobj=stream) if is_gzipped else stream
                ):
                    yield path, *record, None
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                yield path, None, None, None, f"{type(error).__name__}: {error}"

    paths = (
        list_files(spark, root)
        .filter(col("file_path").rlike(r"\.warc(\.gz)?\z"))
        .select("file_path")
    )
    fields = {
        name: _extract_field("warc_head", field) for name, field in WARC_FIELDS.items()
    }
    fields["url"] = regexp_replace(fields["url"], r"\A<(.*)>\z", "$1")
    fields["captured_at"] = fields["captured_at"].try_cast("timestamp")
    return flat_map(
        repartition_by_keys(paths, "file_path"), read_file, _RAW_RECORD_SCHEMA
    ).select(
        "file_path",
        *[value.alias(name) for name, value in fields.items()],
        regexp_extract("http_head", r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers("http_head").alias("headers"),
        "payload",
        "error",
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records in the ``read_warc`` schema to a new folder, as one gzipped file per partition.

    Null fields are omitted, a null payload is written as empty, and a null status omits the HTTP header block.
    """

    def format_header(name: Column, value: Column) -> Column:
        return concat(
            translate(concat(name, lit(": "), value), _CRLF, "  "), lit(_CRLF)
        )

    headers = concat_ws(
        "",
        transform(
            "headers", lambda header: format_header(header["name"], header["value"])
        ),
    )
    http_head = concat(
        lit("HTTP/1.1 "), col("status"), lit(f" {_CRLF}"), headers, lit(_CRLF)
    )
    captured_at_utc = expr(
        "timestampadd(MICROSECOND, unix_micros(captured_at), TIMESTAMP_NTZ '1970-01-01')"
    )
    formatted = with_optional_columns(records).select(
        *[name for name in WARC_FIELDS if name != "captured_at"],
        concat(
            replace(captured_at_utc.cast("string"), lit(" "), lit("T")), lit("Z")
        ).alias("captured_at"),
        when(isnotnull("status"), "application/http; msgtype=response").alias(
            "content_type"
        ),
        concat_ws("", http_head, col("payload").cast("string")).alias("block"),
    )
    fields = {field: col(name) for name, field in WARC_FIELDS.items()}
    fields |= {
        "Content-Type": col("content_type"),
        "Content-Length": octet_length("block").cast("string"),
    }
    header_lines = [format_header(lit(field), value) for field, value in fields.items()]
    record_text = concat_ws(
        "", lit(f"WARC/1.1{_CRLF}"), *header_lines, lit(_CRLF), "block"
    )

    # Spark's text writer preserves arbitrary bytes and commits a task's file only once it is complete.
    writer = formatted.select(record_text).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(folder, compression="gzip", lineSep=2 * _CRLF)
    spark = records.sparkSession
    for name in list_child_names(spark, folder):
        if name.endswith(".txt.gz"):
            file_system, source_path = get_hadoop_path(spark, f"{folder}/{name}")
            _, target_path = get_hadoop_path(
                spark, f"{folder}/{name.removesuffix('.txt.gz')}.warc.gz"
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(f"Couldn't give {folder}/{name} its final name.")


def with_optional_columns(records: DataFrame) -> DataFrame:
    """Add any missing ``OPTIONAL_COLUMNS`` to ``records`` as null columns."""
    missing_columns = [name for name in OPTIONAL_COLUMNS if name not in records.columns]
    return records.select(
        "*", *[lit(None).cast("string").alias(name) for name in missing_columns]
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple[str, str | None, bytes]]:
    """Yield each record's WARC header block, HTTP header block and payload. Only the framing is parsed here."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version[:40]!r}.")
        header_lines, content_length = [version], -1
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
            if line[:15].lower() == b"content-length:":
                content_length = int(line[15:])
        block = _read_exactly(stream, content_length)
        http_head = None
        if block.startswith(b"HTTP/"):
            candidate_ends = [
                block.find(sep) + len(sep)
                for sep in (b"\n\r\n", b"\n\n")
                if sep in block
            ]
            header_end = min(candidate_ends, default=len(block))
            http_head, block = (
                block[:header_end].decode(errors="replace"),
                block[header_end:],
            )
        yield b"".join(header_lines).decode(errors="replace"), http_head, block


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes in chunks, so a corrupt length can't force an allocation far beyond the file size."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, _READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    if size:
        raise EOFError("A record is cut off or has no length.")
    return b"".join(chunks)


def _extract_field(header_column: str, name: str) -> Column:
    return nullif(
        trim(regexp_extract(header_column, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)),
        lit(""),
    )


def _parse_headers(header_column: str) -> Column:
    def parse_line(line: Column) -> Column:
        value = substr(line, instr(line, ":") + 1)
        return struct(
            substring_index(line, ":", 1).alias("name"),
            btrim(value, lit(" \t")).alias("value"),
        )

    unfolded = regexp_replace(header_column, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\r\n:]+:[^\r\n]*)"), 1), parse_line
    )
