"""Plain-Python reference parsers for the raw file tables, used to verify the Spark readers."""

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tests.support import connect

DATE_LAYOUTS = ("%Y-%m-%d ", "%Y-%m-%dT", "%Y/%m/%d ", "%m/%d/%Y ", "%d/%m/%Y ")
_LINE_SCHEMA = (
    "plant_no int, code string, log_day date, tag_id string, seq bigint, ts timestamp_ntz, "
    "raw_value string"
)
_LISTING_SCHEMA = (
    "source_kind string, file_path string, size_bytes bigint, plant_no int, code string, "
    "log_day date, flaw string"
)


def connect_with_lines(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with ``connect`` and add views over the parsed raw files.

    The views are ``file_lines``, ``zip_lines``, ``listing`` and ``day_lines``. In ``day_lines``, a
    day's folder takes precedence over its archive. ``sensor_readings`` is replaced by ``day_lines``
    filtered to the plant each unit belongs to.
    """
    file_lines, zip_lines, listing = [], [], []
    for path, text in _read_rows(folder, "tag_files"):
        parts = path.split("/")
        day_key = _parse_day_key(parts[:3]) if len(parts) > 3 else None
        error = (
            None
            if day_key and len(parts) == 4 and path.endswith(".dat")
            else "bad_path"
        )
        listing.append(
            ("folder", path, len(text.encode()), *(day_key or [None] * 3), error)
        )
        file_lines += [] if error else _lines(day_key, parts[3], text)
    for path, content in _read_rows(folder, "day_archives"):
        day_key = (
            _parse_day_key(path.removesuffix(".zip").split("/"))
            if path.endswith(".zip")
            else None
        )
        members = _read_zip_members(content)
        error = "bad_path" if not day_key else "unreadable" if members is None else None
        listing.append(("zip", path, len(content), *(day_key or [None] * 3), error))
        zip_lines += (
            []
            if error
            else [line for member in members for line in _lines(day_key, *member)]
        )

    connection = connect(folder)
    connection.register("file_lines", make_arrow_table(_LINE_SCHEMA, file_lines))
    connection.register("zip_lines", make_arrow_table(_LINE_SCHEMA, zip_lines))
    connection.register("listing", make_arrow_table(_LISTING_SCHEMA, listing))
    connection.execute(
        """
        CREATE TEMP VIEW day_lines AS
        SELECT *, 'folder' AS source_kind FROM file_lines
        UNION ALL
        SELECT *, 'zip' FROM zip_lines
        ANTI JOIN (FROM listing WHERE source_kind = 'folder') USING (plant_no, code, log_day)"""
    )
    connection.execute("""
        CREATE TEMP TABLE sensor_readings AS
        SELECT l.* FROM day_lines l JOIN equipment USING (code)
        WHERE plant_no = if(plant_id = 'P04', 4, 3)""")
    return connection


def read_members(
    folder: str,
) -> Iterator[tuple[str, tuple[int, str, date], str | None, list[str]]]:
    """Yield (path, day key, tag, lines) for each ``.dat`` file and archive member with a valid path.

    A corrupt archive yields one entry with a ``None`` tag and no lines.
    """
    files = []
    for path, text in _read_rows(folder, "tag_files"):
        files.append(
            (path, _parse_day_key(path.split("/")[:-1]), [(path.split("/")[-1], text)])
        )
    for path, content in _read_rows(folder, "day_archives"):
        files.append(
            (
                path,
                path.endswith(".zip")
                and _parse_day_key(path.removesuffix(".zip").split("/")),
                _read_zip_members(content),
            )
        )
    for path, day_key, members in files:
        if day_key and members is None:
            yield path, day_key, None, []
        for name, text in members or []:
            if day_key and name.endswith(".dat"):
                yield path, day_key, name.removesuffix(".dat"), text.replace(
                    "\r\n", "\n"
                ).split("\n")


def infer_time_format(
    texts: list[str], day: date
) -> tuple[int | None, bool, list[datetime | None]]:
    """Find the format in ``DATE_LAYOUTS`` that parses the most of a file's timestamps.

    Return its index (``None`` if nothing parses), whether another format parses equally many, and
    the parsed timestamps. Ties are broken by the number of timestamps that fall on ``day``.
    """
    parsed = [
        [parse_timestamp(text, date_format) for text in texts]
        for date_format in DATE_LAYOUTS
    ]
    dates = [[ts.date() for ts in timestamps if ts] for timestamps in parsed]
    best_index = max(
        range(len(dates)), key=lambda i: (len(dates[i]), dates[i].count(day))
    )
    is_tied = (
        sum(len(candidate_dates) == len(dates[best_index]) for candidate_dates in dates)
        > 1
    )
    return (
        (best_index, is_tied, parsed[best_index])
        if dates[best_index]
        else (None, False, parsed[best_index])
    )


def _read_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
    ]


def _parse_day_key(parts: list[str]) -> tuple[int, str, date] | None:
    if (
        len(parts) != 3
        or parts[0] not in ("p03", "p04")
        or not re.fullmatch("[0-9]{8}", parts[2])
    ):
        return None
    try:
        return int(parts[0][2]), parts[1], date.fromisoformat(parts[2])
    except ValueError:
        return None


def _read_zip_members(content: bytes) -> list[tuple[str, str]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = {
            name
            for name in archive.namelist()
            if name.endswith(".dat") and "/" not in name
        }
        return [(name, archive.read(name).decode()) for name in names]
    except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
        return None


def _lines(day_key: tuple, file_name: str, text: str) -> list[tuple]:
    rows = []
    for seq, line in enumerate(text.replace("\r\n", "\n").split("\n"), start=1):
        raw_ts, comma, raw_value = line.partition(",")
        if line:
            rows.append(
                (
                    *day_key,
                    file_name.removesuffix(".dat"),
                    seq,
                    parse_timestamp(raw_ts),
                    raw_value if comma else None,
                )
            )
    return rows


def parse_timestamp(text: str, date_format: str = DATE_LAYOUTS[0]) -> datetime | None:
    """Parse ``text`` as a timestamp, returning ``None`` if it is invalid or does not match the format exactly."""
    date_pattern = re.sub("[0-9]", "9", date.max.strftime(date_format))
    if not re.fullmatch(
        rf"{date_pattern}99:99:99(\.9{{1,6}})?", re.sub("[0-9]", "9", text)
    ):
        return None
    try:
        return datetime.strptime(
            text, date_format + ("%H:%M:%S.%f" if "." in text else "%H:%M:%S")
        )
    except ValueError:
        return None
