"""Distributed file listing and reading inside Spark tasks.

A plant writes one small file per sensor and day. Spark's file sources would collect the entire
listing on the driver. They also skip empty files and names that start with a dot or underscore,
which are needed here, and can't take their input paths from a join. The listing is therefore a
DataFrame, and each task opens the files in its own partition.
"""

import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession

from sojourn.operators.scaling import repartition_by_keys
from sojourn.storage import TaskFolder
from sojourn.tasks import flat_map

# Text is read in chunks of about this size, so that memory use doesn't grow with file size.
CHUNK_BYTES = 4 * 1024 * 1024

# Archives above this uncompressed size are read twice (validate, then stream) instead of buffered in memory.
HELD_ARCHIVE_BYTES = 64 * 1024 * 1024


def list_files(
    spark: SparkSession,
    root: TaskFolder,
    spread_levels: int = 0,
    wanted: Column | None = None,
) -> DataFrame:
    """Recursively list the files under ``root``, with their relative ``file_path`` and ``size_bytes``.

    Folders in the first ``spread_levels`` levels are repartitioned across tasks before they are listed.
    Entries at those levels whose ``file_path`` fails the ``wanted`` predicate are pruned and never opened.
    """

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_entry(path: str, size: int | None, is_folder: bool) -> list[tuple]:
            return root.entries(path, recursive) if is_folder else [(path, size, False)]

        return flat_map(
            entries,
            expand_entry,
            "file_path string, size_bytes long, is_folder boolean",
        )

    entries = spark.sql("SELECT '' AS file_path, 0L AS size_bytes, true AS is_folder")
    for _ in range(spread_levels):
        entries = expand_folders(entries, recursive=False)
        entries = repartition_by_keys(
            entries if wanted is None else entries.filter(wanted), "file_path"
        )
    return (
        expand_folders(entries, recursive=True)
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def read_text_chunks(stream: BinaryIO, errors: str) -> Iterator[tuple[int, str]]:
    """Yield ``(first line number, text)`` chunks of a UTF-8 stream, split at line boundaries."""
    first_line = 1
    while chunk := stream.read(CHUNK_BYTES) + stream.readline():
        yield first_line, chunk.decode("utf-8", errors)
        first_line += chunk.count(b"\n")


def read_archive_chunks(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """Yield ``(member, first line number, text, error)`` for each text chunk of a day archive's tag files.

    Any corruption yields a single row containing only the error, because a day with some of its
    sensors missing would otherwise be classified as if its data were complete.
    """
    try:
        archive = zipfile.ZipFile(stream)
        members = {
            member.filename: member
            for member in archive.infolist()
            if member.filename[1:].endswith(".dat") and "/" not in member.filename
        }
        chunks = _read_member_chunks(archive, members.values())
        if sum(member.file_size for member in members.values()) <= HELD_ARCHIVE_BYTES:
            chunks = list(chunks)
        else:
            for _ in _read_member_chunks(archive, members.values()):
                pass
    except MemoryError:
        raise
    except Exception as error:
        # Corruption raises many exception types, including OSError. Re-read the raw bytes to distinguish
        # it from a file system failure, which must fail the task so that Spark retries it.
        stream.seek(0)
        while stream.read(CHUNK_BYTES):
            pass
        chunks = [(None, None, None, f"{type(error).__name__}: {error}")]
    yield from chunks


def _read_member_chunks(
    archive: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo]
) -> Iterator[tuple]:
    for member in members:
        with archive.open(member) as stream:
            for first_line, text in read_text_chunks(stream, errors="strict"):
                yield member.filename, first_line, text, None
