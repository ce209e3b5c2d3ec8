"""Raw sensor data: a folder of text files or a ZIP archive per unit and day.

``sojourn.functions.paths`` describes the layout. Each line of a file is ``<time>,<value>``. Callers
prune the ``files`` and ``archives`` listings with ordinary filters and joins before reading, so
unneeded files are never opened.
"""

import io
import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    split,
    substring_index,
)

from sojourn.functions.paths import (
    ARCHIVE_PATTERN,
    DAY_KEY,
    IN_DAY_FOLDER_PATTERN,
    TAG_FILE_PATTERN,
    parse_day_key,
    matches_layout,
    is_before,
    tag_id_of,
)
from sojourn.functions.values import parse_timestamp
from sojourn.operators.scaling import repartition_by_keys
from sojourn.scratch import checkpointed, written
from sojourn.sources.file_tasks import read_archive_chunks, list_files, read_text_chunks
from sojourn.sources.time_formats import LINE_END, TimeFormats
from sojourn.storage import TaskFolder
from sojourn.tasks import flat_map

logger = logging.getLogger(__name__)

LINE_COLUMNS = (*DAY_KEY, "tag_id", "seq", "ts", "raw_value")

TimeFormat = str | TimeFormats | None

# Text chunks split at line boundaries. For files outside an archive, ``member`` equals ``file_path``.
_CHUNK_SCHEMA = (
    "file_path string, member string, first_line long, text string, error string"
)


class RawData(ABC):
    """Base class for reading day folders and day archives, independent of how they are stored.

    Attributes:
        files: ``file_path`` and ``size_bytes`` of all non-archive files, even those that don't match the layout.
        archives: ``file_path`` and ``size_bytes`` of the archives.
        time_format: the Spark datetime pattern of the logged timestamps, if not the default. With
            ``TimeFormats`` it is inferred per file, lines also get ``format_no`` and ``ambiguous`` columns,
            and files with an uncertain format are reported in the log.
    """

    files: DataFrame
    archives: DataFrame
    time_format: TimeFormat

    def tag_files(self) -> DataFrame:
        """Return the ``files`` that match the layout, with their plant, unit, day and ``tag_id``."""
        files = _filter_by_layout(self.files, TAG_FILE_PATTERN)
        return files.withColumn("tag_id", tag_id_of(col("file_path")))

    def day_archives(self) -> DataFrame:
        """Return the ``archives`` that match the layout, with their plant, unit and day."""
        return _filter_by_layout(self.archives, ARCHIVE_PATTERN)

    def day_folders(self) -> DataFrame:
        """Return the plant, unit and day of every day folder that contains a file of any kind."""
        return (
            _filter_by_layout(self.files, IN_DAY_FOLDER_PATTERN)
            .select(*DAY_KEY)
            .distinct()
        )

    def logged_days(self) -> DataFrame:
        """Return every combination of plant, unit and day that has a folder or an archive."""
        return self.day_folders().union(self.day_archives().select(*DAY_KEY)).distinct()

    def unshadowed_archives(self) -> DataFrame:
        """Return the ``day_archives`` of days without a folder. If both exist, the folder takes precedence."""
        return self.day_archives().join(self.day_folders(), list(DAY_KEY), "left_anti")

    def file_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read the non-empty lines of ``files``, defaulting to all ``tag_files``.

        The result has ``LINE_COLUMNS``, ``source_kind``, ``file_path`` and the raw ``line``. ``seq`` is
        the line number. ``ts`` is null if it can't be parsed, and ``raw_value`` is null if there is no comma.
        """
        return self._lines(self.tag_files() if files is None else files)

    def archive_lines(self, archives: DataFrame | None = None) -> DataFrame:
        """Read the lines of ``archives`` like ``file_lines``, defaulting to all ``day_archives``.

        A corrupt archive doesn't fail the read. It produces a single row with an ``error`` instead
        of its lines; see ``filter_readable_lines`` and ``get_archive_errors``.
        """
        return self._lines(self.day_archives() if archives is None else archives)

    def all_lines(self) -> DataFrame:
        """Read all ``file_lines`` and ``archive_lines``, without deduplicating days that are stored in both."""
        return self._lines(self.tag_files(), self.day_archives())

    def day_lines(
        self, days: DataFrame | Column | None = None, tags: DataFrame | None = None
    ) -> DataFrame:
        """Read each day's lines from its folder, falling back to its archive if it has no folder.

        Args:
            days: the days to read, as a DataFrame of or a predicate on ``plant_no``, ``code`` and ``log_day``.
            tags: open only the files with these ``tag_id`` values. Archives are always extracted in full.
        """
        files = self.tag_files()
        archives = self.unshadowed_archives()
        if isinstance(days, Column):
            files = files.filter(days)
            archives = archives.filter(days)
        elif days is not None:
            files = files.join(days, days.columns, "left_semi")
            archives = archives.join(days, days.columns, "left_semi")
        if tags is not None:
            files = files.join(tags, "tag_id", "left_semi")
        return self._lines(files, archives)

    def file_formats(self, formats: TimeFormats | None = None) -> DataFrame:
        """Return ``Vote.per_file`` for all files and archives, defaulting to the configured candidate formats."""
        formats = formats or (
            self.time_format
            if isinstance(self.time_format, TimeFormats)
            else TimeFormats()
        )
        return formats.vote(
            _with_key_columns(self._chunks(self.tag_files(), self.day_archives())),
            keep_text=False,
        ).per_file()

    def _lines(self, *listings: DataFrame) -> DataFrame:
        chunks = _with_key_columns(self._chunks(*listings))
        formats = self.time_format
        if not isinstance(formats, TimeFormats):
            return _split_lines(chunks, partial(parse_timestamp, time_format=formats))
        vote = formats.vote(chunks)
        vote.warn_of_doubts()
        return _split_lines(vote.with_winners(), vote.parse, "format_no", "ambiguous")

    @abstractmethod
    def _chunks(self, *listings: DataFrame) -> DataFrame:
        """Read the given subsets of ``files`` and ``archives`` as text chunks with ``_CHUNK_SCHEMA``."""


class RawTree(RawData):
    """Raw data stored as files under ``root``. The directory tree is listed once, on construction.

    Days before ``since`` are pruned without listing their folders.
    """

    BYTES_PER_TASK = 64 * 1024 * 1024
    FILES_PER_TASK = 2_000

    def __init__(
        self,
        spark: SparkSession,
        root: str | TaskFolder,
        time_format: TimeFormat = None,
        since: date | None = None,
    ):
        self.time_format = time_format
        self._root = TaskFolder.at(spark, root)
        self._parallelism = spark.sparkContext.defaultParallelism
        path_filter = None if since is None else ~is_before(col("file_path"), since)
        listing = checkpointed(list_files(spark, self._root, len(DAY_KEY), path_filter))
        is_archive = col("file_path").rlike(r"\A(?:[^/]*/){0,2}[^/]*\.zip\z")
        self.files = listing.filter(~is_archive)
        self.archives = listing.filter(is_archive)

    def _chunks(self, *listings: DataFrame) -> DataFrame:
        """Read files and archives together, deriving the task count from their number and total size.

        Chunks of files that are too large for one task are repartitioned before parsing.
        """
        listing = checkpointed(
            reduce(
                DataFrame.union,
                (df.select("file_path", "size_bytes") for df in listings),
            )
        )
        is_large = col("size_bytes") > self.BYTES_PER_TASK
        file_count, total_bytes, any_large = listing.agg(
            count("*"), F.sum("size_bytes"), bool_or(is_large)
        ).first()
        task_count = math.ceil(
            file_count / self.FILES_PER_TASK + (total_bytes or 0) / self.BYTES_PER_TASK
        )
        root = self._root

        def read_file(path: str) -> Iterator[tuple]:
            with root.open(path) as stream:
                if path.endswith(".zip"):
                    yield from ((path, *chunk) for chunk in read_archive_chunks(stream))
                else:
                    yield from (
                        (path, path, *chunk, None)
                        for chunk in read_text_chunks(stream, errors="replace")
                    )

        def read_chunks(files: DataFrame) -> DataFrame:
            paths = files.select("file_path").repartition(
                max(task_count, self._parallelism), "file_path"
            )
            return flat_map(paths, read_file, _CHUNK_SCHEMA)

        if not any_large:
            return read_chunks(listing)
        return read_chunks(listing.filter(~is_large)).union(
            repartition_by_keys(read_chunks(listing.filter(is_large)), "text")
        )


class PackedRawData(RawData):
    """Raw data stored in two tables keyed by ``file_path``, one with ``file_text`` and one with ``zip_bytes``."""

    def __init__(
        self,
        tag_files: DataFrame,
        day_archives: DataFrame,
        time_format: TimeFormat = None,
    ):
        self.time_format = time_format
        self.files = tag_files.selectExpr(
            "*", "bigint(octet_length(file_text)) AS size_bytes"
        )
        self.archives = day_archives.selectExpr(
            "*", "bigint(octet_length(zip_bytes)) AS size_bytes"
        )

    def _chunks(self, *listings: DataFrame) -> DataFrame:
        def unzip(path: str, content: bytes) -> Iterator[tuple]:
            return (
                (path, *chunk) for chunk in read_archive_chunks(io.BytesIO(content))
            )

        def read_chunks(listing: DataFrame) -> DataFrame:
            if "zip_bytes" in listing.columns:
                return flat_map(
                    listing.select("file_path", "zip_bytes"), unzip, _CHUNK_SCHEMA
                )
            return listing.selectExpr(
                "file_path",
                "file_path AS member",
                "1L AS first_line",
                "file_text AS text",
                "string(NULL) AS error",
            )

        return reduce(DataFrame.union, map(read_chunks, listings))


def filter_readable_lines(lines: DataFrame) -> DataFrame:
    """Remove the error rows of corrupt archives from ``lines``."""
    return lines.filter("error IS NULL").drop("error")


def get_archive_errors(lines: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``error`` of each corrupt archive encountered while reading ``lines``."""
    return lines.filter("error IS NOT NULL").select("file_path", "error")


def log_archive_errors(lines: DataFrame) -> None:
    """Log the number of corrupt archives, if any, with one example."""
    error_count, example = (
        get_archive_errors(lines).selectExpr("count(*)", "min(struct(*))").first()
    )
    if error_count:
        logger.warning(
            "Skipped %d unreadable archives, such as %s (%s)", error_count, *example
        )


def materialize_readable_lines(
    lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Materialize ``columns`` of the readable lines and log any archive errors. Each file is read once."""
    lines = written(
        lines.selectExpr(
            *columns, "IF(error IS NULL, NULL, file_path) AS file_path", "error"
        )
    )
    log_archive_errors(lines)
    return filter_readable_lines(lines).select(*columns)


def empty_archives(spark: SparkSession, root: str | TaskFolder) -> DataFrame:
    """List the zero-byte day archives under ``root``, with the same schema as ``get_archive_errors``."""
    path = col("file_path")
    is_archive_or_ancestor = path.rlike(ARCHIVE_PATTERN) | path.rlike(
        r"\A[^/]*(?:/[^/]*)?\z"
    )
    listing = list_files(
        spark, TaskFolder.at(spark, root), len(DAY_KEY), is_archive_or_ancestor
    )
    empty_files = listing.filter(
        matches_layout(path, ARCHIVE_PATTERN) & (col("size_bytes") == 0)
    )
    return empty_files.select("file_path", lit("The file is empty.").alias("error"))


def _filter_by_layout(listing: DataFrame, pattern: str) -> DataFrame:
    path = col("file_path")
    return listing.filter(matches_layout(path, pattern)).withColumns(
        parse_day_key(path)
    )


def _with_key_columns(chunks: DataFrame) -> DataFrame:
    source_kind = expr("IF(member = file_path, 'folder', 'zip')")
    columns = {
        **parse_day_key(col("file_path")),
        "tag_id": tag_id_of(col("member")),
        "source_kind": source_kind,
    }
    return chunks.withColumns(columns)


def _split_lines(
    chunks: DataFrame, parse_time: Callable[[Column], Column], *extra_columns: str
) -> DataFrame:
    line = col("line")
    return (
        chunks.select(
            "*", posexplode_outer(split("text", LINE_END)).alias("offset", "line")
        )
        .filter("line != '' OR error IS NOT NULL")
        .select(
            *DAY_KEY,
            "tag_id",
            expr("first_line + offset AS seq"),
            parse_time(substring_index(line, ",", 1)).alias("ts"),
            expr("substring(line, nullif(instr(line, ','), 0) + 1) AS raw_value"),
            "source_kind",
            "file_path",
            "line",
            "error",
            *extra_columns,
        )
    )
