"""Incrementally maintain tables from streams with late, duplicate and out-of-order rows.

Lines can arrive days late and must still be included, so a watermark could never evict streaming state.
These jobs are therefore stateless. They keep the history they need in their tables, and each micro-batch
reads only the days or runs it affects.

Every pass over a micro-batch rereads all its columns. To avoid this, one pass aggregates it to a row per file,
and steps that need only its files, days or row count use that summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from sojourn.functions.times import at_second, floor_div, second_of_day
from sojourn.functions.values import parse_number
from sojourn.operators.samples import SENSOR_DAY_KEY, is_on_day
from sojourn.operators.scaling import apply_bloom_filter, spread_by_size
from sojourn.plans.landing import LandingZone
from sojourn.plans.publishing import INTERVALS
from sojourn.plans.refresh import refresh_summaries
from sojourn.rules import Rule
from sojourn.scratch import checkpointed, scratch_scope
from sojourn.sinks.append_table import AppendTable
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import Layout
from sojourn.sources.metadata import Metadata
from sojourn.sources.raw_data import PackedRawData, TimeFormat, empty_archives
from sojourn.sources.tables import SCHEMAS
from sojourn.streaming.feeds import FILES_PER_BATCH, Progress, read_archive_stream

RECEIVED_LINES = Layout(SCHEMAS["sensor_readings"], (*SENSOR_DAY_KEY, "seq"), "log_day")
LATEST_VALUES = Layout(
    "code string, tag_id string, ts timestamp_ntz, seq bigint, raw_value string",
    ("code", "tag_id"),
    "code",
)
WINDOW_STATS = Layout(
    "code string, log_day date, tag_id string, window_start timestamp_ntz, line_count bigint, "
    "number_count bigint, min_value double, max_value double, mean_value double",
    (*SENSOR_DAY_KEY, "window_start"),
    "log_day",
)
CORRECTED_INTERVALS = Layout(
    SCHEMAS["pending_intervals"], INTERVALS.key, INTERVALS.cluster_by
)


def open_received_lines_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table that stores a stream's received lines, deduplicated and partitioned by day."""
    return AppendTable(spark, path, RECEIVED_LINES, partitioned=True)


def ingest_archives(
    spark: SparkSession,
    root: str,
    zone: LandingZone,
    progress: Progress,
    files_per_batch: int = FILES_PER_BATCH,
    time_format: TimeFormat = None,
) -> StreamingQuery:
    """Ingest archives under ``root`` into the landing zone. Corrupt archives are recorded without failing the query.

    Spark produces no rows for zero-byte files, so these are detected by a directory listing: once at startup,
    and on every micro-batch if a trigger interval is set. See ``RawData`` for ``time_format``.
    """

    def record_empty_archives() -> None:
        empty_files = checkpointed(empty_archives(spark, root))
        if not empty_files.isEmpty():
            zone.damaged_archives.insert_absent(empty_files)

    def ingest_batch(batch: DataFrame) -> None:
        empty_df = batch.limit(0).selectExpr("file_path", "'' AS file_text")
        with scratch_scope(spark):
            zone.land(PackedRawData(empty_df, batch, time_format).archive_lines())
        if progress.every:
            record_empty_archives()

    record_empty_archives()
    return progress.start(
        read_archive_stream(spark, root, files_per_batch), ingest_batch
    )


def keep_latest_values(
    readings: DataFrame, latest: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert each sensor's most recent sample into a ``LATEST_VALUES`` table."""
    return progress.start(
        readings.filter(is_on_day()),
        lambda batch: latest.upsert(batch, newest_by=["ts", "seq"]),
    )


def keep_latest_intervals(
    pending: DataFrame, intervals: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert new and corrected intervals into a ``CORRECTED_INTERVALS`` table, keeping the latest by ``sent_at``."""
    return progress.start(
        pending,
        lambda batch: intervals.upsert(batch, newest_by=["sent_at", "end_time"]),
    )


def maintain_window_stats(
    readings: DataFrame,
    received_table: AppendTable,
    stats_table: KeyedTable,
    progress: Progress,
    window_s: int = 600,
) -> StreamingQuery:
    """Maintain a ``WINDOW_STATS`` table by recomputing the windows affected by each micro-batch."""
    key = list(WINDOW_STATS.key)

    def process_batch(batch: DataFrame) -> None:
        key_ranges = received_table.layout.key_ranges(batch)
        max_lines = _estimate_max_lines(key_ranges, received_table)
        _insert_new_lines(batch, received_table, key_ranges)
        candidates = received_table.read_near(key_ranges)
        lines = apply_bloom_filter(candidates, key_ranges, SENSOR_DAY_KEY).select(
            *SENSOR_DAY_KEY, _window_start(window_s), "raw_value"
        )
        affected_windows = spread_by_size(
            batch.select(*SENSOR_DAY_KEY, _window_start(window_s)), max_lines, *key
        ).distinct()
        updated_stats = (
            spread_by_size(lines, max_lines, *key)
            .join(affected_windows.hint("shuffle_hash"), key, "left_semi")
            .withColumn("number", parse_number(col("raw_value")))
            .groupBy(key)
            .agg(
                count("*").alias("line_count"),
                count("number").alias("number_count"),
                F.min("number").alias("min_value"),
                F.max("number").alias("max_value"),
                avg("number").alias("mean_value"),
            )
        )
        stats_table.apply(updated_stats.withColumn("outcome", lit("updated")))

    return progress.start(readings.filter(is_on_day()), process_batch)


def maintain_dwell_summaries(
    readings: DataFrame,
    metadata: Metadata,
    rules: Sequence[Rule],
    received_table: AppendTable,
    summaries: KeyedTable,
    progress: Progress,
) -> StreamingQuery:
    """Incrementally refresh ``summaries`` to match the dwell report over all lines received so far."""

    def process_batch(batch: DataFrame) -> None:
        key_ranges = received_table.layout.key_ranges(batch)
        _insert_new_lines(batch, received_table, key_ranges)
        refresh_summaries(received_table, key_ranges, metadata, rules, summaries)

    return progress.start(readings.filter(is_on_day()), process_batch)


def _insert_new_lines(
    batch: DataFrame, received_table: AppendTable, key_ranges: DataFrame
) -> None:
    received_table.insert_absent(batch, drop_copies=True, ranges=key_ranges)


def _estimate_max_lines(key_ranges: DataFrame, received_table: AppendTable) -> int:
    """Return an upper bound on the line count for a micro-batch's days: incoming plus existing lines."""
    existing_rows = received_table.read_near(key_ranges).select(
        lit(1).alias("row_count")
    )
    return (
        key_ranges.select("row_count")
        .union(existing_rows)
        .agg(zeroifnull(F.sum("row_count")))
        .first()[0]
    )


def _window_start(window_s: int) -> Column:
    start_second = floor_div(second_of_day("ts"), window_s) * window_s
    return at_second("log_day", start_second).alias("window_start")
