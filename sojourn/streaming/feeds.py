"""Reading watched folders as streams, and running a job over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sojourn.sources.tables import SCHEMAS
from sojourn.storage import qualify_path

FILES_PER_BATCH = 10_000

# Boolean column that identifies closing markers (see ``sojourn.streaming.closing``).
CLOSES_DAY = "closes_day"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    Attributes:
        path: the checkpoint directory. Must be unique to this query and on storage shared by all executors.
        every: the trigger interval, such as ``"1 minute"``. By default the query processes all available
            data and then stops, which suits a scheduled job.
    """

    path: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch. A batch may be replayed after a failure."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
            .outputMode(output_mode)
            .option("checkpointLocation", self.path)
            .trigger(**trigger)
            .start()
        )


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``source_dir``, oldest first, using the schema of ``table``.

    If ``files_per_batch`` is None, each micro-batch reads all available files.
    """
    return _read_parquet_stream(spark, source_dir, SCHEMAS[table], files_per_batch)


def read_frame_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream one-second frames as ``read_table_stream`` does, including any closing markers."""
    return _read_parquet_stream(
        spark,
        source_dir,
        f"{SCHEMAS['signal_frames']}, {CLOSES_DAY} boolean",
        files_per_batch,
    )


def read_archive_stream(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ZIP archives under ``root`` as ``file_path`` (relative to ``root``) and ``zip_bytes``.

    Each file is read only once, so it must be fully written before it appears under its final name.
    """
    prefix = f"{qualify_path(spark, root).rstrip('/')}/"
    return (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="*.zip",
            maxFilesPerTrigger=files_per_batch,
        )
        # A copied archive may keep its original modification time and would otherwise be skipped as too old.
        .option("maxFileAge", "36500d")
        .load(root)
        .selectExpr(
            f"substring(path, {len(prefix) + 1}) AS file_path", "content AS zip_bytes"
        )
    )


def _read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(source_dir)
