"""Export one Parquet file per run and day, for tools that need a wide table of only that day's signals.

    <folder>/<run_id>/<yyyy-MM-dd>.parquet

Each file has one row per second, sorted by time. The first column is ``TIME_COLUMN``, and the others use the
exact signal names. Schemas vary between files, so tasks write them directly instead of using Spark's writer.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sojourn.functions.times import HOUR_S
from sojourn.operators.scaling import repartition_by_keys
from sojourn.operators.timeline import RUN_DAY_KEY
from sojourn.scratch import written
from sojourn.signals import STATE_SIGNALS
from sojourn.sources.file_tasks import list_files
from sojourn.storage import TaskFolder, get_hadoop_path

# Cannot collide with a signal name, because normalized catalog names contain no spaces.
TIME_COLUMN = "plant time"

_SPANS_SCHEMA = (
    "run_id bigint, signal_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "num_value double, state_value string"
)


def write_frame_files(spans: DataFrame, folder: str) -> DataFrame:
    """Write ``build_signal_spans`` output as per-second rows and return each file's ``file_path`` and ``seconds``."""
    spark = spans.sparkSession
    file_system, hadoop_path = get_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    root = TaskFolder.at(spark, folder)

    def write_day_file(day_spans: pa.Table) -> pa.Table:
        path = f"{day_spans['run_id'][0]}/{day_spans['log_day'][0]}.parquet"
        hourly_frames = _iter_hourly_frames(day_spans)
        first_frame = next(hourly_frames)
        with root.create(path) as stream, pq.ParquetWriter(
            stream, first_frame.schema
        ) as writer:
            writer.write_table(first_frame)
            for frame in hourly_frames:
                writer.write_table(frame)
        seconds = (
            pc.max(day_spans["last_second"]).as_py()
            - pc.min(day_spans["second"]).as_py()
            + 1
        )
        return pa.table({"file_path": [path], "seconds": [seconds]})

    spans_by_day = repartition_by_keys(spans.drop("code"), *RUN_DAY_KEY).groupBy(
        *RUN_DAY_KEY
    )
    return written(
        spans_by_day.applyInArrow(write_day_file, "file_path string, seconds long")
    )


def read_frame_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read frame files as maximal constant-value spans per file and signal, using null-safe equality."""
    root = TaskFolder.at(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with root.open(path) as stream:
                yield from _read_spans(
                    pq.ParquetFile(stream), int(path.partition("/")[0])
                )

    paths = list_files(spark, root, 1).filter(
        col("file_path").rlike(r"\A-?\d+/[^/]+\.parquet\z")
    )
    return repartition_by_keys(paths, "file_path").mapInArrow(
        read_partition, _SPANS_SCHEMA
    )


def _iter_hourly_frames(spans: pa.Table) -> Iterator[pa.Table]:
    """Expand one day's spans into a wide per-second table, yielding one hour at a time."""
    spans = spans.sort_by([("signal_name", "ascending"), ("second", "ascending")])
    encoded_names = pc.run_end_encode(spans["signal_name"].combine_chunks())
    starts = spans["second"].to_numpy()
    signal_offsets = list(
        zip(
            encoded_names.values.to_pylist(),
            pairwise([0, *encoded_names.run_ends.to_pylist()]),
        )
    )
    midnight = np.datetime64(spans["log_day"][0].as_py(), "s")
    end = pc.max(spans["last_second"]).as_py() + 1
    for hour_start in range(starts.min(), end, HOUR_S):
        seconds = np.arange(hour_start, min(hour_start + HOUR_S, end))
        frame = {TIME_COLUMN: (midnight + seconds).astype("datetime64[us]")}
        for name, (start_index, stop_index) in signal_offsets:
            span_indices = (
                start_index
                + np.searchsorted(starts[start_index:stop_index], seconds, "right")
                - 1
            )
            frame[name] = spans[
                "state_value" if name in STATE_SIGNALS else "num_value"
            ].take(span_indices)
        yield pa.table(frame)


def _read_spans(parquet_file: pq.ParquetFile, run_id: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans of one signal column at a time, reading by index because names may contain dots."""
    timestamps = parquet_file.reader.read_column(0).combine_chunks()
    for column_index, name in enumerate(parquet_file.schema_arrow.names[1:], start=1):
        values = parquet_file.reader.read_column(column_index).combine_chunks()
        previous, current = values[:-1], values[1:]
        is_unchanged = pc.coalesce(
            pc.equal(previous, current), pc.and_(previous.is_null(), current.is_null())
        )
        boundaries = np.flatnonzero(
            np.concatenate(
                [[True], ~is_unchanged.to_numpy(zero_copy_only=False), [True]]
            )
        )
        span_count = len(boundaries) - 1
        spans = {
            "run_id": np.full(span_count, run_id),
            "signal_name": pa.repeat(name, span_count),
            "start_time": timestamps.take(boundaries[:-1]),
            "end_time": timestamps.take(boundaries[1:] - 1),
            "num_value": pa.nulls(span_count, pa.float64()),
            "state_value": pa.nulls(span_count, pa.string()),
        }
        spans["state_value" if name in STATE_SIGNALS else "num_value"] = values.take(
            boundaries[:-1]
        )
        yield pa.record_batch(spans)
