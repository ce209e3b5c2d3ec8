"""Split a corpus into size-bounded shards that multiple passes can read without shuffling text.

Deduplication and encoding follow the same pattern: each shard emits a small summary, such as hashes or its
distinct words, and is later joined with the results. Shards are written once, bucketed, to the shared
directory. Only the results are shuffled back, and a retried task reads exactly the same rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    octet_length,
    shiftright,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from sojourn.llm.arrays import sizes_to_offsets
from sojourn.scratch import bucketed, estimate_partition_count

SHARD_BYTES = 8 * 1024 * 1024

# A pass over the shards runs one task per bucket, so the bucket count scales with corpus size.
SHARDS_PER_BUCKET = 16

# Fixed overhead added to each row's text size, which also bounds the number of rows per shard.
ROW_BYTES = 512

# A row id packs three bit fields: input partition, shard within the partition and row within the shard.
FIELD_BITS = 20


def shard_of(row_id: str) -> Column:
    """Extract the ``shard`` from a row id."""
    return shiftright(row_id, FIELD_BITS).alias("shard")


def filter_by_row_ids(table: DataFrame, row_ids: DataFrame) -> DataFrame:
    """Filter a table bucketed by shard to the ids in the single-column ``row_ids``. Only the ids are shuffled."""
    ids_by_shard = (
        row_ids.toDF("row_id")
        .groupBy(shard_of("row_id"))
        .agg(collect_set("row_id").alias("wanted"))
    )
    return (
        table.join(ids_by_shard.hint("shuffle_hash"), "shard")
        .filter("array_contains(wanted, row_id)")
        .drop("wanted")
    )


def sort_by_row_id(shard: pa.Table) -> pa.Table:
    """Return the shard sorted by ascending ``row_id``."""
    is_sorted = (np.diff(shard["row_id"].to_numpy()) > 0).all()
    return shard if is_sorted else shard.sort_by("row_id")


@dataclass(frozen=True)
class Sharding:
    """A plan for splitting rows into shards, based on the row count and total UTF-8 text size."""

    rows: int
    text_bytes: int
    shard_bytes: int

    def __post_init__(self) -> None:
        if not 0 < self.shard_bytes <= ROW_BYTES << FIELD_BITS:
            raise ValueError(
                f"shard_bytes must be from 1 to {ROW_BYTES << FIELD_BITS}."
            )

    @classmethod
    def measure(cls, df: DataFrame, shard_bytes: int) -> "Sharding":
        """Compute the sharding plan for ``df`` in one pass over its ``text`` column."""
        return cls(
            *df.agg(count("*"), zeroifnull(F.sum(octet_length("text")))).first(),
            shard_bytes,
        )

    @property
    def shards(self) -> int:
        """The estimated number of shards."""
        return (self.text_bytes + ROW_BYTES * self.rows) // self.shard_bytes + 1

    def tasks(self, df: DataFrame) -> int:
        """Return the number of buckets, and therefore tasks per pass, for the Spark session of ``df``."""
        return estimate_partition_count(df.sparkSession, self.shards, SHARDS_PER_BUCKET)

    def bucketed(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Write a DataFrame that already has a ``shard`` column, using the same bucketing as the shards."""
        return bucketed(df, "shard", path, self.tasks(df))

    def store(self, df: DataFrame, path: str | None = None) -> DataFrame:
        """Write ``df``, adding the ``text`` size ``n_bytes``, a monotonically increasing ``row_id`` and ``shard``.

        Each partition is split locally. A shard exceeds ``shard_bytes`` by at most the size of its last text.
        """
        df = df.withColumn("n_bytes", zeroifnull(octet_length("text")).cast("long"))
        shard_bytes = self.shard_bytes

        def assign_row_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard = TaskContext.get().partitionId() << FIELD_BITS
            total_bytes = 0
            for batch in batches:
                offsets = total_bytes + sizes_to_offsets(
                    batch["n_bytes"].to_numpy() + ROW_BYTES
                )
                shard, offset_in_shard = np.divmod(offsets[:-1], shard_bytes)
                total_bytes = offsets[-1]
                row_ids = (
                    first_shard + shard
                ) << FIELD_BITS | offset_in_shard // ROW_BYTES
                yield batch.append_column("row_id", pa.array(row_ids))

        with_row_ids = df.mapInArrow(
            assign_row_ids, StructType([*df.schema, StructField("row_id", LongType())])
        )
        return self.bucketed(with_row_ids.select("*", shard_of("row_id")), path)

    def store_sorted(
        self, df: DataFrame, order_cols: list[Column | str], path: str | None = None
    ) -> DataFrame:
        """Like ``store``, but assign row ids in ``order_cols`` order. Tied rows can be split across tasks."""
        partitioned = df.withColumn("origin", spark_partition_id())
        partitioned = partitioned.repartitionByRange(
            self.tasks(df), *order_cols, "origin"
        ).drop("origin")
        return self.store(partitioned.sortWithinPartitions(*order_cols), path)


@dataclass(frozen=True)
class Shards:
    """Documents with a ``shard`` and a ``row_id``, which is unique even when ``doc_id`` is not.

    Attributes:
        table: the stored rows. Columns other than ``doc_id`` and ``text`` have positional aliases.
        names: a (stored name, original name) pair for each document column.
    """

    table: DataFrame
    names: tuple[tuple[str, str], ...]
    sharding: Sharding

    @classmethod
    def of(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> "Shards":
        """Shard ``docs`` and write them to a new ``path``, by default in the shared directory."""
        stored_names = [
            name if name in ("doc_id", "text") else f"other_{i}"
            for i, name in enumerate(docs.columns)
        ]
        renamed = docs.toDF(*stored_names)
        sharding = Sharding.measure(renamed, shard_bytes)
        return cls(
            sharding.store(renamed, path),
            tuple(zip(stored_names, docs.columns)),
            sharding,
        )

    def column(self, name: str) -> Column:
        """Return a document column from ``table``, aliased to its original name."""
        return col({original: stored for stored, original in self.names}[name]).alias(
            name
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard.

        It receives ``shard``, ``row_id``, ``doc_id`` and ``text``, sorted by row id. Null text becomes empty.
        """
        return (
            self._texts()
            .groupBy("shard")
            .applyInArrow(lambda shard: _apply_and_release_memory(func, shard), schema)
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
        *extra_cols: str,
    ) -> DataFrame:
        """Like ``map``, but include the stored ``extra_cols`` and cogroup with ``side_input`` by ``shard``."""
        cogrouped = (
            self._texts(*extra_cols)
            .groupBy("shard")
            .cogroup(side_input.groupBy("shard"))
        )
        return cogrouped.applyInArrow(
            lambda shard, side_rows: _apply_and_release_memory(func, shard, side_rows),
            schema,
        )

    def without(self, dropped: DataFrame) -> DataFrame:
        """Return the documents with their original columns, excluding rows whose ``row_id`` is in ``dropped``."""
        ids_by_shard = dropped.groupBy(shard_of("row_id")).agg(
            collect_list("row_id").alias("dropped")
        )
        return (
            self.table.join(ids_by_shard.hint("shuffle_hash"), "shard", "left")
            .filter("dropped IS NULL OR NOT array_contains(dropped, row_id)")
            .select(*[col(stored).alias(name) for stored, name in self.names])
        )

    def _texts(self, *extra_cols: str) -> DataFrame:
        return self.table.selectExpr(
            "shard",
            "row_id",
            "bigint(doc_id) AS doc_id",
            "coalesce(text, '') AS text",
            *extra_cols,
        )


def _apply_and_release_memory(
    func: Callable[..., pa.Table], shard: pa.Table, *side_inputs: pa.Table
) -> pa.Table:
    """Apply ``func`` to the sorted shard, then release memory that Arrow would hold for the worker's lifetime."""
    result = func(sort_by_row_id(shard), *side_inputs)
    pa.default_memory_pool().release_unused()
    return result
