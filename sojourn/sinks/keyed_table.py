"""A merge-on-read Parquet table that supports updates and deletes by key.

Overwriting Parquet in place loses data if a job fails mid-write. Instead, every write adds a numbered
revision folder, which becomes visible only after Spark has marked it complete::

    00000001-snapshot    all rows
    00000002-changes     rows inserted, updated or deleted since the previous revision

Write cost is proportional to the rows changed, and concurrent readers are unaffected. Folders older than
the latest snapshot are no longer read; removing them is left to the owner's retention policy.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from sojourn.operators.scaling import (
    apply_bloom_filter,
    spread_by_size,
    with_bloom_match,
)
from sojourn.scratch import checkpointed
from sojourn.sinks.layout import Layout, prune_scan
from sojourn.storage import list_child_names, exists

_REVISION_NAME_PATTERN = re.compile(r"(\d{8})-(snapshot|changes)")


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. It is compacted after ``max_changes`` writes."""

    spark: SparkSession
    path: str
    layout: Layout
    max_changes: int = 100

    def read(self) -> DataFrame:
        """Return the current rows. Later writes don't affect the result."""
        return self.read_with_outcome().drop("outcome")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose ``cluster_by`` value appears in ``df``."""
        column = self.layout.cluster_by
        return (
            prune_scan(self.read(), df, column) if column in df.columns else self.read()
        )

    def read_with_outcome(self) -> DataFrame:
        """Return the current rows, each with its latest ``outcome`` since the last snapshot.

        The outcome is ``inserted``, ``updated`` or ``kept``.
        """
        snapshot_path, change_paths = self._current_folders()
        schema = self.layout.schema
        key = list(self.layout.key)
        base_df = self.layout.empty(self.spark)
        if snapshot_path:
            base_df = self.spark.read.schema(schema).parquet(snapshot_path)
        base_df = base_df.withColumn("outcome", lit("kept"))
        if not change_paths:
            return base_df

        changes = self.spark.read.schema(
            f"{schema}, outcome string, revision int"
        ).parquet(*change_paths)
        if snapshot_path:
            # Use a Bloom filter so that only rows that may have changed are shuffled for the anti join.
            flagged_df = with_bloom_match(base_df, changes, key)
            false_positives = flagged_df.filter("may_match").join(
                changes, key, "left_anti"
            )
            base_df = (
                flagged_df.filter("NOT may_match")
                .unionByName(false_positives)
                .drop("may_match")
            )
        if len(change_paths) > 1:
            latest_row = max_by(struct(*self._values, "outcome"), "revision").alias(
                "row"
            )
            changes = (
                spread_by_size(changes, changes.count(), *key)
                .groupBy(key)
                .agg(latest_row)
                .select(*key, "row.*")
            )
        return base_df.union(
            changes.filter("outcome != 'deleted'").select(base_df.columns)
        )

    def replace_all(self, df: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite the table with ``df``, which must have unique keys.

        Set ``in_ranges`` to skip the shuffle if ``df`` is already partitioned by ``Layout.in_ranges``.
        """
        self._write("snapshot", df.select(self.layout.columns), in_ranges)

    def replace(self, df: DataFrame, scope: DataFrame | Column) -> None:
        """Overwrite the rows in ``scope`` with ``df``, deleting those that are missing from ``df``.

        ``scope`` is either a predicate on key columns or a DataFrame of values for a subset of them.
        """
        if isinstance(scope, Column):
            stored_df = self.read().filter(scope)
        else:
            stored_df = self.read_near(scope).join(scope, scope.columns, "left_semi")
        self._write_differences(
            self._side_by_side(df, stored_df, "full"), "new IS DISTINCT FROM old"
        )

    def upsert(self, df: DataFrame, newest_by: Sequence[str]) -> None:
        """Upsert ``df``, keeping the row with the greatest ``newest_by`` values per key. Nulls sort lowest.

        Upserts are idempotent, and their order doesn't affect the result.
        """
        key = self.layout.key
        latest_row = max_by(struct(*self._values), struct(*newest_by)).alias("row")
        df = checkpointed(df.groupBy(*key).agg(latest_row).select(*key, "row.*"))
        new_version, old_version = (
            ", ".join(f"{side}.{name}" for name in newest_by) for side in ("new", "old")
        )
        stored_df = apply_bloom_filter(
            self.layout.stored_matches(df, self.read_near), df, key
        )
        self._write_differences(
            self._side_by_side(df, stored_df, "left"),
            f"old IS NULL OR struct({new_version}) > struct({old_version})",
        )

    def apply(self, changes: DataFrame) -> None:
        """Append ``changes`` without comparing them with the stored rows.

        Each row must have a unique key and an ``outcome``: ``deleted`` deletes the key and any other upserts it.
        """
        self._write("changes", changes.select(*self.layout.columns, "outcome"))
        if len(self._current_folders()[1]) >= self.max_changes:
            self.compact()

    def compact(self) -> None:
        """Merge all changes into a new snapshot, so that reads become a plain scan again."""
        self.replace_all(self.read())

    @property
    def _values(self) -> list[str]:
        return [name for name in self.layout.columns if name not in self.layout.key]

    def _side_by_side(self, df: DataFrame, stored_df: DataFrame, how: str) -> DataFrame:
        key = list(self.layout.key)
        values = struct(*self._values)
        new_df = df.select(*key, values.alias("new"))
        old_df = stored_df.select(*key, values.alias("old"))
        return new_df.join(old_df.hint("merge"), key, how)

    def _write_differences(self, joined_df: DataFrame, change_predicate: str) -> None:
        outcome_expr = "IF(new IS NULL, 'deleted', IF(old IS NULL, 'inserted', 'updated')) AS outcome"
        changes = joined_df.filter(change_predicate).selectExpr(
            "*", "coalesce(new, old) AS row", outcome_expr
        )
        self.apply(changes.select(*self.layout.key, "row.*", "outcome"))

    def _write(self, kind: str, df: DataFrame, in_ranges: bool = False) -> None:
        revision = 1 + max(
            (int(match[1]) for match in self._revision_names()), default=0
        )
        if kind == "changes":
            df = df.withColumn("revision", lit(revision))
        writer = (
            df.sortWithinPartitions(*self.layout.order)
            if in_ranges
            else self.layout.clustered(df)
        ).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{revision:08d}-{kind}")

    def _revision_names(self) -> list[re.Match]:
        names = sorted(list_child_names(self.spark, self.path), reverse=True)
        return [
            match for match in map(_REVISION_NAME_PATTERN.fullmatch, names) if match
        ]

    def _current_folders(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest committed snapshot, if any, and of the changes committed after it."""
        change_paths = []
        for match in self._revision_names():
            folder = f"{self.path}/{match[0]}"
            if not exists(self.spark, f"{folder}/_SUCCESS"):
                continue
            if match[2] == "snapshot":
                return folder, change_paths
            change_paths.append(folder)
        return None, change_paths
