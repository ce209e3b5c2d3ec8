"""An append-only Parquet table."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from sojourn.operators.scaling import spread_by_size
from sojourn.sinks.layout import (
    Layout,
    collect_distinct_days,
    prune_scan,
    filter_by_day_ranges,
)
from sojourn.storage import list_child_names, exists


@dataclass(frozen=True)
class AppendTable:
    """A plain Parquet directory, optionally ``partitioned`` if the layout is clustered by a date column."""

    spark: SparkSession
    path: str
    layout: Layout
    partitioned: bool = False

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table doesn't exist yet."""
        if not exists(self.spark, self.path):
            return self.layout.empty(self.spark)
        df = self.spark.read.schema(self.layout.schema).parquet(self.path)
        return df.select(self.layout.columns)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a superset of the stored rows whose ``cluster_by`` value appears in ``df``.

        In a partitioned table, files in other partitions aren't even listed, so history adds no scan cost.
        """
        cluster_column = self.layout.cluster_by
        if not self.partitioned:
            return prune_scan(self.read(), df, cluster_column)
        target_days = set(collect_distinct_days(df, cluster_column))
        return self._read_partitions(lambda day: day in target_days)

    def read_days(self, days: Sequence[range]) -> DataFrame:
        """Like ``read_near``, but select ``cluster_by`` dates by ranges of days since the Unix epoch."""
        if not self.partitioned:
            return filter_by_day_ranges(self.read(), days, self.layout.cluster_by)
        return self._read_partitions(
            lambda day: any(
                int(np.datetime64(day).astype(int)) in day_range for day_range in days
            )
        )

    def insert_absent(
        self, df: DataFrame, drop_copies: bool = False, ranges: DataFrame | None = None
    ) -> None:
        """Append the rows of ``df`` whose key isn't already in the table.

        Keys in ``df`` must be unique, except for exact duplicates when ``drop_copies`` is set. ``df`` is evaluated
        more than once, so it should be cheap to compute, unless its ``Layout.key_ranges`` are passed as ``ranges``.
        """
        df = df.select(self.layout.columns)
        existing = (
            self.layout.stored_matches(df, self.read_near, ranges)
            if exists(self.spark, self.path)
            else None
        )
        if drop_copies:
            row_count = (
                df.count()
                if ranges is None
                else ranges.agg(zeroifnull(F.sum("row_count"))).first()[0]
            )
            df = spread_by_size(df, row_count, *self.layout.key).distinct()
        if existing is not None:
            df = df.join(existing.hint("merge"), list(self.layout.key), "left_anti")
        writer = self.layout.clustered(df.select(self.layout.columns)).write.mode(
            "append"
        )
        if self.partitioned:
            writer = writer.partitionBy(self.layout.cluster_by)
        # With the default attempt id, this write would also commit partial output left by a killed write.
        attempt_id = secrets.randbits(31)
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path
        )

    def _read_partitions(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        prefix = f"{self.layout.cluster_by}="
        names = [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        partition_paths = [
            f"{self.path}/{name}"
            for name in names
            if partition_filter(name.removeprefix(prefix))
        ]
        if not partition_paths:
            return self.layout.empty(self.spark)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*partition_paths).select(self.layout.columns)
