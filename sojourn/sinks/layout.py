"""Output table layouts and scan pruning helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count
from pyspark.sql.types import DateType, StructType

from sojourn.operators.scaling import (
    fits_broadcast,
    apply_bloom_filter,
    estimate_task_count,
)
from sojourn.scratch import checkpointed

# Date ranges up to this length are filtered with an IN list; longer ones use BETWEEN.
MAX_IN_LIST_DAYS = 31


@dataclass(frozen=True)
class Layout:
    """Schema, primary key and physical sort order of a table.

    Attributes:
        schema: the schema as a DDL string.
        key: the primary key columns. They are never null.
        cluster_by: the key column that rows are clustered by. A write compares incoming rows only
            with stored rows that have nearby values in this column.
    """

    schema: str
    key: tuple[str, ...]
    cluster_by: str

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def order(self) -> list[str]:
        """The key columns in storage sort order."""
        return list(dict.fromkeys([self.cluster_by, *self.key]))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
        return spark.createDataFrame([], self.schema).limit(0)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster and sort ``df`` for writing. Rebalancing coalesces small partitions and splits large ones."""
        return df.hint("rebalance", self.cluster_by).sortWithinPartitions(*self.order)

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` by the sort order, so that grouping by key and writing share one shuffle.

        ``df`` is counted and sampled first, so it should be cheap to read.
        """
        return df.repartitionByRange(
            estimate_task_count(df.sparkSession, df.count()), *self.order
        )

    def key_ranges(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` in one pass by all but the last key column, giving one row per file or other group.

        Each row has the ``low`` and ``high`` value of the last key column and the group's ``row_count``.
        """
        *key_prefix, range_column = self.key
        aggregates = (
            F.min(range_column).alias("low"),
            F.max(range_column).alias("high"),
            count("*").alias("row_count"),
        )
        return checkpointed(df.groupBy(key_prefix).agg(*aggregates))

    def stored_matches(
        self,
        df: DataFrame,
        read_near: Callable[[DataFrame], DataFrame],
        ranges: DataFrame | None = None,
    ) -> DataFrame:
        """Return a superset of the stored rows whose key appears in ``df``, using a table's ``read_near``.

        For a small write, the keys are summarized as ranges, such as the line numbers per file. Stored
        rows outside them are filtered out during the scan, so the table is never shuffled. For a larger
        write, a Bloom filter still drops most of the files, or other key groups, that are absent from ``df``.
        Pass ``ranges`` to reuse a precomputed ``key_ranges`` result.
        """
        *key_prefix, range_column = self.key
        if self.cluster_by not in key_prefix:
            return read_near(df)
        ranges = (self.key_ranges(df) if ranges is None else ranges).drop("row_count")
        stored_df = read_near(ranges)
        if not fits_broadcast(ranges):
            return apply_bloom_filter(stored_df, ranges, key_prefix)
        in_range_df = stored_df.join(broadcast(ranges), key_prefix).filter(
            f"{range_column} BETWEEN low AND high"
        )
        return in_range_df.select(stored_df.columns)


def prune_scan(stored_df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Filter ``stored_df`` with a literal predicate so that the scan can skip data ``lookup_df`` can't match.

    Date columns are filtered by the distinct dates in ``lookup_df``, and other types by its min/max range.
    """
    if isinstance(lookup_df.schema[column].dataType, DateType):
        date_literals = ", ".join(
            f"DATE '{day}'" for day in collect_distinct_days(lookup_df, column)
        )
        return stored_df.filter(
            f"{column} IN ({date_literals})" if date_literals else "false"
        )
    min_value, max_value = lookup_df.agg(F.min(column), F.max(column)).first()
    return stored_df.filter(col(column).between(min_value, max_value))


def filter_by_day_ranges(
    stored_df: DataFrame, day_ranges: Sequence[range], column: str = "log_day"
) -> DataFrame:
    """Filter ``stored_df`` to ranges of epoch days, using a literal predicate that can be pushed down to the scan.

    All short ranges are combined into one IN list, so each row needs one lookup instead of a comparison per range.
    """
    predicates, in_list_days = [], []
    for day_range in day_ranges:
        if len(day_range) > MAX_IN_LIST_DAYS:
            predicates.append(
                f"{column} BETWEEN date_from_unix_date({day_range[0]}) AND date_from_unix_date({day_range[-1]})"
            )
        else:
            in_list_days += [f"date_from_unix_date({day})" for day in day_range]
    if in_list_days:
        predicates.append(f"{column} IN ({', '.join(in_list_days)})")
    return stored_df.filter(" OR ".join(predicates) or "false")


def collect_distinct_days(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct dates in ``column`` as sorted strings. Dates have low cardinality, so the list is small."""
    return sorted(df.agg(collect_set(column).cast("array<string>")).first()[0])
