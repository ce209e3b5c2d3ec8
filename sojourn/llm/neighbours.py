"""Pair each document with its neighbour by id, without a single-partition sort of the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc_nulls_first,
    expr,
    get,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from sojourn.functions.literals import typed_literal
from sojourn.scratch import get_shuffle_partitions


def with_next_document(docs: DataFrame) -> DataFrame:
    """Add ``next``, the row with the next smaller ``doc_id``. The smallest id wraps around to the largest.

    Rows are range-partitioned by id in a single shuffle, and the row with the largest id in each range is
    replicated to the next range. Each input row produces one output row. Ties on id are ordered arbitrarily.
    A row with a null id is paired with an arbitrary other row, or with null if all ids are null.
    """
    num_ranges = 8 * get_shuffle_partitions(docs.sparkSession)
    quantiles = typed_literal(
        [i / num_ranges for i in range(1, num_ranges)], "array<double>"
    )
    boundaries = (
        docs.agg(
            percentile_approx("doc_id", quantiles, max(num_ranges, 1_000))
        ).first()[0]
        or []
    )
    max_ids = (
        docs.groupBy(_count_smaller_ids(boundaries))
        .agg(F.max("doc_id").alias("top"))
        .filter("top IS NOT NULL")
    )
    max_ids = sorted(row.top for row in max_ids.collect())

    rows = docs.select(
        struct("*").alias("row"), _count_smaller_ids(max_ids).alias("home")
    )
    is_range_max = col("row.doc_id") == get(
        typed_literal(max_ids, "array<long>"), "home"
    )
    primary_range = expr("struct(home AS range, false AS visits)")
    replica_range = expr(
        f"struct((home + 1) % {len(max_ids) or 1} AS range, true AS visits)"
    )
    rows = rows.select(
        "row",
        inline(
            when(is_range_max, array(primary_range, replica_range)).otherwise(
                array(primary_range)
            )
        ),
    )
    descending_window = Window.partitionBy("range").orderBy(
        "visits", desc_nulls_first("row.doc_id")
    )
    return (
        rows.withColumn("next", lead("row").over(descending_window))
        .filter("NOT visits")
        .select("row.*", "next")
    )


def _count_smaller_ids(sorted_ids: list[int]) -> Column:
    """Count the values in ``sorted_ids`` that are less than ``doc_id``, using binary search."""
    steps = typed_literal(
        [1 << bit for bit in reversed(range(len(sorted_ids).bit_length()))],
        "array<int>",
    )
    id_array = typed_literal(sorted_ids, "array<long>")
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(id_array, count + step - 1) < col("doc_id"), count + step
        ).otherwise(count),
    )
