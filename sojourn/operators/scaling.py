"""Joins and window operations for data that is skewed toward one unit, sensor or rule."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from sojourn.functions.times import floor_div
from sojourn.scratch import MAX_PARTITIONS, checkpointed, get_shuffle_partitions

# Target task size. A chain of sorts over this many narrow rows needs a few hundred megabytes.
ROWS_PER_TASK = 250_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**20


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the measured size of a checkpointed table is within the session's broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
            0
        ]
        <= threshold
    )


def choose_join_strategy(lookup: DataFrame) -> str:
    """Return the join hint for a checkpointed lookup table: broadcast if it fits, otherwise shuffle hash.

    Spark's own estimate is based on file sizes, and sensor data compresses so well that Spark may
    broadcast the samples rather than the lookup table.
    """
    return "broadcast" if fits_broadcast(lookup) else "shuffle_hash"


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint ``lookup`` and apply the ``choose_join_strategy`` hint. For skewed keys, use ``join_lookup``."""
    lookup = checkpointed(lookup)
    return lookup.hint(choose_join_strategy(lookup))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one row per key.

    The table is broadcast if it ``fits_broadcast``. Otherwise the join keys are salted with ``salt``, such
    as the hour, and each lookup row is replicated for every salt value that occurs with its key.
    """
    lookup = checkpointed(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    salted = rows.withColumn("salt", xxhash64(salt))
    replicated_lookup = (
        salted.select(*keys, "salt")
        .distinct()
        .join(lookup.hint("shuffle_hash"), list(keys))
    )
    return salted.join(
        replicated_lookup.hint("shuffle_hash"), [*keys, "salt"], how
    ).drop("salt")


def join_lookup_partitioned(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Like ``join_lookup``, but partition the result by ``keys`` and a ``part`` column using ``spread_by_size``.

    ``rows`` is shuffled only once, whether or not the lookup table can be broadcast.
    """
    lookup = checkpointed(lookup)
    partition_keys = [*keys, "part"]
    if fits_broadcast(lookup):
        return spread_by_size(
            rows.join(broadcast(lookup), list(keys)), row_count, *partition_keys
        )
    replicated_lookup = (
        rows.select(partition_keys)
        .distinct()
        .join(lookup.hint("shuffle_hash"), list(keys))
    )
    rows, replicated_lookup = (
        spread_by_size(df, row_count, *partition_keys)
        for df in (rows, replicated_lookup)
    )
    return rows.join(replicated_lookup.hint("shuffle_hash"), partition_keys)


def with_bloom_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``may_match``, which is true if a row's ``keys`` occur in ``lookup``, with occasional false positives.

    Uses a single-hash Bloom filter that is small enough to broadcast even when ``lookup`` is not, which
    avoids shuffling ``rows``. The false positive rate grows with the number of keys in ``lookup``.
    """

    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(
            *[df[key].try_cast(rows.schema[key].dataType) for key in keys]
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return (
            pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS)).alias("sieve_word"),
            bit_mask,
        )

    word_index, bit_mask = get_word_and_mask(lookup)
    bloom_filter = lookup.groupBy(word_index).agg(bit_or(bit_mask).alias("sieve_bits"))
    word_index, bit_mask = get_word_and_mask(rows)
    return (
        rows.select("*", word_index, bit_mask.alias("sieve_bit"))
        .join(broadcast(bloom_filter), "sieve_word", "left")
        .select(
            *rows.columns,
            F.expr("((sieve_bits & sieve_bit) != 0) IS TRUE AS may_match"),
        )
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` occur in ``lookup``, plus any false positives. See ``with_bloom_match``."""
    return with_bloom_match(rows, lookup, keys).filter("may_match").drop("may_match")


def hash_salt(column: str, num_buckets: int = 1_024) -> Column:
    """Build a salt for ``join_lookup`` by hashing a column that varies within a key."""
    return pmod(xxhash64(column), lit(num_buckets))


def prepare_for_skew_join(aggregated: DataFrame, *keys: str) -> DataFrame:
    """Prepare a DataFrame aggregated by ``keys`` to be joined back to potentially skewed rows.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a
    shuffle. Recomputing the keys hides this side's existing partitioning, which forces that shuffle.
    """
    return aggregated.withColumns({key: greatest(key, key) for key in keys})


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that multiplies rows.

    The explicit partition count stops AQE from coalescing the partitions while they are still small.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def spread_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that each task gets about ``ROWS_PER_TASK`` of the ``row_count`` rows.

    AQE sizes partitions by compressed bytes and never adds partitions. Sensor rows need about 20 times
    that much memory in a sort, and a task holds one copy for each sort in its stage.
    """
    return rows.repartition(estimate_task_count(rows.sparkSession, row_count), *keys)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that targets ``ROWS_PER_TASK`` rows per task, with at least one task per core."""
    return max(
        min(-(-row_count // ROWS_PER_TASK), MAX_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )


def with_balanced_blocks(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into similarly sized blocks and add a ``block`` ID that increases with ``order_by``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across later passes.
    """
    return checkpointed(
        rows.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add the running sum of each of ``exprs`` per key, without processing an entire key in one task.

    ``rows`` must have a ``block`` column that increases with ``order_by``. Each block is summed
    independently and then offset by the totals of the preceding blocks.
    """
    return _with_running_aggregate(
        rows,
        keys,
        order_by,
        exprs,
        F.sum,
        lambda block_sum, offset: block_sum + zeroifnull(offset),
    )


def with_running_maxima(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Like ``with_running_sums``, but add the running maximum, ignoring nulls."""
    return _with_running_aggregate(rows, keys, order_by, exprs, F.max, greatest)


def with_positions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    blocks = with_balanced_blocks(rows, [*keys, *order_by])
    return with_running_sums(blocks, keys, order_by, position=lit(1)).drop("block")


def with_overlapping_blocks(
    rows: DataFrame, position: str, block_size: int, behind: int, ahead: int = 0
) -> DataFrame:
    """Split a long series into overlapping blocks for a window that looks ``behind`` and ``ahead``.

    Rows near a boundary are duplicated into the adjacent block with ``is_own`` set to false. Partition
    the window by ``block``, then filter on ``is_own``.
    """
    position_col = col(position)
    blocks = sequence(
        floor_div(position_col - ahead, block_size),
        floor_div(position_col + behind, block_size),
    )
    return rows.withColumn("block", explode(blocks)).withColumn(
        "is_own", col("block") == floor_div(position_col, block_size)
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_key = [*keys, "block"]
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_aggregates = (
        rows.groupBy(block_key)
        .agg(*[aggregate(expr).alias(name) for name, expr in exprs.items()])
        .select(
            *block_key,
            *[aggregate(name).over(prior_blocks_window).alias(name) for name in exprs],
        )
    )
    return rows.join(prior_aggregates.hint("shuffle_hash"), block_key).withColumns(
        {
            name: combine(aggregate(expr).over(running_window), col(name))
            for name, expr in exprs.items()
        }
    )
