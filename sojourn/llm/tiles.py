"""A many-to-many equi-join for keys that may be skewed on both sides.

Such a key has a small input but a large output, so adaptive query execution does not split it. Instead, its
cross product is split into tiles, which are distributed over a task count that scales with the number of pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from sojourn.scratch import Workspace, estimate_partition_count

TILE_ROWS = 128
PAIRS_PER_TASK = 50_000_000


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], scratch: Workspace
) -> DataFrame:
    """Inner join two DataFrames on ``keys``. Both should be cheap to read. Filter the result before writing it."""
    keys = list(keys)
    tagged_keys = left.selectExpr(*keys, "1 AS lefts", "0 AS rights").union(
        right.selectExpr(*keys, "0", "1")
    )
    key_counts = tagged_keys.groupBy(keys).agg(
        F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights")
    )
    key_counts = scratch.written(key_counts.filter("lefts > 0 AND rights > 0"))
    n_pairs = key_counts.selectExpr("zeroifnull(sum(double(lefts) * rights))").first()[
        0
    ]
    tile_keys = [*keys, "lefts", "rights"]
    n_partitions = estimate_partition_count(
        left.sparkSession, int(n_pairs), PAIRS_PER_TASK
    )

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        """Hash each row to one salt bucket on its own side and replicate it to every bucket on the other side."""
        n_buckets = {
            side: ceil(col(side) / TILE_ROWS) for side in (this_side, other_side)
        }
        return (
            df.join(key_counts.hint("merge"), keys)
            .withColumn(this_side, pmod(xxhash64(*df.columns), n_buckets[this_side]))
            .withColumn(
                other_side, explode(sequence(lit(0), n_buckets[other_side] - 1))
            )
            .repartition(n_partitions, *tile_keys)
        )

    joined = assign_tiles(left, "lefts", "rights").join(
        assign_tiles(right, "rights", "lefts").hint("merge"), tile_keys
    )
    return joined.drop("lefts", "rights")
