"""Estimate control limits and thresholds from a signal's value distribution.

Sensors have a finite resolution, so both jobs first aggregate their input to a count per distinct value
and then work on that much smaller table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    min_by,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn.functions.values import nan_to_null
from sojourn.operators.scaling import (
    join_lookup,
    choose_join_strategy,
    prepare_lookup,
    with_balanced_blocks,
    with_running_sums,
)
from sojourn.scratch import checkpointed

VALUES_PER_TASK = 100_000

_SENSOR_KEY = ["code", "tag_id"]
_CLIPPED_SCHEMA = (
    "code string, tag_id string, rounds int, kept_count long, dropped_count long, "
    "mean_value double, deviation double"
)

# Relative tolerance within which split scores count as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12


def compute_control_limits(
    samples: DataFrame,
    num_stddevs: float = 3,
    max_passes: int = 10,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute per-sensor limits at ``num_stddevs`` standard deviations from the mean, after sigma clipping.

    Each pass drops values more than ``tolerance`` outside the current limits; ``rounds`` counts the passes
    that dropped any. Each sensor is processed in a single task unless it has too many distinct values.
    """
    counts = checkpointed(
        samples.where("num_value IS NOT NULL")
        .groupBy(*_SENSOR_KEY, "num_value")
        .count()
    )
    cardinalities = counts.groupBy(_SENSOR_KEY).count()
    high_cardinality_keys = checkpointed(
        cardinalities.where(col("count") > VALUES_PER_TASK).select(_SENSOR_KEY)
    )
    clipper = _SigmaClipper(num_stddevs, tolerance, max_passes)
    if high_cardinality_keys.isEmpty():
        clipped = clipper.within_tasks(counts)
    else:
        high_cardinality_keys = high_cardinality_keys.hint(
            choose_join_strategy(high_cardinality_keys)
        )
        clipped = clipper.within_tasks(
            counts.join(high_cardinality_keys, _SENSOR_KEY, "left_anti")
        ).union(
            clipper.across_tasks(
                counts.join(high_cardinality_keys, _SENSOR_KEY, "left_semi")
            )
        )
    mean = col("mean_value")
    margin = col("deviation") * num_stddevs
    return clipped.withColumns(
        {"lower_limit": mean - margin, "upper_limit": mean + margin}
    ).drop("deviation")


def find_idle_load_threshold(frames: DataFrame) -> DataFrame:
    """Split each unit's current readings into idle and load clusters, minimising within-cluster variance.

    One-dimensional k-means with k=2 can be solved exactly by scoring every split between distinct values
    using running sums. ``amp_limit`` is the midpoint of the two cluster means.
    """
    values = frames.select("code", nan_to_null("current_amp").alias("value")).dropna()
    counts = with_balanced_blocks(
        values.groupBy("code", "value").count(), ["code", "value"]
    )
    row_count = col("count")
    weighted_value = col("count") * col("value")
    totals = counts.groupBy("code").agg(
        F.sum(row_count).alias("all_rows"), F.sum(weighted_value).alias("all_sum")
    )
    running_sums = with_running_sums(
        counts, ["code"], ["value"], idle_rows=row_count, idle_sum=weighted_value
    )
    splits = (
        join_lookup(running_sums, totals, ["code"], col("block"))
        .where("idle_rows < all_rows")
        .selectExpr(
            "code",
            "block",
            "idle_rows",
            "all_rows - idle_rows AS load_rows",
            "idle_sum / idle_rows AS idle_mean",
            "try_divide(all_sum - idle_sum, all_rows - idle_rows) AS load_mean",
        )
        .selectExpr(
            "*", "pow(load_mean - idle_mean, 2) * idle_rows * load_rows AS score"
        )
    )
    for partition_keys in (["code", "block"], ["code"]):
        best_score = F.max("score").over(Window.partitionBy(partition_keys))
        splits = splits.withColumn(
            "is_best", col("score") >= best_score * (1 - _TIE_TOLERANCE)
        ).where("is_best")
    return (
        splits.groupBy("code")
        .agg(
            F.min(struct("idle_rows", "load_rows", "idle_mean", "load_mean")).alias(
                "cut"
            )
        )
        .selectExpr("code", "cut.*", "(cut.idle_mean + cut.load_mean) / 2 AS amp_limit")
    )


@dataclass(frozen=True)
class _SigmaClipper:
    """Sigma clipping over value counts, with equivalent task-local and distributed implementations."""

    deviations: float
    slack: float
    max_passes: int

    def within_tasks(self, counts: DataFrame) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_CLIPPED_SCHEMA))

        def clip_sensors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for codes, tag_ids, pairs in (batch.columns for batch in batches):
                values, weights = (
                    column.to_numpy() for column in pairs.values.flatten()
                )
                stats = [
                    self._clip(values[a:b], weights[a:b])
                    for a, b in pairwise(pairs.offsets.to_numpy())
                ]
                yield pa.record_batch(
                    [codes, tag_ids, *map(list, zip(*stats))], schema=schema
                )

        sensors = counts.groupBy(_SENSOR_KEY).agg(
            sort_array(collect_list(struct("num_value", "count")))
        )
        return sensors.toDF(*_SENSOR_KEY, "pairs").mapInArrow(
            clip_sensors, _CLIPPED_SCHEMA
        )

    def _clip(self, values: np.ndarray, weights: np.ndarray) -> tuple:
        total_count = weights.sum()
        for passes in range(self.max_passes + 1):
            probabilities = weights / weights.sum()
            mean = probabilities @ values
            stddev = np.sqrt(probabilities @ (values - mean) ** 2)
            is_outlier = np.abs(values - mean) > self.deviations * stddev + self.slack
            if passes == self.max_passes or not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
        return passes, weights.sum(), total_count - weights.sum(), mean, stddev

    def across_tasks(self, counts: DataFrame) -> DataFrame:
        residual = col("num_value") - col("mean_value")
        is_outlier = F.abs(residual) > self.deviations * col("deviation") + self.slack
        stats_by_pass = []
        while True:
            means = counts.groupBy(_SENSOR_KEY).agg(
                F.sum("count").alias("size"),
                expr("sum(count * num_value) / sum(count) AS mean_value"),
            )
            stats = checkpointed(
                counts.join(prepare_lookup(means), _SENSOR_KEY)
                .groupBy(*means.columns)
                .agg(
                    sqrt(F.sum(col("count") * residual**2) / col("size")).alias(
                        "deviation"
                    )
                )
            )
            stats_by_pass.append(stats)
            counts_with_stats = counts.join(
                stats.hint(choose_join_strategy(stats)), _SENSOR_KEY
            )
            if (
                len(stats_by_pass) > self.max_passes
                or counts_with_stats.where(is_outlier).isEmpty()
            ):
                break
            counts = checkpointed(
                counts_with_stats.where(~is_outlier).select(counts.columns)
            )
        return (
            reduce(DataFrame.union, stats_by_pass)
            .groupBy(_SENSOR_KEY)
            .agg(
                (count_distinct("size") - 1).cast("int"),
                F.min("size"),
                F.max("size") - F.min("size"),
                min_by("mean_value", "size"),
                min_by("deviation", "size"),
            )
        )
