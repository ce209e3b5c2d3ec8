"""Group each unit's correlated sensors to find duplicates, mislabelled tags and possible substitutes.

Samples are downsampled to five-minute medians. Each unit's sensors are hashed into tiles and its history is
split into time blocks. A task compares two tiles over one block, using a small matrix with a row per sensor,
and emits pairwise co-moments that Spark aggregates across blocks. Task size is therefore independent of
both the number of sensors and the length of the history.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_distinct, expr, median

from sojourn.functions.times import epoch_second, floor_div
from sojourn.operators.scaling import join_lookup, repartition_by_keys
from sojourn.scratch import checkpointed

SENSORS_PER_TILE = 32
WINDOWS_PER_BLOCK = 8_192

_SENSOR_KEY = ["code", "tag_id"]
_MOMENT_COLUMNS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")


def group_correlated_sensors(
    samples: DataFrame,
    window_s: int = 300,
    min_windows: int = 10,
    min_correlation: float = 0.95,
) -> DataFrame:
    """Return each sensor with its group's smallest tag id (``group_tag``) and the ``group_size``.

    Two sensors of a unit share an edge if they overlap in at least ``min_windows`` windows, neither is
    constant over the overlap, and the correlation of their medians is at least ``min_correlation``.
    Groups are the connected components of this graph.
    """
    medians = checkpointed(
        samples.filter("num_value IS NOT NULL")
        .groupBy(*_SENSOR_KEY, floor_div(epoch_second("ts"), window_s).alias("window"))
        .agg(median("num_value").alias("median"))
    )
    pairs = _compute_correlations(_compute_block_moments(medians))
    edges = pairs.filter(
        (col("n") >= min_windows) & col("correlation").between(min_correlation, 2)
    )
    self_loops = medians.selectExpr(*_SENSOR_KEY, "tag_id AS leader")
    groups = find_sensor_components(
        self_loops.union(edges.select(self_loops.columns))
    ).withColumnRenamed("leader", "group_tag")
    sizes = groups.groupBy("code", "group_tag").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, ["code", "group_tag"]).select(
        *_SENSOR_KEY, "group_tag", "group_size"
    )


def find_sensor_components(edges: DataFrame) -> DataFrame:
    """Return one row per sensor, with the smallest tag in its connected component as ``leader``.

    Every sensor must have a row whose ``leader`` is itself or a smaller tag. Each iteration points both
    endpoints of an edge to the smallest leader of either, which halves path lengths.
    """
    while True:
        edges = checkpointed(edges.distinct())
        min_leaders = edges.groupBy(_SENSOR_KEY).agg(F.min("leader").alias("best"))
        labelled = edges.join(min_leaders, _SENSOR_KEY).join(
            min_leaders.toDF("code", "leader", "next_best"), ["code", "leader"]
        )
        if labelled.filter("leader != best OR leader != next_best").isEmpty():
            return edges
        edges = labelled.selectExpr(
            "code",
            "explode(array(tag_id, leader, best, next_best)) AS tag_id",
            "least(best, next_best) AS leader",
        )


def _compute_block_moments(medians: DataFrame) -> DataFrame:
    """Compute per-block ``_MOMENT_COLUMNS`` over each sensor pair's shared windows. ``leader`` is the smaller tag."""
    tile_counts = medians.groupBy("code").agg(
        ceil(count_distinct("tag_id") / SENSORS_PER_TILE).alias("tiles")
    )
    blocks = medians.withColumn("block", floor_div("window", WINDOWS_PER_BLOCK))
    task_rows = (
        join_lookup(blocks, tile_counts, ["code"], col("block"))
        .selectExpr(
            "*",
            "pmod(hash(tag_id), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .selectExpr(
            *blocks.columns,
            "own",
            "other",
            "least(own, other) * tiles + greatest(own, other) AS task",
        )
    )
    task_key = ["code", "block", "task"]
    schema = ", ".join(
        [
            "code string, tag_id string, leader string",
            *[f"{name} double" for name in _MOMENT_COLUMNS],
        ]
    )
    return (
        repartition_by_keys(task_rows, *task_key)
        .groupBy(task_key)
        .applyInArrow(_compute_tile_moments, schema)
    )


def _compute_tile_moments(rows: pa.Table) -> pa.Table:
    tag_ids, first_idx, sensor_idx = np.unique(
        rows["tag_id"].to_numpy(), return_index=True, return_inverse=True
    )
    windows, window_idx = np.unique(rows["window"].to_numpy(), return_inverse=True)
    series = np.full((len(tag_ids), len(windows)), np.nan)
    series[sensor_idx, window_idx] = rows["median"].to_numpy()

    sensor_tile, paired_tile = (
        rows[name].to_numpy()[first_idx] for name in ("own", "other")
    )
    sensors, leaders = np.nonzero(np.tril(paired_tile[:, None] == sensor_tile, -1))
    chunks = np.array_split(
        np.arange(len(sensors)), len(sensors) * len(windows) // 1_000_000 + 1
    )
    moments = np.hstack(
        [
            _compute_moments(series[sensors[chunk]], series[leaders[chunk]])
            for chunk in chunks
        ]
    )
    key_columns = {
        "code": pa.repeat(rows["code"][0], len(sensors)),
        "tag_id": pa.array(tag_ids[sensors], pa.string()),
        "leader": pa.array(tag_ids[leaders], pa.string()),
    }
    return pa.table(key_columns | dict(zip(_MOMENT_COLUMNS, moments))).filter(
        pa.array(moments[0] > 0)
    )


def _compute_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute row-wise ``_MOMENT_COLUMNS`` for ``x`` and ``y``, skipping positions where either is NaN."""
    is_valid = ~np.isnan(x) & ~np.isnan(y)
    count = is_valid.sum(axis=1)

    def mean_centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the first valid value beforehand so that a constant series becomes exactly zero.
        first = np.take_along_axis(values, is_valid.argmax(axis=1)[:, None], axis=1)
        shifted = np.where(is_valid, values - first, 0)
        offset = shifted.sum(axis=1) / np.maximum(count, 1)
        return first[:, 0] + offset, np.where(is_valid, shifted - offset[:, None], 0)

    with np.errstate(all="ignore"):
        (mean_x, x), (mean_y, y) = mean_centre(x), mean_centre(y)
        return np.array(
            [
                count,
                mean_x,
                mean_y,
                (x * x).sum(axis=1),
                (y * y).sum(axis=1),
                (x * y).sum(axis=1),
            ]
        )


def _compute_correlations(moments: DataFrame) -> DataFrame:
    """Return each pair's window count ``n`` and Pearson ``correlation`` (null if either sensor is constant).

    Combines the within-block co-moments with those of the block means around the overall means. The minimum
    block mean is subtracted first, so that a constant sensor has exactly zero variance.
    """
    pair_key = [*_SENSOR_KEY, "leader"]
    pair_window = Window.partitionBy(pair_key)
    n = col("n")
    shifted = moments.withColumns(
        {v: col(f"mean_{v}") - F.min(f"mean_{v}").over(pair_window) for v in "xy"}
    )
    centred = shifted.withColumns(
        {
            v: col(v) - F.sum(n * col(v)).over(pair_window) / F.sum(n).over(pair_window)
            for v in "xy"
        }
    )
    denominator_sql = "sqrt(sum(xx + n * x * x)) * sqrt(sum(yy + n * y * y))"
    return centred.groupBy(pair_key).agg(
        F.sum(n).alias("n"),
        expr(f"try_divide(sum(xy + n * x * y), {denominator_sql}) AS correlation"),
    )
