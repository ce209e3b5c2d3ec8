"""Distributed k-nearest-neighbour search over run profiles, without an all-pairs comparison.

A k-d tree partitions the profile space into cells, one level per Spark pass, until every cell is small. Each
run first searches its own cell to get an upper bound on the distance to its neighbours. It then searches only
the other cells that intersect that radius, so no closer neighbour is missed. The tree is stored as one
DataFrame per level and is never collected in full.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    get,
    lit,
    size,
)

from sojourn.learning.profiles import profiles_to_matrix
from sojourn.operators.scaling import hash_salt, join_lookup, repartition_by_keys
from sojourn.scratch import checkpointed, written

CELL_RUNS = 1_024

# A cell with more query runs than this is searched by several tasks, with its members replicated to each.
SEEKERS_PER_TASK = 65_536

# Maximum number of distances a task holds in memory at once.
_MAX_DISTANCES_PER_BATCH = 1 << 22


def find_nearest_runs(
    profiles: DataFrame, count: int = 5, stretch: float = 1.0
) -> DataFrame:
    """Return each run's ``count`` nearest neighbours: ``place`` (rank), ``other_run_id`` and Euclidean ``distance``.

    The search is exact by default. ``stretch`` is the approximation factor: above 1, fewer cells are
    searched, and each distance is at most ``stretch`` times the true distance at that rank.

    Duplicate profiles are common, especially among runs with a single condition. Only a few representatives
    per profile are searched, and the remaining duplicates use them as neighbours at distance 0.
    """
    profiles = checkpointed(profiles)
    row_number = F.row_number().over(Window.partitionBy("profile").orderBy("run_id"))
    representatives = checkpointed(
        profiles.withColumn("turn", row_number).filter(col("turn") <= count + 1)
    )
    duplicate_groups = (
        representatives.groupBy("profile")
        .agg(collect_list("run_id").alias("others"))
        .filter(size("others") > count)
    )
    duplicate_pairs = join_lookup(
        profiles, duplicate_groups, ["profile"], hash_salt("run_id")
    ).selectExpr("run_id", "explode(others) AS other_run_id", "0D AS distance")

    members, levels = _build_kd_tree(representatives)
    same_cell_matches = checkpointed(_search_cells(members, members, count))
    radius = coalesce(get("distances", count - 1), lit(math.inf)) / stretch
    queries = _find_cells_within_radius(
        same_cell_matches.select("run_id", "profile", radius.alias("radius")), levels
    )
    candidate_pairs = same_cell_matches.union(
        _search_cells(queries, members, count)
    ).selectExpr(
        "run_id", "inline(arrays_zip(others, distances)) AS (other_run_id, distance)"
    )

    distance_window = Window.partitionBy("run_id").orderBy("distance", "other_run_id")
    return (
        candidate_pairs.union(duplicate_pairs)
        .filter("run_id != other_run_id")
        .select(
            "run_id",
            dense_rank().over(distance_window).alias("place"),
            "other_run_id",
            "distance",
        )
        .filter(col("place") <= count)
        .distinct()
    )


def _build_kd_tree(runs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build a k-d tree and return the runs with their leaf ``cell``, plus the splits at each level.

    A cell's ID is its path from the root. Oversized cells are split at the mean of their highest-variance
    ``axis``. Profiles are sparse, so the median would often equal the minimum.
    """
    members = runs.selectExpr("run_id", "profile", "'' AS cell")
    levels = []
    axes = range(runs.agg(coalesce(F.max(size("profile")), lit(1))).first()[0])
    axis_sql = ", ".join(
        f"IF(min({v}) < max({v}), struct(var_pop({v}) AS spread, {axis} AS axis, "
        f"IF(avg({v}) < max({v}), greatest(avg({v}), min({v})), min({v})) AS cut), NULL)"
        for axis in axes
        for v in [f"profile[{axis}]"]
    )
    while True:
        cells = members.groupBy("cell").agg(
            expr(f"IF(count(*) > {CELL_RUNS}, array_max(array({axis_sql})), NULL) s")
        )
        splits = checkpointed(
            cells.filter("s IS NOT NULL").select("cell", "s.axis", "s.cut")
        )
        if splits.isEmpty():
            return members, levels
        levels.append(splits)
        branch_sql = "CASE WHEN axis IS NULL THEN '' WHEN profile[axis] > cut THEN '1' ELSE '0' END"
        members_with_splits = join_lookup(
            members, splits, ["cell"], hash_salt("run_id"), "left"
        )
        members = written(
            members_with_splits.selectExpr(
                "run_id", "profile", f"cell || {branch_sql} AS cell"
            )
        )


def _find_cells_within_radius(
    runs: DataFrame, levels: Sequence[DataFrame]
) -> DataFrame:
    """Pair each run with every ``cell`` that intersects its search ``radius``, excluding its own.

    The tree is traversed level by level. ``gaps`` holds the per-axis distances from a run to a cell.
    """
    frontier = runs.selectExpr(
        "*", "'' AS cell", "transform(profile, share -> 0D) AS gaps", "true AS is_home"
    )
    for splits in levels:
        children = (
            join_lookup(frontier, splits, ["cell"], hash_salt("run_id"), "left")
            .selectExpr(
                "*", "explode(IF(axis IS NULL, array(''), array('0', '1'))) AS side"
            )
            .selectExpr(
                "*", "side IN ('', IF(profile[axis] > cut, '1', '0')) AS is_inside"
            )
            .selectExpr(
                *runs.columns,
                "cell || side AS cell",
                "IF(is_inside, gaps, transform(gaps, (gap, a) -> IF(a = axis, profile[a] - cut, gap))) AS gaps",
                "is_home AND is_inside AS is_home",
            )
        )
        frontier = written(
            children.filter(
                "sqrt(aggregate(gaps, 0D, (sum, gap) -> sum + gap * gap)) < radius"
            )
        )
    return frontier.filter("NOT is_home").select("run_id", "profile", "cell")


def _search_cells(queries: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """For each query run and cell, return the nearest cell members (``others``) and their ``distances``."""

    def search_cell(table: pa.Table) -> pa.Table:
        cell_queries = table.filter(table["seeks"])
        candidates = table.filter(~table["seeks"].to_numpy())
        candidates = candidates.sort_by("run_id")
        ids = [[]] * len(cell_queries)
        distances = [[]] * len(cell_queries)
        if len(cell_queries) and len(candidates):
            ids, distances = zip(*_find_k_nearest(cell_queries, candidates, count))
        return (
            cell_queries.select(["run_id", "profile"])
            .append_column("others", pa.array(ids, pa.list_(pa.int64())))
            .append_column("distances", pa.array(distances, pa.list_(pa.float64())))
        )

    hot_cells = (
        queries.groupBy("cell")
        .agg(ceil(F.count("*") / SEEKERS_PER_TASK).alias("parts"))
        .filter("parts > 1")
    )
    df = queries.withColumn("seeks", lit(True)).union(
        members.withColumn("seeks", lit(False))
    )
    salts_sql = "IF(seeks, array(pmod(xxhash64(run_id), nvl(parts, 1))), sequence(0, nvl(parts, 1) - 1))"
    df = join_lookup(df, hot_cells, ["cell"], hash_salt("run_id"), "left")
    df = df.withColumn("part", explode(expr(salts_sql)))
    schema = "run_id long, profile array<double>, others array<long>, distances array<double>"
    return (
        repartition_by_keys(df, "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(search_cell, schema)
    )


def _find_k_nearest(
    queries: pa.Table, members: pa.Table, count: int
) -> Iterator[tuple]:
    """Yield the IDs and distances of each query run's nearest ``members``, in ascending distance order."""
    query_ids = queries["run_id"].to_numpy()
    query_points = profiles_to_matrix(queries["profile"].combine_chunks())
    member_ids = members["run_id"].to_numpy()
    member_points = profiles_to_matrix(members["profile"].combine_chunks())
    squared_norms = (member_points**2).sum(axis=1)
    top_k = min(count + 1, len(members))
    batch_size = max(_MAX_DISTANCES_PER_BATCH // len(members), 1)
    for start in range(0, len(queries), batch_size):
        batch = query_points[start : start + batch_size]
        top_indices = (squared_norms - 2 * batch @ member_points.T).argpartition(
            top_k - 1, axis=1
        )[:, :top_k]
        distances = np.linalg.norm(batch[:, None] - member_points[top_indices], axis=2)
        for query_id, neighbour_ids, neighbour_distances in zip(
            query_ids[start:], member_ids[top_indices], distances
        ):
            order = neighbour_distances.argsort()
            order = order[neighbour_ids[order] != query_id][:count]
            yield neighbour_ids[order], neighbour_distances[order]
