"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Neighbours are only aggregated with ``min`` or streamed through a join, so node degree is unbounded.
Each iteration is materialized, which truncates the query plan and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from sojourn.operators.scaling import prepare_for_skew_join
from sojourn.scratch import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column numeric edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src_col, dst_col = links.columns
    edges = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = workspace.written(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = workspace.written(_apply_small_star(_apply_large_star(edges)))
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    parent_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(parent_roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other roots to its minimum root."""
    with_min_root = edges.join(_get_min_roots(edges), "node")
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a child and a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("degree")
    )
    return degrees.filter("roots > 0 AND degree > 1").count() == 0
