"""Select the top-scoring root-to-leaf paths of reply trees using only iterative DataFrame self-joins.

This uses binary lifting: self-joining the parent table gives the grandparent table, and each further self-join
doubles the distance. The number of joins is logarithmic in tree depth, and each join only involves messages
that are deep enough. These *jump tables* are used to traverse from every leaf to its root and sum the path
score. Each path stays a single row until ranking, and only the selected paths expand to one row per message.

Replies are only streamed through joins and a top-k, so skew toward one tree or parent message is safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    nanvl,
    row_number,
    struct,
    when,
    zeroifnull,
)

from sojourn.scratch import Workspace, workspace, written

# A jump table is broadcast only if its actual row count is within this limit.
MAX_BROADCAST_JUMP_ROWS = 100_000


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` paths of each conversation, ranked by total ``score``.

    Ties are broken by longer path, then by smaller leaf id. A message whose parent is null or missing is a
    root. Messages in a reply cycle, and their descendants, are excluded.

    Args:
        messages: one row per ``conv_id`` and ``message_id``, with ``parent_id`` and ``score``. A null score is 0.

    Returns:
        ``conv_id``, ``message_id``, the 1-based ``branch``, its ``path_score`` and the message's 0-based ``depth``.
    """
    parent = when(isnotnull("parent_id"), _node_key("parent_id"))
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0)))
    with workspace(messages.sparkSession) as scratch:
        nodes = messages.select(
            _node_key("message_id").alias("node"),
            parent.alias("above"),
            score.alias("score"),
        )
        nodes = scratch.written(nodes).hint("merge")
        *jump_tables, cyclic_nodes = _build_jump_tables(nodes, scratch)
        leaves = nodes.join(
            nodes.selectExpr("above AS node").distinct(), "node", "anti"
        ).join(cyclic_nodes, "node", "anti")

        paths = leaves.selectExpr(
            "node AS leaf", "node", "score AS path_score", "0L AS depth"
        )
        for level, jumps in reversed(list(enumerate(jump_tables))):
            paths = paths.join(jumps, "node", "left").selectExpr(
                "leaf",
                "coalesce(above, node) AS node",
                "path_score + zeroifnull(gain) AS path_score",
                f"depth + if(above IS NULL, 0, {1 << level}) AS depth",
            )

        rank_window = Window.partitionBy("leaf.conv_id").orderBy(
            desc("path_score"), desc("depth"), "leaf"
        )
        top_paths = paths.withColumn("branch", row_number().over(rank_window)).filter(
            col("branch") <= branches
        )
        path_nodes = scratch.written(
            top_paths.selectExpr("leaf AS node", "branch", "path_score", "depth")
        )
        for level, jumps in reversed(list(enumerate(jump_tables))):
            stack_expr = (
                f"stack(2, node, depth, above, depth - {1 << level}) AS (node, depth)"
            )
            path_nodes = (
                path_nodes.join(jumps, "node", "left")
                .selectExpr("branch", "path_score", stack_expr)
                .filter("depth >= 0")
            )
        return written(path_nodes.select("node.*", "branch", "path_score", "depth"))


def _node_key(id_col: str) -> Column:
    """Build a node's join key. Wrapping the ids in a struct makes the join null-safe."""
    return struct("conv_id", col(id_col).alias("message_id"))


def _build_jump_tables(nodes: DataFrame, scratch: Workspace) -> list[DataFrame]:
    """Map each ``node`` to its ancestor (``above``) 1, 2, 4, ... levels up and the score ``gain`` along the way.

    Each table is smaller than the previous one as long as any node in the previous one reaches a root. So the
    last table, the first that is empty or does not shrink, holds exactly the messages that never reach a root.
    """
    jumps = scratch.written(
        nodes.drop("score").join(
            nodes.selectExpr("node AS above", "score AS gain"), "above"
        )
    )
    jump_tables = [jumps]
    row_counts = [None, jumps.count()]
    while row_counts[-1] not in (0, row_counts[-2]):
        next_hop = jumps.selectExpr(
            "node AS above", "above AS top", "gain AS more"
        ).hint("merge")
        jumps = scratch.written(
            jumps.join(next_hop, "above").selectExpr(
                "node", "top AS above", "gain + more AS gain"
            )
        )
        jump_tables.append(jumps)
        row_counts.append(jumps.count())
    return [
        df.hint("broadcast" if count <= MAX_BROADCAST_JUMP_ROWS else "merge")
        for df, count in zip(jump_tables, row_counts[1:])
    ]
