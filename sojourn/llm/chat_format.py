"""Format conversations and reply trees as training texts with a loss mask, using only DataFrame operations.

Paths are found and ranked using only ids and digests (see ``reply_trees``). Message texts are then shuffled
directly to the task that renders their conversation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    first,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from sojourn.llm.chat_template import ChatTemplate
from sojourn.llm.reply_trees import select_best_paths
from sojourn.llm.turns import normalize_messages, turn_order
from sojourn.scratch import staged, written


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render one training text for each path that ``select_best_paths`` picks from a conversation's reply tree.

    Null roles and texts are treated as empty, and texts are never truncated. A null ``conv_id`` is a regular key.
    Rows are deduplicated by ``message_id`` within a conversation; on conflict, the row with the smallest parent id,
    then score, is kept. Extra columns are ignored regardless of their names. Empty input returns no rows.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.

    Returns:
        ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text, and its ``loss_spans``: the zero-based
        ``start`` and the ``length``, in code points, of the text of each turn with a trained role.
    """
    messages = normalize_messages(messages, "message_id", "parent_id", "score")
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        expr("min(struct(parent_id, score, content)) AS own")
    )
    turns = _select_best_path_turns(
        deduplicated.select("conv_id", "message_id", "own.*"), branches
    )
    # A tree may be far larger than its selected paths, so drop unused texts before partitioning by conversation.
    selected_messages = messages.dropDuplicates(["content"]).join(
        turns.select("content"), "content", "left_semi"
    )
    return _render_turns(turns, selected_messages, template)


def format_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``format_reply_trees``, for linear conversations with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row replies to the previous one in ``turn_order``, so duplicate rows are kept as separate turns. Each
    conversation becomes a single value, which must fit in one task's memory.
    """
    messages = normalize_messages(df, "turn")
    turn_number = row_number().over(
        Window.partitionBy("conv_id").orderBy(*turn_order())
    )
    numbered = messages.select("conv_id", "content", turn_number.alias("message_id"))
    turns = _select_best_path_turns(
        numbered.selectExpr(
            "*", "nullif(message_id - 1, 0) AS parent_id", "0 AS score"
        ),
        1,
    )
    return _render_turns(turns, messages, template)


def _select_best_path_turns(trees: DataFrame, branches: int) -> DataFrame:
    """Join the output of ``select_best_paths`` with each message's ``content`` digest."""
    join_key = struct("conv_id", "message_id").alias("message")
    with staged(trees) as staged_trees:
        paths = (
            select_best_paths(staged_trees, branches)
            .select("*", join_key)
            .hint("merge")
        )
        return written(
            paths.join(staged_trees.select(join_key, "content"), "message").drop(
                "message", "message_id"
            )
        )


def _render_turns(
    turns: DataFrame, messages: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render each path's turns as formatted text with loss spans.

    Texts are attached to turns with a window instead of a join, so the aggregation reuses the same shuffle.
    """
    payload = struct(
        template.head("role").alias("head"),
        template.escaped("text").alias("body"),
        col("role").isin(*template.trained_roles).alias("is_trained"),
    )
    combined = turns.unionByName(
        messages.select("conv_id", "content", payload.alias("said")),
        allowMissingColumns=True,
    )
    content_window = Window.partitionBy("conv_id", "content").orderBy("branch")
    cumulative_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (col("end") - length("said.body") - len(template.closing)).cast("int")
    span = when(
        col("said.is_trained"),
        struct(start.alias("start"), length("said.body").alias("length")),
    )
    return (
        combined.repartition("conv_id")
        .withColumn(
            "said",
            first("said").over(
                content_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("branch IS NOT NULL")
        .withColumn("turn", concat("said.head", "said.body", lit(template.closing)))
        .withColumn("end", F.sum(length("turn")).over(cumulative_window))
        .groupBy("conv_id", "branch", "path_score")
        .agg(
            sort_array(collect_list(struct("depth", "turn", span.alias("span")))).alias(
                "turns"
            )
        )
        .select(
            *("conv_id", "branch", "path_score"),
            array_join("turns.turn", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )
