"""Conversations as rows of ``conv_id``, ``turn``, ``role`` and ``text``, and the order of those rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

# A sort samples its keys, so these must be short however long a text is.
_SORT_PREFIX_LENGTH = 64


def normalize_messages(rows: DataFrame, *further: Column | str) -> DataFrame:
    """``conv_id``, any ``further`` columns, ``role`` and ``text`` with null as empty, and their ``content``.

    That is a digest, equal for the rows of one conversation in which one role says the same.
    """
    filled = rows.select(
        "conv_id",
        *further,
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    )
    content = sha2(concat(to_json(struct("conv_id", "role")), "text"), 256)
    return filled.withColumn("content", unhex(content))


def turn_order() -> list[Column]:
    """The order of ``messages_of`` a conversation: by turn, null first.

    Ties go by role, then by how the text begins and then by its digest, so the order of the input never matters.
    """
    return [
        col("turn"),
        col("role"),
        substring("text", 1, _SORT_PREFIX_LENGTH),
        col("content"),
    ]
