"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import table

# Column names that operators use internally and that may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "shard",
    "row_id",
    "n_bytes",
    "size",
    "score",
    "features",
    "prediction",
    "epoch",
    "words",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "😀 ünï-cödé 字",
    "a" * 3_000,
    "ab " * 2_000,
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows, with ``CONFLICTING_COLUMNS`` appended."""
    docs = table(spark, "doc_id bigint, text string", rows).coalesce(num_partitions)
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words with two to four syllables each."""
    syllables = ["ba", "co", "di", "fé", "gu", "hi", "jo", "ka", "lu", "mö"]
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(10, vocabulary)))
        for _ in range(num_words)
    )


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    """Read ``(doc_id, text)`` pairs from the documents table in ``data_dir``, sorted by id."""
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)
