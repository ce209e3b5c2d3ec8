"""Exact deduplication that shuffles only the texts that are likely duplicates.

Shards exchange Golomb-coded fingerprints and use duplicate bitmaps to identify candidate texts (see
``census``). Each shard then emits one representative per candidate text, and representatives are compared
byte for byte. A hash collision adds a little shuffle traffic but never merges different texts, and even a
text with a billion duplicates is shuffled as one representative per shard.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from sojourn.llm.arrays import WHITE_SPACE
from sojourn.llm.census import CountLookup, map_with_global_counts
from sojourn.llm.shards import SHARD_BYTES, Shards
from sojourn.operators.scaling import prepare_for_skew_join
from sojourn.scratch import Workspace, workspace, written

_CANDIDATE_SCHEMA = (
    "row_id long, doc_id long, n_chars int, text_sha256 string, "
    "specimen_id long, specimen binary, copies long"
)


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: bytes = WHITE_SPACE, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after removing the ASCII characters in ``ignored_chars``.

    Each group keeps the longest original text, in code points, with ties going to the smallest ``doc_id``
    (nulls last). Null text is treated as empty, so it matches whitespace-only text. Repeated rows are ordinary
    duplicates, and only one of them is kept. Texts are compared in full. Other columns are ignored regardless
    of name. Empty input returns no rows.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``,
        ``kept`` and ``text_sha256``, the digest of the text without the ignored characters.
    """
    with workspace(docs.sparkSession) as scratch:
        shards = Shards.of(
            docs.select("doc_id", "text"), scratch.new_path(), shard_bytes
        )
        return written(_group_duplicates(shards, ignored_chars, scratch).drop("row_id"))


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: bytes = WHITE_SPACE, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    shards = Shards.of(docs, shard_bytes=shard_bytes)
    with workspace(docs.sparkSession) as scratch:
        duplicates = _group_duplicates(shards, ignored_chars, scratch).filter(
            "NOT kept"
        )
        return shards.without(written(duplicates.select("row_id")))


def _group_duplicates(
    shards: Shards, ignored_chars: bytes, scratch: Workspace
) -> DataFrame:
    def compute_fingerprints(shard: pa.Table) -> np.ndarray:
        return _fingerprints(_sha256_digests(_normalised(shard, ignored_chars)))

    def find_candidates(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        return _find_shard_duplicates(shard, ignored_chars, lookup_counts)

    rows = scratch.written(
        map_with_global_counts(
            shards,
            shards.sharding.rows,
            compute_fingerprints,
            find_candidates,
            _CANDIDATE_SCHEMA,
        )
    )
    representatives = rows.filter("copies IS NOT NULL")
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "row_id")
    groups = representatives.groupBy("specimen").agg(
        F.min(sort_key).alias("keeper"), F.sum("copies").alias("group_size")
    )
    group_lookup = representatives.join(
        prepare_for_skew_join(groups, "specimen").hint("merge"), "specimen"
    )
    group_lookup = group_lookup.select("specimen_id", "keeper", "group_size")
    return rows.join(
        group_lookup.hint("shuffle_hash"), "specimen_id", "left"
    ).selectExpr(
        "row_id",
        "doc_id",
        "if(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "keeper IS NULL OR keeper.row_id = row_id AS kept",
        "text_sha256",
    )


def _find_shard_duplicates(
    shard: pa.Table, ignored_chars: bytes, lookup_counts: CountLookup
) -> pa.Table:
    """Map each candidate to the shard's top-ranked row with the same text. Only that row includes the text."""
    shard = shard.append_column(
        "n_chars", pc.utf8_length(shard["text"]).cast(pa.int32())
    )
    shard = shard.sort_by([("n_chars", "descending"), ("doc_id", "ascending")])
    texts = _normalised(shard, ignored_chars)
    digests = _sha256_digests(texts)
    candidates_by_text = defaultdict(list)
    for row in np.flatnonzero(lookup_counts(_fingerprints(digests)) > 1).tolist():
        candidates_by_text[texts[row]].append(row)

    representative_ids = shard["row_id"].to_numpy().copy()
    representative_texts = [None] * len(texts)
    group_sizes = [None] * len(texts)
    for text, rows in candidates_by_text.items():
        representative_ids[rows] = representative_ids[rows[0]]
        representative_texts[rows[0]], group_sizes[rows[0]] = text, len(rows)
    return pa.table(
        {
            **{name: shard[name] for name in ("row_id", "doc_id", "n_chars")},
            "text_sha256": [digest.hex() for digest in digests],
            "specimen_id": representative_ids,
            "specimen": pa.array(representative_texts, pa.binary()),
            "copies": pa.array(group_sizes, pa.int64()),
        }
    )


def _normalised(shard: pa.Table, ignored_chars: bytes) -> list[bytes]:
    return [
        text.translate(None, ignored_chars)
        for text in shard["text"].cast(pa.large_binary()).to_pylist()
    ]


def _sha256_digests(texts: list[bytes]) -> list[bytes]:
    return [hashlib.sha256(text).digest() for text in texts]


def _fingerprints(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<u8")
