"""Tests for exact deduplication, checked against SQL, pairwise comparison and hand-computed cases."""

import hashlib
import random
import re

import numpy as np

from sojourn.definitions import load_sql_definition
from sojourn.llm import exact_dedup, queries
from sojourn.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from tests.support import assert_matches_sql, assert_rows, connect

LONG = "long text " * 300_000
ROWS = [
    *[(1, "a b"), (2, "a  b"), (3, "\ta\nb"), (4, "A b"), (5, "a b")],
    *[(6, None), (7, ""), (8, " \v\f\r")],
    *[(9, LONG), (10, LONG + "!"), (11, LONG)],
    *[(12, "twice"), (12, "twice"), (None, "twice"), (None, "alone")],
]


def test_duplicate_groups_match_sql_definition(spark, given_plant):
    connection = connect(given_plant, "documents")
    assert assert_matches_sql(
        queries.copy_groups(spark, given_plant),
        load_sql_definition("copy_groups"),
        connection,
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    groups = {
        "ab": (2, [1, 3]),
        "Ab": (4, []),
        "a b": (5, []),
        "": (8, [6, 7]),
        "longtext" * 300_000: (9, [11]),
        "longtext" * 300_000 + "!": (10, []),
        "twice": (12, [12, None]),
        "alone": (None, []),
    }
    expected = [
        (
            doc_id,
            keep_id,
            1 + len(duplicate_ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, (keep_id, duplicate_ids) in groups.items()
        for index, doc_id in enumerate([keep_id, *duplicate_ids])
    ]
    assert_rows(
        find_exact_duplicates(documents(spark, ROWS), shard_bytes=1_100), expected
    )


def test_duplicate_groups_match_pairwise_comparison(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé😀 \t\n\v\f\r\x1c\u00a0", k=rng.randrange(6))) or None
        for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(-200, 900), len(texts)), texts))
    expected = []
    stripped = {
        doc_id: re.sub(r"[\x20\x09-\x0D]", "", text or "") for doc_id, text in rows
    }
    for doc_id, _ in rows:
        group = [
            (-len(text or ""), other_id)
            for other_id, text in rows
            if stripped[other_id] == stripped[doc_id]
        ]
        digest = hashlib.sha256(stripped[doc_id].encode()).hexdigest()
        expected.append(
            (doc_id, min(group)[1], len(group), min(group)[1] == doc_id, digest)
        )
    assert_rows(
        find_exact_duplicates(documents(spark, rows), shard_bytes=20_000), expected
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_fingerprints", lambda digests: np.zeros(len(digests), np.uint64)
    )
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id}") for doc_id in range(90)
    ]
    result_df = find_exact_duplicates(documents(spark, rows), shard_bytes=5_000).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows(
        result_df,
        [
            (doc_id, 0, 30) if text == "hot" else (doc_id, doc_id, 1)
            for doc_id, text in rows
        ],
    )


def test_dropping_duplicates_preserves_all_columns(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [row for row in ROWS if row[0] not in (9, 10, 11)])
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        deduped_df,
        [(*ROWS[index], *CONFLICTING_COLUMNS) for index in (1, 3, 4, 7, 11, 14)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
