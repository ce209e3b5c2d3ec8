"""Tests for multiset fingerprints, checked against a Python reference and their algebraic properties."""

import hashlib
import random
import re
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from sojourn.llm import queries
from sojourn.llm.fingerprints import (
    remove_from_fingerprint,
    fingerprint,
    fingerprint_documents,
    add_to_fingerprint,
    fingerprint_similarity,
    merge_fingerprints,
)
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, collect_rows


def compute_lane_sums(text):
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    vectors = [
        [2 * (byte >> shift & 3) - 3 for byte in digest for shift in (0, 2, 4, 6)]
        for digest in digests
    ]
    return np.sum([[0] * 256, *vectors], axis=0)


def by_definition(text):
    words = [
        sum(lane << 15 * n for n, lane in enumerate(lanes))
        for lanes in compute_lane_sums(text).reshape(-1, 4).tolist()
    ]
    return "".join(f"{word % 2**60:015X}" for word in words)


def cosine_similarity(text, other_text):
    a = compute_lane_sums(text)
    b = compute_lane_sums(other_text)
    return (
        1.0
        if (a == b).all()
        else max(float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1)), 0.0)
    )


def test_fingerprints_match_reference_without_python_udfs_or_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a\nb\n\nc", "line\n" * 5_000]),
        (None, "a"),
        (3, "x"),
    ]
    result_df = fingerprint_documents(documents(spark, rows))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_rows(result_df, [(doc_id, by_definition(text)) for doc_id, text in rows])
    assert_rows(fingerprint_documents(documents(spark, [])), [])


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nbc"]
    actual = sorted(
        collect_rows(fingerprint_documents(documents(spark, enumerate(texts))))
    )
    first, reordered, *others = (doc_fingerprint for _, doc_fingerprint in actual)
    assert first == reordered and first not in others


def test_incremental_updates_match_recomputed_fingerprints(spark):
    edits = table(
        spark,
        "stored string, gone string, new string",
        [(by_definition("a\nb\nb\nc"), "b\nc", "d\ne")],
    )
    result_df = edits.select(
        add_to_fingerprint(remove_from_fingerprint("stored", "gone"), "new"),
        remove_from_fingerprint("stored", lit("c\nb\na\nb")),
        merge_fingerprints("stored", fingerprint("new")),
        add_to_fingerprint("stored", lit(None)),
    )
    assert_rows(
        result_df,
        [map(by_definition, ["a\nb\nd\ne", "", "a\nb\nb\nc\nd\ne", "a\nb\nb\nc"])],
    )


@pytest.mark.parametrize("shared", [0, 5, 9])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    rng, pairs = random.Random(shared), []
    for _ in range(60):
        lines = [prose(rng, 5) for _ in range(20 - shared)]
        pairs.append(
            (
                by_definition("\n".join(lines[:10])),
                by_definition("\n".join(lines[-10:])),
            )
        )
    scores = [
        row[0]
        for row in collect_rows(
            table(spark, "a string, b string", pairs).select(
                fingerprint_similarity("a", "b")
            )
        )
    ]
    assert all(0 <= score <= 1 and abs(score - shared / 10) < 0.2 for score in scores)
    assert mean(scores) == pytest.approx(shared / 10, abs=0.04)


def test_computes_similarity_to_edited_text_and_previous_document(spark):
    rng = random.Random(1)
    lines = [prose(rng, 4) for _ in range(12)]
    rows = [
        (3 * index - 40, "\n".join(rng.choices(lines, k=index % 9)) or None)
        for index in range(60)
    ]
    paired_df = queries.pair_fingerprints(documents(spark, rows))

    expected = []
    for index, (doc_id, text) in enumerate(rows):
        edited = f"{text or ''}\nadded"
        digests = (
            hashlib.sha256(edited.encode()).hexdigest(),
            by_definition(text),
            by_definition(edited),
        )
        expected.append(
            (
                doc_id,
                len(text or ""),
                *digests,
                cosine_similarity(text, edited),
                cosine_similarity(text, rows[index - 1][1]),
            )
        )
    assert_rows(
        queries.compute_edit_similarity(
            paired_df.withColumn("edited", concat("text", lit("\nadded")))
        ),
        expected,
    )


def test_similarity_of_equal_empty_and_null_fingerprints(spark):
    nonempty = by_definition("a\nb")
    empty = by_definition("")
    cases = [
        (nonempty, nonempty, 1.0),
        (empty, empty, 1.0),
        (empty, nonempty, 0.0),
        (None, nonempty, None),
    ]
    pairs = table(spark, "a string, b string, expected double", cases)
    assert_rows(pairs.select("a", "b", fingerprint_similarity("a", "b")), cases)
