"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from sojourn.definitions import load_sql_definition
from sojourn.llm import jaccard_join, queries, tiles
from sojourn.llm.components import connected_components
from sojourn.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from sojourn.scratch import workspace
from tests.builders import table
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_matches_sql, assert_rows, connect, collect_rows


def make_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def links_of(shingles_by_id, threshold_percent):
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(
            sorted(shingles_by_id.items()), 2
        )
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def compute_expected_components(rows, similarity):
    shingles_by_id = {
        doc_id: make_shingles(text, similarity.words) for doc_id, text in rows
    }
    components = {doc_id: doc_id for doc_id in shingles_by_id}
    for left_id, right_id, _ in links_of(shingles_by_id, similarity.percent):
        min_label, max_label = sorted((components[left_id], components[right_id]))
        components = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in components.items()
        }
    return [
        (doc_id, len(shingles_by_id[doc_id]), components[doc_id]) for doc_id, _ in rows
    ]


def generate_near_duplicates(seed):
    """Generate chains of small edits so many pairs lie near the threshold. Half the base texts share a passage."""
    rng = random.Random(seed)
    shared_passage = prose(rng, 25).split()
    texts = [
        prose(rng, rng.randrange(1, 70)).split() + shared_passage * (n % 2)
        for n in range(12)
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        edit_index = rng.randrange(len(words) + 1)
        words[edit_index : edit_index + rng.randrange(2)] = prose(
            rng, rng.randrange(3), vocabulary=14
        ).split()
        texts.append(words)
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["One Two", "one\ttwo ", "É", "é"]
    )
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_sample_documents_match_sql_definition(spark, given_plant):
    result_df = queries.near_copy_components(spark, given_plant)
    assert assert_matches_sql(
        result_df,
        load_sql_definition("near_copy_components"),
        connect(given_plant, "documents"),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=93)]
)
def test_components_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(similarity.words)
    rows += rows[:3]
    assert_rows(
        find_near_duplicates(documents(spark, rows), similarity, 30_000),
        compute_expected_components(rows, similarity),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows, first_ids = generate_near_duplicates(3), {}
    duplicate_pairs = [
        (first_id, doc_id, 1.0)
        for doc_id, text in rows
        if (shingles := make_shingles(text, 5))
        and (first_id := first_ids.setdefault(shingles, doc_id)) != doc_id
    ]
    expected = links_of(
        {doc_id: shingles for shingles, doc_id in first_ids.items()}, 80
    )
    assert any(jaccard == 0.8 for _, _, jaccard in expected)
    assert_rows(
        find_similar_pairs(documents(spark, rows), shard_bytes=30_000),
        expected + duplicate_pairs,
    )


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard_join._PrefixJoin._verified
    monkeypatch.setattr(
        jaccard_join._PrefixJoin,
        "_verified",
        lambda join, pairs_df: comparison_counts.append(pairs_df.count())
        or original_verify(join, pairs_df),
    )
    words = prose(random.Random(4), 120).split()
    rows = [
        (n, " ".join([*words[: n % 120], f"edit{n % 7}", *words[n % 120 + 1 :]]))
        for n in range(1_500)
    ]
    edge_case_rows = [
        (None, rows[5][1]),
        rows[0],
        (None, "no copy"),
        (2_000, None),
        (2_001, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows + edge_case_rows))
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows[1:]]
    )
    assert sum(comparison_counts) < 10 * len(rows)


def test_texts_with_shared_blocks_cluster_correctly_without_skew(spark, monkeypatch):
    def join_and_count_rows(*args):
        joined_df = tiles.tiled_join(*args)
        partition_sizes.extend(
            count
            for _, count in collect_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        return joined_df

    monkeypatch.setattr(jaccard_join, "tiled_join", join_and_count_rows)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)
    rng, partition_sizes = random.Random(6), []
    blocks = [prose(rng, rng.randrange(30, 90)) for _ in range(14)]
    rows = [(doc_id, " ".join(sorted(rng.sample(blocks, 6)))) for doc_id in range(300)]
    expected = compute_expected_components(rows, SimilarityConfig())
    assert 10 < sum(doc_id != component for doc_id, _, component in expected) < 100
    assert_rows(find_near_duplicates(documents(spark, rows)), expected)
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(1_500).selectExpr("least(id, 1) AS key", f"id AS {side}")
        for side in ("one", "other")
    )
    with workspace(spark) as scratch:
        by_partition = tiles.tiled_join(left_df, right_df, ["key"], scratch).groupBy(
            spark_partition_id()
        )
        _, counts, sums = zip(
            *collect_rows(by_partition.agg(F.count("*"), expr("sum(one * other)")))
        )
    assert (sum(counts), sum(sums)) == (1_499**2 + 1, sum(range(1_500)) ** 2) and max(
        counts
    ) < sum(counts) / 4


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(7)
    prefix = prose(rng, 60_000)
    suffixes = [prose(rng, size) for size in (1_000, 2_000, 30_000)]
    rows = [(doc_id, f"{prefix} {suffix}") for doc_id, suffix in enumerate(suffixes)]
    assert_rows(
        find_near_duplicates(documents(spark, rows)),
        [(0, 60_996, 0), (1, 61_996, 0), (2, 89_996, 2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(5).sample(range(40), 40)
    edges_df = table(
        spark, "one bigint, other bigint", [*zip(nodes, nodes[1:]), (50, 51), (60, 60)]
    )
    with workspace(spark) as scratch:
        assert_rows(
            connected_components(edges_df, scratch),
            [*((node, 0) for node in range(1, 40)), (51, 50)],
        )
