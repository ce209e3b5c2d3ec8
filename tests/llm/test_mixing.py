"""Tests for per-source target sizes and the data mixing schedule."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sojourn.llm import queries
from sojourn.llm.mixing import (
    MixConfig,
    find_golden_ratio_stride,
    mix_documents,
    build_mix_schedule,
    compute_source_targets,
)
from tests.builders import make_arrow_table, table
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, collect_rows

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"
MIX = MixConfig(block_size=16)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 200 + ["small"] * 5 + ["middle"] * 60 + [None] * 40
    return [
        (doc_id, source, rng.choice([0, 1, 16, 50, 333]))
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def targets(spark, rows):
    weights_df = table(
        spark,
        WEIGHT_SCHEMA,
        [("hot", 1.0), ("small", 2.0), ("middle", 3.0), (None, 1.0)],
    )
    return compute_source_targets(table(spark, SIZE_SCHEMA, rows), weights_df)


@pytest.fixture(scope="module")
def stretches(spark, rows, targets):
    return sorted(
        collect_rows(build_mix_schedule(table(spark, SIZE_SCHEMA, rows), targets, MIX))
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = [
        (1, "a", 10),
        (2, "b", 100),
        (3, "c", 800),
        (4, None, 90),
        (5, None, None),
        (6, "unweighted", 0),
    ]
    weights = [
        ("a", 1.0),
        ("b", 1.0),
        ("b", 0.5),
        ("c", 2.0),
        (None, 0.5),
        ("absent", 1.0),
        ("c", None),
    ]
    assert_rows(
        compute_source_targets(
            table(spark, SIZE_SCHEMA, sizes), table(spark, WEIGHT_SCHEMA, weights)
        ),
        [("a", 10, 30.0), ("b", 100, 300.0), ("c", 800, 536.0), (None, 90, 134.0)]
        + [("unweighted", 0, 0.0), ("absent", 0, 0.0)],
    )


def test_each_source_meets_target_in_full_blocks(stretches, targets, rows):
    words_by_source = Counter()
    words_by_block = defaultdict(int)
    words_by_doc_epoch = defaultdict(int)
    for slot, position, source, doc_id, epoch, start, length in stretches:
        assert (position, start) == (
            words_by_block[slot, source],
            words_by_doc_epoch[doc_id, epoch],
        )
        words_by_source[source] += length
        words_by_block[slot, source] += length
        words_by_doc_epoch[doc_id, epoch] += length

    assert words_by_source == {
        source: round(target) for source, _, target in collect_rows(targets)
    }
    assert [slot for slot, _ in words_by_block] == list(range(len(words_by_block)))
    assert (
        max(
            Counter(
                source
                for (_, source), size in words_by_block.items()
                if size != MIX.block_size
            ).values()
        )
        == 1
    )
    assert (
        max(
            Counter(
                rows[i][1]
                for (i, _), word_count in words_by_doc_epoch.items()
                if word_count != rows[i][2]
            ).values()
        )
        == 1
    )
    assert {epoch for _, epoch in words_by_doc_epoch} == {0, 1, 2}


def test_every_schedule_window_approximates_target_proportions(stretches):
    sources = list({slot: source for slot, _, source, *_ in stretches}.values())
    for source in set(sources):
        source_mask = np.array([slot_source == source for slot_source in sources])
        assert np.ptp(np.cumsum(source_mask - source_mask.mean())) < 6


def test_schedule_is_independent_of_row_order(spark, rows, targets, stretches):
    assert_rows(
        build_mix_schedule(
            table(spark, SIZE_SCHEMA, rows[::-1]).repartition(5), targets, MIX
        ),
        stretches,
    )


@given(st.integers(1, 3_000))
def test_golden_ratio_stride_visits_every_slot(num_slots):
    assert (
        len(
            np.unique(
                np.arange(num_slots) * find_golden_ratio_stride(num_slots) % num_slots
            )
        )
        == num_slots
    )


def test_sample_source_targets_follow_cyclic_weights(spark, given_plant):
    mix_pdf = queries.source_mix(spark, given_plant).toArrow().to_pandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max", "source_size": "max"}
    )
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all() and (
        source_stats["size"] == source_stats["source_size"]
    ).all()
    assert ((source_stats["taken"] - source_stats["target"]).abs() <= 0.5).all()
    weights = np.arange(len(source_stats)) % 3 + 1
    target_per_weight = (source_stats["target"] / weights).max()
    assert np.allclose(
        source_stats["target"],
        np.minimum(weights * target_per_weight, 3 * source_stats["size"]),
    )
    assert source_stats["target"].sum() == pytest.approx(mix_pdf["size"].sum())


def compute_expected_targets(source_sizes):
    names, capped_targets = (
        sorted(source_sizes, key=lambda name: (name is None, name or "")),
        {},
    )
    while True:
        weights = {
            name: i % 3 + 1
            for i, name in enumerate(names)
            if name not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3.0 * source_sizes[name]
            for name in shares
            if shares[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_sizes_and_targets_match_reference_implementation(spark, tmp_path):
    rng = random.Random(1)
    sources = [None] * 3 + ["", "Z", "é", "😀", "～"] + ["hot"] * 30
    texts = [
        *EDGE_CASE_TEXTS,
        "a\u00a0b\x1cc\vd",
        prose(rng, 9_000),
        *(prose(rng, rng.randrange(90)) for _ in range(400)),
    ]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    rows += [*rows[20:30], (None, "no id", None), (999, "tiny source", "b")]
    pq.write_table(
        make_arrow_table("doc_id bigint, text string, source string", rows),
        tmp_path / "documents.parquet",
    )

    doc_sizes = []
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        doc_sizes.append(
            (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        )
        source_sizes[source] += doc_sizes[-1][1]
    targets = compute_expected_targets(source_sizes)
    mix_df = queries.source_mix(spark, str(tmp_path))
    assert_rows(
        mix_df.drop("taken"),
        [
            (doc_id, size, source_sizes[doc_source], targets[doc_source], doc_source)
            for doc_id, size, doc_source in doc_sizes
        ],
    )
    for source, size, word_count in collect_rows(
        mix_df.select("source", "size", "taken")
    ):
        assert 0 <= word_count <= 3 * size
        sampled_sizes[source] += word_count
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_mixed_documents_are_repeated_and_truncated_as_scheduled(spark):
    rows = [
        (1, " one  two\tthree four five six seven"),
        (2, "x y"),
        (3, None),
        (4, " "),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "IF(doc_id = 1, 'a', NULL) source", "length(text) n_chars"
    )
    mixed_df = mix_documents(
        docs_df.selectExpr("'old' AS mix_position", "*"),
        queries.assign_cyclic_weights(docs_df),
    )
    assert mixed_df.dtypes == [*docs_df.dtypes, ("mix_position", "bigint")]
    repeated_rows = [
        (2, "x y", *CONFLICTING_COLUMNS, None, 3, position) for position in (0, 2, 4)
    ]
    assert_rows(
        mixed_df,
        [*repeated_rows, (1, " one  two\tthree", *CONFLICTING_COLUMNS, "a", 15, 2_048)],
    )


def test_mix_with_duplicate_rows_meets_targets_in_schedule_order(spark):
    rows = [(1, "same", "w " * 10)] * 90 + [
        (doc_id, "other", "w " * 10) for doc_id in [None, *range(2, 31)]
    ]
    docs_df = table(spark, "doc_id bigint, source string, text string", rows)
    weights_df = table(spark, WEIGHT_SCHEMA, [("same", 1.0), ("other", 2.0)])
    mixed_rows = collect_rows(
        mix_documents(docs_df, weights_df, MIX, shard_bytes=9_000).orderBy(
            "mix_position"
        )
    )
    assert Counter(
        source for _, source, text, _ in mixed_rows for _ in text.split()
    ) == {"same": 400, "other": 800}

    sizes_df = docs_df.selectExpr("doc_id", "source", "10L AS size")
    schedule_rows = sorted(
        collect_rows(
            build_mix_schedule(
                sizes_df, compute_source_targets(sizes_df, weights_df), MIX
            ).where("start = 0")
        )
    )
    assert [(row[0], row[3]) for row in mixed_rows] == [
        (row[3], row[0] * MIX.block_size + row[1]) for row in schedule_rows
    ]


def test_schedule_includes_duplicate_rows_and_null_ids(spark):
    sizes_df = table(spark, SIZE_SCHEMA, [(1, "a", 5), (1, "a", 5), (None, "a", 2)])
    schedule_df = build_mix_schedule(
        sizes_df,
        compute_source_targets(sizes_df, table(spark, WEIGHT_SCHEMA, [("a", 1.0)])),
        MIX,
    )
    assert_rows(
        schedule_df.drop("position"),
        [*[(0, "a", 1, 0, 0, 5)] * 2, (0, "a", None, 0, 0, 2)],
    )
    assert sorted(row[1] for row in collect_rows(schedule_df)) in (
        [0, 5, 10],
        [0, 2, 7],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, []).selectExpr("*", "'a' AS source")
    assert_rows(mix_documents(docs_df, queries.assign_cyclic_weights(docs_df)), [])
