"""Tests for sharding, Golomb coding and the fingerprint shuffle."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sojourn.llm import census, golomb
from sojourn.llm.arrays import flatten_bytes, hash_spans, sizes_to_offsets
from sojourn.llm.census import plan_hops, map_with_global_counts
from sojourn.llm.shards import SHARD_BYTES, SHARDS_PER_BUCKET, Shards
from tests.llm.corpus import documents
from tests.support import collect_rows

_VALUES = (
    st.integers(0, 2**golomb.VALUE_BITS - 1)
    | st.integers(0, 2**32 - 1)
    | st.integers(0, 9)
)


@given(st.lists(st.lists(_VALUES, min_size=1).map(sorted)))
def test_golomb_coding_is_lossless(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    encoded = golomb.encode(
        values,
        sizes_to_offsets(np.array([len(sublist) for sublist in lists], np.int64)),
    )
    assert golomb.decode(pa.table(encoded)).tolist() == values.tolist()


def test_golomb_overhead_is_under_two_bits_per_hash():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14))
    encoded = golomb.encode(values, np.array([0, len(values)]))
    assert (
        8 * (encoded["quotients"].nbytes + encoded["remainders"].nbytes) / len(values)
        < 16 + 2
    )


@given(st.lists(st.binary(max_size=40) | st.integers(0, 40).map(bytes)))
def test_span_hashes_match_iff_bytes_are_equal(spans):
    data, offsets = flatten_bytes(pa.array(spans * 2, pa.binary()))
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(zip(spans * 2, hashes))) == len(set(hashes)) == len(set(spans))


def test_shards_have_bounded_size_and_unique_row_ids(spark):
    shards = Shards.of(
        documents(spark, [(1, "x" * 1_000)] * 60 + [(None, None)] * 40),
        shard_bytes=5_000,
    )
    rows = collect_rows(shards.table.select("shard", "row_id"))
    assert len({row_id for _, row_id in rows}) == 100
    assert max(Counter(shard for shard, _ in rows).values()) <= 10


def test_shard_map_partition_count_scales_with_corpus_size(spark):
    shards = Shards.of(
        documents(spark, [(1, "x" * 488)] * 30 * SHARDS_PER_BUCKET), shard_bytes=1_000
    )
    assert (
        shards.map(
            lambda shard: shard.select(["row_id"]), "row_id long"
        ).rdd.getNumPartitions()
        == 31
    )


@pytest.mark.parametrize(
    "text_per_fingerprint", [6, 35, 2_000], ids=["shingles", "excerpts", "documents"]
)
def test_100_tb_corpus_shuffles_under_eight_bytes_per_fingerprint_per_hop(
    text_per_fingerprint,
):
    rng = np.random.default_rng(0)
    num_hashes = 10**14 // text_per_fingerprint
    num_shards = 10**14 // SHARD_BYTES
    first, second = plan_hops(num_hashes, num_shards)
    sent = first.send(7, rng.integers(0, 2**64, num_hashes // num_shards, np.uint64))
    assert sent.nbytes < 6 * sent["size"].to_numpy().sum()

    # Simulate one relay's input: a sorted fingerprint list from each shard that sends to it.
    lists = np.sort(
        rng.integers(
            0,
            1 << first.later_bits + first.sent_bits,
            (200, num_hashes // first.owners // 200),
        )
    )
    offsets = sizes_to_offsets(np.full(len(lists), lists.shape[1]))
    counts = census._pack_counts(np.ones(lists.size), np.diff(offsets))
    relayed = second.relay(
        pa.table(
            {"owner": [5] * len(lists)} | golomb.encode(lists.ravel(), offsets) | counts
        )
    )
    assert relayed.nbytes < 6 * lists.size and len(relayed) == 1 << second.fan_bits


@pytest.mark.parametrize("hops", [1, 3])
def test_counts_across_shards_without_shuffling_text(spark, monkeypatch, hops):
    if hops > 1:
        monkeypatch.setattr(census, "FINGERPRINTS_PER_OWNER", 4_000)
        monkeypatch.setattr(census, "FINGERPRINTS_PER_MESSAGE", 100_000)
        monkeypatch.setattr(census, "LEAST_OWNERS", 4)
    texts = [str(doc_id % 150 if doc_id % 3 else -1) for doc_id in range(300)]
    shards = Shards.of(documents(spark, enumerate(texts)), shard_bytes=20_000)

    def hash_texts(shard):
        data, offsets = flatten_bytes(shard["text"])
        return hash_spans(data, offsets[:-1], np.diff(offsets))

    def attach_counts(shard, lookup_counts):
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "count": lookup_counts(hash_texts(shard)).astype(int),
            }
        )

    counts_df = map_with_global_counts(
        shards, 100_000, hash_texts, attach_counts, "doc_id long, count long"
    )
    assert sorted(counts_df.collect()) == [
        (doc_id, texts.count(text)) for doc_id, text in enumerate(texts)
    ]
    plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        sorted(re.findall(r"- Exchange hashpartitioning\((\w+)", plan))
        == ["owner"] * hops + ["shard"] * hops
    )
