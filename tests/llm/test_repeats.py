"""Tests for substring deduplication, compared with a brute-force sliding-window reference."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sojourn.llm import excerpts, queries, shards
from sojourn.llm.arrays import flatten_bytes
from sojourn.llm.excerpts import Excerpts
from sojourn.llm.repeats import remove_repeats, find_repeat_groups
from sojourn.llm.suffix_array import find_lcp_intervals, find_maximal_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_document_texts, prose
from tests.support import assert_rows, collect_rows


def remove_repeated_spans(rows, window):
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = True
            seen.add(data[start : start + window])
        span_bounds = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        deduped = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(data), deduped, [
            {"start": start, "length": end - start} for start, end in span_bounds
        ]


def generate_overlapping_texts(seed):
    """Generate (doc_id, text) rows that reuse substrings of earlier texts, with lengths around the window size."""
    rng = random.Random(seed)
    texts = [prose(rng, 80), prose(rng, 9_000)]
    for _ in range(60):
        chunks = []
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source))
            chunks += [
                source[start : start + rng.choice([30, 88, 92, 96, 150, 400])],
                prose(rng, rng.randrange(2)),
            ]
        texts.append("".join(chunks))
    return list(
        enumerate(
            texts + EDGE_CASE_TEXTS + texts[:5] + ["z" * 99] * 2 + ["y" * 100] * 2,
            start=-3,
        )
    )


def test_trimmed_repeats_matches_reference(spark, given_plant):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, deduped, spans in remove_repeated_spans(
            read_document_texts(given_plant), 100
        )
    ]
    assert_rows(queries.trimmed_repeats(spark, given_plant), expected)


@pytest.mark.parametrize(("window", "block_rows"), [(100, 1_000), (100, 2), (11, 6)])
def test_removes_all_repeated_windows_despite_key_skew(
    spark, monkeypatch, window, block_rows
):
    monkeypatch.setattr(shards, "SHARDS_PER_BUCKET", 10_000)
    rows = generate_overlapping_texts(window + block_rows)
    rows = [rows[0], *rows, (None, rows[0][1])]
    shuffled_df = documents(spark, random.Random(0).sample(rows, len(rows)))
    assert_rows(
        remove_repeats(shuffled_df, window, 9_000, block_rows),
        remove_repeated_spans(rows, window),
    )


def test_repeat_group_lists_all_occurrences_of_maximal_repeat(spark):
    rng = random.Random(1)
    passage = prose(rng, 150)
    rows = [
        (doc_id, f"{doc_id}{passage}{doc_id}") for doc_id in range(4)
    ] + generate_overlapping_texts(2)[10:]
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in rows
        if text not in EDGE_CASE_TEXTS
    }
    groups = defaultdict(set)
    for *group_key, doc_id, start in collect_rows(
        find_repeat_groups(documents(spark, [row for row in rows if row[0] in texts]))
    ):
        groups[tuple(group_key)].add((doc_id, start))

    assert groups[0, 1, len(passage.encode())] == {(doc_id, 1) for doc_id in range(4)}
    for (first_id, first_start, length), occurrences in groups.items():
        substring = texts[first_id][first_start : first_start + length]
        matching_docs = {
            doc_id: data for doc_id, data in texts.items() if substring in data
        }
        expected = {
            (i, pos)
            for i, data in matching_docs.items()
            for pos in range(len(data))
            if data.startswith(substring, pos)
        }
        assert len(substring) >= 100 and len(occurrences) > 1
        assert occurrences == expected and min(occurrences) == (first_id, first_start)


def test_repeat_groups_are_independent_of_task_size(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARDS_PER_BUCKET", 10_000)
    rng = random.Random(3)
    boilerplate = prose(rng, 20)
    texts = [
        f"{prose(rng, 2, 13)} {boilerplate[rng.randrange(3) :]} {prose(rng, 3, 13)}"
        for _ in range(40)
    ]
    docs_df = documents(spark, enumerate([*texts, *texts[:9], "a" * 300, "ab" * 200]))
    single_task_rows = collect_rows(find_repeat_groups(docs_df))
    assert len({row[:3] for row in single_task_rows}) > 20
    for block_rows in (3, 25):
        assert_rows(
            find_repeat_groups(docs_df, shard_bytes=3_000, block_rows=block_rows),
            single_task_rows,
        )


def test_excerpt_deduplication_compares_bytes_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        excerpts,
        "hash_spans",
        lambda data, starts, sizes: np.zeros(len(starts), np.uint64),
    )
    data, offsets = flatten_bytes(
        pa.array([text for _, text in generate_overlapping_texts(4)])
    )
    spans = Excerpts.of(data, offsets, 100)
    contents = [
        data[start : start + size].tobytes()
        for start, size in zip(spans.start, spans.size)
    ]
    assert (
        len(spans.distinct) < len(contents)
        and [contents[index] for index in spans.original] == contents
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeats(documents(spark, [])), [])


def test_nested_lcp_intervals_are_returned_in_post_order():
    intervals = find_lcp_intervals(np.array([0, 3, 5, 5, 3, 0, 4, 2])).tolist()
    assert intervals == [[1, 4, 5], [0, 5, 3], [5, 7, 4], [5, 8, 2]]


@given(st.lists(st.text("ab\x00", max_size=25), max_size=5), st.integers(1, 9))
def test_repeats_are_maximal_and_cover_all_duplicate_windows(texts, window):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    spans = Excerpts.of(data, offsets, window)
    repeats = find_maximal_repeats(
        data, spans.start, spans.size, spans.anchor - spans.start, spans.key, window
    )

    covered_groups = set()
    for length, first, stop in zip(
        repeats.length, repeats.offsets, repeats.offsets[1:]
    ):
        excerpt_ids = repeats.excerpt[first:stop]
        relative_starts = repeats.start[first:stop]
        positions = spans.start[excerpt_ids] + relative_starts
        assert len({data[pos : pos + length].tobytes() for pos in positions}) == 1
        assert (relative_starts == 0).any() or len(set(data[positions - 1])) > 1
        assert (relative_starts + length == spans.size[excerpt_ids]).any() or len(
            set(data[positions + length])
        ) > 1
        covered_groups |= {
            frozenset(positions + shift) for shift in range(length - window + 1)
        }

    def get_window(pos):
        return data[pos : pos + window].tobytes()

    starts = [
        pos
        for begin, end in zip(offsets, offsets[1:])
        for pos in range(begin, end - window + 1)
    ]
    window_groups = [
        frozenset(group)
        for _, group in groupby(sorted(starts, key=get_window), get_window)
    ]
    assert {group for group in window_groups if len(group) > 1} <= covered_groups
