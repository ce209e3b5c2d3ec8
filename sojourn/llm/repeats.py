"""Substring deduplication: find and remove long strings that occur more than once.

A suffix array of the whole corpus is too large for one machine, so it is built in independent partitions:

1. Texts are split into ``excerpts``, keyed so that all occurrences of a string share a key.
2. Global key counts (``census``) filter out the excerpts with no potential match, which is most of them.
3. Each shard deduplicates its remaining excerpts and shuffles them by key. The receiving task builds their
   ``suffix_array`` and emits each maximal repeat with all of its occurrences.
4. All but the first occurrence of each repeat are merged into spans, which are removed shard by shard.

For a skewed key with too many excerpts for one task, the suffix array is distributed over several tasks by
``suffix_blocks``. This finds the same repeats, so task size does not affect the result.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
)

from sojourn.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    parts,
    concat_ranges,
    run_offsets,
)
from sojourn.llm.census import CountLookup, map_with_global_counts
from sojourn.llm.excerpts import Excerpts, bytes_per_excerpt
from sojourn.llm.shards import SHARD_BYTES, Shards, shard_of
from sojourn.llm.suffix_array import find_maximal_repeats
from sojourn.llm.suffix_blocks import (
    OCCURRENCES_SCHEMA,
    LOCATION_COLUMNS,
    find_repeats_across_blocks,
)
from sojourn.scratch import (
    Workspace,
    estimate_partition_count,
    get_shuffle_partitions,
    workspace,
    written,
)

MIN_LENGTH = 100

# Approximate excerpts or suffixes that a task sorts at once, and excerpts per group across all of its keys.
BLOCK_ROWS = 8_192
EXCERPTS_PER_GROUP = 100_000

_MAX_ID = 2**63 - 1
_CANDIDATES_SCHEMA = (
    "doc_id long, row_id long, start long, key long, rivals long, anchor long, content binary, "
    "copies array<struct<doc_id long, row_id long, start long>>"
)
_SPANS_SCHEMA = "row_id long, start long, length long"
_TRIMMED_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start long, length long>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts at an earlier position.

    Texts are UTF-8, null is treated as empty, and substrings never cross documents. Positions are ordered by
    ``doc_id`` (nulls last), then by offset. Ties between rows with the same id are broken arbitrarily, so a
    duplicate row is treated like any other duplicate. Texts are never truncated. Other columns are ignored
    regardless of their names. Empty input returns no rows.

    Returns:
        For each row, ``doc_id``, its ``n_bytes``, the ``kept`` bytes, and the ``start`` and ``length`` of
        each maximal ``removed`` span. Removal may split a character; use ``make_valid_utf8`` to repair it.
    """
    shards = Shards.of(docs.select("doc_id", "text"), shard_bytes=shard_bytes)
    with workspace(docs.sparkSession) as scratch:
        spans = written(
            _RepeatSearch(shards, min_length, block_rows, scratch).later_spans()
        )
    return shards.map_with(
        spans.select("*", shard_of("row_id")), _remove_spans, _TRIMMED_SCHEMA
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return every occurrence, including the first, of the repeated substrings that ``remove_repeats`` detects.

    A group is keyed by ``first_doc_id``, ``first_start`` and ``length``, and has one row with ``doc_id`` and
    ``start`` per occurrence. Repeats from adjacent excerpts are merged as long as they occur in exactly the
    same locations. A long repeat is therefore split into several groups only where part of it also occurs
    elsewhere, and that part then forms its own group. A null id is returned as the maximum long value.
    """
    repeat_key = ["first_doc_id", "first_start", "length"]
    with workspace(docs.sparkSession) as scratch:
        shards = Shards.of(
            docs.select("doc_id", "text"), scratch.new_path(), shard_bytes
        )
        occurrences = scratch.written(
            _RepeatSearch(shards, min_length, block_rows, scratch).occurrences()
        )
        locations_hash = expr(
            "sum(CAST(xxhash64(doc_id, start - first_start) AS decimal(20))) AS places"
        )
        repeats = (
            occurrences.groupBy(repeat_key)
            .agg(locations_hash)
            .withColumn("end", expr("first_start + length"))
        )

        window_spec = Window.partitionBy("first_doc_id", "places").orderBy(
            "first_start"
        )
        starts_group = col("first_start") > F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged = (
            repeats.withColumn("opens", starts_group)
            .withColumn("chain", count_if("opens").over(window_spec))
            .groupBy("first_doc_id", "places", "chain")
            .agg(
                F.min(struct("first_start", "length")).alias("head"),
                F.max("end").alias("end"),
            )
            .select("first_doc_id", "head.*", "end")
        )
        return written(
            occurrences.join(merged, repeat_key).selectExpr(
                "first_doc_id",
                "first_start",
                "end - first_start AS length",
                "doc_id",
                "start",
            )
        )


class _RepeatSearch:
    """Finds repeated substrings of at least ``window`` bytes.

    Attributes:
        suspects: each shard's distinct candidate excerpts, at their first location (``LOCATION_COLUMNS``) in
            the shard. Later duplicates in the shard stay in this table's ``copies`` column and aren't searched.
    """

    def __init__(
        self, shards: Shards, window: int, block_rows: int, scratch: Workspace
    ):
        if not 0 < window <= 65_536:
            raise ValueError("min_length must be from 1 to 65,536.")

        def extract_keys(shard: pa.Table) -> np.ndarray:
            excerpts = Excerpts.of(*flatten_bytes(shard["text"]), window)
            return excerpts.key[excerpts.distinct]

        def select_candidates(shard: pa.Table, lookup_counts: CountLookup) -> pa.Table:
            return _find_candidates(shard, window, lookup_counts)

        expected_count = shards.sharding.text_bytes // bytes_per_excerpt(window)
        self.suspects = scratch.written(
            map_with_global_counts(
                shards,
                expected_count,
                extract_keys,
                select_candidates,
                _CANDIDATES_SCHEMA,
            )
        )
        self._window = window
        self._block_rows = block_rows
        self._work = scratch
        self._is_crowded = col("rivals") > block_rows
        self._count, self._crowded = self.suspects.agg(
            count("*"), count_if(self._is_crowded)
        ).first()

    def occurrences(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``length`` of every occurrence, with its repeat's first location."""
        found = self._within_tasks(lambda found: found, OCCURRENCES_SCHEMA)
        if self._crowded:
            members, canonical_matches = self._across_tasks()
            canonical_matches = canonical_matches.withColumn(
                "specimen", struct(*LOCATION_COLUMNS)
            ).drop(*LOCATION_COLUMNS)
            member_matches = members.drop("length").join(
                canonical_matches.hint("merge"), "specimen"
            )
            found = found.union(member_matches.select(found.columns))
        duplicates = self.suspects.filter("size(copies) > 0").select(
            *LOCATION_COLUMNS, "copies"
        )
        locations = array_prepend(
            coalesce("copies", array()), struct(*LOCATION_COLUMNS)
        )
        return (
            found.join(duplicates.hint("merge"), list(LOCATION_COLUMNS), "left")
            .select(
                "inside", "length", "first_doc_id", "first_start", inline(locations)
            )
            .withColumn("start", col("start") + col("inside"))
        )

    def later_spans(self) -> DataFrame:
        """Return spans (``_SPANS_SCHEMA``) that together cover all but the first occurrence of every repeat.

        A later duplicate of an excerpt is covered in full, so the repeats within it needn't be listed.
        """
        duplicates = self.suspects.select(inline("copies"), F.length("content")).drop(
            "doc_id"
        )
        spans = self._within_tasks(_find_duplicate_spans, _SPANS_SCHEMA).union(
            duplicates
        )
        if not self._crowded:
            return spans
        members, found = self._across_tasks()
        member_spans = members.filter(
            struct(*LOCATION_COLUMNS) != col("specimen")
        ).select("row_id", "start", "length")
        repeat_spans = found.filter("NOT is_first").selectExpr(
            "row_id", "start + inside", "length"
        )
        return spans.union(member_spans).union(repeat_spans)

    def _within_tasks(
        self, transform: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Search the keys that fit in one task and apply ``transform`` to the results (``OCCURRENCES_SCHEMA``)."""
        window = self._window
        block_rows = self._block_rows
        spark = self.suspects.sparkSession
        num_groups = max(
            4 * get_shuffle_partitions(spark), self._count // EXCERPTS_PER_GROUP
        )
        return (
            self.suspects.filter(~self._is_crowded)
            .selectExpr(
                *LOCATION_COLUMNS,
                "key",
                "anchor",
                "content",
                "size(copies) > 0 AS has_copies",
            )
            .withColumn("group", pmod("key", lit(num_groups)))
            .repartition(
                estimate_partition_count(spark, self._count, EXCERPTS_PER_GROUP),
                "group",
            )
            .groupBy("group")
            .applyInArrow(
                lambda group: pa.concat_tables(
                    map(transform, _search_group(group, window, block_rows))
                ),
                schema,
            )
        )

    def _across_tasks(self) -> tuple[DataFrame, DataFrame]:
        """Search the skewed keys across multiple tasks.

        Returns each excerpt with the location of its canonical (first identical) excerpt as ``specimen``, and
        the occurrences (``OCCURRENCES_SCHEMA``) found in the canonical excerpts.
        """
        skewed = self.suspects.filter(self._is_crowded)
        has_copies = expr("sum(size(copies) + 1) > 1 AS has_copies")
        canonical = skewed.groupBy("content").agg(
            F.min(struct(*LOCATION_COLUMNS)).alias("specimen"), has_copies
        )
        canonical = self._work.written(canonical)
        members = skewed.join(canonical.hint("merge"), "content")
        distinct_excerpts = canonical.select("specimen.*", "content", "has_copies")
        found = find_repeats_across_blocks(
            distinct_excerpts, self._window, self._block_rows, self._work
        )
        return (
            members.select(
                *LOCATION_COLUMNS, F.length("content").alias("length"), "specimen"
            ),
            found,
        )


def _find_candidates(
    shard: pa.Table, window: int, lookup_counts: CountLookup
) -> pa.Table:
    """Return the distinct excerpts that have duplicates in the shard or a global key count (``rivals``) above one."""
    data, offsets = flatten_bytes(shard["text"])
    excerpts = Excerpts.of(data, offsets, window)
    distinct = excerpts.distinct
    key_counts = lookup_counts(excerpts.key[distinct])
    local_counts = np.bincount(excerpts.original)[distinct]
    is_candidate = (key_counts > 1) | (local_counts > 1)
    candidates = distinct[is_candidate]
    local_counts = local_counts[is_candidate]

    indices = np.flatnonzero(np.isin(excerpts.original, candidates, kind="table"))
    row = excerpts.row[indices]
    doc_ids = shard["doc_id"].fill_null(_MAX_ID).to_numpy()[row]
    row_ids = shard["row_id"].to_numpy()[row]
    locations = pa.record_batch(
        [doc_ids, row_ids, excerpts.start[indices] - offsets[row]], LOCATION_COLUMNS
    )
    order = np.lexsort((doc_ids, excerpts.original[indices]))
    group_starts = sizes_to_offsets(local_counts)[:-1]

    start = excerpts.start[candidates]
    size = excerpts.size[candidates]
    contents = [
        binary_array(
            data[concat_ranges(start[batch], size[batch])],
            sizes_to_offsets(size[batch]),
        )
        for batch in parts(size, SLICE_BYTES)
    ]
    return pa.table(
        {
            **{
                name: locations[name].take(order[group_starts])
                for name in LOCATION_COLUMNS
            },
            "key": excerpts.key[candidates].view(np.int64),
            "rivals": key_counts[is_candidate].astype(np.int64),
            "anchor": excerpts.anchor[candidates] - start,
            "content": pa.chunked_array(contents, pa.binary()),
            "copies": list_array(
                locations.take(np.delete(order, group_starts)).to_struct_array(),
                sizes_to_offsets(local_counts - 1),
            ),
        }
    )


def _search_group(
    excerpts: pa.Table, window: int, block_rows: int
) -> Iterator[pa.Table]:
    """Find a group's repeat occurrences in batches of about ``block_rows`` excerpts, never splitting a key."""
    excerpts = excerpts.sort_by("key")
    key_offsets = run_offsets(excerpts["key"].to_numpy())
    batch_offsets = key_offsets[run_offsets(key_offsets[:-1] // block_rows)]
    return (
        _search_keys(excerpts[start:stop], window)
        for start, stop in pairwise(batch_offsets)
    )


def _search_keys(excerpts: pa.Table, window: int) -> pa.Table:
    # Include an excerpt twice if it has duplicates in its own shard, which is enough to detect it as a repeat.
    indices = np.append(
        np.arange(len(excerpts)), np.flatnonzero(excerpts["has_copies"].to_numpy())
    )
    data, offsets = flatten_bytes(excerpts["content"])
    anchor, key = (excerpts[name].to_numpy()[indices] for name in ("anchor", "key"))
    repeats = find_maximal_repeats(
        data, offsets[indices], np.diff(offsets)[indices], anchor, key, window
    )

    repeat_ids = np.arange(len(repeats.length)).repeat(np.diff(repeats.offsets))
    found = {
        name: excerpts[name].to_numpy()[indices[repeats.excerpt]]
        for name in LOCATION_COLUMNS
    }
    start = found["start"] + repeats.start
    first = np.lexsort(
        (repeats.excerpt, start, found["row_id"], found["doc_id"], repeat_ids)
    )[repeats.offsets[repeat_ids]]
    found |= {
        "inside": repeats.start,
        "length": repeats.length[repeat_ids],
        "first_doc_id": found["doc_id"][first],
        "first_start": start[first],
        "is_first": first == np.arange(len(first)),
    }
    return pa.table(
        {
            name: values[repeats.excerpt < len(excerpts)]
            for name, values in found.items()
        }
    )


def _find_duplicate_spans(found: pa.Table) -> pa.Table:
    duplicates = found.filter(pc.invert(found["is_first"]))
    row_id, start, offset, length = (
        duplicates[name].to_numpy() for name in ("row_id", "start", "inside", "length")
    )
    return pa.table(
        _merge_spans(row_id, start + offset, length), ["row_id", "start", "length"]
    )


def _merge_spans(
    row_id: np.ndarray, start: np.ndarray, length: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans per row, and return their ``row_id``, ``start`` and ``length`` in order."""
    order = np.lexsort((start, row_id))
    row_id, start = row_id[order], start[order]
    # Shift each row's positions into a disjoint range so that one running maximum works for all rows.
    shifted_start = start + (np.cumsum(row_id != np.roll(row_id, 1)) << 32)
    max_end = np.maximum.accumulate(shifted_start + length[order])
    is_boundary = np.ones(len(shifted_start) + 1, bool)
    is_boundary[1:-1] = shifted_start[1:] > max_end[:-1]
    return [
        row_id[is_boundary[:-1]],
        start[is_boundary[:-1]],
        max_end[is_boundary[1:]] - shifted_start[is_boundary[:-1]],
    ]


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove ``spans`` from a shard's texts."""
    data, offsets = flatten_bytes(shard["text"])
    row_id, start, length = _merge_spans(
        *(spans[name].to_numpy() for name in ("row_id", "start", "length"))
    )
    row = np.searchsorted(shard["row_id"].to_numpy(), row_id)
    abs_start = offsets[row] + start

    run_lengths = np.diff(
        np.column_stack([abs_start, abs_start + length]).ravel(),
        prepend=0,
        append=len(data),
    )
    keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_bytes": np.diff(offsets),
            "kept": binary_array(
                data[keep_mask], offsets - sizes_to_offsets(length)[span_offsets]
            ),
            "removed": list_array(
                pa.record_batch({"start": start, "length": length}).to_struct_array(),
                span_offsets,
            ),
        }
    )
