"""Find maximal repeats in an enhanced suffix array that is too large for one task.

Spark sorts the suffixes and partitions them into blocks. A stack-based scan finds each block's interior
intervals. Any other interval touches a block boundary, so its string is a prefix of the block's first or last
suffix. For each of these few strings, the block emits a summary of the bytes that precede and follow its local
occurrences. Aggregating the summaries determines whether the string is a maximal repeat and where it first
occurs. No task processes more than one block, however many suffixes share a prefix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from sojourn.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    span_matrix,
)
from sojourn.llm.shards import ROW_BYTES, Sharding, sort_by_row_id
from sojourn.llm.suffix_array import NO_BYTE, find_maximal_intervals, sort_with_lcp
from sojourn.scratch import Workspace

# Columns that locate an excerpt in the corpus.
LOCATION_COLUMNS = ("doc_id", "row_id", "start")

# An occurrence of a repeat: its excerpt's location, its offset ``inside`` it, and the repeat's first occurrence.
OCCURRENCES_SCHEMA = (
    "doc_id long, row_id long, start long, inside long, length long, "
    "first_doc_id long, first_start long, is_first boolean"
)

_REPORTS_SCHEMA = (
    "shard long, first long, stop long, string binary, count long, before long, after long, "
    "earliest struct<doc_id long, row_id long, start long>"
)


def find_repeats_across_blocks(
    excerpts: DataFrame, min_length: int, block_rows: int, scratch: Workspace
) -> DataFrame:
    """Return the occurrences of maximal repeats as ``OCCURRENCES_SCHEMA`` rows.

    ``excerpts`` must have the ``LOCATION_COLUMNS``, ``content`` and ``has_copies``.
    """
    suffixes = excerpts.withColumn(
        "inside", expr(f"explode(sequence(0L, length(content) - {min_length}))")
    ).select(
        struct("doc_id", "row_id", expr("start + inside AS start")).alias("place"),
        *("inside", "has_copies"),
        expr(
            f"if(inside = 0, {NO_BYTE}, bigint(conv(hex(substring(content, inside, 1)), 16, 10))) AS before"
        ),
        expr("substring(content, inside + 1) AS text"),
    )
    sharding = Sharding.measure(suffixes, block_rows * (ROW_BYTES + min_length))
    blocks = sharding.store_sorted(suffixes, ["text", "place"], scratch.new_path())

    summaries = blocks.groupBy("shard").applyInArrow(
        lambda block: _Block.of(block).reports(min_length), _REPORTS_SCHEMA
    )
    summaries = scratch.written(summaries)
    diversity_checks = [
        f"(min({side}) = {NO_BYTE} OR min({side}) != max({side}))"
        for side in ("before", "after")
    ]
    is_maximal = expr(
        f"sum(count) > 1 AND {' AND '.join(diversity_checks)} AS is_maximal"
    )
    repeats = (
        summaries.groupBy("string")
        .agg(F.min("earliest").alias("earliest"), is_maximal)
        .filter("is_maximal")
    )
    boundary_repeats = summaries.select("shard", "first", "stop", "string").join(
        scratch.written(repeats).hint("merge"), "string"
    )
    cogrouped = blocks.groupBy("shard").cogroup(boundary_repeats.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda block, block_repeats: _Block.of(block).occurrences(
            block_repeats, min_length
        ),
        OCCURRENCES_SCHEMA,
    )


@dataclass(frozen=True)
class _Block:
    """A contiguous range of the suffix array.

    Each suffix of a duplicated excerpt appears twice, with the extra copy flagged by ``is_spare``.

    Attributes:
        strings: the suffixes as a ``span_matrix``.
        places: the start location of each suffix, as a row of ``LOCATION_COLUMNS``.
        age: the rank of each suffix within the block when ordered by location.
    """

    rows: pa.Table
    is_spare: np.ndarray
    strings: np.ndarray
    sizes: np.ndarray
    lcp: np.ndarray
    places: np.ndarray
    age: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Block":
        block = sort_by_row_id(block)
        row_indices = np.arange(len(block)).repeat(block["has_copies"].to_numpy() + 1)
        rows = block.take(row_indices)
        data, offsets = flatten_bytes(rows["text"])
        sizes = np.diff(offsets)
        strings = span_matrix(data, offsets[:-1], sizes)
        locations = _to_location_matrix(rows["place"])
        _, lcp = sort_with_lcp(np.zeros(len(rows), np.int64), strings, sizes)
        is_duplicate = np.diff(row_indices, prepend=-1) == 0
        return cls(
            rows,
            is_duplicate,
            strings,
            sizes,
            lcp,
            locations,
            np.argsort(np.lexsort(locations.T[::-1])),
        )

    def reports(self, min_length: int) -> pa.Table:
        """Summarize the prefixes of the block's first and last suffixes as ``_REPORTS_SCHEMA`` rows."""
        n_suffixes = len(self.lcp)
        prev_bytes = self.rows["before"].to_numpy()
        lcp_with_first = np.minimum.accumulate(self.lcp[1:])
        lcp_with_last = np.minimum.accumulate(self.lcp[:0:-1])
        intervals = {
            (0, 1 + (lcp_with_first >= n).sum(), n)
            for n in range(min_length, self.sizes[0] + 1)
        }
        intervals |= {
            (n_suffixes - 1 - (lcp_with_last >= n).sum(), n_suffixes, n)
            for n in range(min_length, self.sizes[-1] + 1)
        }

        summaries = []
        for first, stop, length in intervals:
            next_bytes = np.where(
                self.sizes[first:stop] > length,
                self.strings[first:stop, length].astype(int),
                NO_BYTE,
            )
            summaries.append(
                {
                    "shard": self.rows["shard"][0].as_py(),
                    "first": int(first),
                    "stop": int(stop),
                    "string": self.strings[first, :length].tobytes(),
                    "count": int(stop - first),
                    "before": _common_byte(prev_bytes[first:stop]),
                    "after": _common_byte(next_bytes),
                    "earliest": self.rows["place"][
                        first + self.age[first:stop].argmin()
                    ].as_py(),
                }
            )
        return pa.Table.from_pylist(summaries)

    def occurrences(self, boundary_repeats: pa.Table, min_length: int) -> pa.Table:
        """Return ``OCCURRENCES_SCHEMA`` rows for interior repeats and the confirmed ``boundary_repeats``."""
        intervals = find_maximal_intervals(
            self.lcp, self.rows["before"].to_numpy(), min_length
        )
        interior = intervals[(intervals[:, 0] > 0) & (intervals[:, 1] < len(self.lcp))]
        counts = interior[:, 1] - interior[:, 0]
        min_ranks = np.minimum.reduceat(
            self.age[concat_ranges(interior[:, 0], counts)],
            sizes_to_offsets(counts)[:-1],
        )
        earliest = np.vstack(
            [
                self.places[np.argsort(self.age)[min_ranks]],
                _to_location_matrix(boundary_repeats["earliest"]),
            ]
        )

        lengths = np.diff(flatten_bytes(boundary_repeats["string"])[1])
        first, stop, length = np.vstack(
            [
                interior,
                np.column_stack(
                    [boundary_repeats["first"], boundary_repeats["stop"], lengths]
                ),
            ]
        ).T
        suffix_indices = concat_ranges(first, stop - first)
        earliest = earliest.repeat(stop - first, axis=0)
        (doc_id, row_id, start), offset = (
            self.places[suffix_indices].T,
            self.rows["inside"].to_numpy()[suffix_indices],
        )
        columns = {
            **dict(zip(LOCATION_COLUMNS, (doc_id, row_id, start - offset))),
            "inside": offset,
            "length": length.repeat(stop - first),
            "first_doc_id": earliest[:, 0],
            "first_start": earliest[:, 2],
            "is_first": (self.places[suffix_indices] == earliest).all(axis=1),
        }
        return pa.table(
            {
                name: values[~self.is_spare[suffix_indices]]
                for name, values in columns.items()
            }
        )


def _to_location_matrix(locations: pa.ChunkedArray) -> np.ndarray:
    return np.column_stack([field.to_numpy() for field in locations.flatten()])


def _common_byte(values: np.ndarray) -> int:
    return int(values[0]) if (values == values[0]).all() else NO_BYTE
