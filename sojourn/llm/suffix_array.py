"""Find maximal repeats among excerpts using a sparse enhanced suffix array.

An enhanced suffix array holds the sorted suffixes and the longest common prefix (LCP) of each with its
predecessor. The intervals whose LCP stays above some length nest like the nodes of a suffix tree, and
a single stack-based scan visits them all (Abouelhoda, Kurtz and Ohlebusch, 2004). Each such interval
holds every occurrence of a string that can't be extended to the right. If its suffixes aren't all
preceded by the same byte, the string can't be extended to the left either and is a maximal repeat.
"""

from dataclasses import dataclass

import numpy as np

from sojourn.llm.arrays import sizes_to_offsets, concat_ranges, span_matrix

# Sentinel for positions before or after an excerpt. Treated as unequal to every byte and to itself.
NO_BYTE = -1


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats, with their occurrences stored in flat arrays.

    Attributes:
        length: the length of each repeat.
        offsets: the boundaries of each repeat's slice of the occurrence arrays.
        excerpt, start: the excerpt index of each occurrence and its offset within that excerpt.
    """

    length: np.ndarray
    offsets: np.ndarray
    excerpt: np.ndarray
    start: np.ndarray


def find_maximal_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    keys: np.ndarray,
    min_length: int,
) -> Repeats:
    """Find maximal repeats of at least ``min_length`` bytes. ``anchors`` holds each excerpt's anchor offset."""
    excerpt, start, alignment_ids = _find_candidate_suffixes(
        data, starts, sizes, anchors, keys, min_length
    )
    suffix_sizes = sizes[excerpt] - start
    order, lcp = sort_with_lcp(
        alignment_ids,
        span_matrix(data, starts[excerpt] + start, suffix_sizes),
        suffix_sizes,
    )
    excerpt, start = excerpt[order], start[order]

    prev_bytes = np.where(
        start > 0, data[starts[excerpt] + start - 1].astype(np.int64), NO_BYTE
    )
    first, stop, length = find_maximal_intervals(lcp, prev_bytes, min_length).T
    suffix_indices = concat_ranges(first, stop - first)
    return Repeats(
        length,
        sizes_to_offsets(stop - first),
        excerpt[suffix_indices],
        start[suffix_indices],
    )


def find_maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the intervals with an LCP of at least ``min_length`` whose ``prev_bytes`` are not all equal."""
    change_counts = sizes_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == NO_BYTE)
    )
    intervals = find_lcp_intervals(np.where(lcp >= min_length, lcp, 0))
    return intervals[
        change_counts[intervals[:, 1] - 1] > change_counts[intervals[:, 0]]
    ]


def find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return a ``(first suffix, exclusive end, prefix length)`` row for each LCP interval, in post-order."""
    lcp = np.append(lcp, 0)
    changes = np.flatnonzero(np.diff(lcp, prepend=0))
    intervals, stack = [], [(0, 0)]
    for index, current_lcp in zip(changes.tolist(), lcp[changes].tolist()):
        first = index - 1
        while stack[-1][0] > current_lcp:
            length, first = stack.pop()
            intervals.append((first, index, length))
        if stack[-1][0] < current_lcp:
            stack.append((current_lcp, first))
    return np.array(intervals, np.int64).reshape(-1, 3)


def _find_candidate_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    keys: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the excerpt index, start offset and alignment id of each suffix that can begin a maximal repeat.

    Occurrences of a repeat share an *alignment*: the same key and the same distance from start to anchor.
    They start where two excerpts, read backwards from the anchor, diverge. So the only distances that
    need checking are the LCPs of the sorted reversed prefixes.
    """
    group_ids = np.unique(keys, return_inverse=True)[1]
    reversed_prefixes = span_matrix(data[::-1], len(data) - starts - anchors, anchors)
    order, reverse_lcp = sort_with_lcp(group_ids, reversed_prefixes, anchors)
    alignments = np.unique(
        (group_ids[order] * min_length + reverse_lcp)[reverse_lcp >= 0]
    )

    min_distance = np.maximum(min_length - (sizes - anchors), 0)
    first_alignments = np.searchsorted(
        alignments, group_ids * min_length + min_distance
    )
    counts = (
        np.searchsorted(alignments, group_ids * min_length + anchors, "right")
        - first_alignments
    )
    excerpt = np.arange(len(starts)).repeat(counts)
    alignment_ids = concat_ranges(first_alignments, counts)
    return (
        excerpt,
        anchors[excerpt] - alignments[alignment_ids] % min_length,
        alignment_ids,
    )


def sort_with_lcp(
    group_ids: np.ndarray, strings: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sort order of a ``span_matrix`` by group and bytes, and its LCP array (-1 at each group start)."""

    def to_big_endian(values: np.ndarray) -> np.ndarray:
        return values.astype(">u4").view(np.uint8).reshape(-1, 4)

    sort_keys = np.hstack([to_big_endian(group_ids), strings, to_big_endian(sizes)])
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel(), kind="stable")
    group_ids = group_ids[order]
    strings = strings[order]
    sizes = sizes[order]
    mismatches = strings[1:] != strings[:-1]
    mismatches[:, -1] = True
    lcp = np.full(len(order), -1)
    lcp[1:] = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    lcp[1:][group_ids[1:] != group_ids[:-1]] = -1
    return order, lcp
