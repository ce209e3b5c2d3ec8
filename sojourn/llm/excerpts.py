"""Split texts into overlapping excerpts so that identical substrings fall in excerpts with the same key.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimiser: the short substring
with the smallest hash. The anchor depends only on the window's own bytes, so identical windows have
identical anchors at the same offset. Adjacent windows usually share an anchor, and the span that they
cover together is an *excerpt*. Every window belongs to exactly one excerpt.
"""

from dataclasses import dataclass

import numpy as np

from sojourn.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    equal_spans,
    hash_spans,
    mask_low_bytes,
    mix64,
    concat_ranges,
    run_offsets,
)

_WINDOWS_PER_BATCH = 32 * 1024
_POSITION_MASK = np.uint64((1 << 24) - 1)


def anchor_length(window_size: int) -> int:
    """Return about a third of the window size. Shorter anchors repeat by chance; longer ones create more excerpts."""
    return 1 << max((window_size // 3).bit_length() - 1, 0)


def bytes_per_excerpt(window_size: int) -> int:
    """Estimate the mean distance between anchors in typical text."""
    return (window_size - anchor_length(window_size)) // 2 + 1


@dataclass(frozen=True)
class Excerpts:
    """The excerpts of a batch of texts, in order. All positions are offsets into the flattened byte buffer.

    Attributes:
        row: the index of each excerpt's source text.
        start, size: its byte offset and length.
        anchor: the byte offset of its anchor.
        key: the hash of that anchor.
        original: the index of its canonical excerpt, which has the same bytes and may be the excerpt itself.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    original: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, window_size: int) -> "Excerpts":
        """Split the texts into excerpts. Texts shorter than ``window_size`` produce none."""
        run_starts, anchors, keys = _find_anchor_runs(data, window_size)
        rows = np.flatnonzero(np.diff(offsets) >= window_size)
        first_runs = np.searchsorted(run_starts, offsets[rows], "right") - 1
        counts = (
            np.searchsorted(run_starts, offsets[rows + 1] - window_size, "right")
            - first_runs
        )
        run = concat_ranges(first_runs, counts)
        row = rows.repeat(counts)
        start = np.maximum(run_starts[run], offsets[row])
        size = (
            np.minimum(
                np.append(run_starts, len(data))[run + 1] + window_size - 1,
                offsets[row + 1],
            )
            - start
        )
        key = mix64(keys[run])
        return cls(
            row,
            start,
            size,
            anchors[run],
            key,
            _find_canonical_excerpts(data, start, size, key),
        )

    @property
    def distinct(self) -> np.ndarray:
        """The indices of the canonical excerpts."""
        return np.flatnonzero(self.original == np.arange(len(self.original)))


def _find_anchor_runs(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor offset and anchor hash of each run of windows that share an anchor."""
    length = anchor_length(window_size)
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            length,
        )
        # Pack the position into the low bits so that hash ties resolve to the leftmost occurrence.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minima(packed, window_size - length + 1)
        starts = run_offsets(minima)[:-1]
        positions = (minima[starts] & _POSITION_MASK).view(np.int64)
        runs.append((batch_start + starts, batch_start + positions, hashes[positions]))
    starts, anchors, keys = (np.concatenate(column) for column in zip(*runs))
    first_indices = run_offsets(anchors)[:-1]
    return starts[first_indices], anchors[first_indices], keys[first_indices]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given ``length``, which must be a power of two."""
    hashes = mix64(mask_low_bytes(sliding_uint64(data), length))
    covered = 8
    while covered < length:
        hashes = (
            hashes[:-covered] * (GOLDEN_RATIO_64 + np.uint64(covered))
            + hashes[covered:]
        )
        covered *= 2
    return hashes[: len(data) - length + 1]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_canonical_excerpts(
    data: np.ndarray, start: np.ndarray, size: np.ndarray, key: np.ndarray
) -> np.ndarray:
    """Match excerpts to canonical ones by hash, then verify the bytes. On a collision, an excerpt maps to itself."""
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[inverse] > 1)
    content_hashes = hash_spans(data, start[candidates], size[candidates])
    order = np.lexsort((content_hashes, key[candidates]))
    runs = np.union1d(
        run_offsets(content_hashes[order]), run_offsets(key[candidates][order])
    )
    canonical = np.arange(len(key))
    duplicate, first = candidates[order], candidates[order[runs[:-1]]].repeat(
        np.diff(runs)
    )
    duplicate, first = (
        indices[(duplicate != first) & (size[duplicate] == size[first])]
        for indices in (duplicate, first)
    )
    canonical[duplicate] = np.where(
        equal_spans(data, start[duplicate], start[first], size[duplicate]),
        first,
        duplicate,
    )
    return canonical
