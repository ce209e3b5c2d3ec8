"""Vectorized text operations on flat NumPy arrays, avoiding per-word Python loops.

Variable-length lists use the Arrow layout of concatenated values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Text is processed in slices of about this size to bound memory use and improve CPU cache locality.
SLICE_BYTES = 512 * 1024

# The golden ratio as a 64-bit fraction, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

TextArray = pa.Array | pa.ChunkedArray


def build_byte_lookup(byte_values: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


def flatten_bytes(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def iter_text_slices(texts: TextArray, limit: int = SLICE_BYTES) -> Iterator[TextArray]:
    """Iterate over ``texts`` in consecutive slices of about ``limit`` bytes, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[batch] for batch in parts(sizes, limit))


def find_words(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and size of each word (a run of ``in_word`` bytes), and the word offsets of each text."""
    is_nonempty = np.diff(offsets) > 0
    first_idx = offsets[:-1][is_nonempty]
    last_idx = offsets[1:][is_nonempty] - 1
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    is_start[first_idx], is_end[last_idx] = in_word[first_idx], in_word[last_idx]
    starts = np.flatnonzero(is_start)
    return starts, np.flatnonzero(is_end) + 1 - starts, np.searchsorted(starts, offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Keep at most the lowest ``byte_counts`` bytes of each value from ``sliding_uint64``."""
    return values & _LOW_BYTE_MASKS[np.minimum(byte_counts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing position-salted hashes of its eight-byte blocks."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mask_low_bytes(blocks[positions], remaining)
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    for batch in parts(sizes[long_spans], SLICE_BYTES):
        spans = long_spans[batch]
        counts = (sizes[spans] - 1) // 8
        offsets = 8 * concat_ranges(1, counts)
        tail_hashes = hash_blocks(
            starts[spans].repeat(counts) + offsets,
            sizes[spans].repeat(counts) - offsets,
        )
        hashes[spans] += np.add.reduceat(tail_hashes, sizes_to_offsets(counts)[:-1])
    return hashes


def equal_spans(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Compare pairs of non-empty, equal-length spans for bytewise equality."""
    blocks = sliding_uint64(data)
    are_equal = np.empty(len(sizes), bool)
    for batch in parts(sizes, SLICE_BYTES):
        counts = (sizes[batch] + 7) // 8
        offsets = 8 * concat_ranges(0, counts)
        diffs = (
            blocks[left_starts[batch].repeat(counts) + offsets]
            ^ blocks[right_starts[batch].repeat(counts) + offsets]
        )
        is_mismatch = mask_low_bytes(diffs, sizes[batch].repeat(counts) - offsets) != 0
        are_equal[batch] = list_sums(is_mismatch, sizes_to_offsets(counts)) == 0
    return are_equal


def span_matrix(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Copy short byte spans into a zero-padded matrix with one row per span."""
    width = int(sizes.max(initial=0)) + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    matrix *= np.arange(width) < sizes[:, None]
    return matrix
