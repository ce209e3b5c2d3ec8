"""Vectorized Golomb coding for batches of sorted hash lists.

The gaps between sorted random numbers are geometrically distributed, for which Golomb coding is optimal.
The divisor is the power of two just below a list's mean gap (Rice coding). Each gap is encoded as a unary
quotient and a remainder of ``width`` bits, so a hash takes about two bits more than the logarithm of the
mean gap. Quotients and remainders are stored in separate bit strings so that decoding can be vectorized.
"""

import numpy as np
import pyarrow as pa

from sojourn.llm.arrays import (
    binary_array,
    sliding_uint64,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

VALUE_BITS = 56
SCHEMA = "size long, width long, quotients binary, remainders binary"


def encode(values: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Encode non-empty sorted lists of ``VALUE_BITS``-bit integers as ``SCHEMA`` columns, one row per list."""
    sizes = np.diff(offsets)
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    gaps = np.diff(values, prepend=0)
    gaps[first_indices] = values[first_indices]
    list_widths = np.log2(np.maximum(values[last_indices] // sizes, 1)).astype(np.int64)
    value_widths = list_widths.repeat(sizes)

    unary_ends = _segmented_cumsum((gaps >> value_widths) + 1, sizes)
    quotient_offsets = sizes_to_offsets((unary_ends[last_indices] + 7) // 8)
    unary = np.zeros(8 * quotient_offsets[-1], bool)
    unary[(8 * quotient_offsets[:-1] - 1).repeat(sizes) + unary_ends] = True

    remainder_offsets = sizes_to_offsets((sizes * list_widths + 7) // 8)
    bit_offsets = _remainder_bit_offsets(remainder_offsets, sizes, value_widths)
    words = np.zeros(remainder_offsets[-1] // 4 + 3, np.int64)
    remainders = gaps & ((1 << value_widths) - 1)
    for part in range((list_widths.max(initial=0) + 31) // 32):
        np.add.at(
            words,
            (bit_offsets >> 5) + part,
            (remainders >> 32 * part & 0xFFFFFFFF) << (bit_offsets & 31),
        )
    words[1:] += words[:-1] >> 32
    return {
        "size": sizes,
        "width": list_widths,
        "quotients": binary_array(np.packbits(unary), quotient_offsets),
        "remainders": binary_array(
            words.astype("<u4").view(np.uint8), remainder_offsets
        ),
    }


def decode(encoded: pa.Table) -> np.ndarray:
    """Decode all lists into a single concatenated array."""
    sizes = encoded["size"].to_numpy()
    value_widths = encoded["width"].to_numpy().repeat(sizes)
    unary, quotient_offsets = flatten_bytes(encoded["quotients"])
    quotient_sums = np.flatnonzero(np.unpackbits(unary).view(bool)) - concat_ranges(
        8 * quotient_offsets[:-1], sizes
    )

    packed, remainder_offsets = flatten_bytes(encoded["remainders"])
    bit_offsets = _remainder_bit_offsets(remainder_offsets, sizes, value_widths)
    remainders = (
        sliding_uint64(packed)[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
    ) & ((1 << value_widths) - 1)
    return (quotient_sums << value_widths) + _segmented_cumsum(remainders, sizes)


def _remainder_bit_offsets(
    offsets: np.ndarray, sizes: np.ndarray, value_widths: np.ndarray
) -> np.ndarray:
    return (8 * offsets[:-1]).repeat(sizes) + concat_ranges(0, sizes) * value_widths


def _segmented_cumsum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[1:] - prefix_sums[sizes_to_offsets(sizes)[:-1]].repeat(sizes)
