"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow.compute as pc

from sojourn.llm.arrays import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    TextArray,
    build_byte_lookup,
    find_words,
    flatten_bytes,
    hash_spans,
    list_sums,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
)

_IS_WORD_BYTE = ~build_byte_lookup(WHITE_SPACE)


def compute_shingle_sets(
    texts: TextArray, shingle_size: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_size``
    words yields a single shingle of all its words, and a text without words yields none.
    """
    batch_results = [
        _compute_shingle_sets(batch, shingle_size) for batch in iter_text_slices(texts)
    ]
    hashes, sizes = (np.concatenate(column) for column in zip(*batch_results))
    return hashes, sizes_to_offsets(sizes)


def compute_min_hashes(texts: TextArray, shingle_size: int = 5) -> np.ndarray:
    """Return each text's MinHash, or 0 if it has no shingles. The match probability is the Jaccard similarity."""
    min_hashes = [np.zeros(0, np.uint64)]
    for batch in iter_text_slices(texts):
        hashes, sizes = _compute_shingle_sets(batch, shingle_size)
        min_hashes.append(np.zeros(len(batch), np.uint64))
        min_hashes[-1][sizes > 0] = hashes[sizes_to_offsets(sizes)[:-1][sizes > 0]]
    return np.concatenate(min_hashes)


def _compute_shingle_sets(
    texts: TextArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, sizes, word_offsets = find_words(_IS_WORD_BYTE.take(data), offsets)
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that shingles do not cross into the next one.
    text_starts = word_offsets[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(starts) + shingle_size * (len(texts) + 1), np.uint64)
    padded_hashes[concat_ranges(text_starts, n_words)] = hash_spans(data, starts, sizes)
    rolling_hashes = padded_hashes[:-shingle_size].copy()
    for step in range(1, shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[step : step - shingle_size]

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = mix64(rolling_hashes[concat_ranges(text_starts, counts)])
    hash_offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, hash_offsets[1:-1]):
        text_hashes.sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[hash_offsets] = True
    return hashes[is_distinct[:-1]], list_sums(is_distinct[:-1], hash_offsets)
