"""Split texts into words so that each distinct word is tokenized only once.

A *word* here is a span of text between two boundaries that no token can cross. Words repeat so often in
real text that looking them up is many times faster than re-encoding them.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sojourn.llm.arrays import (
    TextArray,
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class SplitTexts:
    """Texts stored as dictionary-encoded word sequences.

    Attributes:
        words: the distinct words, in order of first appearance.
        slices: for each slice of texts, the dictionary index of every word and the offsets of each text's words.
    """

    words: pa.Array
    slices: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls,
        slices: Iterable[TextArray],
        mark_boundaries: Callable[[np.ndarray], np.ndarray],
    ) -> "SplitTexts":
        """Split texts before each byte flagged by ``mark_boundaries``, except a text's last byte.

        This exception lets ``mark_boundaries`` look ahead one byte without checking where each text ends.
        """
        chunks, text_offsets = [], []
        for texts in slices:
            data, offsets = flatten_bytes(texts)
            is_boundary = np.append(mark_boundaries(data), True)
            is_boundary[offsets - 1] = False
            is_boundary[offsets] = True
            starts = np.flatnonzero(is_boundary)
            chunks.append(binary_array(data, starts))
            text_offsets.append(np.searchsorted(starts, offsets))

        # All chunks share one dictionary. Empty chunks are dropped during encoding.
        encoded = pa.chunked_array(chunks, pa.binary()).dictionary_encode().chunks
        words = (
            encoded[0].dictionary.cast(pa.string())
            if encoded
            else pa.array([], pa.string())
        )
        indices = (chunk.indices.to_numpy() for chunk in encoded if len(chunk))
        return cls(
            words,
            [
                (next(indices) if offsets[-1] else offsets[:0], offsets)
                for offsets in text_offsets
            ],
        )

    def assemble(self, ids_by_word: pa.ListArray) -> pa.ChunkedArray:
        """Assemble each text's token IDs from the token IDs of each entry in ``words``."""
        word_offsets = ids_by_word.offsets.to_numpy()
        ids = ids_by_word.values.to_numpy()
        word_sizes = np.diff(word_offsets)
        chunks = []
        for indices, offsets in self.slices:
            sizes = word_sizes[indices]
            chunks.append(
                list_array(
                    ids[concat_ranges(word_offsets[indices], sizes)],
                    sizes_to_offsets(sizes)[offsets],
                )
            )
        return pa.chunked_array(chunks, TOKEN_IDS_TYPE)
