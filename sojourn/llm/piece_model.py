"""Load the vocabulary and settings needed for encoding and decoding from a SentencePiece model file."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker. Parsed pieces store a literal space instead, which is a single byte.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. User-defined symbols get no special treatment.

    Attributes:
        content: the raw bytes of the model file.
        pieces: the id and score of every piece that can match text.
        is_bpe: whether scores are merge priorities rather than log probabilities.
        byte_ids: the ids of the 256 byte pieces, if the model uses byte fallback for unknown characters.
        unknown_id: the id for unknown characters when there is no byte fallback.
        surfaces: the bytes that each id decodes to.
        adds_space: whether a space (the dummy prefix) is prepended to every text.
    """

    content: bytes
    pieces: dict[str, tuple[int, float]]
    is_bpe: bool
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    adds_space: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a model from a local file. Executors don't need access to the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model from its serialized bytes."""
        model = SentencePieceProcessor(model_proto=content)
        pieces, byte_ids, surfaces = {}, {}, []
        for i in range(len(model)):
            text = model.id_to_piece(i).replace(SPACE_MARK, " ")
            if model.is_byte(i):
                surfaces.append(
                    bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[surfaces[-1]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surfaces.append(model.decode([i]).encode())
            else:
                surfaces.append(text.encode())
                pieces[text] = i, model.get_score(i)
        ordered_byte_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
        adds_space = model.normalize("a").startswith(SPACE_MARK)
        return cls(
            content,
            pieces,
            _is_bpe(model),
            ordered_byte_ids,
            model.unk_id(),
            surfaces,
            adds_space,
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a 256 by 256 mask of the byte pairs that can be adjacent within a piece or character."""
        is_adjacent = np.zeros((256, 256), bool)
        is_adjacent[:, 0x80:0xC0] = True
        for pair in {pair for text in self.pieces for pair in pairwise(text.encode())}:
            is_adjacent[pair] = True
        return is_adjacent

    def merges(self, text: str) -> list[tuple[float, int, int]] | None:
        """Return the score, start and split point of each BPE merge that builds ``text``, or None if unreachable."""
        boundaries = list(range(len(text) + 1))
        merges = []
        while len(boundaries) > 2:
            candidates = [
                (-piece[1], start, split)
                for start, split, end in zip(boundaries, boundaries[1:], boundaries[2:])
                if (piece := self.pieces.get(text[start:end]))
            ]
            if not candidates:
                return None
            cost, start, split = min(candidates)
            merges.append((-cost, start, split))
            boundaries.remove(split)
        return merges


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect BPE by trying unigram-only n-best encoding, since SentencePiece doesn't expose the model type."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False
