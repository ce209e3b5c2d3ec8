"""An append-only Merkle tree that builds inclusion proofs incrementally.

Only the frontier is stored: at each level, the group of complete subtrees that is still missing siblings.
Each subtree tracks the partial proofs of its leaves. When a sibling group is full, each proof is extended
with that level's sibling hashes and passed up to the parent node.
"""

import hashlib

DIGEST_DIGITS = 64

# The concatenated left and right sibling digests at each level, from leaf to root.
MerkleProof = list[tuple[str, str]]


class MerkleFrontier:
    """The unmerged subtrees of a Merkle tree in which every ``arity`` consecutive nodes share a parent."""

    def __init__(self, arity: int):
        self._arity = arity
        self._runs: list[list[tuple[str, list[MerkleProof]]]] = []

    def append(self, digest: str, proof: MerkleProof | None = None) -> None:
        """Append a leaf. If ``proof`` is given, it is extended in place as the tree grows."""
        self._attach(0, digest, [] if proof is None else [proof])

    def close(self, min_height: int = 0) -> str:
        """Merge partial sibling groups into one root of height at least ``min_height``, and return its digest."""
        level = 0
        while level < min_height or sum(map(len, self._runs)) > 1:
            if self._runs[level]:
                self._complete(level)
            level += 1
        return self._runs[-1][0][0]

    def _attach(self, level: int, digest: str, proofs: list[MerkleProof]) -> None:
        if level == len(self._runs):
            self._runs.append([])
        self._runs[level].append((digest, proofs))
        if len(self._runs[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        children, self._runs[level] = self._runs[level], []
        digests = "".join(digest for digest, _ in children)
        parent_proofs = []
        for index, (_, proofs) in enumerate(children):
            siblings = (
                digests[: index * DIGEST_DIGITS],
                digests[(index + 1) * DIGEST_DIGITS :],
            )
            for proof in proofs:
                proof.append(siblings)
            parent_proofs += proofs
        self._attach(
            level + 1, hashlib.sha256(digests.encode()).hexdigest(), parent_proofs
        )
