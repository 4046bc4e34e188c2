"""Merkle trees that cache a *midstate* per child: the parent's SHA-256 state just before that child's digest is hashed.

To recompute the root with a different digest in a slot, a *fold* resumes from the slot's midstate and hashes only the
replacement and its right siblings, level by level. Digests are lowercase hex, encoded as ASCII bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import list_array

#: Merkle proof from a node to the root: the concatenated digests of its left and right siblings at each level.
PROOF_TYPE = "ARRAY<STRUCT<left: STRING, right: STRING>>"
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


class Slot(NamedTuple):
    """A child's position within its parent, described by its midstate and sibling digests."""

    midstate: hashlib._Hash
    left: bytes
    right: bytes

    @classmethod
    def between(cls, left: str, right: str) -> Slot:
        """Create a slot from the sibling digests of one proof step."""
        return cls(hashlib.sha256(left.encode()), left.encode(), right.encode())


def fold_proof(digest: bytes, slots: Iterable[Slot]) -> bytes:
    """Compute the root digest by hashing ``digest`` into the first slot and each result into the next."""
    for midstate, _, right in slots:
        state = midstate.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


class MidstateTree:
    """A Merkle tree in which each group of ``arity`` consecutive nodes, and any final partial group, has a parent.

    The tree has at least ``min_height`` parent levels, because a subtree of a larger tree must reach its full height
    even after it is reduced to one node. ``root_proof`` is the proof of this tree's root within that larger tree.
    """

    def __init__(
        self,
        digests: Sequence[bytes],
        arity: int,
        min_height: int = 0,
        root_proof: Iterable[dict] = (),
    ) -> None:
        self._arity = arity
        self._slots = []
        self._level_starts = []
        while len(digests) > 1 or len(self._level_starts) < min_height:
            self._level_starts.append(len(self._slots))
            digests = [
                self._add_parent(digests[start : start + arity])
                for start in range(0, len(digests), arity)
            ]
        self.top, self._n_own_slots = digests[0], len(self._slots)
        self._slots += [Slot.between(**step) for step in root_proof]

    def proofs(self, positions: np.ndarray) -> pa.Array:
        """Return the Merkle proof for the leaf at each position."""
        paths = self._paths(positions)
        steps = pa.array(
            [(slot.left, slot.right) for slot in self._slots], _PROOF_STEP_TYPE
        )
        return list_array(
            np.full(len(paths), paths.shape[1]), steps.take(paths.ravel())
        )

    def folded(
        self, positions: np.ndarray, replacements: Sequence[bytes]
    ) -> list[bytes]:
        """Recompute the root for each replacement digest, substituting each one independently at its position."""
        paths = self._paths(positions).tolist()
        return [
            fold_proof(digest, map(self._slots.__getitem__, path))
            for digest, path in zip(replacements, paths)
        ]

    def _add_parent(self, children: Sequence[bytes]) -> bytes:
        state = hashlib.sha256()
        for index, child in enumerate(children):
            self._slots.append(
                Slot(
                    state.copy(),
                    b"".join(children[:index]),
                    b"".join(children[index + 1 :]),
                )
            )
            state.update(child)
        return state.hexdigest().encode()

    def _paths(self, positions: np.ndarray) -> np.ndarray:
        """Return the slot indices on the leaf-to-root path of each position."""
        starts = np.array(self._level_starts, np.int64)
        local_slots = starts + positions[:, None] // self._arity ** np.arange(
            len(starts)
        )
        return np.hstack(
            [
                local_slots,
                np.tile(
                    np.arange(self._n_own_slots, len(self._slots)), (len(positions), 1)
                ),
            ]
        )
