"""Tokenize text of any length in overlapping chunks, spliced so that the result matches tokenizing it in one pass.

A *boundary* is a position that no token spans and after which the tokens depend only on the following text. Truncating
a text must not change any boundary more than a known *margin* from the cut. So if the left chunk is correct up to a
boundary outside the margins of both cuts, and the right chunk shares it, the right chunk is correct from there on.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import as_strings
from tillhouse.llm.tasks import Fields


class Chunk(NamedTuple):
    start: int
    stop: int
    ids: list[int]
    #: Maps each boundary's offset in the text to the index of the token that starts there.
    boundaries: dict[int, int]


class ChunkedEncoder(ABC):
    """Encodes texts in chunks that extend ``overlap`` characters past each split point."""

    def __init__(self, chunk_chars: int, overlap: int, margin: int) -> None:
        self._chunk_chars = chunk_chars
        self._overlap = overlap
        self._margin = margin

    def spliced_ids(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of the full text, one chunk at a time.

        If two chunks share no stable boundary (e.g. inside a very long word), both are re-encoded with twice the
        overlap. Memory use is therefore bounded by two chunks plus a small multiple of the widest gap between boundaries.
        """
        split_pos = self._chunk_chars
        overlap = self._overlap
        last_splice_pos = 0
        left = self._encode(text, 0, split_pos + overlap)
        first_token = 0
        while left.stop < len(text):
            right = self._encode(
                text,
                max(split_pos - overlap, left.start),
                left.stop + self._chunk_chars,
            )
            splice_pos = self._stable_boundary(left, right, last_splice_pos)
            if splice_pos is None:
                overlap *= 2
                left = self._encode(text, left.start, split_pos + overlap)
                continue
            yield left.ids[first_token : left.boundaries[splice_pos]]
            left = right
            first_token = right.boundaries[splice_pos]
            last_splice_pos = splice_pos
            split_pos = right.stop - self._overlap
            overlap = self._overlap
        yield left.ids[first_token:]

    def count(self, texts: pa.Array) -> Fields:
        texts = texts.fill_null("")
        is_long = pc.greater(pc.utf8_length(texts), self._chunk_chars)
        n_tokens = self._count_single_chunks(pc.if_else(is_long, "", texts))
        n_chunks = np.ones(len(texts), np.int64)
        for row in np.flatnonzero(is_long.to_numpy(zero_copy_only=False)):
            sizes = [
                len(ids)
                for ids in self.spliced_ids(as_strings(texts[row : row + 1])[0])
            ]
            n_tokens[row], n_chunks[row] = sum(sizes), len(sizes)
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": n_tokens,
            "n_chunks": n_chunks,
        }

    def _stable_boundary(self, left: Chunk, right: Chunk, min_pos: int) -> int | None:
        """Find a boundary outside the margins of both cuts that ends a span both chunks encode identically."""
        safe_range = range(
            max(right.start + self._margin, min_pos), left.stop - self._margin + 1
        )
        common = [
            position
            for position in safe_range
            if position in left.boundaries and position in right.boundaries
        ]
        for start, stop in zip(common, common[1:]):
            spans = [
                chunk.ids[chunk.boundaries[start] : chunk.boundaries[stop]]
                for chunk in (left, right)
            ]
            if spans[0] == spans[1]:
                return stop
        return None

    @abstractmethod
    def _encode(self, text: str, start: int, stop: int) -> Chunk:
        """Encode ``text[start:stop]`` as a standalone text."""

    @abstractmethod
    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, for texts that fit in a single chunk."""
