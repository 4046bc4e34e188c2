"""Whitespace tokenization, as a Spark column expression and as array operations within a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    as_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    mix64,
    to_utf8_buffer,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def word_count(text: str | Column) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and a 64-bit hash of every word. Much cheaper than :class:`Words`.

    Words are read in 8-byte blocks. Each block is hashed with its distance to the word's end, and the hashes are summed.
    """
    data, offsets = to_utf8_buffer(texts)
    # Insert a space before each text to separate it from the previous one, and trailing spaces to pad the last block.
    data = np.insert(data, np.append(offsets, [len(data)] * _BLOCK_BYTES), ord(" "))
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T

    n_blocks = (stops - starts - 1) // _BLOCK_BYTES + 1
    bounds = sizes_to_offsets(n_blocks)
    word_idx = sizes_to_segment_ids(n_blocks)
    positions = (starts - bounds[:-1] * _BLOCK_BYTES)[word_idx] + np.arange(
        0, len(word_idx) * _BLOCK_BYTES, _BLOCK_BYTES
    )
    bytes_left = stops[word_idx] - positions
    block_view = np.ndarray(len(data) - _BLOCK_BYTES, "<u8", data, strides=1)
    blocks = block_view[positions] & _PREFIX_MASKS.take(bytes_left, mode="clip")
    cumsum = sizes_to_offsets(
        mix64(blocks + bytes_left.view(np.uint64) * GOLDEN_GAMMA).view(np.int64)
    )
    return np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))), np.diff(
        cumsum[bounds]
    ).view(np.uint64)


class Words:
    """A batch of texts tokenized into one flat sequence of words. Null texts contribute no words."""

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        self.by_text = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.all = self.by_text.flatten()
        self.counts = (
            pc.list_value_length(self.by_text).fill_null(0).to_numpy().astype(np.int64)
        )

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in the batch's vocabulary."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across batches."""
        vocabulary = as_bytes(self._encoded.dictionary)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        end_text_idx = self.text_of[length - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_idx)] == end_text_idx)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return pc.dictionary_encode(self.all)
