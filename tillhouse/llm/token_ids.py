"""Encode full texts to token ids that exactly match the output of a ``tokenizers`` tokenizer.

The library takes about ten microseconds per word, and most words in a corpus are duplicates. Texts are therefore split
at guaranteed token boundaries, each distinct segment is encoded once, and the results are reassembled per text.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    as_strings,
    from_utf8_buffer,
    sizes_to_offsets,
    to_utf8_buffer,
)
from tillhouse.llm.tasks import MIB, text_slices
from tillhouse.llm.token_counts import PatternEncoder

_CHUNK_CHARS, _OVERLAP = 32_768, 128
_CACHE_BYTES = 64 * MIB
# Pre-tokenizer regex for word-level BPE. It skips whitespace and has no lookahead or lookbehind.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output before an ASCII space or punctuation mark does not depend on the text that follows.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


class IdEncoder(PatternEncoder):
    """Batch encoder that caches the first segments it sees, which tend to include the most frequent ones."""

    def __init__(self, definition: bytes, id_type: str) -> None:
        super().__init__(definition, _CHUNK_CHARS, _OVERLAP)
        self._always_apart |= _build_word_boundary_table(json.loads(definition))
        self._id_type = np.dtype(id_type)
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and a flat array of all token ids. Null text is treated as empty."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._always_apart[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(from_utf8_buffer(data, boundaries))
        ids, segment_offsets = to_utf8_buffer(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return np.diff(
            segment_offsets[np.searchsorted(boundaries, offsets)]
        ) // self._id_type.itemsize, ids.view(self._id_type)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each distinct segment as bytes, encoding only cache misses."""
        indices = (
            pc.index_in(segments, self._known_parts).fill_null(-1).to_numpy().copy()
        )
        uncached = segments.filter(indices < 0)
        indices[indices < 0] = len(self._known_parts) + np.arange(len(uncached))
        new_ids = [
            self._encode_parts(as_strings(uncached[row_slice]))
            for row_slice in text_slices(uncached, _CHUNK_CHARS)
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known_parts.nbytes + uncached.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_parts, self._known_ids = (
                pa.concat_arrays([self._known_parts, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode_parts(self, segments: list[str]) -> pa.Array:
        if len(segments) == 1:
            ids = np.fromiter(
                chain.from_iterable(self.spliced_ids(segments[0])), self._id_type
            )
            token_counts = np.array([len(ids)])
        else:
            encoding = self._tokenizer.encode(
                segments, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self._id_type)
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(segments)
            )
        return from_utf8_buffer(
            ids.view(np.uint8), sizes_to_offsets(token_counts) * self._id_type.itemsize
        )


def _build_word_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that word-level BPE always splits. All false for other tokenizers."""
    is_boundary = np.zeros((256, 256), bool)
    added_tokens = config["added_tokens"]
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    is_word_level = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")[:1] == [
        word_splitter
    ]
    has_local_normalizers = all(
        step in _LOCAL_NORMALIZERS
        for step in _get_stage_steps(config["normalizer"], "normalizers")
    )
    has_literal_tokens = not any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
    if is_word_level and has_local_normalizers and has_literal_tokens:
        is_boundary[:, list(b" \t\n\r")] = True
        is_boundary[
            np.ix_(
                list((string.ascii_letters + string.digits).encode()),
                list(string.punctuation.encode()),
            )
        ] = True
        for token_bytes in (list(token["content"].encode()) for token in added_tokens):
            is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary.ravel()


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


@lru_cache(1)
def id_encoder(definition: bytes, id_type: str) -> IdEncoder:
    """Return the worker's cached encoder. Tokenizer parallelism defaults to off, as Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return IdEncoder(definition, id_type)
