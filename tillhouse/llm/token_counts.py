"""Exact token counts for texts of any length, using a ``tokenizers`` or ``sentencepiece`` tokenizer.

These libraries use a few hundred bytes of memory per input character, so long texts are encoded in overlapping chunks
(see :mod:`tillhouse.llm.splicing`). Each encoder documents why its token boundaries are stable.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    as_strings,
    from_utf8_buffer,
    sizes_to_offsets,
    is_run_start,
    to_utf8_buffer,
)
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.piece_lattice import SPACE_MARK
from tillhouse.llm.splicing import Chunk, ChunkedEncoder
from tillhouse.llm.tasks import MIB, Fields, make_text_udf, text_slices

COUNTS_SCHEMA = "n_bytes BIGINT, n_tokens BIGINT, n_chunks BIGINT"

_LOOK_AHEAD = 4
_SLICE_BYTES = 16 * MIB
_CACHE_BYTES = 24 * MIB
_BYTES_PER_CALL = 32 * 1024
# Every built-in SentencePiece normalizer modifies this string, so it detects whether a model normalizes its input.
_NORMALIZATION_PROBE = "A\ufb01  e\u0301\t "


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_chunks`` columns computed over the full text, without a shuffle.

    ``n_tokens`` matches the library's count with no added special tokens, truncation or padding, regardless of
    ``chunk_chars`` and ``overlap``. Null text is treated as empty and has no tokens. Empty input gives empty output.

    ``tokenizer_file`` is read once on the driver and shipped in the task closure. A ``.model`` file is loaded with
    ``sentencepiece``, and any other file with ``tokenizers``.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    encoder_cls = (
        PieceEncoder if Path(tokenizer_file).suffix == ".model" else PatternEncoder
    )
    definition = Path(tokenizer_file).read_bytes()

    def count_tokens(texts: pa.Array) -> Fields:
        return _get_encoder(encoder_cls, definition, chunk_chars, overlap).count(texts)

    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, count_tokens, COUNTS_SCHEMA, _SLICE_BYTES)(
            "text"
        ),
        COUNTS_SCHEMA,
    )


class PatternEncoder(ChunkedEncoder):
    """Encoder for tokenizers that split text into *pre-tokens* using a regex with no lookbehind.

    This includes byte-level and word-level BPE. The start of each pre-token is a stable boundary, and the margin is the
    regex lookahead plus the length of the longest special token.
    """

    def __init__(self, definition: bytes, chunk_chars: int, overlap: int) -> None:
        config = json.loads(definition)
        max_special_len = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        super().__init__(chunk_chars, overlap, margin=_LOOK_AHEAD + max_special_len)
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._always_apart = _always_apart(config)
        self._known_parts = pa.array([], pa.large_binary())
        self._known_sizes = np.empty(0, np.int32)

    def _encode(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._tokenizer.encode(text[start:stop], add_special_tokens=False)
        offsets = encoding.offsets
        word_starts = np.flatnonzero(is_run_start(np.array(encoding.word_ids))).tolist()
        boundaries = {
            start + offsets[index][0]: index for index in reversed(word_starts)
        }
        return Chunk(start, min(stop, len(text)), encoding.ids, boundaries)

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in texts that fit in a single chunk and therefore need no token offsets.

        Texts are split at guaranteed token boundaries, and the segments are deduplicated before encoding.
        """
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._always_apart[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(from_utf8_buffer(data, boundaries))
        token_counts = self._sizes_of(segments.dictionary)[segments.indices.to_numpy()]
        return np.diff(
            sizes_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]
        )

    def _sizes_of(self, segments: pa.Array) -> np.ndarray:
        """Return the token count of each distinct segment.

        Each worker caches the first segments it sees, which tend to include the most frequent ones.
        """
        indices = (
            pc.index_in(segments, self._known_parts).fill_null(-1).to_numpy().copy()
        )
        uncached = segments.filter(indices < 0)
        token_counts = [self._known_sizes]
        indices[indices < 0] = len(self._known_parts) + np.arange(len(uncached))
        for row_slice in text_slices(uncached, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                as_strings(uncached[row_slice]), add_special_tokens=False
            )
            token_counts.append(
                np.fromiter(map(len, encodings), np.int32, len(encodings))
            )
        token_counts = np.concatenate(token_counts)
        if self._known_parts.nbytes + uncached.nbytes <= _CACHE_BYTES:
            self._known_parts, self._known_sizes = (
                pa.concat_arrays([self._known_parts, uncached]),
                token_counts,
            )
        return token_counts[indices]


class PieceEncoder(ChunkedEncoder):
    """Encoder for SentencePiece BPE models with byte fallback and no normalization. Other models are rejected.

    Every merge produces a vocabulary piece, so two characters that are never adjacent in any piece cannot be merged.
    The position between them is a stable boundary regardless of context.
    """

    def __init__(self, definition: bytes, chunk_chars: int, overlap: int) -> None:
        super().__init__(chunk_chars, overlap, margin=1)
        self._processor = processor = SentencePieceProcessor(model_proto=definition)
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._prefix = processor.normalize(_NORMALIZATION_PROBE).removesuffix(
            _mark_spaces(_NORMALIZATION_PROBE)
        )
        has_rank_scores = all(score.is_integer() for score in processor.get_score(ids))
        if not (
            has_rank_scores
            and all(processor.is_byte(byte_ids))
            and self._prefix in ("", SPACE_MARK)
        ):
            raise ValueError(
                "only a BPE model with byte fallback and no normalization has provably stable boundaries"
            )
        self._joinable = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }
        self._chars_begun = np.array([len(piece) for piece in pieces])
        self._chars_begun[byte_ids] = [byte & 0xC0 != 0x80 for byte in range(256)]

    def _encode(self, text: str, start: int, stop: int) -> Chunk:
        ids = self._processor.encode(text[start:stop])
        lengths = self._chars_begun[ids]
        positions = sizes_to_offsets(lengths)[:-1] + start - len(self._prefix)
        interior_indices = np.flatnonzero((lengths > 0) & (positions > start))
        boundaries = {
            position: index
            for position, index in zip(
                positions[interior_indices].tolist(), interior_indices.tolist()
            )
            if _mark_spaces(text[position - 1 : position + 1]) not in self._joinable
        }
        return Chunk(start, min(stop, len(text)), ids, boundaries)

    def _count_single_chunks(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            (len(self._processor.encode(text)) for text in as_strings(texts)),
            np.int64,
            len(texts),
        )


def _mark_spaces(text: str) -> str:
    return text.replace(" ", SPACE_MARK)


def _always_apart(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that are guaranteed to have a pre-token boundary between them.

    In plain byte-level BPE, a pre-token starts at whitespace following a non-whitespace character, and at punctuation
    following a letter or digit, unless the pair occurs in a special token. The table is all false for other tokenizers.
    """
    is_boundary = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or is_context_sensitive
    ):
        whitespace_end_bytes = [
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        ]
        is_boundary[
            np.ix_(np.setdiff1d(range(256), whitespace_end_bytes), list(b" \n"))
        ] = True
        is_boundary[
            np.ix_(
                list((string.ascii_letters + string.digits).encode()),
                list(string.punctuation.encode()),
            )
        ] = True
        for token_bytes in (list(token["content"].encode()) for token in added_tokens):
            is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary.ravel()


@lru_cache(2)
def _get_encoder(
    kind: type[ChunkedEncoder], definition: bytes, chunk_chars: int, overlap: int
) -> ChunkedEncoder:
    """Return the worker's cached encoder. Tokenizer parallelism defaults to off, as Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return kind(definition, chunk_chars, overlap)
