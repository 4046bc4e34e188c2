"""Diffable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A *paragraph* is a non-blank line. Its digest is seeded with its occurrence number in the text, so repeats get
distinct digests. Each digest is inserted into three cells of a sketch. Subtracting one sketch from another cancels any
number of shared paragraphs, and the rest can be decoded by peeling if the sketch has enough capacity.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    as_bytes,
    list_array,
    is_run_start,
    sizes_to_segment_ids,
    mix64,
)
from tillhouse.llm.tasks import Fields, make_text_udf

DEFAULT_NUM_CELLS = 30
DIFFERENCE_SCHEMA = (
    "likeness DOUBLE, removed ARRAY<BIGINT>, added ARRAY<BIGINT>, cells BIGINT"
)

_NUM_HASHES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("checks", "<u4"), ("digests", "<u8")])


def with_fingerprint(
    docs: DataFrame,
    name: str = "fingerprint",
    text: str = "text",
    cells: int = DEFAULT_NUM_CELLS,
) -> DataFrame:
    """Add column ``name`` with the Base64-encoded sketch of each full text, 16 bytes per cell. Nulls are treated as empty.

    Texts with the same paragraphs, in any order, have the same fingerprint. Empty input produces an empty DataFrame.
    """
    _validate_cell_count(cells)

    def compute_fingerprints(texts: pa.Array) -> Fields:
        sketches = _build_sketches(_SignedDigests.of(texts), len(texts), cells)
        return {
            "sketch": [
                base64.b64encode(sketch.tobytes()).decode() for sketch in sketches
            ]
        }

    return docs.withColumn(
        name,
        make_text_udf(docs.sparkSession, compute_fingerprints, "sketch STRING")(text)[
            "sketch"
        ],
    )


def with_fingerprint_difference(
    df: DataFrame, old: str, new: str, name: str = "difference"
) -> DataFrame:
    """Diff two columns of equal-size fingerprints without reading the texts. Adds the struct column ``name``, with:

    - ``removed`` and ``added``: the digests (see :func:`paragraph_digests`) found only in ``old`` and only in ``new``;
    - ``likeness``: the Jaccard similarity of the paragraphs, or 1 if neither text has any;
    - ``cells``: the sketch size.

    ``likeness`` is null if the difference exceeds the sketch capacity or either fingerprint is null.
    """
    return df.withColumn(
        name,
        make_text_udf(df.sparkSession, _diff_fingerprints, DIFFERENCE_SCHEMA)(old, new),
    )


def with_text_difference(
    df: DataFrame,
    old: str,
    new: str,
    name: str = "difference",
    cells: int = DEFAULT_NUM_CELLS,
) -> DataFrame:
    """Diff two text columns, with the same output as :func:`with_fingerprint_difference`. Nulls are treated as empty.

    Pairs that fail to decode are retried with twice as many cells until they succeed, so every row gets a result.
    """
    _validate_cell_count(cells)
    diff_udf = make_text_udf(
        df.sparkSession, partial(_diff_texts, cells=cells), DIFFERENCE_SCHEMA
    )
    return df.withColumn(name, diff_udf(old, new))


def paragraph_digests(text: bytes) -> Iterator[int]:
    """Yield the digest of each paragraph of a UTF-8 text, in order. Spark shows the same 64 bits as a signed integer."""
    occurrences: dict[bytes, int] = {}
    for paragraph in text.split(b"\n"):
        if paragraph.strip():
            occurrences[paragraph] = occurrences.get(paragraph, 0) + 1
            yield xxhash.xxh64_intdigest(paragraph, occurrences[paragraph])


class _SignedDigests(NamedTuple):
    """Parallel arrays holding the row index, value and sign of each digest."""

    rows: np.ndarray
    values: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _SignedDigests:
        digests = [
            np.fromiter(paragraph_digests(text), np.uint64) for text in as_bytes(texts)
        ]
        rows = sizes_to_segment_ids([len(text_digests) for text_digests in digests])
        return cls(rows, np.concatenate(digests), np.ones(len(rows), np.int32))

    @classmethod
    def joined(cls, parts: list[_SignedDigests]) -> _SignedDigests:
        """Concatenate ``parts`` and sort by row and value."""
        digests = cls(*map(np.concatenate, zip(*parts)))
        return digests.where(np.lexsort([digests.values, digests.rows]))

    def where(self, indexer: np.ndarray) -> _SignedDigests:
        return _SignedDigests(*(column[indexer] for column in self))

    def of_rows(self, row_mask: np.ndarray) -> _SignedDigests:
        """Return the digests of the rows selected by ``row_mask``, reindexing those rows from 0."""
        return self._replace(rows=np.cumsum(row_mask)[self.rows] - 1).where(
            row_mask[self.rows]
        )


def _validate_cell_count(cells: int) -> None:
    if cells < _NUM_HASHES or cells % _NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_HASHES}")


def _checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


def _insert_digests(sketches: np.ndarray, digests: _SignedDigests) -> None:
    """Insert each digest into one cell in each of the three subtables of its row's sketch. A sign of -1 deletes it."""
    subtable_size = sketches.shape[1] // _NUM_HASHES
    hashes = digests.values
    for subtable in range(_NUM_HASHES):
        hashes = mix64(hashes + GOLDEN_GAMMA)
        cells = digests.rows, subtable * subtable_size + (
            hashes % np.uint64(subtable_size)
        ).astype(np.int64)
        np.add.at(sketches["count"], cells, digests.signs)
        np.bitwise_xor.at(sketches["digests"], cells, digests.values)
        np.bitwise_xor.at(sketches["checks"], cells, _checksums(digests.values))


def _build_sketches(digests: _SignedDigests, n_rows: int, cells: int) -> np.ndarray:
    sketches = np.zeros((n_rows, cells), _CELL_DTYPE)
    _insert_digests(sketches, digests)
    return sketches


def _subtract_and_peel(
    old: np.ndarray, new: np.ndarray
) -> tuple[_SignedDigests, np.ndarray]:
    """Subtract sketches row by row and peel. Return the signed digests of fully decoded rows and a mask of those rows."""
    residual = old.copy()
    residual["count"] -= new["count"]
    residual["digests"] ^= new["digests"]
    residual["checks"] ^= new["checks"]
    peeled = []
    for _ in range(residual.shape[1]):
        rows, cells = np.nonzero(np.abs(residual["count"]) == 1)
        candidates = residual[rows, cells]
        is_pure = candidates["checks"] == _checksums(candidates["digests"])
        pure = _SignedDigests.joined(
            [
                _SignedDigests(rows, candidates["digests"], candidates["count"]).where(
                    is_pure
                )
            ]
        )
        peeled.append(pure.where(is_run_start(pure.rows) | is_run_start(pure.values)))
        if not is_pure.any():
            break
        _insert_digests(residual, peeled[-1]._replace(signs=-peeled[-1].signs))
    is_decoded = ~residual.view(np.uint64).any(axis=1)
    diff = _SignedDigests.joined(peeled)
    return diff.where(is_decoded[diff.rows]), is_decoded


def _diff_texts(old_texts: pa.Array, new_texts: pa.Array, cells: int) -> Fields:
    old = _SignedDigests.of(old_texts)
    new = _SignedDigests.of(new_texts)
    n_old = np.bincount(old.rows, minlength=len(old_texts))
    sizes = np.zeros(len(old_texts), np.int64)
    pending, diffs = np.arange(len(old_texts)), []
    while len(pending):
        diff, is_decoded = _subtract_and_peel(
            _build_sketches(old, len(pending), cells),
            _build_sketches(new, len(pending), cells),
        )
        diffs.append(diff._replace(rows=pending[diff.rows]))
        sizes[pending] = cells
        pending = pending[~is_decoded]
        old = old.of_rows(~is_decoded)
        new = new.of_rows(~is_decoded)
        cells = 2 * cells
    return _build_diff_fields(
        _SignedDigests.joined(diffs), n_old, sizes, np.ones(len(n_old), bool)
    )


def _diff_fingerprints(old: pa.Array, new: pa.Array) -> Fields:
    raw = [
        [base64.b64decode(fingerprint) for fingerprint in as_bytes(side)]
        for side in (old, new)
    ]
    lengths = {len(sketch) for side in raw for sketch in side if sketch} or {
        DEFAULT_NUM_CELLS * _CELL_DTYPE.itemsize
    }
    if len(lengths) > 1:
        raise ValueError("fingerprints of different sizes cannot be compared")
    empty_sketch = bytes(lengths.pop())
    has_both = np.array([bool(a and b) for a, b in zip(*raw)])
    sketches = [
        np.frombuffer(
            b"".join(sketch or empty_sketch for sketch in side), _CELL_DTYPE
        ).reshape(len(old), -1)
        for side in raw
    ]
    diff, is_decoded = _subtract_and_peel(*sketches)
    n_old = sketches[0]["count"].sum(axis=1) // _NUM_HASHES
    sizes = np.full(len(old), sketches[0].shape[1])
    return _build_diff_fields(
        diff.where(has_both[diff.rows]), n_old, sizes, is_decoded & has_both
    )


def _build_diff_fields(
    diff: _SignedDigests, n_old: np.ndarray, sizes: np.ndarray, is_valid: np.ndarray
) -> Fields:
    removed = diff.where(diff.signs > 0)
    added = diff.where(diff.signs < 0)
    n_removed, n_added = (
        np.bincount(side.rows, minlength=len(n_old)) for side in (removed, added)
    )
    similarity = 1 - (n_removed + n_added) / np.maximum(n_old + n_added, 1)
    return {
        "likeness": pa.array(similarity, mask=~is_valid),
        "removed": list_array(n_removed, removed.values.view(np.int64)),
        "added": list_array(n_added, added.values.view(np.int64)),
        "cells": sizes,
    }
