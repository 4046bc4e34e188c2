"""Hashed word and character n-gram features, and size-limited sampling of them for model training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    as_strings,
    code_points,
    list_array,
    is_run_start,
    sizes_to_segment_ids,
    mix64,
)
from tillhouse.llm.columns import uniform_draw
from tillhouse.llm.tasks import Fields, make_text_udf
from tillhouse.llm.words import Words

#: Word unigrams, word bigrams, character trigrams and character-shape trigrams each hash into a separate bucket range.
N_FAMILIES = 4
BUCKET_BITS = 16
N_FEATURES = N_FAMILIES << BUCKET_BITS

_CHAR_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLE_SEED = 17


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and total non-zero features collected into one process for training."""

    documents: int = 3000
    features: int = 6_000_000


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], N_FEATURES
        )

    def where(self, row_mask: np.ndarray) -> SparseFeatures:
        entry_mask = row_mask[self.rows]
        rows = np.cumsum(row_mask)[self.rows[entry_mask]] - 1
        return SparseFeatures(
            int(row_mask.sum()), rows, self.columns[entry_mask], self.values[entry_mask]
        )

    def above(self, other: SparseFeatures) -> SparseFeatures:
        rows = np.append(self.rows, other.rows + self.n_rows)
        columns = np.append(self.columns, other.columns)
        values = np.append(self.values, other.values)
        return SparseFeatures(self.n_rows + other.n_rows, rows, columns, values)


def extract_hashed_ngrams(texts: pa.Array, words: Words) -> SparseFeatures:
    """Extract features from full texts: the square root of each bucket's relative frequency within its family.

    Each family therefore has unit L2 norm regardless of text length. Null or empty texts have no features.
    """
    strings = as_strings(texts)
    characters = code_points("".join(strings))
    text_indices = np.repeat(
        np.arange(len(strings), dtype=np.uint32), [len(text) for text in strings]
    )
    families = [
        *_hash_word_ngrams(words),
        _hash_char_ngrams(characters, text_indices),
        _hash_char_ngrams(
            _char_shape_table().take(characters, mode="clip"), text_indices
        ),
    ]
    rows, columns, values = [], [], []
    for family, (row_ids, buckets) in enumerate(families):
        keys = np.sort(
            row_ids.astype(np.uint32, copy=False) << BUCKET_BITS
            | buckets.astype(np.uint32, copy=False)
        )
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.diff(run_starts, append=len(keys))
        row, bucket = np.divmod(keys[run_starts].astype(np.int64), 1 << BUCKET_BITS)
        rows.append(row)
        columns.append(bucket + (family << BUCKET_BITS))
        values.append(
            np.sqrt(counts / np.bincount(row, counts)[row]).astype(np.float32)
        )
    return SparseFeatures(
        len(texts),
        np.concatenate(rows),
        np.concatenate(columns),
        np.concatenate(values),
    )


def _hash_word_ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash word unigrams and bigrams. Repeated-word bigrams share a bucket, so repetition is learned for any word."""
    hashes = words.distinct_hashes[words.ids]
    starts = words.window_starts(2)
    first, second = hashes[starts], hashes[starts + 1]
    bigram_hashes = np.where(
        first == second, GOLDEN_GAMMA, mix64(first * GOLDEN_GAMMA + second)
    )
    shift = np.uint64(64 - BUCKET_BITS)
    return [
        (words.text_of, hashes >> shift),
        (words.text_of[starts], bigram_hashes >> shift),
    ]


def _hash_char_ngrams(
    characters: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    count = max(len(characters) - _CHAR_NGRAM_SIZE + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(_CHAR_NGRAM_SIZE):
        hashes += characters[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    within_text = text_indices[:count] == text_indices[_CHAR_NGRAM_SIZE - 1 :]
    return text_indices[:count][within_text], hashes[within_text] >> (32 - BUCKET_BITS)


@cache
def _char_shape_table() -> np.ndarray:
    """Map each BMP code point to its shape: ``A`` for uppercase, ``a`` for other letters, ``0`` for digits, else itself."""

    def get_shape(character: str) -> str:
        if character.isalpha():
            return "A" if character.isupper() else "a"
        return "0" if character.isdigit() else character

    return np.array([ord(get_shape(chr(code))) for code in range(1 << 16)], np.uint32)


def sample_texts(docs: DataFrame, labels_df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic uniform sample of up to ``size`` rows of ``labels_df`` (``doc_id``, ``label``) with ``text``.

    Rows with a null id, a null label or no matching document are dropped. Duplicate ids keep the minimum label and text.
    """
    sample_key = uniform_draw(_SAMPLE_SEED, "doc_id")
    labels_df = labels_df.select("doc_id", "label").dropna()
    candidates_df = labels_df.where(sample_key < 2 * size / max(labels_df.count(), 1))
    sample_df = (
        candidates_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sample_features(
    docs: DataFrame, labels_df: DataFrame, limits: SampleLimits
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect the features and labels of a :func:`sample_texts` sample, capped by ``limits``."""

    def featurize(texts: pa.Array) -> Fields:
        features = extract_hashed_ngrams(texts, Words(texts))
        order = np.argsort(features.rows, kind="stable")
        sizes = np.bincount(features.rows, minlength=len(texts))
        return {
            "columns": list_array(sizes, features.columns[order].astype(np.int32)),
            "values": list_array(sizes, features.values[order]),
        }

    sample_key = uniform_draw(_SAMPLE_SEED, "doc_id")
    features = make_text_udf(
        docs.sparkSession, featurize, "columns ARRAY<INT>, values ARRAY<FLOAT>"
    )("text")
    sample = (
        sample_texts(docs, labels_df, limits.documents)
        .select(
            "doc_id",
            "label",
            features["columns"].alias("columns"),
            features["values"].alias("values"),
        )
        .withColumn(
            "so_far",
            F.sum(F.size("columns")).over(Window.orderBy(sample_key, "doc_id")),
        )
        .where(col("so_far") <= limits.features)
        .toArrow()
    )
    rows = sizes_to_segment_ids(pc.list_value_length(sample["columns"]).to_numpy())
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseFeatures(len(sample), rows, columns.astype(np.int64), values),
        sample["label"].to_numpy(),
    )
