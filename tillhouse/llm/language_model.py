"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) over all n-grams of a corpus.

Each text is tokenized as a begin marker (BOS), its ASCII-lowercased words, and an end marker (EOS), which counts as a
token. The model has one hash table per order, built from the highest order down with one pass over the texts each.
Kneser-Ney needs continuation counts, i.e. the number of *distinct* longer n-grams. Each occurrence of an n-gram seen c
times contributes 1/c to these, so only hashes and sums are shuffled, pre-aggregated within each task. No n-grams are
pruned.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from tillhouse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges, mix64
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.hash_tables import (
    Counts,
    HashTable,
    build_table,
    factorize_keys,
    sum_columns_by_key,
)
from tillhouse.llm.tasks import (
    MIB,
    Batches,
    Fields,
    shuffle_cleanup,
    make_text_udf,
    text_slices,
)
from tillhouse.llm.words import hash_words
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.hadoop import HadoopFolder

SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"
#: Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Table columns. ADJUSTED is the number of distinct tokens preceding the n-gram, or its raw count if none can precede it.
# FOLLOWERS describes the n-gram as a context: the sum of its extensions' adjusted counts, and how many are 1, 2 and 3+.
# The highest-order table has only the first column, which holds the raw count.
_ADJUSTED, _FOLLOWERS, _COUNT = 0, slice(1, 5), -1
_NUM_COUNT_COLUMNS = 6
_BEGIN, _END = mix64(np.array([1, 2], np.uint64))
_SLICES_PER_PART = 3
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class NgramOrder:
    """The count table and summary statistics for one n-gram order."""

    table: HashTable
    #: The sum of adjusted counts; the number of adjusted counts equal to 1, 2, 3, 4 and 5+; and the sum of raw counts.
    totals: np.ndarray

    @classmethod
    def below(
        cls, root: str, name: str, n_shards: int, width: int, totals: list[float]
    ) -> NgramOrder:
        return cls(HashTable(f"{root}/{name}", n_shards, width), np.array(totals))

    def described(self) -> dict:
        """Return the metadata that :meth:`below` needs to restore this order, excluding the model's root folder."""
        table = self.table
        return {
            "name": table.name,
            "n_shards": table.n_shards,
            "width": table.width,
            "totals": self.totals.tolist(),
        }

    @property
    def discounts(self) -> np.ndarray:
        """The discounts subtracted from adjusted counts of 0, 1, 2 and 3+."""
        n, counts = self.totals[1:5], np.arange(1, 4)
        if n.all():
            estimated = (
                counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            )
            if (estimated > 0).all():
                return np.append(0.0, estimated)
        return np.append(0.0, FALLBACK_DISCOUNTS)

    def discounted(self, rows: np.ndarray) -> np.ndarray:
        return (
            rows[:, _ADJUSTED]
            - self.discounts[np.minimum(rows[:, _ADJUSTED], 3).astype(np.int64)]
        )


@dataclass(frozen=True)
class LanguageModel:
    #: In ascending order, starting with unigrams.
    orders: tuple[NgramOrder, ...]
    #: Bytes of text that a task looks up at a time.
    slice_bytes: int

    @property
    def train_tokens(self) -> int:
        return int(self.orders[0].totals[-1])

    @property
    def vocabulary_size(self) -> int:
        return int(self.orders[0].totals[1:6].sum())


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    text_bytes_per_part: int = 8 * MIB,
    out: str | None = None,
    shards: int = 128,
) -> LanguageModel:
    """Count all n-grams in ``docs`` and write the tables under ``out``, or the shared scratch folder by default.

    A null text is treated as empty and still has an end marker. Duplicate rows are counted each time. Empty input
    produces a model in which every token is out of vocabulary.

    ``text_bytes_per_part`` and ``shards`` do not affect the results. A task aggregates the n-grams of
    ``text_bytes_per_part`` bytes of text at a time and needs about 25 times that much memory. A lookup reads every file
    of a table, so parts are merged into at most ``shards`` files until those reach capacity, which happens at 32 GiB of
    text with the defaults.
    """
    if order < 1 or shards < 2:
        raise ValueError("order must be 1 or more, and shards 2 or more")
    spark = docs.sparkSession
    texts = docs.select("text")
    root = HadoopFolder(spark, out or new_scratch_path(spark, "language-model"))
    if root.has(_METADATA_FILE):
        raise FileExistsError(f"{out} already holds a language model")
    text_bytes = texts.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    n_parts = max(
        text_bytes // text_bytes_per_part + 1, spark.sparkContext.defaultParallelism
    )
    orders = []
    longer = None
    slice_bytes = text_bytes_per_part // _SLICES_PER_PART
    with shuffle_cleanup(spark):
        for n in range(order, 0, -1):
            count_fn = partial(
                _count_ngrams, n=n, longer=longer, slice_bytes=slice_bytes
            )
            folder = f"{root.uri}/{n}-grams-{uuid.uuid4().hex}"
            longer, totals = build_table(
                texts,
                count_fn,
                _count_statistics,
                folder,
                n_parts,
                shards,
                _NUM_COUNT_COLUMNS if longer else 1,
            )
            orders.insert(0, NgramOrder(longer, totals))
    metadata = {
        "slice_bytes": slice_bytes,
        "orders": [ngram_order.described() for ngram_order in orders],
    }
    root.publish(_METADATA_FILE, json.dumps(metadata))
    return LanguageModel(tuple(orders), slice_bytes)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by :func:`fit_language_model`, even if it has been moved. Raises if it is incomplete."""
    root = HadoopFolder(spark, folder)
    if not root.has(_METADATA_FILE):
        raise FileNotFoundError(f"{folder} holds no finished language model")
    metadata = json.loads(root.read(_METADATA_FILE))
    orders = tuple(
        NgramOrder.below(root.uri, **order_metadata)
        for order_metadata in metadata["orders"]
    )
    for order in orders:
        order.table.supply(spark)
    return LanguageModel(orders, metadata["slice_bytes"])


def with_language_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document without a shuffle. A null text is treated as empty and has one token. Adds:

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them are in the training vocabulary;
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing;
    - ``score``: the log10 probability under the model, with all out-of-vocabulary words treated as one token;
    - ``perplexity``: the per-token perplexity derived from ``score``.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        partial(_score_texts, model=model),
        SCORES_SCHEMA,
        model.slice_bytes,
    )
    return with_struct_fields(docs, score_udf("text"), SCORES_SCHEMA)


class _TokenBatch:
    """The tokens of a batch of texts, flattened into one sequence that includes the begin markers."""

    def __init__(self, texts: pa.Array) -> None:
        word_counts, hashes = hash_words(pc.ascii_lower(texts))
        self.n_tokens = word_counts + 1
        self.begins = sizes_to_offsets(word_counts + 2)[:-1]
        #: Zero-based position of each token within its text.
        self.depth = concat_ranges(np.zeros(len(texts), np.int64), word_counts + 2)
        self._hashes = np.full(len(self.depth), _END)
        self._hashes[self.begins] = _BEGIN
        self._hashes[concat_ranges(self.begins + 1, word_counts)] = hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram end positions, the sorted distinct keys, and each position's index into those keys."""
        keys = self._hashes
        for offset in range(1, n):
            keys = mix64(keys[:-1] * GOLDEN_GAMMA + self._hashes[offset:])
        ends = np.flatnonzero(self.depth >= n - 1)
        return ends, *factorize_keys(keys[ends - (n - 1)])

    def find(self, n: int, table: HashTable) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of ``table`` and the row index of the n-gram ending at each position. Row 0 means no match."""
        ends, keys, inverse = self.ngrams(n)
        rows, codes = table.find(keys)
        row_ids = np.zeros(len(self.depth), np.int64)
        row_ids[ends] = codes[inverse]
        return rows, row_ids

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.depth > 0, values, 0), self.begins)


def _count_ngrams(
    batches: Batches, n: int, longer: HashTable | None, slice_bytes: int
) -> Iterator[Counts]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield _count_slice_ngrams(_TokenBatch(batch["text"][row_slice]), n, longer)


def _count_slice_ngrams(
    tokens: _TokenBatch, n: int, longer: HashTable | None
) -> Counts:
    ends, keys, inverse = tokens.ngrams(n)
    occurrences = (tokens.depth[ends] > 0).astype(np.float64)
    if longer is None:
        return keys, sum_columns_by_key(inverse, [occurrences], len(keys))

    rows, row_ids = tokens.find(n + 1, longer)
    adjusted = rows[:, _ADJUSTED]
    weights = 1 / np.maximum(rows[:, _COUNT], 1)
    extension_ids = np.append(row_ids[1:], 0)[ends]
    followers = [
        (weights * stat)[extension_ids]
        for stat in (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)
    ]
    return keys, sum_columns_by_key(
        inverse,
        [occurrences * weights[row_ids[ends]], *followers, occurrences],
        len(keys),
    )


def _count_statistics(rows: np.ndarray) -> np.ndarray:
    adjusted = rows[:, _ADJUSTED]
    return np.column_stack(
        [
            adjusted,
            *[adjusted == count for count in range(1, 5)],
            adjusted > 4,
            rows[:, _COUNT],
        ]
    )


def _score_texts(texts: pa.Array, model: LanguageModel) -> Fields:
    tokens = _TokenBatch(texts)
    unigrams = model.orders[0]
    n_outcomes = model.vocabulary_size + 1
    rows, row_ids = tokens.find(1, unigrams.table)
    n_known = tokens.sum_by_text((rows[:, _COUNT] > 0)[row_ids])
    base_score = tokens.sum_by_text(
        np.log10((rows[:, _COUNT] + 1) / (model.train_tokens + n_outcomes))[row_ids]
    )

    total = unigrams.totals[0]
    backoff_mass = unigrams.totals[1:6] @ unigrams.discounts[[1, 2, 3, 3, 3]]
    probs = (
        (unigrams.discounted(rows) + backoff_mass / n_outcomes) / total
        if total
        else np.ones(len(rows))
    )[row_ids]
    for n, order in enumerate(model.orders[1:], 2):
        # An unseen context has a backoff weight of 1, so the lower-order probability is used unchanged.
        followers = rows[:, _FOLLOWERS]
        context_ids = np.append(0, row_ids[:-1])
        total = np.maximum(followers[:, 0], 1)
        backoff_mass = np.where(followers[:, 0] > 0, followers @ order.discounts, 1)
        rows, row_ids = tokens.find(n, order.table)
        probs = (
            order.discounted(rows)[row_ids] + backoff_mass[context_ids] * probs
        ) / total[context_ids]

    score = tokens.sum_by_text(np.log10(probs))
    return {
        "n_tokens": tokens.n_tokens,
        "n_known": n_known,
        "base_score": base_score,
        "score": score,
        "perplexity": 10 ** (-score / tokens.n_tokens),
    }
