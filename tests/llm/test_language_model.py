from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    by_id,
    documents,
    prose,
    read_sample_table,
    split_words,
)
from tests.support.tables import get_sample_path
from tillhouse.llm import queries
from tillhouse.llm.hash_tables import MAX_PARTS_PER_SHARD, factorize_keys
from tillhouse.llm.language_model import (
    FALLBACK_DISCOUNTS,
    fit_language_model,
    load_language_model,
    with_language_scores,
)
from tillhouse.llm.words import hash_words

BEGIN, END = " begin", " end"


def tokens_of(text: str | None) -> tuple[str, ...]:
    return (BEGIN, *split_words(ascii_lower(text)), END)


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        sequences = [tokens_of(text) for text in texts]
        ngram_counts = Counter(
            s[i : i + n]
            for s in sequences
            for n in range(1, order + 1)
            for i in range(len(s) - n + 1)
        )
        del ngram_counts[BEGIN,]
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.order = order
        self.counts = Counter(t for s in sequences for t in s[1:])
        self.after = defaultdict(dict)
        count_of_counts = Counter()
        for ngram, count in ngram_counts.items():
            adjusted_count = self.after[ngram[:-1]][ngram[-1]] = (
                continuation_counts[ngram] or count
            )
            count_of_counts[len(ngram), adjusted_count] += 1
        self.discounts = {
            n: self._discounts(*[count_of_counts[n, k] for k in range(1, 5)])
            for n in range(1, order + 1)
        }
        self.sums = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in token_counts.values()
                ),
            )
            for context, token_counts in self.after.items()
        }

    @staticmethod
    def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            estimated = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
            if min(estimated) > 0:
                return (0, *estimated)
        return (0, *FALLBACK_DISCOUNTS)

    def chance(self, context: tuple[str, ...], token: str) -> float:
        lower_order_prob = (
            self.chance(context[1:], token) if context else 1 / (len(self.counts) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[context].get(token, 0),
            self.sums[context],
        )
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def check(self, rows: list[dict], texts: list[str | None]) -> None:
        smoothed_total = self.counts.total() + len(self.counts) + 1
        for row, s in zip(rows, map(tokens_of, texts), strict=True):
            probabilities = [
                self.chance(s[max(i - self.order + 1, 0) : i], s[i])
                for i in range(1, len(s))
            ]
            assert row["score"] == pytest.approx(sum(map(math.log10, probabilities)))
            assert row["base_score"] == pytest.approx(
                sum(math.log10((self.counts[t] + 1) / smoothed_total) for t in s[1:])
            )
            assert (row["n_tokens"], row["n_known"]) == (
                len(s) - 1,
                sum(t in self.counts for t in s[1:]),
            )
            assert row["perplexity"] == pytest.approx(
                10 ** (-row["score"] / row["n_tokens"])
            )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        *[prose(rng, rng.randrange(200), 3000) for _ in range(60)],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = [*train_texts[50:], *[prose(rng, 100, 6000) for _ in range(10)]]
    model = fit_language_model(
        documents(spark, train_texts), order, text_bytes_per_part=3000
    )
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.counts.total(),
        len(reference.counts),
    )
    reference.check(
        by_id(
            with_language_scores(documents(spark, eval_texts, score=eval_texts), model)
        ),
        eval_texts,
    )
    context = tokens_of(train_texts[0])[: order - 1]
    assert sum(
        reference.chance(context, token) for token in [*reference.counts, " unknown"]
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("n_parts", "n_files"), [(20, 3), (5 * MAX_PARTS_PER_SHARD - 10, 5)]
)
def test_shard_count_grows_only_when_shards_are_full(spark, tmp_path, n_parts, n_files):
    rng = random.Random(n_parts)
    texts = [*[prose(rng, 300, 3000) for _ in range(40)], *EDGE_CASE_TEXTS]
    part_bytes = sum(len((text or "").encode()) for text in texts) // n_parts
    model = fit_language_model(
        documents(spark, texts), 3, part_bytes, str(tmp_path), shards=3
    )
    assert [
        len(list(table.glob("*.arrow"))) for table in tmp_path.glob("*-grams-*")
    ] == [n_files] * 3
    eval_texts = [*texts[30:], prose(rng, 300, 6000)]
    ReferenceKneserNeyModel(texts, 3).check(
        by_id(with_language_scores(documents(spark, eval_texts), model)), eval_texts
    )


def test_query_fits_on_training_fold_only(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_table("documents")}
    rows = by_id(queries.language_model_scores(spark, get_sample_path("sf0.01")))
    assert [(row["doc_id"], row["held_out"]) for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2) for doc_id in sorted(texts)
    ]
    reference = ReferenceKneserNeyModel(
        [texts[row["doc_id"]] for row in rows if not row["held_out"]], 3
    )
    assert {row["train_tokens"] for row in rows} == {reference.counts.total()}
    reference.check(rows, [texts[row["doc_id"]] for row in rows])
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_model_fit_on_empty_input_has_empty_vocabulary(spark):
    model = fit_language_model(documents(spark, []), order=2)
    row = with_language_scores(documents(spark, ["a b"], ids=[None]), model).first()
    assert (
        model.train_tokens,
        row.n_tokens,
        row.n_known,
        row.score,
        row.base_score,
    ) == (0, 3, 0, 0, 0)
    assert with_language_scores(documents(spark, []), model).collect() == []


def test_saved_model_scores_match_on_local_and_hadoop_filesystems(spark, tmp_path):
    texts = [prose(random.Random(3), 500), *EDGE_CASE_TEXTS]
    out = f"{tmp_path}/model"
    docs = documents(spark, texts)
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, out)
    fit_language_model(docs, order=2, out=out)
    with pytest.raises(FileExistsError):
        fit_language_model(docs, order=2, out=out)

    # Only Hadoop can resolve a viewfs URI, so the model files must be copied to the workers.
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    for model_path in (out, "viewfs://models/all/model"):
        ReferenceKneserNeyModel(texts, 2).check(
            by_id(with_language_scores(docs, load_language_model(spark, model_path))),
            texts,
        )


def test_word_hashes_match_only_for_equal_words():
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices("aaaaaab\x00é \r\x08\x0e", k=rng.randrange(60)))
        for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8, *random_texts]
    counts, hashes = hash_words(pa.array(["before the slice", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    assert [
        array.tolist() for array in hash_words(pa.array([None, " "], pa.string()))
    ] == [[0, 0], []]


def test_factorize_sorts_keys_differing_only_in_low_bits():
    keys = np.random.default_rng(0).integers(0, 500, 2000).astype(np.uint64)
    distinct, inverse = factorize_keys(keys)
    assert (distinct == np.unique(keys)).all() and (distinct[inverse] == keys).all()
