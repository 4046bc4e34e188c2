from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    junk,
    get_executed_plan,
    prose,
    read_sample_table,
    split_words,
)
from tests.support.tables import get_sample_path
from tillhouse.frames import create_literal_df
from tillhouse.llm import queries
from tillhouse.llm.columns import uniform_draw
from tillhouse.llm.features import (
    _SAMPLE_SEED,
    BUCKET_BITS,
    N_FEATURES,
    SampleLimits,
    extract_hashed_ngrams,
    sample_features,
)
from tillhouse.llm.linear import L2_PENALTY, LinearModel, calibrate_model, fit_logistic
from tillhouse.llm.quality_classifier import (
    PROFILE_SIZE,
    profiles_to_matrix,
    estimate_prior,
    fit_quality_classifier,
    compute_profiles,
    compute_risk_and_gradient,
    with_quality_scores,
)
from tillhouse.llm.quality_rules import (
    fit_quality_model,
    keep_good_documents,
    with_quality_verdicts,
)
from tillhouse.llm.words import Words
from tillhouse.scratch import materialize

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(rng, size, 30) for size in (2, 3, 49, 50, 400)],
        prose(rng, 250_000),
        "a b c",
        "a b c",
    ]
    verdicts_df = with_quality_verdicts(
        documents(spark, texts, kept=["x"] * len(texts)), LinearModel.undecided()
    )
    for row, text in zip(by_id(verdicts_df), texts, strict=True):
        expected = compute_expected_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == (not row["base_failed"])
    assert get_executed_plan(verdicts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(verdicts_df)


def test_features_match_reference_ngram_counts():
    def extract_ngrams(text: str) -> list[list]:
        words = split_words(text)
        shape = "".join(
            "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
            for c in text
        )
        bigrams = [
            (first, second) if first != second else "stutter"
            for first, second in zip(words, words[1:])
        ]
        return [
            words,
            bigrams,
            *[list(zip(chars, chars[1:], chars[2:])) for chars in (text, shape)],
        ]

    texts = pa.array([*EDGE_CASE_TEXTS, "to be to be or or not not 42"])
    features = extract_hashed_ngrams(texts, Words(texts))
    for row, text in enumerate(texts.to_pylist()):
        for family, ngrams in enumerate(extract_ngrams(text or "")):
            values = features.values[
                (features.rows == row) & (features.columns >> BUCKET_BITS == family)
            ]
            assert sorted(values) == pytest.approx(
                sorted((n / len(ngrams)) ** 0.5 for n in Counter(ngrams).values())
            )


def test_fit_and_calibration_match_newtons_method():
    def solve_newton(
        design_matrix: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        penalty: np.ndarray,
    ) -> np.ndarray:
        coefficients = np.zeros(design_matrix.shape[1])
        for _ in range(25):
            probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
            hessian = design_matrix.T * (
                sample_weights * probabilities * (1 - probabilities)
            ) @ design_matrix + np.diag(penalty)
            coefficients -= np.linalg.solve(
                hessian,
                design_matrix.T @ (sample_weights * (probabilities - targets))
                + penalty * coefficients,
            )
        return probabilities

    rng = random.Random(9)
    variants = [rng.randrange(4) for _ in range(200)]
    texts = pa.array(
        [["ka lo", "ka KA!!", "mi | mi", "lo lo mi"][variant] for variant in variants]
    )
    is_good = np.array(
        [rng.random() < [0.9, 0.3, 0.5, 0.8][variant] for variant in variants]
    )
    features = extract_hashed_ngrams(texts, Words(texts))
    active_features, columns = np.unique(features.columns, return_inverse=True)
    design_matrix = np.column_stack(
        [np.zeros((200, len(active_features))), np.ones(200)]
    )
    design_matrix[features.rows, columns] = features.values

    model = fit_logistic(features, is_good, steps=200)
    class_sizes = np.where(is_good, is_good.sum(), (~is_good).sum())
    expected = solve_newton(
        design_matrix,
        is_good,
        0.5 / class_sizes,
        np.append(np.full(len(active_features), L2_PENALTY), 0),
    )
    assert model.probabilities(features) == pytest.approx(expected, abs=1e-3)
    margins = np.column_stack([model.margins(features), np.ones(200)])
    targets = (is_good * class_sizes + 1) / (class_sizes + 2)
    expected = solve_newton(margins, targets, np.ones(200), np.zeros(2))
    assert calibrate_model(model, features, is_good).probabilities(
        features
    ) == pytest.approx(expected, abs=1e-6)


def test_model_is_accurate_and_calibrated_on_unlabelled_documents(spark):
    rng = random.Random(2)
    is_good = [rng.random() < 0.7 for _ in range(1200)]
    docs = documents(spark, [(prose if good else junk)(rng, 80) for good in is_good])
    # With 10% label noise, a calibrated model should predict about 0.9 for good documents.
    labels = [
        {"doc_id": id_, "quality": int(is_good[id_] != (rng.random() < 0.1))}
        for id_ in range(1000)
    ]
    edge_case_labels = [
        {"doc_id": None, "quality": 0},
        {"doc_id": 3},
        {"doc_id": 99_999, "quality": 0},
        labels[0],
    ]
    model = fit_quality_model(
        docs, create_literal_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )
    held_out_rows = by_id(with_quality_verdicts(docs, model))[1000:]
    assert (
        np.mean([row["kept"] == is_good[row["doc_id"]] for row in held_out_rows]) > 0.98
    )
    assert np.mean(
        [row["probability"] for row in held_out_rows if is_good[row["doc_id"]]]
    ) == pytest.approx(0.9, abs=0.06)
    filtered_df = keep_good_documents(docs.where("doc_id >= 1000"), model)
    assert by_id(filtered_df) == [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in held_out_rows
        if row["kept"]
    ]


def test_quality_rules_keep_good_sample_documents(spark):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_table("labels")
    }
    rows = by_id(queries.quality_rules(spark, get_sample_path("sf0.01")))
    eval_rows = [
        row for row in rows if row["doc_id"] in quality_by_id and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == quality_by_id[row["doc_id"]] for row in eval_rows])
        > 0.95
    )
    assert (
        np.mean([row["kept"] for row in eval_rows if quality_by_id[row["doc_id"]]])
        > 0.99
    )


def test_sampling_respects_document_and_feature_limits(spark):
    docs = documents(
        spark,
        [prose(random.Random(seed), 40) for seed in range(300)],
        ids=[*range(200), *[7] * 100],
    )
    labels_df = docs.select("doc_id", lit(1).alias("label"))
    assert sample_features(docs, labels_df, SampleLimits(documents=50))[0].n_rows == 50
    assert (
        2000
        < len(sample_features(docs, labels_df, SampleLimits(features=2500))[0].values)
        <= 2500
    )


@pytest.mark.parametrize("prior", [0.4, 0.85])
def test_classifier_learns_without_negative_labels(spark, prior):
    rng = random.Random(3)
    is_good = [rng.random() < prior for _ in range(1200)]
    texts = [(prose if good else junk)(rng, rng.randint(20, 150)) for good in is_good]
    docs = documents(spark, texts)
    trusted_df = create_literal_df(
        spark, "doc_id BIGINT", [{"doc_id": id_} for id_ in range(500) if is_good[id_]]
    )
    classifier = fit_quality_classifier(docs.where("doc_id < 1000"), trusted_df)
    assert classifier.prior == pytest.approx(prior, abs=0.07)
    held_out_df = documents(
        spark,
        texts[1000:] + EDGE_CASE_TEXTS * 2,
        score=["x"] * (200 + 2 * len(EDGE_CASE_TEXTS)),
    )
    scored = by_id(with_quality_scores(held_out_df, classifier))
    assert (
        np.mean([row["predicted"] == good for row, good in zip(scored, is_good[1000:])])
        > 0.97
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    assert (
        len({(row["text"] or "", row["score"]) for row in scored[200:]})
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_classifier_learns_from_documents_beyond_sample_limits(spark):
    rng = random.Random(7)
    ids = [
        row.id
        for row in spark.range(600).orderBy(uniform_draw(_SAMPLE_SEED, "id")).collect()
    ]
    # Synthetic worst case: all low-quality documents get the IDs that come last in sampling order.
    texts = [(prose if index < 420 else junk)(rng, 80) for index in range(600)]
    trusted_df = create_literal_df(
        spark, "doc_id BIGINT", [{"doc_id": id_} for id_ in ids[:420]]
    )
    classifier = fit_quality_classifier(
        documents(spark, texts, ids), trusted_df, max_trusted=200
    )
    assert classifier.prior == pytest.approx(0.7, abs=0.07)
    held_out_df = documents(
        spark, [make_text(rng, 80) for make_text in (junk, prose) * 50]
    )
    scored = by_id(with_quality_scores(held_out_df, classifier))
    assert np.mean([row["predicted"] == row["doc_id"] % 2 for row in scored]) > 0.97


def test_distributed_risk_and_gradient_match_dense_reference(spark):
    rng = random.Random(8)
    good_texts, bad_texts = (
        [make_text(rng, 60) for _ in range(count)]
        for make_text, count in ((prose, 90), (junk, 30))
    )
    texts = [
        *good_texts,
        *bad_texts,
        *EDGE_CASE_TEXTS,
        *[bad_texts[0]] * 20,
        prose(rng, 250_000),
    ]
    single_partition_df = materialize(
        compute_profiles(
            documents(spark, texts, ids=[None] * len(texts), profile=texts)
        ).coalesce(1)
    )
    unlabelled_df = materialize(single_partition_df.repartition(24))
    profiles = profiles_to_matrix(
        single_partition_df.toArrow()["profile"].combine_chunks()
    )
    assert estimate_prior(profiles[:40], unlabelled_df) == estimate_prior(
        profiles[:40], single_partition_df
    )

    def compute_losses(weights: np.ndarray, prior: float) -> np.ndarray:
        scores = 1 / (1 + np.exp(-profiles @ weights))
        return np.array(
            [
                1 - scores[:40].mean(),
                (scores.mean() - prior * scores[:40].mean()) / (1 - prior),
            ]
        )

    weights = 3 * (profiles[:40].mean(axis=0) - profiles[90:].mean(axis=0))
    perturbations = 1e-5 * np.eye(PROFILE_SIZE)
    for prior, is_overfitted in ((0.3, False), (0.99, True)):
        risk, gradient = compute_risk_and_gradient(
            weights, profiles[:40], unlabelled_df, prior
        )
        positive_loss, negative_loss = compute_losses(weights, prior)
        numerical_gradients = (
            np.array(
                [
                    compute_losses(weights + delta, prior)
                    - compute_losses(weights - delta, prior)
                    for delta in perturbations
                ]
            )
            / 2e-5
        )
        assert (negative_loss < 0) == is_overfitted and risk == pytest.approx(
            positive_loss + max(negative_loss, 0)
        )
        assert np.allclose(
            gradient,
            (
                -numerical_gradients[:, 1]
                if is_overfitted
                else numerical_gradients.sum(axis=1)
            ),
            atol=1e-7,
        )


def test_classifier_has_high_recall_on_held_out_sample_documents(spark):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_table("labels")
    }
    rows = by_id(queries.quality_classifier(spark, get_sample_path("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    recalls = [
        np.mean(
            [
                row["predicted"] == label
                for row in rows
                if row["held_out"] and quality_by_id.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert min(recalls) > 0.9


def test_both_models_return_neutral_scores_without_training_data(spark):
    empty_docs = documents(spark, [])
    empty_labels = create_literal_df(spark, LABELS_SCHEMA)
    model = fit_quality_model(empty_docs, empty_labels)
    classifier = fit_quality_classifier(empty_docs, empty_labels)
    assert (
        with_quality_verdicts(empty_docs, model).collect()
        == with_quality_scores(empty_docs, classifier).collect()
        == []
    )
    row = with_quality_scores(
        with_quality_verdicts(documents(spark, ["a b"], ids=[None]), model), classifier
    ).first()
    assert (row.probability, row.score) == (0.5, 0.5)


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = LinearModel(
        np.random.default_rng(0).normal(size=N_FEATURES), np.float64(-1 / 3)
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = LinearModel.load(spark, f"{tmp_path}/model")
    assert loaded.bias == model.bias and (loaded.weights == model.weights).all()
    with pytest.raises(FileExistsError):
        LinearModel.undecided().save(spark, f"{tmp_path}/model")
    LinearModel(np.zeros(3), 0.0).save(spark, f"{tmp_path}/other")
    with pytest.raises(ValueError, match="3 weights"):
        LinearModel.load(spark, f"{tmp_path}/other")
