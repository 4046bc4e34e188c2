"""Document quality classifier trained with positive-unlabelled (PU) learning, so no negative examples are needed.

Each text is hashed once, and its n-gram features are projected to a small dense vector (a *profile*) that is written to
shared storage. Each training step is then one cheap pass over the profiles that returns a small vector to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.llm.arrays import from_utf8_buffer, to_utf8_buffer
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.features import (
    BUCKET_BITS,
    N_FAMILIES,
    N_FEATURES,
    extract_hashed_ngrams,
    sample_texts,
)
from tillhouse.llm.linear import LinearModel, sigmoid
from tillhouse.llm.tasks import Fields, make_text_udf
from tillhouse.llm.vector_sums import sum_vectors
from tillhouse.llm.words import Words
from tillhouse.scratch import releasing_stashes, stash

SCORE_SCHEMA = "score DOUBLE, predicted INT"
#: Maximum number of trusted documents used for training. Each uses 1 KB of driver memory, regardless of its length.
MAX_TRUSTED = 3000

_ENTRIES_PER_FAMILY = 128
#: The first element of a profile is a constant 1 for the bias term.
PROFILE_SIZE = 1 + N_FAMILIES * _ENTRIES_PER_FAMILY

_PRIOR_FAILURE_CHANCE = 0.1
_STEPS, _STEP_SIZE, _MOMENTUM = 16, 4.0, 0.7
# Directions in which trusted profiles vary by less than this get a similar step size, to avoid amplifying noise.
_DAMPING = 0.2


@dataclass(frozen=True)
class QualityClassifier:
    model: LinearModel
    #: Estimated fraction of positive (high-quality) documents in the unlabelled set.
    prior: float


def fit_quality_classifier(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = MAX_TRUSTED
) -> QualityClassifier:
    """Fit a classifier using documents whose ``doc_id`` is in ``trusted_ids`` as positives and all ``docs`` as unlabelled.

    At most ``max_trusted`` trusted ids are sampled uniformly; null and unmatched ids are ignored, and duplicates count
    once. Every row of ``docs``, including duplicates, contributes its full text to the prior and the risk, with null
    treated as empty. Other columns are ignored. With fewer than two trusted documents (e.g. an empty table), every
    text scores 0.5.
    """
    sample = sample_texts(
        docs, trusted_ids.select("doc_id", lit(1).alias("label")), max_trusted
    )
    positives = profiles_to_matrix(
        compute_profiles(sample).toArrow()["profile"].combine_chunks().sort()
    )
    if len(positives) < 2:
        return QualityClassifier(LinearModel.undecided(), 0.5)
    with releasing_stashes(docs.sparkSession):
        unlabelled = stash(compute_profiles(docs))
        prior = estimate_prior(positives, unlabelled)
        weights = _minimize_risk(positives, unlabelled, prior)
    indices, signs = _hash_features(np.arange(N_FEATURES))
    return QualityClassifier(
        LinearModel(weights[indices] * signs, float(weights[0])), prior
    )


def with_quality_scores(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full text, so identical texts score the same. Null is treated as empty and is scored
    by the bias term alone.
    """

    def score_batch(texts: pa.Array) -> Fields:
        scores = classifier.model.probabilities(
            extract_hashed_ngrams(texts, Words(texts))
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, score_batch, SCORE_SCHEMA)("text"),
        SCORE_SCHEMA,
    )


def compute_profiles(docs: DataFrame) -> DataFrame:
    """Return the dense feature vector of each text as a binary ``profile`` column of packed float16 values."""

    def vectorize(texts: pa.Array) -> Fields:
        features = extract_hashed_ngrams(texts, Words(texts))
        indices, signs = _hash_features(features.columns)
        dense = np.bincount(
            features.rows * PROFILE_SIZE + indices,
            features.values * signs,
            len(texts) * PROFILE_SIZE,
        )
        dense[::PROFILE_SIZE] = 1
        packed = dense.astype(np.float16)
        return {
            "profile": from_utf8_buffer(
                packed.view(np.uint8),
                np.arange(len(texts) + 1) * PROFILE_SIZE * packed.itemsize,
            )
        }

    return docs.select(
        make_text_udf(docs.sparkSession, vectorize, "profile BINARY")("text")[
            "profile"
        ].alias("profile")
    )


def profiles_to_matrix(profiles: pa.Array) -> np.ndarray:
    return (
        to_utf8_buffer(profiles)[0]
        .view(np.float16)
        .reshape(len(profiles), PROFILE_SIZE)
        .astype(np.float64)
    )


def estimate_prior(positives: np.ndarray, unlabelled: DataFrame) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    Rows are split into two folds, each scored by a positive-vs-unlabelled linear discriminant fitted on the other.
    Above a high enough threshold all rows are positive, so the fraction of unlabelled rows above it equals the prior
    times the fraction of positives above it. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    sums = [
        _sum_by_fold(positives),
        _sum_over_profiles(unlabelled, _sum_by_fold, 2 * PROFILE_SIZE).reshape(
            2, PROFILE_SIZE
        ),
    ]
    mean_diffs = np.subtract(
        *[fold_sums / np.maximum(fold_sums[:, :1], 1) for fold_sums in sums]
    )
    discriminants = [
        _compute_preconditioner(positives[_assign_folds(positives) == fold])
        @ mean_diffs[fold]
        for fold in (1, 0)
    ]

    def compute_out_of_fold_margins(profiles: np.ndarray) -> np.ndarray:
        # Round to float32 so that a positive row meets its own threshold regardless of which batch it is scored in.
        return np.choose(
            _assign_folds(profiles), [profiles @ coefs for coefs in discriminants]
        ).astype(np.float32)

    def compute_histogram(profiles: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(thresholds, compute_out_of_fold_margins(profiles), "right"),
            minlength=len(thresholds) + 1,
        )

    thresholds = np.sort(compute_out_of_fold_margins(positives))
    counts = _sum_over_profiles(unlabelled, compute_histogram, len(thresholds) + 1)
    positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_tail = 1 - np.cumsum(counts)[:-1] / counts.sum()
    error_bound = sum(
        np.sqrt(np.log(4 / _PRIOR_FAILURE_CHANCE) / (2 * n_rows))
        for n_rows in (len(thresholds), counts.sum())
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(
            unlabelled_tail[best_bin] / positive_tail[best_bin],
            1 / counts.sum(),
            1 - 1 / counts.sum(),
        )
    )


def compute_risk_and_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: DataFrame, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk with sigmoid loss (Kiryo et al., 2017) and the gradient for the descent step.

    The negative-class loss is the loss of treating all unlabelled rows as negative, minus the contribution of the
    positives among them. It only drops below zero through overfitting, in which case the step increases it again. Both
    classes' mean losses are weighted equally (Su et al., 2021); otherwise a rare negative class would barely be learnt.
    """
    sum_scores = partial(_score_sums, weights=weights)
    pos_mean, unlabelled_mean = (
        sums[1:] / sums[0]
        for sums in (
            sum_scores(positives),
            _sum_over_profiles(unlabelled, sum_scores, PROFILE_SIZE + 2),
        )
    )
    neg_mean = (unlabelled_mean - prior * pos_mean) / (1 - prior)
    return (
        1 - pos_mean[0] + max(neg_mean[0], 0),
        (neg_mean - pos_mean if neg_mean[0] >= 0 else -neg_mean)[1:],
    )


def _minimize_risk(
    positives: np.ndarray, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Run Nesterov accelerated gradient descent and return the evaluated weights with the lowest risk."""
    preconditioner, (weights, velocity), history = (
        _compute_preconditioner(positives),
        np.zeros((2, PROFILE_SIZE)),
        [],
    )
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        risk, gradient = compute_risk_and_gradient(
            lookahead, positives, unlabelled, prior
        )
        history.append((risk, lookahead))
        velocity = _MOMENTUM * velocity - _STEP_SIZE * preconditioner @ gradient
        weights = weights + velocity
    return min(history, key=lambda step: step[0])[1]


def _compute_preconditioner(profiles: np.ndarray) -> np.ndarray:
    """Return the damped inverse second-moment matrix, so that dominant directions do not force a tiny step size."""
    return np.linalg.inv(
        profiles.T @ profiles / max(len(profiles), 1) + _DAMPING * np.eye(PROFILE_SIZE)
    )


def _hash_features(feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's profile index and sign. Signed hashing makes collisions tend to cancel out."""
    indices = (
        1
        + (feature_ids >> BUCKET_BITS) * _ENTRIES_PER_FAMILY
        + feature_ids % _ENTRIES_PER_FAMILY
    )
    return indices, 1 - 2 * (feature_ids >> (BUCKET_BITS - 1) & 1)


def _sum_over_profiles(
    profiles: DataFrame, aggregate_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    return sum_vectors(
        profiles,
        lambda batch: aggregate_fn(profiles_to_matrix(batch["profile"])).ravel(),
        size,
    )


def _assign_folds(profiles: np.ndarray) -> np.ndarray:
    """Assign fold 0 or 1 by content, so a text that is both trusted and unlabelled cannot leak across folds."""
    return (profiles > 0).sum(axis=1) % 2


def _sum_by_fold(profiles: np.ndarray) -> np.ndarray:
    return np.eye(2)[:, _assign_folds(profiles)] @ profiles


def _score_sums(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, the sum of the scores and the gradient of that sum as a single vector."""
    scores = sigmoid(profiles @ weights)
    return np.append([len(profiles), scores.sum()], scores * (1 - scores) @ profiles)
