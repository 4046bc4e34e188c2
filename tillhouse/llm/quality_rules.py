"""Quality filters that compare heuristic text metrics and a calibrated n-gram model's score to fixed thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import as_bytes, factorize
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.features import SampleLimits, extract_hashed_ngrams, sample_features
from tillhouse.llm.linear import LinearModel, calibrate_model, fit_logistic
from tillhouse.llm.tasks import Fields, make_text_udf
from tillhouse.llm.words import Words

VERDICT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, kept BOOLEAN, probability DOUBLE"
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_WHITE_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> LinearModel:
    """Fit a model of the probability that ``labels.quality`` is 1, on a sample of labelled documents within ``limits``.

    A logistic regression is trained on 75% of each class and calibrated on the rest. If either class has fewer than
    two documents, training is skipped and the model predicts 0.5 for every text.
    """
    features, quality = sample_features(
        docs, labels.select("doc_id", col("quality").alias("label")), limits
    )
    is_positive = quality == 1
    if min(is_positive.sum(), (~is_positive).sum()) < 2:
        return LinearModel.undecided()
    rank_in_class = np.where(
        is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)
    )
    calibration_mask = rank_in_class % _CALIBRATION_STRIDE == 1
    model = fit_logistic(
        features.where(~calibration_mask), is_positive[~calibration_mask]
    )
    return calibrate_model(
        model, features.where(calibration_mask), is_positive[calibration_mask]
    )


def with_quality_verdicts(
    docs: DataFrame, model: LinearModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality metrics and filter results over the full text of each row, without a shuffle. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the same text;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``probability``: the model's predicted probability;
    - ``kept``: whether ``base_failed`` is false and ``probability`` meets the threshold.

    Null text is treated as empty, so its counts are 0 and it fails. Rows are evaluated independently, so ids may be
    null or duplicated.
    """
    quality_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _evaluate_texts(texts, model, thresholds),
        VERDICT_SCHEMA,
    )
    return with_struct_fields(docs, quality_udf("text"), VERDICT_SCHEMA)


def keep_good_documents(
    docs: DataFrame, model: LinearModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that :func:`with_quality_verdicts` marks as ``kept``, without adding columns."""
    quality_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _evaluate_texts(texts, model, thresholds),
        "kept BOOLEAN",
    )
    return docs.where(quality_udf("text")["kept"])


def _evaluate_texts(
    texts: pa.Array, model: LinearModel, thresholds: Thresholds
) -> Fields:
    words, encoded = Words(texts), as_bytes(texts)
    n_repeated = _count_repeated_words(words)
    failed = (words.counts < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * words.counts
    )
    probability = model.probabilities(extract_hashed_ngrams(texts, words))
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES))
            for text in encoded
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (probability >= thresholds.min_probability),
        "probability": probability,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Matching is exact: n-gram ids are refactorized after each word is appended, rather than hashed.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = words.text_of[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids * len(words.ids) + words.ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.ids), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.text_of[covered], minlength=len(words.counts))
