"""Tasks split Arrow batches into slices. The result for a text must not depend on its position in the batch."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tillhouse.llm.fingerprints import with_fingerprint
from tillhouse.llm.language_model import fit_language_model, with_language_scores
from tillhouse.llm.linear import LinearModel
from tillhouse.llm.pieces import with_decoded_text, with_sampled_pieces
from tillhouse.llm.quality_rules import with_quality_verdicts
from tillhouse.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_path
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tasks import MAX_SLICE_ROWS
from tillhouse.llm.token_counts import with_token_counts

PIECE_MODEL_PATH = tokenizer_path(PIECE_MODEL_FILE)
OPERATORS = {
    "quality": lambda docs: with_quality_verdicts(
        docs, LinearModel(LinearModel.undecided().weights + 0.01, 0)
    ),
    "language_model": lambda docs: with_language_scores(
        docs, fit_language_model(docs, order=2)
    ),
    "token_counts": lambda docs: with_token_counts(
        docs, tokenizer_path(BYTE_BPE_FILE), chunk_chars=100
    ),
    "simhash": near_duplicate_groups,
    "fingerprints": with_fingerprint,
    "pieces": lambda docs: with_decoded_text(
        with_sampled_pieces(docs, PIECE_MODEL_PATH, key=["text"]), PIECE_MODEL_PATH
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_consistent_across_slices(spark, name):
    texts = [*EDGE_CASE_TEXTS[:-1], prose(random.Random(15), 30), "the eleventh text"]
    result = OPERATORS[name](
        documents(spark, texts * (MAX_SLICE_ROWS // len(texts) + 50)).coalesce(1)
    )
    assert result.withColumn(
        "doc_id", col("doc_id") % len(texts)
    ).distinct().count() == len(texts)
