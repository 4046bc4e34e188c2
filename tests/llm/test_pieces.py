from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    get_executed_plan,
    prose,
)
from tillhouse.frames import create_literal_df
from tillhouse.llm.piece_lattice import PieceVocabulary
from tillhouse.llm.pieces import with_decoded_text, with_sampled_pieces
from tillhouse.llm.queries import PIECE_MODEL_FILE, tokenizer_path

PIECE_MODEL_PATH = tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=PIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(Path(PIECE_MODEL_PATH).read_bytes())


def all_segmentations(
    processor: SentencePieceProcessor, normalized_text: str
) -> list[tuple[int, ...]]:
    if not normalized_text:
        return [()]
    prefixes = {
        size: (processor.piece_to_id(normalized_text[:size]),)
        for size in range(1, len(normalized_text) + 1)
    }
    if prefixes[1] == (processor.unk_id(),):
        prefixes[1] = tuple(
            processor.piece_to_id(f"<0x{byte:02X}>")
            for byte in normalized_text[0].encode()
        )
    valid_prefixes = {
        size: prefix
        for size, prefix in prefixes.items()
        if prefix != (processor.unk_id(),)
    }
    return [
        prefix + suffix
        for size, prefix in valid_prefixes.items()
        for suffix in all_segmentations(processor, normalized_text[size:])
    ]


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("the  cat", 0.2), ("né\U0001fae0e\nend", 0.5)]
)
def test_sampled_segmentations_match_exact_distribution(
    library, vocabulary, text, alpha
):
    n_samples = 40_000
    seeds = np.random.default_rng(0).integers(0, 1 << 64, n_samples, np.uint64)
    sizes, ids = vocabulary.sample(pa.array([text] * n_samples), seeds, alpha)
    observed_counts = Counter(
        tuple(path.tolist()) for path in np.split(ids, np.cumsum(sizes)[:-1])
    )
    paths = all_segmentations(library, f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in paths
    }
    assert len(observed_counts) > 3 and set(observed_counts) <= set(paths)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed_counts[path] - expected) < 5 * math.sqrt(expected) + 3


def test_encode_decode_round_trip_is_lossless(spark, library):
    rng = random.Random(12)
    alphabet = [
        chr(rng.choice([32, rng.randrange(0x250), rng.randrange(0xD800)]))
        for _ in range(3000)
    ]
    random_texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(50)]
    texts = [*EDGE_CASE_TEXTS, " lead", "trail  ", *random_texts, prose(rng, 500_000)]
    encoded_df = with_sampled_pieces(
        documents(spark, texts, piece_ids=texts), PIECE_MODEL_PATH
    )
    assert get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    rows = by_id(with_decoded_text(encoded_df, PIECE_MODEL_PATH, "decoded"))
    assert [row["decoded"] for row in rows] == texts
    assert [library.decode(row["piece_ids"]) for row in rows[2:]] == texts[2:]
    assert [row["piece_ids"] for row in rows[:2]] == [None, []]
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"] or [])
        for row in rows
    )


def test_scalar_and_vectorized_sampling_match_on_long_unbroken_text(
    vocabulary, monkeypatch
):
    def sample_pieces(length: int) -> list[list[int]]:
        dna_sequence = "".join(random.Random(3).choices("acgt", k=length))
        texts = pa.array(["-" * length, dna_sequence, "ня" * (length // 9), "a b"])
        sizes, ids = vocabulary.sample(texts, np.arange(4, dtype=np.uint64), 0.5)
        assert vocabulary.spell(sizes, ids).cast(pa.string()) == texts
        return [sizes.tolist(), ids.tolist()]

    sample_pieces(300_000)
    scalar_result = sample_pieces(20_000)
    monkeypatch.setattr("tillhouse.llm.piece_lattice._DEEPEST_ARRAY_STEP", 10**9)
    monkeypatch.setattr("tillhouse.llm.piece_lattice._FEWEST_WALKS_IN_STEP", 1)
    assert sample_pieces(20_000) == scalar_result


def test_invalid_utf8_bytes_round_trip(vocabulary):
    # The malformed bytes are synthetic test data.
    texts = pa.array([random.Random(size).randbytes(size) for size in range(200)])
    assert (
        vocabulary.spell(
            *vocabulary.sample(texts, np.zeros(200, np.uint64), 0.5)
        ).to_pylist()
        == texts.to_pylist()
    )


def test_sampling_depends_only_on_seed_and_key(spark, settings):
    def sample_piece_ids(docs, **options):
        return [
            tuple(row["piece_ids"])
            for row in by_id(with_sampled_pieces(docs, PIECE_MODEL_PATH, **options))
        ]

    docs = documents(
        spark, [prose(random.Random(13), 200)] * 22, ids=[*range(20), 19, None]
    )
    baseline = sample_piece_ids(docs)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert (
        sample_piece_ids(docs.orderBy("doc_id", ascending=False).coalesce(1))
        == baseline
    )
    assert len(set(baseline)) == 21 and not set(baseline) & set(
        sample_piece_ids(docs, seed=1)
    )


def test_handles_edge_case_piece_ids_and_empty_input(spark, library):
    piece_id_lists = [
        [1, None, library.piece_to_id("▁a"), 2],
        [library.piece_to_id("<0xFF>")],
    ]
    df = create_literal_df(
        spark, "piece_ids ARRAY<INT>", [{"piece_ids": ids} for ids in piece_id_lists]
    ).coalesce(1)
    assert [row.text for row in with_decoded_text(df, PIECE_MODEL_PATH).collect()] == [
        "a",
        "\ufffd",
    ]
    assert with_sampled_pieces(documents(spark, []), PIECE_MODEL_PATH).collect() == []
