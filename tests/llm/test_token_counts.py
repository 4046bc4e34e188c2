from __future__ import annotations

import random
from functools import cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    read_sample_table,
)
from tests.support.tables import get_sample_path
from tillhouse.llm import queries
from tillhouse.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_path
from tillhouse.llm.token_counts import PatternEncoder, PieceEncoder, with_token_counts

EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        " \n ",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        " " * 70,
    ],
    *[
        "'s",
        "'ll",
        "'",
        "l",
        "word",
        "Ünï",
        "é",
        "e\u0301",
        "İ",
        "123",
        "?!",
        "😀",
        "漢字",
        "a" * 90,
    ],
    *[
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "<|startoftext|>",
        "<s>",
        "▁",
        "\x00",
        "\U0010fffd",
    ],
]
ENCODERS = {
    BYTE_BPE_FILE: PatternEncoder,
    "word_bpe_49k.json": PatternEncoder,
    PIECE_MODEL_FILE: PieceEncoder,
}


@cache
def library(file: str) -> Tokenizer | SentencePieceProcessor:
    path = tokenizer_path(file)
    return (
        SentencePieceProcessor(model_file=path)
        if file == PIECE_MODEL_FILE
        else Tokenizer.from_file(path)
    )


def reference_token_ids(file: str, text: str | None) -> list[int]:
    if file == PIECE_MODEL_FILE:
        return library(file).encode(text or "")
    return library(file).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", ENCODERS)
@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(1, 1), (37, 5), (100, 30), (5000, 128)]
)
def test_chunked_encoding_matches_full_text_encoding(file, chunk_chars, overlap):
    rng = random.Random(chunk_chars)
    tokenizer_bytes = Path(tokenizer_path(file)).read_bytes()
    encoder = ENCODERS[file](tokenizer_bytes, chunk_chars, overlap)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(80)))
        for _ in range(40)
    ]
    for text in ["", *texts]:
        assert list(
            chain.from_iterable(encoder.spliced_ids(text))
        ) == reference_token_ids(file, text)
    assert encoder.count(pa.array(texts))["n_tokens"].tolist() == [
        len(reference_token_ids(file, text)) for text in texts
    ]


def test_rejects_sentencepiece_model_with_normalization():
    # Later protobuf fields override earlier ones, so appending these bytes sets normalizer_spec.remove_extra_whitespaces.
    normalizing_model = (
        Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="stable boundaries"):
        PieceEncoder(normalizing_model, 100, 10)


@pytest.mark.parametrize("file", [BYTE_BPE_FILE, PIECE_MODEL_FILE])
def test_counts_tokens_in_edge_case_and_long_texts(spark, file):
    rng, path = random.Random(8), tokenizer_path(file)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 4000)} {'ab' * 20_000} {prose(rng, 60_000)}",
    ]
    rows = by_id(with_token_counts(documents(spark, texts, n_tokens=texts), path))
    expected = [
        (len((text or "").encode()), len(reference_token_ids(file, text)))
        for text in texts
    ]
    assert [(row["n_bytes"], row["n_tokens"]) for row in rows] == expected
    assert rows[-1]["n_chunks"] > 8
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_sample_document_token_counts_match_reference(spark):
    expected = {
        row["doc_id"]: len(reference_token_ids(BYTE_BPE_FILE, row["text"]))
        for row in read_sample_table("documents")
    }
    rows = by_id(queries.token_counts(spark, get_sample_path("sf0.01")))
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 512) for row in rows)
