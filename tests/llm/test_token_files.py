from __future__ import annotations

import json
import pickle
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_sample_table
from tests.support.compare import assert_same_rows
from tests.support.tables import get_sample_path
from tillhouse.llm import queries
from tillhouse.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE, tokenizer_path
from tillhouse.llm.token_files import (
    INDEX_FILE,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from tillhouse.llm.token_ids import IdEncoder

EOS_TOKEN_ID = 1


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE_FILE])
def test_id_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *"aZ9 \n\t\r'.,<|>-éΣİ̸́ \x1c😀",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "漢字。" * 30_000, prose(rng, 20_000)]
    encoder = IdEncoder(Path(tokenizer_path(name)).read_bytes(), "<u2")
    expected = reference_token_ids(name, texts)
    for row_slice in (slice(1000), slice(None), slice(0, 2)):
        lengths, ids = encoder.encode(pa.array(texts, pa.string())[row_slice])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected[row_slice]


@pytest.mark.parametrize(
    ("length", "end_id"), [(1, EOS_TOKEN_ID), (64, EOS_TOKEN_ID), (4096, 70_000)]
)
def test_documents_round_trip_in_order_for_any_sequence_length(
    spark, settings, tmp_path, length, end_id
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        '""" quotes',
        prose(rng, 60_000),
        *[prose(rng, rng.randrange(90)) for _ in range(80)],
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    texts, ids = [*texts, texts[3], "same id", "no id"], [*ids, ids[3], ids[4], None]
    docs = documents(
        spark, texts, ids, text_hash=["own"] * len(ids), start=["own"] * len(ids)
    )
    write_token_files(
        docs, tokenizer_path(WORD_BPE_FILE), str(tmp_path), end_id, length, n_files=4
    )

    rows = read_token_documents(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (id_, [*token_ids, end_id])
        for id_, token_ids in zip(ids, reference_token_ids(WORD_BPE_FILE, texts))
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [*sorted(ids[:-1]), None]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.token_ids) for row in rows)
    )


def test_sequences_are_zero_copy_views_with_masks(spark, tmp_path):
    texts = [prose(random.Random(seed), seed) for seed in range(200)]
    write_token_files(
        documents(spark, texts),
        tokenizer_path(WORD_BPE_FILE),
        str(tmp_path),
        EOS_TOKEN_ID,
        100,
        7,
        n_files=3,
    )
    sequences = TokenSequences(tmp_path)
    allocated_bytes = pa.total_allocated_bytes()
    rows = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() == allocated_bytes and not any(
        row.input_ids.flags.writeable for row in rows
    )

    ids, is_token, is_end = (
        np.array([row[field].tolist() for row in rows]) for field in range(3)
    )
    expected = [
        [*token_ids, EOS_TOKEN_ID]
        for token_ids in reference_token_ids(WORD_BPE_FILE, texts)
    ]
    assert ids.shape == (len(sequences), 100) and ids[is_token].tolist() == sum(
        expected, []
    )
    assert set(ids[~is_token]) == {7} and (~is_token).any(axis=1).sum() <= 3
    assert (np.flatnonzero(is_end[is_token]) + 1).tolist() == list(
        accumulate(map(len, expected))
    )
    assert sum((row.doc_ids.to_pylist() for row in rows), []) == list(range(200))
    assert sequences[-1].doc_ids[-1].as_py() == 199
    assert [
        row.input_ids.tolist() for row in pickle.loads(pickle.dumps(sequences))
    ] == ids.tolist()
    with pytest.raises(IndexError):
        sequences[len(sequences)]

    files = json.loads((tmp_path / INDEX_FILE).read_text())["files"]
    schema = pa.ipc.open_stream((tmp_path / files[0]["name"]).read_bytes()).schema
    assert len(files) == 3 and schema.types[:3] == [
        pa.list_(value_type, 100) for value_type in (pa.uint16(), *[pa.bool_()] * 2)
    ]


def test_ignores_unindexed_files_and_never_overwrites_index(spark, tmp_path):
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "tokens-00000000-dead.arrows").write_bytes(b"half a file")
    write_token_files(
        documents(spark, []), tokenizer_path(WORD_BPE_FILE), str(tmp_path), EOS_TOKEN_ID
    )
    assert (
        read_token_documents(spark, str(tmp_path)).collect()
        == list(TokenSequences(tmp_path))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["more"]),
            tokenizer_path(WORD_BPE_FILE),
            str(tmp_path),
            EOS_TOKEN_ID,
        )


def test_detects_file_truncated_at_batch_boundary(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    docs = documents(spark, [prose(random.Random(seed), 30) for seed in range(40)])
    write_token_files(
        docs, tokenizer_path(WORD_BPE_FILE), str(tmp_path), EOS_TOKEN_ID, 16, n_files=1
    )
    # Simulate an incomplete copy by truncating the file after its first record batch.
    (path,) = tmp_path.glob("*.arrows")
    stream = pa.BufferReader(file_bytes := path.read_bytes())
    first_batch_size = len(pa.ipc.open_stream(stream).read_next_batch())
    path.write_bytes(file_bytes[: stream.tell()])

    with pytest.raises(OSError, match=f"holds {first_batch_size} sequences instead of"):
        TokenSequences(tmp_path)[0]
    with pytest.raises(
        PythonException, match=f"holds {first_batch_size} sequences instead of"
    ):
        read_token_documents(spark, str(tmp_path)).collect()


def test_sample_document_checksums_match_reference_token_ids(spark):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_table("documents")
    )
    token_arrays = [
        np.array([*token_ids, EOS_TOKEN_ID], "<u4")
        for token_ids in reference_token_ids(WORD_BPE_FILE, [text for _, text in docs])
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc[0], start, len(token_ids), zlib.crc32(token_ids))
        for doc, start, token_ids in zip(docs, starts, token_arrays)
    ]
    assert_same_rows(queries.token_files(spark, get_sample_path("sf0.01")), expected)
