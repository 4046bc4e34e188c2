from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    junk,
    prose,
    split_words,
    write_table,
)
from tillhouse.llm.queries import PIECE_MODEL_FILE, tokenizer_path

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
CONFLICTING_COLUMNS = dict.fromkeys(
    ["kept", "n_lines", "group", "rate", "count", "_key_hash", "a.b"], pa.string()
)
FOOTER = "kalo miru stove, lomi ruve"


def write_inputs(directory, docs: list[dict], labels: list[dict]) -> str:
    write_table(directory, "documents", docs, **COLUMNS, **CONFLICTING_COLUMNS)
    write_table(directory, "labels", labels, doc_id=pa.int64(), quality=pa.int32())
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(14)
    bodies = [prose(rng, 90, 5000).replace("\n", " ") for _ in range(300)]
    texts = dict(
        enumerate(
            f"{body}\n{FOOTER}{'.' * (index % 2)}" for index, body in enumerate(bodies)
        )
    )
    texts |= {300 + index: junk(rng, 90) for index in range(60)}
    texts |= {
        400: texts[1],
        401: bodies[2].replace(" ", "  ", 5),
        None: bodies[3],
    } | dict(enumerate(EDGE_CASE_TEXTS, 500))
    texts[402] = texts[4].split("\n")[0].replace(" ", "\n", 41).replace("\n", " ", 40)
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rng.choice(["a", "b", None]),
            **dict.fromkeys(CONFLICTING_COLUMNS, "own"),
        }
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 300)} for doc_id in range(0, 360, 2)
    ]
    data_dir = write_inputs(tmp_path, [*docs, docs[5]], labels)

    encoded = by_id(corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"))
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.columns == [*COLUMNS, *CONFLICTING_COLUMNS] for stage_df in stage_dfs
    )
    filtered, trimmed, deduplicated, mixed = map(by_id, stage_dfs)

    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*range(300), 5, 400, 401, 402, None]
    )
    assert [row["text"] for row in trimmed[:3]] == [texts[0], *bodies[1:3]]
    assert Counter(row["doc_id"] for row in trimmed) == Counter([*range(300), 5, 402])
    assert all(
        row["n_chars"] == len(row["text"]) and len(split_words(row["text"])) >= 50
        for row in trimmed
    )
    assert [row["doc_id"] for row in deduplicated] == list(range(300))
    word_counts = [
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, abs=0.1)
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    assert [tokenizer.decode(row["piece_ids"]) or "" for row in encoded] == [
        row["text"] for row in mixed
    ]
    assert all(row[name] == "own" for row in encoded for name in CONFLICTING_COLUMNS)
    assert (
        len({tuple(row["piece_ids"]) for row in encoded})
        == len(encoded)
        > len(deduplicated)
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(15), 60_000, 50_000).replace("\n", " "),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(CONFLICTING_COLUMNS, "own")}
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_inputs(
        tmp_path,
        [*rows, rows[10], {"text": "no id"}],
        [{"doc_id": None, "quality": None}],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered, trimmed, deduplicated, mixed, encoded = (
        by_id(stage(spark, docs, data_dir)) for _, stage in corpus_pipeline.STAGES
    )

    input_rows = by_id(docs)
    assert filtered == input_rows[10:12] and deduplicated == [
        input_rows[0],
        *input_rows[3:11],
        input_rows[12],
    ]
    assert [row["text"] for row in trimmed] == [
        row["text"] for row in input_rows if row["doc_id"] != 5
    ]
    assert all(
        input_rows.count(row) <= mixed.count(row) <= 2 * input_rows.count(row)
        for row in input_rows
    )
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    assert [row["piece_ids"] for row in encoded[:2]] == [None, []] and encoded[
        10
    ] != encoded[11]
    assert [tokenizer.decode(row["piece_ids"]) for row in encoded[2:]] == [
        row["text"] for row in input_rows[2:]
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(tmp_path, [{"doc_id": doc_id} for doc_id in range(12)], [])
    output_dir = f"{tmp_path}/out"
    started_stages = []

    def patch_filter_stages(**conditions: str) -> None:
        def make_stage(name: str):
            return lambda spark, docs, sf_dir: started_stages.append(
                name
            ) or docs.where(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in conditions]
        )

    patch_filter_stages(even="doc_id % 2 = 0", low="raise_error('interrupted') IS NULL")
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert (tmp_path / "out/low").exists()

    patch_filter_stages(even="doc_id % 2 = 0", low="doc_id < 5")
    assert [
        row["doc_id"] for row in by_id(corpus_pipeline.run(spark, data_dir, output_dir))
    ] == [0, 2, 4]
    assert [
        (result.rows_in, result.rows_out)
        for result in corpus_pipeline.run_stages(spark, data_dir, output_dir)
    ] == [(12, 6), (6, 3)]
    assert started_stages == ["even", "low", "low"]

    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, write_inputs(tmp_path / "other", [], []), output_dir)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], [])).collect() == []
