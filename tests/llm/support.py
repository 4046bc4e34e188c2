"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.tables import get_sample_path
from tillhouse.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO",
    "\n\n a  b\tc \r\n a  b\tc \r\n\n",
    "É é İ ß\u00a0no-break\u2003em \x1c\x85 \x00 😀😀 漢字 e\u0301",
    "a a a a a a a",
    "#*$%&|<> <|endoftext|> <s> ▁ ▁▁x it's we'll",
    "x" * 5000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    """Generate text with a heavily skewed word distribution and about 12 words per line."""
    syllables = ["ka", "lo", "mi", "né", "ru", "sto", "ve", "th"]
    word_ids = [int(vocabulary ** rng.random()) for _ in range(n_words)]
    words = [
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    ]
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ".\n"]) for word in words
    ).strip()


def junk(rng: random.Random, n_words: int) -> str:
    words = split_words(prose(rng, n_words))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(f"{word.upper()}!!" for word in words),
            "$$$ ".join(words),
        ]
    )


def documents(spark, texts, ids=None, **extra_columns):
    """Create a three-partition DataFrame of the texts and any extra string columns. Ids count from 0 by default."""
    columns = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        **extra_columns,
    }
    schema = ", ".join(
        ["doc_id BIGINT", *[f"`{name}` STRING" for name in list(columns)[1:]]]
    )
    return create_literal_df(
        spark, schema, [dict(zip(columns, row)) for row in zip(*columns.values())]
    ).coalesce(3)


def by_id(rows) -> list[dict]:
    return sorted(
        rows.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is None, row["doc_id"]),
    )


def read_sample_table(name: str) -> list[dict]:
    return pq.read_table(f"{get_sample_path('sf0.01')}/{name}.parquet").to_pylist()


def write_table(
    folder, name: str, rows: list[dict], **column_types: pa.DataType
) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(column_types)), folder / f"{name}.parquet"
    )


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
