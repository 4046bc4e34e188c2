from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc_nulls_last, lit, xxhash64

from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, split_words
from tests.support.compare import assert_same_rows
from tillhouse.llm.fingerprints import (
    DEFAULT_NUM_CELLS,
    paragraph_digests,
    with_fingerprint,
    with_fingerprint_difference,
    with_text_difference,
)
from tillhouse.llm.neighbours import with_next_text
from tillhouse.llm.queries import compare_versions


def count_paragraphs(text: str | None) -> Counter:
    return Counter(line for line in (text or "").split("\n") if split_words(line))


def likeness(old: str | None, new: str | None) -> float:
    a = count_paragraphs(old)
    b = count_paragraphs(new)
    return (a & b).total() / (a | b).total() if a or b else 1


def signed_digests(text: str | None) -> set[int]:
    return {
        (digest ^ 1 << 63) - (1 << 63)
        for digest in paragraph_digests((text or "").encode())
    }


@pytest.fixture(scope="module")
def compared(spark) -> list[dict]:
    rng = random.Random(11)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    for size, n_changes in [
        (5, 1),
        (5000, 2),
        (40, 15),
        (3000, 2000),
        *[(20, 4)] * 100,
    ]:
        old = [f"paragraph {rng.randrange(size)}" for _ in range(size)]
        new = [
            *old[n_changes:],
            *[f"new {rng.randrange(n_changes)}" for _ in range(n_changes)],
        ]
        pairs.append(("\n".join(old), "\n\n".join(new)))
    old_texts, new_texts = zip(*pairs)
    versions_df = documents(
        spark, old_texts, new=new_texts, fingerprint=["x"] * len(pairs)
    )
    fingerprinted_df = with_fingerprint(
        with_fingerprint(versions_df), "new_fingerprint", "new"
    )
    stored_diff_df = with_fingerprint_difference(
        fingerprinted_df, "fingerprint", "new_fingerprint", "stored"
    )
    return by_id(with_text_difference(stored_diff_df, "text", "new"))


def test_peeling_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = signed_digests(row["text"])
        new = signed_digests(row["new"])
        diff = row["difference"]
        assert (sorted(diff["removed"]), sorted(diff["added"])) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diff["likeness"] == pytest.approx(likeness(row["text"], row["new"]))
        assert (row["fingerprint"] == row["new_fingerprint"]) == (
            count_paragraphs(row["text"]) == count_paragraphs(row["new"])
        )


def test_cell_count_scales_with_diff_size_not_text_size(compared):
    few_changes, many_changes = (
        row for row in compared if count_paragraphs(row["text"]).total() >= 3000
    )
    assert (
        few_changes["difference"]["cells"]
        == DEFAULT_NUM_CELLS
        < 4000
        < many_changes["difference"]["cells"]
    )


def test_stored_fingerprint_diff_matches_text_diff_or_is_undecodable(compared):
    undecodable_diff = {
        "likeness": None,
        "removed": [],
        "added": [],
        "cells": DEFAULT_NUM_CELLS,
    }
    for row in compared:
        assert row["stored"] == (
            row["difference"]
            if row["difference"]["cells"] == DEFAULT_NUM_CELLS
            else undecodable_diff
        )


def test_handles_null_fingerprints_and_empty_input(spark):
    df = with_fingerprint(documents(spark, ["a"], ids=[None])).withColumn(
        "missing", lit(None).cast("string")
    )
    assert (
        with_fingerprint_difference(df, "fingerprint", "missing")
        .first()
        .difference.likeness
        is None
    )
    assert (
        with_text_difference(
            with_fingerprint(documents(spark, [])), "text", "text"
        ).collect()
        == []
    )


def test_compares_each_text_to_next_with_null_or_duplicate_ids(spark):
    rng = random.Random(12)
    ids = [rng.choice([None, 7, rng.randrange(500)]) for _ in range(200)]
    docs = documents(
        spark, ["\n".join(rng.choices("abcé", k=rng.randrange(5))) for _ in ids], ids
    )
    sorted_rows = docs.orderBy(
        desc_nulls_last("doc_id"), xxhash64("text").desc()
    ).collect()
    expected = [
        (
            row.doc_id,
            len(row.text),
            float(likeness(row.text, "a")),
            float(likeness(row.text, next_row.text)),
        )
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows)
    ]
    result_df = compare_versions(with_next_text(docs).withColumn("edited", lit("a")))
    assert_same_rows(
        result_df.select("doc_id", "n_chars", "near_edited", "near_next"), expected
    )
