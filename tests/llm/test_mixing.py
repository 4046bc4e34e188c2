from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    get_executed_plan,
    split_words,
)
from tillhouse.frames import create_literal_df
from tillhouse.llm.mixing import mix, compute_repetition_rates, with_copy_counts
from tillhouse.llm.queries import mixing_rates


def compute_expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        for source in [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ] or list(shares):
            targets[source] = min(shares[source], 2 * source_sizes[source])
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def test_sources_reach_target_sizes(spark):
    rng = random.Random(7)
    doc_counts = {
        "web": 4000,
        "Zeta": 300,
        "books": 1500,
        "é": 2500,
        "": 900,
        None: 2000,
        "😀": 600,
        "\uff5e": 700,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    texts = [*["w " * rng.randint(1, 30) for _ in sources], *EDGE_CASE_TEXTS, None]
    sources += [*["books"] * len(EDGE_CASE_TEXTS), "without words"]
    docs = documents(spark, texts, source=sources, rate=["x"] * len(texts))
    source_sizes = Counter()
    for source, text in zip(sources, texts):
        source_sizes[source] += len(split_words(text))

    rates = mixing_rates(docs)
    targets = compute_expected_targets(source_sizes)
    sampled_sizes = Counter()
    rows = by_id(with_copy_counts(docs, rates))
    for row, text, source in zip(rows, texts, sources, strict=True):
        assert (row["size"], row["source_size"]) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert math.isclose(row["target"], targets[source])
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
        sampled_sizes[source] += row["taken"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.06)

    assert (
        by_id(with_copy_counts(docs.repartition(5), rates))
        == rows
        != by_id(with_copy_counts(docs, rates, seed=1))
    )
    mixed_df = mix(docs, rates)
    assert (
        mixed_df.dtypes == docs.dtypes
        and "hashpartitioning" not in get_executed_plan(mixed_df)
    )
    assert Counter(row["doc_id"] for row in by_id(mixed_df)) == Counter(
        {row["doc_id"]: row["copies"] for row in rows}
    )


def test_rates_are_capped_when_target_volume_is_unreachable(spark):
    rows = [
        {"source": name, "source_size": 10, "weight": w}
        for name, w in zip("abcd", (1.0, 5.0, 0.0, None))
    ]
    rates = compute_repetition_rates(
        create_literal_df(
            spark, "source STRING, source_size BIGINT, weight DOUBLE", rows
        ),
        9,
        3,
    )
    assert {row.source: row.rate for row in rates.collect()} == {
        "a": 3,
        "b": 3,
        "c": 0,
        "d": 0,
    }
    assert (
        mix(
            documents(
                spark, ["x"] * 3, ids=[None, None, 1], source=["a", "a", "unknown"]
            ),
            rates,
        ).count()
        == 6
    )


def test_long_text_is_counted_without_truncation(spark):
    docs = documents(spark, ["word " * 2_000_000], source=["books"])
    assert with_copy_counts(docs, mixing_rates(docs)).select(
        "size", "target"
    ).collect() == [(2_000_000, 3_000_000)]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [], source=[])
    assert with_copy_counts(empty_df, mixing_rates(empty_df)).collect() == []
