from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    by_id,
    documents,
    prose,
    split_words,
)
from tillhouse.llm.bit_slices import find_near_pairs
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(fingerprints: list[int], radius: int) -> list[int]:
    component_ids = {}
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                distances = [
                    (other ^ fingerprints[node]).bit_count() for other in fingerprints
                ]
                stack += [
                    index
                    for index, distance in enumerate(distances)
                    if distance <= radius
                ]
    return [component_ids[index] for index in range(len(fingerprints))]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_near_pairs_match_brute_force_hamming_search(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = [
        rng.choice(centres)
        ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7)))
        for _ in range(300)
    ]
    bucket_starts = [
        max(start for start in (0, 1, 64, 70, 200) if start <= index)
        for index in range(300)
    ]
    pairs = find_near_pairs(
        np.array(values, np.uint64), np.array(bucket_starts), radius
    )
    assert sorted(zip(*pairs)) == [
        (i, j)
        for i in range(300)
        for j in range(bucket_starts[i], i)
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 2048), (2, 20), (3, 2048)])
def test_groups_match_all_pairs_comparison(spark, settings, radius, max_bucket):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    rng, texts = random.Random(9), EDGE_CASE_TEXTS * 2
    for copies in (1, 2, 10, 150):
        words = split_words(prose(rng, 300))
        texts += [
            " ".join([*words[:pos], f"Other{pos}", *words[pos + 1 :]])
            for pos in rng.choices(range(300), k=copies)
        ]
    rng.shuffle(texts)
    fingerprints = [simhash(text) for text in texts]
    rows = by_id(
        near_duplicate_groups(
            documents(spark, texts, fingerprint=texts), 3, radius, max_bucket
        )
    )
    assert [row["fingerprint"] for row in rows] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row["component_id"] for row in rows] == compute_expected_components(
        fingerprints, radius
    )
    assert len({row["component_id"] for row in rows}) < len(set(fingerprints)) - 20


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(10)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    texts = [a, a.replace(" ", "\t"), b, b, c, c, d, None, "", a]
    ids = [5, 4, 7, 7, None, None, 7, 9, 8, None]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, ids, group=["g"] * len(ids))
    )
    expected = [
        (4, texts[1], "g"),
        (7, b, "g"),
        (7, d, "g"),
        (None, c, "g"),
        (8, "", "g"),
    ]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = prose(random.Random(11), 200_000, 10**6)
    assert (
        near_duplicate_groups(documents(spark, [text])).first().fingerprint
        == f"{simhash(text):016x}"
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
