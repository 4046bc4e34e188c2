from __future__ import annotations

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, prose, split_words
from tillhouse.llm.line_dedup import (
    remove_repeated_lines,
    is_within_edit_distance,
    without_repeated_lines,
)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_dedup_lines(
    texts: list[str | None], max_edits: int
) -> list[str | None]:
    seen_lines, results = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            candidates = (
                other
                for other in seen_lines
                if abs(len(other) - len(line)) <= max_edits
            )
            if not split_words(line) or all(
                levenshtein(line, other) > max_edits for other in candidates
            ):
                retained_lines.append(line)
            if split_words(line):
                seen_lines.add(line)
        results.append(None if text is None else "\n".join(retained_lines))
    return results


def mutate_line(rng: random.Random, line: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_similarity_join_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    originals = ["".join(rng.choices("abé c", k=rng.randint(1, 16))) for _ in range(40)]
    texts = [
        "\n".join(
            mutate_line(rng, rng.choice(originals)) for _ in range(rng.randint(1, 8))
        )
        for _ in range(90)
    ]
    texts += EDGE_CASE_TEXTS
    rows = by_id(
        remove_repeated_lines(
            documents(spark, texts[::-1], ids=range(len(texts), 0, -1)), edits
        )
    )
    assert [row["text"] for row in rows] == brute_force_dedup_lines(texts, edits)
    for row, text in zip(rows, texts):
        n_before, n_after = (
            sum(bool(split_words(line)) for line in (t or "").split("\n"))
            for t in (text, row["text"])
        )
        assert (row["n_lines"], row["n_removed"]) == (n_before, n_before - n_after)


def test_long_line_within_one_word_edit_is_duplicate(spark):
    line = "the morning train to the coast leaves from platform seven on weekdays"
    duplicates = [
        line.replace("seven", "twelve"),
        f"often {line}",
        line.replace("morning ", ""),
        line.replace(" ", "\t"),
    ]
    distinct_lines = [
        line.replace("morning", "evening").replace("coast", "hills"),
        "platform seven",
        "platform twelve",
    ]
    docs = documents(spark, [line, *duplicates, *distinct_lines])
    for dedup_fn in (remove_repeated_lines, without_repeated_lines):
        assert [row["text"] for row in by_id(dedup_fn(docs))] == [
            line,
            *[""] * len(duplicates),
            *distinct_lines,
        ]
    assert [
        row["doc_id"]
        for row in by_id(without_repeated_lines(docs, min_words=2, min_words_left=3))
    ] == [0, 5, 6]


@pytest.mark.parametrize("edits", [1, 2])
def test_word_and_code_point_joins_match_brute_force(spark, edits):
    rng = random.Random(edits)
    # Synthetic test data: random words, deliberately corrupted.
    originals = [
        split_words(prose(rng, size, 5000))
        for size in (7, 8, 9, 9, 10, 10, 11, 12, 13, 20)
    ]
    lines = []
    for _ in range(110):
        words = list(rng.choice(originals))
        for _ in range(rng.randrange(edits + 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(2)] = split_words(
                prose(rng, rng.randrange(2), 5000)
            )
        line = " ".join(words)
        for _ in range(rng.randrange(edits + 1)):
            pos = rng.choice(
                [
                    rng.randint(0, len(line)),
                    line.rfind(" ", 0, rng.randint(len(line) // 2, len(line))),
                ]
            )
            line = (
                line[:pos] + rng.choice(["", " ", "é"]) + line[pos + rng.randrange(2) :]
            )
        lines.append(line)

    def is_near_duplicate(line: str, other: str) -> bool:
        word_distance = levenshtein(split_words(line), split_words(other))
        is_word_match = len(split_words(line)) >= 10 and word_distance <= edits
        return is_word_match or (
            word_distance <= 2 * edits and levenshtein(line, other) <= edits
        )

    expected = [
        "" if any(is_near_duplicate(line, other) for other in lines[:i]) else line
        for i, line in enumerate(lines)
    ]
    assert [
        row["text"]
        for row in by_id(remove_repeated_lines(documents(spark, lines), edits))
    ] == expected


def test_bounded_edit_distance_matches_levenshtein():
    rng = random.Random(5)
    for _ in range(2000):
        a = "".join(rng.choices("ab", k=rng.randrange(8)))
        b, edits = mutate_line(rng, a), rng.randrange(3)
        assert is_within_edit_distance(a, b, edits) == (levenshtein(a, b) <= edits)


def test_handles_long_lines_edge_case_ids_and_column_name_collisions(spark):
    line = " ".join(split_words(prose(random.Random(6), 30_000)))
    edited_line = f"{line[:90_000]}?{line[90_001:]}"
    texts = [
        line,
        f"{edited_line}\nown",
        "twice over",
        "twice over",
        "a tie\nleft",
        "a tie\nright",
        "own",
    ]
    docs = documents(
        spark,
        texts,
        ids=[-1, 2, 3, 3, 4, 4, None],
        document=list("abcdefg"),
        n_lines=list("abcdefg"),
    )
    result_df = without_repeated_lines(docs)
    text_by_doc = {
        row.document: row.text
        for row in result_df.where("document = n_lines").collect()
    }
    assert result_df.columns == docs.columns
    assert [text_by_doc[name] for name in "abcdg"] == [
        line,
        "own",
        "twice over",
        "twice over",
        "",
    ]
    assert (text_by_doc["e"], text_by_doc["f"]) in [
        ("a tie\nleft", "right"),
        ("left", "a tie\nright"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
