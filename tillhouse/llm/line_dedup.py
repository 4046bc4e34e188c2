"""Corpus-wide line deduplication: remove lines that match an earlier line exactly or within a small edit distance.

Near-duplicates are found with a deletion-neighbourhood join. A *variant* of a line has ``max_edits`` gaps, each marking
a deleted character or a position where another line may have an extra one. Two lines are within ``max_edits`` edits if
and only if they share a variant. The join key encodes the gap positions, so all lines that share a variant are
near-duplicates of each other. Each line is therefore compared only with the earliest in its group, and no group is
expanded into all pairs. The join runs twice: once on characters and once on words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.expressions import evaluate_once
from tillhouse.llm.arrays import as_strings, code_points, sizes_to_offsets, mix64
from tillhouse.llm.columns import document_key, temp_column_name, with_lookup
from tillhouse.llm.tasks import (
    MIB,
    Batches,
    Fields,
    map_batches,
    shuffle_cleanup,
    make_text_udf,
    text_slices,
)
from tillhouse.llm.words import WORD_PATTERN, hash_words, word_count
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.scratch import stash

#: Minimum word count for word-level matching. One word changes a shorter line's meaning, so only code point edits apply.
MIN_WORDS = 10

_NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
_GAP_SENTINEL = np.uint64(0x110000)
_VARIANTS_PER_BATCH = 200_000

#: Encodes each line as an array of code points or word hashes.
_Encoder = Callable[[pa.Array], Iterable[np.ndarray]]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` edits of an earlier line anywhere in ``docs``.

    Lines are split on LF. An edit inserts, deletes or replaces one code point. A line with at least ``min_words`` words
    is also removed if it is within ``max_edits`` word-level edits of an earlier line, ignoring whitespace differences.
    With ``max_edits=0``, only exact duplicates are removed.

    Lines are ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by line number. An earlier line
    counts as a match even if it is itself removed. Blank lines are never removed. Adds ``n_lines``, the number of
    non-blank lines, and ``n_removed``.

    Every row is returned, even if all its lines are removed. A null text stays null. Rows with the same id and text are
    treated as one document and get the same result. Empty input produces empty output. A candidate line of length n
    generates ``(2n) ** max_edits`` join keys.
    """
    return _rebuild_texts(
        docs,
        _find_retained_lines(docs, max_edits, min_words),
        ["text", "n_lines", "n_removed"],
    )


def without_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = MIN_WORDS,
    min_words_left: int = 0,
) -> DataFrame:
    """Deduplicate lines like :func:`remove_repeated_lines`, but update only ``text`` and add no columns.

    A document is dropped if it has lines removed and fewer than ``min_words_left`` words remain.
    """
    size_col = temp_column_name("size")
    df = _rebuild_texts(
        docs.withColumn(size_col, octet_length("text")),
        _find_retained_lines(docs, max_edits, min_words),
        ["text"],
    )
    is_unchanged = octet_length("text").eqNullSafe(col(size_col))
    rebuilt = df.withColumn("text", evaluate_once(col("text")))
    return rebuilt.where(is_unchanged | (word_count("text") >= min_words_left)).drop(
        size_col
    )


def _find_retained_lines(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the ``line_nos`` of the non-blank lines to keep in each ``document``."""
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must not be negative, and min_words must exceed it")
    texts = docs.select(document_key().alias("document"), "text")
    with shuffle_cleanup(docs.sparkSession):
        first_occurrences = stash(_first_occurrences(texts, max_edits, min_words))
        candidate_locations = _find_anchor_candidates(
            first_occurrences, ["anchors", "word_anchors"], max_edits
        )
        candidates = stash(_lookup_lines(texts, candidate_locations))
        near_duplicates = _find_char_near_duplicates(candidates, max_edits)
        if max_edits:
            near_duplicates = near_duplicates.union(
                _find_word_near_duplicates(candidates, max_edits, min_words)
            )
        retained = first_occurrences.select("place").join(
            near_duplicates, "place", "left_anti"
        )
        return stash(_group_by_document(retained))


def _first_occurrences(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the earliest ``place`` and the anchors of each distinct line. Lines are shuffled as 128-bit hashes.

    A single code point edit affects at most one word of the line with fewer words. When ``max_edits`` is at most 1,
    ``word_anchors`` therefore find both character-level and word-level candidates, and only lines with few words need
    the character-level ``anchors``.
    """
    line = col("line")
    words = col("words")
    n_words = size("words")
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.where(line.rlike(_NOT_WHITE_SPACE)).withColumns(
        {
            "length": F.length(line),
            "words": regexp_extract_all(line, lit(WORD_PATTERN), 0),
        }
    )
    hash_cols = [xxhash64(lit(half), line).alias(half) for half in ("high", "low")]
    anchors = _anchor_hashes(line, col("length"), max_edits, substring)
    occurrence = struct(
        struct("document", "line_no").alias("place"),
        (anchors if max_edits > 1 else when(n_words < min_words, anchors)).alias(
            "anchors"
        ),
        when(
            n_words >= min_words - max_edits,
            _anchor_hashes(words, n_words, max_edits, _safe_slice),
        ).alias("word_anchors"),
    )
    return (
        tokenized.select(*hash_cols, occurrence.alias("occurrence"))
        .groupBy("high", "low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _safe_slice(words: Column, start: Column, count: Column) -> Column:
    """Apply ``slice`` with clamped bounds so that, like ``substring``, it handles very short lines."""
    return F.slice(words, greatest(start, lit(1)), greatest(count, lit(0)))


def _anchor_hashes(
    line: Column, length: Column, max_edits: int, slice_fn: Callable[..., Column]
) -> Column:
    """Return blocking keys (anchors) such that any two lines within ``max_edits`` edits share at least one.

    ``line`` is a string or an array of words. If the shorter line is split into ``max_edits + 1`` segments, at least one
    is unedited and appears in the longer line at a nearby offset (Li et al., Pass-Join, 2011). The hashes of a line's
    own segments come first, followed by those of the substrings that could match a segment of another line.
    """
    n_segments = max_edits + 1
    probes = [
        (length_diff, shift, segment)
        for length_diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(
            max(-segment, length_diff - max_edits + segment),
            min(segment, length_diff + max_edits - segment) + 1,
        )
    ]

    def hash_segment(length_diff: int, shift: int, segment: int) -> Column:
        shorter_len = length.cast("long") - length_diff
        start = floor(shorter_len * segment / n_segments)
        stop = floor(shorter_len * (segment + 1) / n_segments)
        return xxhash64(
            shorter_len, lit(segment), slice_fn(line, start + shift + 1, stop - start)
        )

    sorted_probes = sorted(probes, key=lambda probe: probe[:2] != (0, 0))
    return array_distinct(array(*[hash_segment(*probe) for probe in sorted_probes]))


def _find_anchor_candidates(
    lines: DataFrame, anchor_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the ``place`` of each near-duplicate candidate. No other line can have a matching variant."""
    anchor_arrays = lines.select("place", explode(array(*anchor_cols)).alias("of_kind"))
    anchors = anchor_arrays.select(
        "place", posexplode("of_kind").alias("probe", "anchor")
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("holders"), F.min("probe").alias("first_probe"))
        .where((col("holders") > 1) & (col("first_probe") <= max_edits))
    )
    # Prevent a broadcast join: Spark's size estimate does not account for each line exploding into many anchors.
    return join_skewed_lookup(
        anchors.drop("probe"),
        shared_anchors.select("anchor").hint("merge"),
        ["anchor"],
        "left_semi",
    )


def _group_by_document(locations: DataFrame) -> DataFrame:
    return (
        locations.select("place.*")
        .groupBy("document")
        .agg(collect_set("line_no").alias("line_nos"))
    )


def _lookup_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``line`` at each distinct ``place`` in ``locations``."""
    return (
        texts.join(stash(_group_by_document(locations)), "document")
        .select("document", "line_nos", split("text", "\n").alias("lines"))
        .select("document", "lines", explode("line_nos").alias("line_no"))
        .select(
            struct("document", "line_no").alias("place"),
            get("lines", col("line_no")).alias("line"),
        )
        .distinct()
    )


def _find_char_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` code point edits of an earlier one. Lines must be distinct."""
    anchors = lines.select(
        "place",
        _anchor_hashes(col("line"), F.length("line"), max_edits, substring).alias(
            "anchors"
        ),
    )
    candidates = lines.join(
        _find_anchor_candidates(anchors, ["anchors"], max_edits), "place", "left_semi"
    )
    variants = _generate_variants(candidates, _encode_code_points, max_edits)
    # There are no hot keys here: lines sharing a variant are distinct and can differ only in the characters at its gaps.
    pairs = variants.withColumn(
        "earlier", F.min("place").over(Window.partitionBy("variant"))
    )
    return _verify_candidate_pairs(
        pairs,
        lines,
        lambda later, earlier: is_within_edit_distance(later, earlier, max_edits),
    )


def _find_word_near_duplicates(
    lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the ``place`` of each line of at least ``min_words`` words within ``max_edits`` word edits of an earlier one."""

    def is_near_duplicate(later: str, earlier: str) -> bool:
        words = re.findall(WORD_PATTERN, later)
        return len(words) >= min_words and is_within_edit_distance(
            words, re.findall(WORD_PATTERN, earlier), max_edits
        )

    variants = _generate_variants(
        lines.where(word_count("line") >= min_words - max_edits),
        _encode_word_hashes,
        max_edits,
    )
    # Any word can fill a gap, so templated text creates hot keys, and a window would send all of a key's rows to one task.
    shared_variants = (
        variants.groupBy("variant")
        .agg(F.count("*").alias("holders"), F.min("place").alias("earlier"))
        .where(col("holders") > 1)
    )
    return _verify_candidate_pairs(
        join_skewed_lookup(
            variants, shared_variants.drop("holders").hint("merge"), ["variant"]
        ),
        lines,
        is_near_duplicate,
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, is_near_duplicate: Callable[[str, str], bool]
) -> DataFrame:
    """Return each ``place`` in ``pairs`` whose line follows the one at ``earlier`` and is a confirmed near-duplicate."""

    def verify(later: pa.Array, earlier: pa.Array) -> Fields:
        return {
            "near": list(map(is_near_duplicate, as_strings(later), as_strings(earlier)))
        }

    return (
        stash(
            pairs.where(col("earlier") < col("place"))
            .select("place", "earlier")
            .distinct()
        )
        .join(lines, "place")
        .join(lines.toDF("earlier", "earlier_line"), "earlier")
        .where(
            make_text_udf(lines.sparkSession, verify, "near BOOLEAN")(
                "line", "earlier_line"
            )["near"]
        )
        .select("place")
    )


def _encode_code_points(lines: pa.Array) -> Iterator[np.ndarray]:
    return (code_points(line).astype(np.uint64) for line in as_strings(lines))


def _encode_word_hashes(lines: pa.Array) -> Iterator[np.ndarray]:
    for row_slice in text_slices(lines, MIB):
        word_counts, hashes = hash_words(lines[row_slice])
        yield from np.split(hashes, sizes_to_offsets(word_counts)[1:-1])


def _generate_variants(lines: DataFrame, encode: _Encoder, max_edits: int) -> DataFrame:
    schema = f"place {lines.schema['place'].dataType.simpleString()}, variant BIGINT"
    return map_batches(
        lines, lambda batches: _emit_variants(batches, encode, max_edits), schema
    )


def _emit_variants(batches: Batches, encode: _Encoder, max_edits: int) -> Batches:
    for batch in batches:
        row_ids, keys, n_buffered = [], [], 0
        for row_id, tokens in enumerate(encode(batch["line"])):
            for key_chunk in variant_keys(tokens, max_edits):
                row_ids.append(np.full(len(key_chunk), row_id))
                keys.append(key_chunk)
                n_buffered += len(key_chunk)
                if n_buffered >= _VARIANTS_PER_BATCH:
                    yield from _variant_batches(
                        batch["place"], np.concatenate(row_ids), np.concatenate(keys)
                    )
                    row_ids, keys, n_buffered = [], [], 0
        if n_buffered:
            yield from _variant_batches(
                batch["place"], np.concatenate(row_ids), np.concatenate(keys)
            )


def _variant_batches(
    locations: pa.Array, row_ids: np.ndarray, keys: np.ndarray
) -> Batches:
    for start in range(0, len(keys), _VARIANTS_PER_BATCH):
        chunk = slice(start, start + _VARIANTS_PER_BATCH)
        yield pa.record_batch(
            {
                "place": locations.take(row_ids[chunk]),
                "variant": keys[chunk].view(np.int64),
            }
        )


def variant_keys(
    tokens: np.ndarray, n_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield the hash key of every variant with ``n_gaps`` gaps at or after position ``start``, once per variant.

    A key is the sum of the (position, token) hashes, so prefix sums give the keys for all positions of the last gap at
    once. A token is a code point or a 64-bit word hash.
    """
    if n_gaps > 1:
        for pos in range(start, len(tokens) + 1):
            for n_deleted in range(min(len(tokens) - pos, 1) + 1):
                gapped = np.concatenate(
                    [tokens[:pos], [_GAP_SENTINEL], tokens[pos + n_deleted :]]
                )
                yield from variant_keys(gapped, n_gaps - 1, pos + 1)
        return
    positions = np.arange(1, len(tokens) + 2, dtype=np.uint64) << np.uint64(32)
    prefix_sums, shifted_sums = np.zeros((2, len(positions)), np.uint64)
    np.cumsum(mix64(positions[:-1] ^ tokens), out=prefix_sums[1:])
    if n_gaps == 0:
        yield prefix_sums[-1:]
        return
    np.cumsum(mix64(positions[1:] ^ tokens), out=shifted_sums[1:])
    gap_sums = prefix_sums + mix64(positions ^ _GAP_SENTINEL)
    deletion_keys = gap_sums[:-1] + (prefix_sums[-1] - prefix_sums[1:])
    insertion_keys = gap_sums + (shifted_sums[-1] - shifted_sums)
    yield np.concatenate([deletion_keys[start:], insertion_keys[start:]])


def is_within_edit_distance(
    a: str | list[str], b: str | list[str], max_edits: int
) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. Runs in time linear in the input length."""
    if a == b:
        return True
    if max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return False
    prefix_len = len(os.path.commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _rebuild_texts(
    docs: DataFrame, retained: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Rebuild each text from its retained lines and its blank lines."""
    match_col = temp_column_name("kept")
    lines_col = temp_column_name("lines")
    blank_col = temp_column_name("blank")
    blank_line_nos = transform(
        lines_col, lambda line, line_no: when(~line.rlike(_NOT_WHITE_SPACE), line_no)
    )
    df = with_lookup(docs, document_key(), retained, match_col)
    df = df.withColumn(lines_col, split("text", "\n")).withColumn(
        blank_col, array_compact(blank_line_nos)
    )
    line_nos = coalesce(col(match_col)["line_nos"], array())
    output_lines = transform(
        sort_array(concat(line_nos, blank_col)), lambda line_no: get(lines_col, line_no)
    )
    n_lines = zeroifnull(array_size(lines_col) - array_size(blank_col)).cast("long")
    results = {
        "text": array_join(output_lines, "\n"),
        "n_lines": n_lines,
        "n_removed": n_lines - size(line_nos),
    }
    return df.withColumns({name: results[name] for name in output_cols}).drop(
        match_col, lines_col, blank_col
    )
