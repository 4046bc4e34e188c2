"""Near-duplicate detection with SimHash (Charikar, 2002). Finds every match within the given Hamming radius.

Fingerprints are deduplicated first, so a group of exact copies costs the same as one document. Two matching
fingerprints agree on at least one of ``radius + 1`` disjoint bit masks, so the bit-sliced comparison only runs within
*buckets* of fingerprints that agree on a mask. Oversized buckets are split recursively on their remaining bits, which
bounds the work per task without missing any matches.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    lpad,
    sequence,
)

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    to_utf8_buffer,
)
from tillhouse.llm.bit_slices import BITS, find_near_pairs
from tillhouse.llm.columns import document_key, temp_column_name
from tillhouse.llm.tasks import (
    Batches,
    Fields,
    map_batches,
    shuffle_cleanup,
    make_text_udf,
)
from tillhouse.llm.words import Words
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import make_broadcast_hint, join_skewed_lookup
from tillhouse.scratch import stash

SHINGLE_WORDS = 3
RADIUS = 2
MAX_BUCKET = 2048
HASH_SEED = 42

_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (its component's lowest id).

    A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces; a shorter text forms a single shingle. A
    fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Null texts and texts with no
    words have fingerprint zero. Fingerprints within Hamming distance ``radius`` are connected.

    Grouping depends only on the text, so ids may be null or duplicated. Empty input produces empty output.
    ``max_bucket`` does not affect the result.
    """
    clustered = _with_groups(docs, col("doc_id"), shingle_words, radius, max_bucket)
    component_ids = clustered.groupBy("group").agg(
        F.min("document").alias("component_id")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return join_skewed_lookup(clustered, component_ids, ["group"]).select(
        col("document").alias("doc_id"),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one row, unchanged, per :func:`near_duplicate_groups` group: the one with the lowest id, nulls last.

    Only the keys of dropped rows are joined to ``docs``, so texts are not shuffled unless there are too many keys to
    broadcast.
    """
    key_col = temp_column_name("document")
    key_counts = (
        _with_groups(docs, document_key(), shingle_words, radius, max_bucket)
        .groupBy("group", "document")
        .count()
    )
    min_keys = key_counts.groupBy("group").agg(F.min("document").alias("first"))
    flagged = join_skewed_lookup(key_counts, min_keys, ["group"]).withColumn(
        "stays", col("document") == col("first")
    )
    duplicate_keys = stash(
        flagged.where("NOT stays OR count > 1").select(
            col("document").alias(key_col), "stays"
        )
    )
    hint = make_broadcast_hint(duplicate_keys)
    keyed_docs = docs.withColumn(key_col, document_key())
    retained_keys = duplicate_keys.where("stays")
    deduplicated = keyed_docs.join(hint(duplicate_keys), key_col, "left_anti")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(hint(retained_keys), key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _with_groups(
    docs: DataFrame, doc_key: Column, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return ``doc_key`` as ``document``, ``fingerprint``, and ``group`` (the component's representative fingerprint)."""
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"shingle_words must be positive, and radius from 0 to {BITS - 1}"
        )
    spark = docs.sparkSession
    simhash_udf = make_text_udf(
        spark,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bits BIGINT",
    )
    with shuffle_cleanup(spark):
        fingerprints = stash(
            docs.select(
                doc_key.alias("document"),
                simhash_udf("text")["bits"].alias("fingerprint"),
            )
        )
        buckets = _build_buckets(
            fingerprints.select("fingerprint").distinct(), radius, max_bucket
        )
        sorted_buckets = buckets.repartition("table", "key").sortWithinPartitions(
            "table", "key", "fingerprint"
        )
        edges = map_batches(
            sorted_buckets, partial(_link_buckets, radius=radius), "a BIGINT, b BIGINT"
        )
        groups = stash(connected_components(edges).toDF("fingerprint", "group"))
    return fingerprints.join(groups, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Fields:
    words = Words(pc.ascii_lower(texts))
    space = pa.scalar(" ", words.all.type)
    empty = pa.scalar("", words.all.type)
    data, word_starts = to_utf8_buffer(
        pc.binary_join_element_wise(words.all, empty, space)
    )
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    text_idx = sizes_to_segment_ids(n_shingles)
    first_word = concat_ranges(sizes_to_offsets(words.counts)[:-1], n_shingles)
    starts = word_starts[first_word]
    stops = word_starts[first_word + lengths[text_idx]] - 1

    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (
            digest(buffer[start:stop], HASH_SEED)
            for start, stop in zip(starts.data, stops.data)
        ),
        "<u8",
        len(starts),
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTES
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {
        "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    }


def _build_buckets(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return the members of all non-singleton buckets. ``table`` identifies a bit mask and ``key`` holds the masked bits."""
    n_blocks, bucket_dfs = radius + 1, []
    # A bucket larger than this is guaranteed to have at least one unmasked bit for each block.
    size_limit = max(max_bucket, 1 << n_blocks)
    masks, first_table, oversized = [0], 0, fingerprints.withColumn("table", lit(0))
    while True:
        masks = [child for mask in masks for child in _refine_mask(mask, n_blocks)]
        first_table = first_table * n_blocks + 1
        child_tables = sequence(
            col("table") * n_blocks + 1, col("table") * n_blocks + n_blocks
        )
        mask = get(
            lit(np.array(masks, np.uint64).view(np.int64)), col("table") - first_table
        )
        exploded = oversized.select("fingerprint", explode(child_tables).alias("table"))
        exploded = exploded.withColumn("key", col("fingerprint").bitwiseAND(mask))
        bucket_sizes = exploded.groupBy("table", "key").count().where(col("count") > 1)
        members = stash(join_skewed_lookup(exploded, bucket_sizes, ["table", "key"]))
        bucket_dfs.append(members.where(col("count") <= size_limit).drop("count"))
        oversized = members.where(col("count") > size_limit)
        if oversized.isEmpty():
            return reduce(DataFrame.union, bucket_dfs)


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``n_blocks`` disjoint blocks and return ``mask`` extended by each one."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _link_buckets(batches: Batches, radius: int) -> Batches:
    """Yield edges for a partition sorted by bucket. Each batch's last bucket is carried over, as it may be incomplete."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        members = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("table", "key", "fingerprint")],
            ]
        )
        last_start = _bucket_starts(members)[-1]
        carryover = members[:, last_start:]
        yield _spanning_links(members[:, :last_start], radius)
    yield _spanning_links(carryover, radius)


def _bucket_starts(members: np.ndarray) -> np.ndarray:
    is_start = is_run_start(members[0]) | is_run_start(members[1])
    return np.flatnonzero(is_start)[np.cumsum(is_start) - 1]


def _spanning_links(members: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return at most one edge per member, pointing to the first member of its connected component within the bucket."""
    fingerprints = members[2]
    root = np.arange(members.shape[1])
    src, dst = find_near_pairs(
        fingerprints.view(np.uint64), _bucket_starts(members), radius
    )
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[root[non_roots]]}
    )
