"""Pair each document with its neighbour in id order, such as consecutive versions or pages of a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    first,
    lead,
    posexplode,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordered import with_slice
from tillhouse.scratch import stash

DOCUMENTS_PER_SLICE = 4000


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next row by descending id (nulls last).

    The last row wraps around to the first, and ties on id are broken by a hash of the text. Rows are range-partitioned
    into slices, and the first row of each slice is replicated to the end of the preceding slice (marked ``is_guest``),
    so the texts are shuffled only once and each task processes only its own slices.
    """
    sort_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    sliced = with_slice(
        docs.withColumn("place", sort_key),
        ["place.doc_id", "place.text_hash"],
        DOCUMENTS_PER_SLICE,
    )
    slice_order = Window.orderBy("slice")
    target_slice = coalesce(
        lead("slice").over(slice_order), first("slice").over(slice_order)
    )
    boundaries = stash(
        sliced.groupBy("slice")
        .agg(F.max("place").alias("place"))
        .select("place", target_slice.alias("host"))
    )
    replicated = sliced.join(broadcast_if_small(boundaries), "place", "left").select(
        "doc_id",
        "text",
        "place",
        posexplode(array("slice", "host")).alias("is_guest", "slice"),
    )
    slice_window = Window.partitionBy("slice").orderBy("is_guest", desc("place"))
    paired = replicated.where(col("slice").isNotNull()).withColumn(
        "next_text", lead("text").over(slice_window)
    )
    return paired.where(col("is_guest") == 0).select("doc_id", "text", "next_text")
