"""Market basket analysis: frequent itemset mining over completed sales."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    product,
    size,
    sort_array,
)

from tillhouse.functions.retail import DOCUMENT_KEY, is_sale_close, line_sign
from tillhouse.layouts import ID
from tillhouse.operators.documents import get_completed_lines
from tillhouse.operators.joins import broadcast_if_small, join_skewed_lookup
from tillhouse.operators.lists import explode_head_tail
from tillhouse.scratch import materialize, stash


def get_basket_items(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per completed sale and item with more registrations than voids, with the id of its first line."""
    return (
        get_completed_lines(
            items.where(col("item_identifier").isNotNull()),
            documents,
            closed_by=is_sale_close(),
        )
        .groupBy(*DOCUMENT_KEY, "item_identifier")
        .agg(F.sum(line_sign()).alias("lines"), F.min(ID).alias("first_line"))
        .where(col("lines") > 0)
        .drop("lines")
    )


def find_frequent_item_sets(
    basket_items: DataFrame, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return every itemset of two or more items that meets both ``min_support`` and ``min_baskets``, with its lift.

    Infrequent items are dropped before baskets are collected into arrays. At most (mean basket size / ``min_support``)
    items can be frequent, which bounds the array size regardless of receipt length.
    """
    basket_items = materialize(basket_items.select(*DOCUMENT_KEY, "item_identifier"))
    total_baskets = basket_items.select(DOCUMENT_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    frequent_items = (
        basket_items.groupBy("item_identifier").count().where(col("count") >= min_count)
    )
    frequent_items = broadcast_if_small(materialize(frequent_items))
    distinct_baskets = (
        basket_items.join(frequent_items, "item_identifier", "left_semi")
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list("item_identifier")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    expected_support = product(col("count") / total_baskets)
    return (
        _grow_item_sets(materialize(distinct_baskets), min_count)
        .withColumn("item_identifier", explode("item_set"))
        .join(frequent_items, "item_identifier")
        .groupBy("item_set", size("item_set").cast("long").alias("set_size"), "baskets")
        .agg((col("baskets") / total_baskets / expected_support).alias("lift"))
    )


def _grow_item_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine frequent itemsets level by level, starting each level from the persisted result of the previous one.

    Each row counts the ``baskets`` containing the prefix ``item_set`` and the later ``items``, each of which is a frequent
    extension of that prefix. When one is appended, the rest are pruned to those that follow it in the previous level.
    FP-growth would instead collect each item's baskets in a single task, and overflows the stack on a very large basket.
    """
    levels, extensions = [], None
    baskets = baskets.withColumn("item_set", array().cast("array<string>"))
    while True:
        extended = explode_head_tail(baskets, "items", "item")
        extended = extended.withColumn(
            "item_set", array_append("item_set", col("item"))
        ).drop("item")
        if extensions is not None:
            extended = _prune_infrequent_items(
                extended, F.slice("item_set", 2, len(levels)), extensions
            )
        candidates = extended.withColumn("item", explode("items")).groupBy(
            "item_set", "item"
        )
        frequent = stash(
            candidates.agg(F.sum("baskets").alias("baskets")).where(
                col("baskets") >= min_count
            )
        )
        levels.append(
            frequent.select(
                array_append("item_set", col("item")).alias("item_set"), "baskets"
            )
        )
        if frequent.isEmpty():
            return reduce(DataFrame.union, levels)
        extensions = frequent.groupBy(col("item_set").alias("start")).agg(
            collect_list("item").alias("allowed")
        )
        extensions = broadcast_if_small(extensions)
        remaining = _prune_infrequent_items(
            extended, col("item_set"), extensions
        ).where(size("items") > 1)
        baskets = stash(
            remaining.groupBy("item_set", "items").agg(
                F.sum("baskets").alias("baskets")
            )
        )


def _prune_infrequent_items(
    baskets: DataFrame, prefix: Column, extensions: DataFrame
) -> DataFrame:
    """Filter each row's ``items`` to those that form a frequent itemset with ``prefix``."""
    joined = join_skewed_lookup(
        baskets.withColumn("start", prefix), extensions, ["start"]
    )
    return joined.select(
        "item_set", array_intersect("items", "allowed").alias("items"), "baskets"
    )
