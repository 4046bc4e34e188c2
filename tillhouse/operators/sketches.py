"""Approximate aggregations using sketches: fixed-size summaries that are built per task and merged losslessly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    weekday,
)

from tillhouse.functions.keys import kassa_code
from tillhouse.functions.retail import AMOUNT_TYPE
from tillhouse.operators.documents import get_sales
from tillhouse.operators.lookups import registrations
from tillhouse.operators.loyalty import explode_card_uses

#: 2^14 HyperLogLog buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
#: A KLL sketch of this size has a rank error below 0.2% and is exact for inputs smaller than this.
QUANTILE_SKETCH_SIZE = 2048
#: With this many counters, the error in any count is at most 0.04% of the total line count.
MAX_TRACKED_ITEMS = 10_000

_AMOUNT_SCALE_FACTOR = 1_000_000


def build_weekly_card_sketches(documents: DataFrame) -> DataFrame:
    """Return the card use count and a HyperLogLog sketch of distinct cards per shop and week."""
    day = col("transaction_date")
    return (
        explode_card_uses(documents)
        .where(day.isNotNull())
        .groupBy(
            kassa_code().alias("kassa_code"),
            date_sub(day, weekday(day)).alias("week_start"),
        )
        .agg(
            count("*").alias("card_uses"),
            hll_sketch_agg("card", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per shop and week, per shop, per week and overall by merging the weekly sketches."""
    return sketches.cube("kassa_code", "week_start").agg(
        F.sum("card_uses").alias("card_uses"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_cards"),
    )


def estimate_sale_percentiles(
    documents: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of sale totals per shop and for the whole chain (null ``kassa_code``).

    Totals are scaled to integer millionths before sketching, so each percentile exactly matches an observed total.
    """
    sketch = kll_sketch_agg_bigint(
        (col("total") * _AMOUNT_SCALE_FACTOR).cast("long"), QUANTILE_SKETCH_SIZE
    )
    quantiles = kll_sketch_get_quantile_bigint(
        col("sketch"), lit([percentile / 100 for percentile in percentiles])
    )
    return (
        get_sales(documents)
        .withColumn("kassa_code", kassa_code())
        .rollup("kassa_code")
        .agg(count("*").alias("sale_count"), sketch.alias("sketch"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
                "percent", "value"
            ),
        )
        .select(
            "kassa_code",
            col("percent").cast("long"),
            "sale_count",
            (col("value").cast("decimal(19,0)") / _AMOUNT_SCALE_FACTOR)
            .cast(AMOUNT_TYPE)
            .alias("total"),
        )
    )


def estimate_frequent_items(items: DataFrame, min_share: float) -> DataFrame:
    """Find the items that make up at least ``min_share`` of all registrations, with approximate counts, in one pass.

    The threshold is set 10% below ``min_share`` so that estimation error does not cause false negatives.
    """
    threshold = 0.9 * min_share
    k = math.ceil(1.25 / threshold)
    top_k = expr(
        f"approx_top_k(item_identifier, {k}, {max(MAX_TRACKED_ITEMS, 40 * k)})"
    )
    return (
        registrations(items)
        .where(col("item_identifier").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("item_identifier", "lines"), "total_lines")
        .where(col("lines") >= threshold * col("total_lines"))
    )
