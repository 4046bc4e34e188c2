"""Product catalogue derived from receipt lines, since the tills do not export a product table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    when,
)

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.operators.lookups import registrations
from tillhouse.scratch import stash

_PRODUCT_ATTRIBUTES = [
    "item_identifier",
    "registration_barcode",
    "article_sku",
    "source_folder",
]


def build_product_catalogue(items: DataFrame) -> DataFrame:
    """Return one row per product with its spellings, barcodes, most frequent identifier and SKU, and source count.

    Identifiers resolve to the same product if they match after trimming and lowercasing, or share a barcode. Matching
    is transitive. A line without an identifier is assigned to the product with its barcode, if there is one.
    """
    # Unpivot and count by attribute value first, so that a product's lines are never collected in a single task.
    product_lines = _with_product(registrations(items))
    unpivoted = product_lines.unpivot(
        ["product", "lines", "first", "last"], _PRODUCT_ATTRIBUTES, "facet", "value"
    )
    value_counts = (
        unpivoted.dropna(subset="value")
        .groupBy("product", "facet", "value")
        .agg(*_summary_aggregates())
    )

    def when_attribute(attribute: str, value: Column) -> Column:
        return when(col("facet") == attribute, value)

    def collect_values(attribute: str) -> Column:
        return sort_array(collect_list(when_attribute(attribute, col("value"))))

    def most_frequent(attribute: str) -> Column:
        return F.min(when_attribute(attribute, struct(-col("lines"), "value")))[
            "value"
        ].alias(attribute)

    return (
        value_counts.groupBy("product")
        .agg(
            most_frequent("item_identifier"),
            collect_values("item_identifier").alias("spellings"),
            collect_values("registration_barcode").alias("barcodes"),
            most_frequent("article_sku"),
            F.sum(when_attribute("source_folder", col("lines"))).alias("registrations"),
            count(when_attribute("source_folder", col("value"))).alias("sources"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
        .drop("product")
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("lines").alias("lines"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _with_product(lines: DataFrame) -> DataFrame:
    """Aggregate lines by their product attributes and add the resolved ``product`` key."""
    day = col("transaction_date")
    aggregated = stash(
        lines.withColumns({"lines": lit(1), "first": day, "last": day})
        .groupBy(_PRODUCT_ATTRIBUTES)
        .agg(*_summary_aggregates())
    )
    name_node = concat(lit("name "), lower(trim("item_identifier")))
    barcode_node = concat(lit("barcode "), "registration_barcode")
    components = stash(
        connected_components(
            aggregated.select(name_node.alias("a"), barcode_node.alias("b"))
        )
    )
    joined = join_skewed_lookup(
        aggregated.withColumn("node", coalesce(name_node, barcode_node)),
        components,
        ["node"],
        "left",
    )
    return joined.withColumn("product", coalesce("component", name_node)).dropna(
        subset="product"
    )
