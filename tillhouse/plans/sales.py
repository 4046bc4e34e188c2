"""Reports on receipts, revenue, items, tenders, discounts and taxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.frames import save_table
from tillhouse.jobs.manual import LOCAL_SOURCE
from tillhouse.operators import documents, lines, products, returns, sales, sketches
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.warehouse import open_tables


def receipts(spark: SparkSession, data: str, out: str | None = None) -> DataFrame:
    """Write and return one row per receipt, linked to its base receipt."""
    tables = open_tables(spark, data)
    receipts_df = documents.assemble_receipts(tables.tx_document, tables.tx_item)
    return save_table(receipts_df, out or new_scratch_path(spark, "receipts"))


def base_document_chains(spark: SparkSession, data: str) -> DataFrame:
    """Trace returns and installments through their base documents to the original sale."""
    return documents.resolve_base_chains(open_tables(spark, data).tx_document)


def sales_line_facts(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write and return item lines enriched with receipt closing, card, discount, promotion and employee data."""
    tables = open_tables(spark, data)
    line_facts_df = lines.build_line_facts(
        tables.tx_item, tables.tx_document, tables.tx_other
    )
    return save_table(line_facts_df, out or new_scratch_path(spark, "sales-lines"))


def item_price_history(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write and return the price history per source and item, with one row per constant-price period."""
    return save_table(
        lines.build_price_periods(open_tables(spark, data).tx_item),
        out or new_scratch_path(spark, "price-history"),
    )


def item_catalogue(spark: SparkSession, data: str, out: str | None = None) -> DataFrame:
    """Write and return the product table, which consolidates each product's name variants and barcodes."""
    catalogue_df = products.build_product_catalogue(open_tables(spark, data).tx_item)
    return save_table(catalogue_df, out or new_scratch_path(spark, "products"))


def return_audit(spark: SparkSession, data: str) -> DataFrame:
    """Match returned items to their sales to find refunds with no sale, for unsold items or above the amount paid."""
    tables = open_tables(spark, data)
    return returns.compute_refunds(tables.tx_item, tables.tx_document)


def net_item_sales(spark: SparkSession, data: str) -> DataFrame:
    """Compute quantity and revenue per source, day and item, net of voids and cancelled receipts."""
    tables = open_tables(spark, data)
    return sales.compute_item_sales(tables.tx_item, tables.tx_document)


def revenue_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Roll up revenue, sales count and average receipt value at the chain, shop, source and source-day levels."""
    return sales.rollup_revenue(open_tables(spark, data).tx_document)


def top_items_per_kassa(spark: SparkSession, data: str, limit: int = 10) -> DataFrame:
    """Return each shop's best-selling items with their share of its item revenue."""
    tables = open_tables(spark, data)
    return sales.rank_best_sellers(tables.tx_item, tables.tx_document, limit)


def tender_totals(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily payment totals per source and tender type."""
    return sales.compute_takings_by_tender(open_tables(spark, data).tx_payment)


def discount_totals(spark: SparkSession, data: str) -> DataFrame:
    """Compute the cost of each promotion per source."""
    return sales.compute_promotion_costs(open_tables(spark, data).tx_other)


def vat_by_rate(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily VAT per source and rate. Printers that cannot report a rate are grouped separately."""
    return sales.compute_daily_vat(open_tables(spark, data).tx_other)


def employee_revenue(spark: SparkSession, data: str) -> DataFrame:
    """Return the receipts and revenue attributed to each employee."""
    tables = open_tables(spark, data)
    return sales.attribute_sales_to_employees(tables.tx_other, tables.tx_document)


def marking_code_reuse(spark: SparkSession, data: str) -> DataFrame:
    """Find marking codes resold without a return. Excludes manually loaded days, which duplicate other sources."""
    tables = open_tables(spark, data)
    return sales.find_resold_marking_codes(
        tables.tx_item.where(col("source_folder") != LOCAL_SOURCE), tables.tx_document
    )


def approx_receipt_quantiles(
    spark: SparkSession, data: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of receipt totals per shop and for the whole chain."""
    return sketches.estimate_sale_percentiles(
        open_tables(spark, data).tx_document, percents
    )


def approx_frequent_items(
    spark: SparkSession, data: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent items (heavy hitters) across all registered lines, with approximate counts."""
    return sketches.estimate_frequent_items(open_tables(spark, data).tx_item, min_share)
