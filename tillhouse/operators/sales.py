"""Sales aggregations: revenue, items, tenders, discounts and taxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse import record_types as rt
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.keys import kassa_code
from tillhouse.functions.retail import (
    DOCUMENT_KEY,
    TOTAL_TYPE,
    amount_or_zero,
    has_type,
    is_sales_operation,
    line_sign,
    sum_where,
)
from tillhouse.operators.documents import (
    get_completed_lines,
    get_latest_sales,
    get_sales,
)
from tillhouse.operators.joins import join_skewed_lookup

SOURCE_DAY_KEY = ["source_folder", "transaction_date"]

#: Payment method codes used by the tills.
TENDER_CODES = {
    "cash": 0,
    "card": 1,
    "prepayment": 3,
    "gift_internal": 6,
    "custom": 7,
    "gift_external": 8,
    "card_cash_out": 9,
}
#: Maps each VAT rate to its amount column.
VAT_RATE_COLUMNS = {
    "0": "vat_0_amount",
    "10": "vat_10_amount",
    "20": "vat_20_amount",
    "none": "no_vat_amount",
    "10/110": "vat_10_110_amount",
    "20/120": "vat_20_120_amount",
}
#: Sentinel value that a fiscal printer writes for a rate it cannot report.
VAT_UNSUPPORTED = -1


def compute_item_sales(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute quantity and revenue per source, day and item, net of voids and cancelled receipts.

    Void amounts are already negated, but the sign of void quantities varies between tills.
    """
    is_void = has_type(*rt.VOIDS)
    quantity = when(is_void, -F.abs(amount_or_zero("quantity"))).otherwise(
        amount_or_zero("quantity")
    )
    return (
        get_completed_lines(items.where(is_sales_operation()), documents)
        .groupBy(*SOURCE_DAY_KEY, "item_identifier")
        .agg(
            count_if(~is_void).alias("registrations"),
            count_if(is_void).alias("voids"),
            F.sum(quantity).alias("net_quantity"),
            F.sum(amount_or_zero("position_total_amount")).alias("net_amount"),
        )
    )


def compute_daily_revenue(documents: DataFrame) -> DataFrame:
    """Compute the sale count and revenue per source and day."""
    return (
        get_sales(documents)
        .groupBy(SOURCE_DAY_KEY)
        .agg(count("*").alias("sale_count"), F.sum("total").alias("revenue"))
    )


def rollup_revenue(documents: DataFrame) -> DataFrame:
    """Roll up sale count, revenue and average sale at the source-day, source, shop and chain levels."""
    hierarchy = ["kassa_code", *SOURCE_DAY_KEY]
    level_conditions = {
        level: grouping(column) == 1
        for level, column in zip(["chain", "kassa", "source"], hierarchy)
    }
    # Pre-aggregate by day so that the rollup's 4x row expansion does not apply to the large table.
    return (
        compute_daily_revenue(documents)
        .withColumn("kassa_code", kassa_code())
        .rollup(*hierarchy)
        .agg(
            first_matching_label(level_conditions, otherwise="day").alias("level"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
        .select("level", *hierarchy, "sale_count", "revenue")
        .withColumn("average_sale", col("revenue").cast("double") / col("sale_count"))
    )


def rank_best_sellers(items: DataFrame, documents: DataFrame, limit: int) -> DataFrame:
    """Return each shop's top ``limit`` items by net revenue, with their share of its total positive item revenue."""
    per_item = (
        get_completed_lines(
            items.where(is_sales_operation() & col("item_identifier").isNotNull()),
            documents,
        )
        .groupBy(kassa_code().alias("kassa_code"), "item_identifier")
        .agg(F.sum(amount_or_zero("position_total_amount")).alias("net_amount"))
        .where(col("net_amount") > 0)
    )
    shop_totals = per_item.groupBy("kassa_code").agg(
        F.sum("net_amount").cast("double").alias("kassa_total")
    )
    rank_window = Window.partitionBy("kassa_code").orderBy(
        desc("net_amount"), "item_identifier"
    )
    # Spark applies the rank limit before the shuffle, so no single task receives all of a shop's items.
    top_items = per_item.withColumn("position", row_number().over(rank_window)).where(
        col("position") <= limit
    )
    return top_items.join(shop_totals, "kassa_code").select(
        "kassa_code",
        col("position").cast("long"),
        "item_identifier",
        "net_amount",
        (col("net_amount") / col("kassa_total")).alias("share"),
        (F.sum("net_amount").over(rank_window) / col("kassa_total")).alias(
            "running_share"
        ),
    )


def compute_takings_by_tender(payments: DataFrame) -> DataFrame:
    """Sum takings per source and day by payment method. Change given and returns are negative and reduce the totals."""
    paid = amount_or_zero("customer_amount_base_currency")
    tender = col("payment_type_operation")
    return (
        payments.where(has_type(*rt.PAYMENTS))
        .groupBy(SOURCE_DAY_KEY)
        .agg(
            *[
                sum_where(tender == code, paid).alias(name)
                for name, code in TENDER_CODES.items()
            ],
            sum_where(~tender.isin(*TENDER_CODES.values()), paid).alias("other_tender"),
            F.sum(paid).alias("total"),
            count("*").alias("payments"),
        )
    )


def compute_promotion_costs(other_records: DataFrame) -> DataFrame:
    """Compute each promotion's cost per source, excluding per-line discount allocations to avoid double counting."""
    discount = amount_or_zero("discount_amount_base")
    return (
        other_records.where(
            has_type(
                rt.SPECIAL_PRICE, *rt.LINE_DISCOUNTS, *rt.RECEIPT_DISCOUNTS, rt.ROUNDING
            )
        )
        .groupBy("source_folder", "promotion_code")
        .agg(
            sum_where(has_type(*rt.LINE_DISCOUNTS), discount).alias("line_discount"),
            sum_where(has_type(*rt.RECEIPT_DISCOUNTS), discount).alias(
                "receipt_discount"
            ),
            sum_where(has_type(rt.ROUNDING), discount).alias("rounding"),
            sum_where(~has_type(rt.SPECIAL_PRICE), discount).alias("total_discount"),
            count_if(has_type(rt.SPECIAL_PRICE)).alias("special_prices"),
            count_distinct("cash_register_code", "document_number").alias("documents"),
        )
    )


def compute_daily_vat(other_records: DataFrame) -> DataFrame:
    """Compute VAT per source, day and rate, with counts of the receipts that could and could not report it."""
    rate_aggregates = [
        struct(
            lit(rate).alias("rate"),
            F.sum(
                when(amount_or_zero(column) != VAT_UNSUPPORTED, amount_or_zero(column))
            ).alias("amount"),
            count_if(amount_or_zero(column) != VAT_UNSUPPORTED).alias("reported"),
            count_if(amount_or_zero(column) == VAT_UNSUPPORTED).alias("unsupported"),
        )
        for rate, column in VAT_RATE_COLUMNS.items()
    ]
    per_day = (
        other_records.where(has_type(rt.VAT))
        .groupBy(SOURCE_DAY_KEY)
        .agg(array(*rate_aggregates).alias("rates"))
    )
    return per_day.select(*SOURCE_DAY_KEY, inline("rates"))


def attribute_sales_to_employees(
    other_records: DataFrame, documents: DataFrame
) -> DataFrame:
    """Aggregate receipts and revenue per employee. Each employee on a shared receipt is credited with the full total."""
    attributions = (
        other_records.where(
            has_type(rt.EMPLOYEE_ON_DOCUMENT, rt.EMPLOYEE_ON_LINE)
            & col("employee_code").isNotNull()
        )
        .groupBy(*DOCUMENT_KEY, "employee_code")
        .agg(count_if(has_type(rt.EMPLOYEE_ON_LINE)).alias("lines"))
    )
    return (
        join_skewed_lookup(attributions, get_latest_sales(documents), DOCUMENT_KEY)
        .groupBy("source_folder", "employee_code")
        .agg(
            count("*").alias("documents"),
            F.sum("lines").alias("credited_lines"),
            F.sum("total").alias("revenue"),
        )
    )


def find_resold_marking_codes(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return marking codes whose sales exceed their returns by at least two. Each code identifies one physical unit."""
    return (
        get_completed_lines(items.where(col("marking_code").isNotNull()), documents)
        .groupBy("marking_code")
        .agg(
            F.sum(when(is_sales_operation(), line_sign()).otherwise(0)).alias("sold"),
            F.sum(when(is_sales_operation(), 0).otherwise(line_sign())).alias(
                "returned"
            ),
            count_distinct("source_folder").alias("sources"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .where(col("sold") - col("returned") >= 2)
    )
