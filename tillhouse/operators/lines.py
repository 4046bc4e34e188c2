"""Line-level transformations: enriched item line facts and price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse import record_types as rt
from tillhouse.functions.retail import (
    DOCUMENT_KEY,
    TOTAL_TYPE,
    distinct_card_numbers,
    has_type,
    in_document,
    is_sales_operation,
    transaction_timestamp,
    sum_where,
)
from tillhouse.layouts import ID
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.operators.ordered import with_preceding_max, with_running_sum
from tillhouse.scratch import materialize

_PROMOTION_TYPES = [rt.SPECIAL_PRICE, *rt.LINE_DISCOUNTS]
_ITEM_KEY = ["source_folder", "item_identifier"]


def build_line_facts(
    items: DataFrame, documents: DataFrame, detail_records: DataFrame
) -> DataFrame:
    """Return the registrations and voids of closed, uncancelled documents, enriched with closing and line details."""
    closing_struct = struct(
        transaction_timestamp().alias("closed_at"),
        coalesce(sort_array(distinct_card_numbers()), array()).alias("cards"),
    )
    closings = (
        documents.where(in_document() & has_type(rt.CLOSING, rt.CANCELLATION))
        .groupBy(DOCUMENT_KEY)
        .agg(
            _last_value_of_type(rt.CLOSING, closing_struct).alias("closing"),
            bool_or(has_type(rt.CANCELLATION)).alias("cancelled"),
        )
        .where(~col("cancelled"))
    )
    lines = join_skewed_lookup(
        items.where(has_type(*rt.ITEM_LINES)), closings, DOCUMENT_KEY
    ).withColumn("line", _registration_id())
    return join_skewed_lookup(
        lines,
        _get_line_details(items, detail_records),
        ["source_folder", "line"],
        "left",
    ).select(
        "source_folder",
        ID,
        "transaction_type",
        *DOCUMENT_KEY[1:],
        "operation_type",
        "item_identifier",
        "quantity",
        "position_total_amount",
        "closing.*",
        "special_price",
        "credited_employee",
        zeroifnull("line_discount").cast(TOTAL_TYPE).alias("line_discount"),
        coalesce("promotion_codes", array()).alias("promotion_codes"),
    )


def _get_line_details(items: DataFrame, detail_records: DataFrame) -> DataFrame:
    """Aggregate special prices, discounts and employees by ``line``, the last preceding registration in the document."""
    registrations = items.where(has_type(*rt.REGISTRATIONS)).select(
        *DOCUMENT_KEY, ID, "transaction_type"
    )
    details = detail_records.where(
        has_type(*_PROMOTION_TYPES, rt.EMPLOYEE_ON_LINE)
    ).select(
        *registrations.columns,
        "special_price",
        "employee_code",
        "discount_amount_base",
        "promotion_code",
    )
    combined_records = materialize(
        details.unionByName(registrations, allowMissingColumns=True).where(
            in_document()
        )
    )
    return (
        with_preceding_max(
            combined_records,
            DOCUMENT_KEY,
            [ID, has_type(*rt.REGISTRATIONS)],
            "line",
            _registration_id(),
        )
        .where(~has_type(*rt.REGISTRATIONS))
        .groupBy("source_folder", "line")
        .agg(
            _last_value_of_type(rt.SPECIAL_PRICE, col("special_price")).alias(
                "special_price"
            ),
            _last_value_of_type(rt.EMPLOYEE_ON_LINE, col("employee_code")).alias(
                "credited_employee"
            ),
            sum_where(has_type(*rt.LINE_DISCOUNTS), col("discount_amount_base")).alias(
                "line_discount"
            ),
            sort_array(
                collect_set(when(has_type(*_PROMOTION_TYPES), col("promotion_code")))
            ).alias("promotion_codes"),
        )
    )


def _registration_id() -> Column:
    return when(has_type(*rt.REGISTRATIONS), col(ID))


def _last_value_of_type(record_type: int, value: Column) -> Column:
    return max_by(value, when(has_type(record_type), col(ID)))


def build_price_periods(items: DataFrame) -> DataFrame:
    """Group consecutive catalogue sales at the same price into validity periods per source and item (SCD Type 2)."""
    price = col("price_without_discounts")
    order_by = ["sold_at", ID]
    catalogue_sales = items.where(
        has_type(rt.CATALOGUE_REGISTRATION) & is_sales_operation() & (price > 0)
    )
    lines = materialize(
        catalogue_sales.select(
            *_ITEM_KEY,
            transaction_timestamp().alias("sold_at"),
            ID,
            price.alias("price"),
        ).dropna()
    )
    lines_with_previous = materialize(
        with_preceding_max(
            lines, _ITEM_KEY, order_by, "earlier", struct(*order_by, "price")
        )
    )
    is_period_start = ~col("price").eqNullSafe(col("earlier.price"))
    periods = materialize(
        with_running_sum(
            lines_with_previous,
            _ITEM_KEY,
            order_by,
            "period_no",
            is_period_start.cast("long"),
        )
        .groupBy(*_ITEM_KEY, "period_no", "price")
        .agg(
            F.max(when(is_period_start, col("earlier.price"))).alias("previous_price"),
            F.min("sold_at").alias("valid_from"),
            count("*").alias("registrations"),
        )
    )
    period_ends = periods.select(
        *_ITEM_KEY,
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, [*_ITEM_KEY, "period_no"], "left").select(
        *periods.columns[:-1], "valid_to", "registrations"
    )
