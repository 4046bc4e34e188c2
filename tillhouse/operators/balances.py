"""Reconciliation checks for amounts that the cash registers record twice.

Each check unions its tables and aggregates once instead of joining them. This needs a single shuffle, and an oversized
document is partially aggregated on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from tillhouse import record_types as rt
from tillhouse.functions.expressions import all_matching_labels, first_matching_label
from tillhouse.functions.retail import (
    DOCUMENT_KEY,
    TOTAL_TYPE,
    amount_or_zero,
    document_total,
    has_type,
    in_document,
    is_sale_close,
    sum_where,
)
from tillhouse.layouts import ID
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.operators.ordered import with_preceding_max
from tillhouse.operators.sales import TENDER_CODES
from tillhouse.scratch import materialize

#: Per amount column, maps the record type of an original amount to the type that distributes it over lines or groups.
DISTRIBUTIONS = {
    "discount_amount_base": {35: 85, 37: 87},
    "payment_amount": {32: 82, 33: 83},
    "prepayment_amount": {34: 84},
    "customer_amount_base_currency": {36: 86, 40: 43},
}


def _select_amounts(
    df: DataFrame, condition: Column, value: Column, *extra_cols: Column
) -> DataFrame:
    """Select the rows that match ``condition`` and belong to a document, projected to the common schema for the union."""
    return df.where(condition & in_document()).select(
        *DOCUMENT_KEY, ID, "transaction_type", value.alias("value"), *extra_cols
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _sum_for_types(*codes: int) -> Column:
    """Sum ``value`` over the given record types, returning null if no rows match."""
    return F.sum(when(has_type(*codes), col("value")))


def reconcile_print_groups(
    documents: DataFrame, items: DataFrame, others: DataFrame
) -> DataFrame:
    """Compare the declared total with the item line and tax line sums, per closed receipt and print group."""

    def as_group(column: str) -> Column:
        return zeroifnull(column).alias("print_group")

    totals = (
        _union_all(
            _select_amounts(
                documents,
                has_type(rt.PRINT_GROUP_CLOSING),
                document_total(),
                as_group("document_print_group_code"),
            ),
            _select_amounts(
                items,
                has_type(*rt.ITEM_LINES),
                amount_or_zero("position_total_amount"),
                as_group("print_group_code"),
            ),
            _select_amounts(
                others,
                has_type(*rt.LINE_TAXES),
                amount_or_zero("total_amount_base_with_discounts"),
                as_group("print_group_code"),
            ),
        )
        .groupBy(*DOCUMENT_KEY, "print_group")
        .agg(
            _sum_for_types(rt.PRINT_GROUP_CLOSING).alias("declared_total"),
            _sum_for_types(*rt.ITEM_LINES).alias("item_total"),
            _sum_for_types(*rt.LINE_TAXES).alias("taxed_total"),
        )
    )
    closed_documents = (
        documents.where(has_type(rt.CLOSING)).select(DOCUMENT_KEY).distinct()
    )
    declared_total = col("declared_total")
    item_total = col("item_total")
    status = first_matching_label(
        {
            "undeclared": declared_total.isNull(),
            "no_items": item_total.isNull(),
            "mismatch": (item_total != declared_total)
            | (col("taxed_total") != declared_total),
        },
        otherwise="ok",
    )
    return join_skewed_lookup(totals, closed_documents, DOCUMENT_KEY).withColumn(
        "status", status
    )


def find_unbalanced_sales(
    items: DataFrame, documents: DataFrame, payments: DataFrame, others: DataFrame
) -> DataFrame:
    """Find sales whose total does not match their item lines, their payments or the fiscal printer total."""
    total = col("total")
    problems = all_matching_labels(
        {
            "items": col("item_total") != total,
            "payments": col("paid_total") != total,
            "printer": col("printed_total") != total,
            "not_printed": col("printed_total").isNull(),
        }
    )
    return (
        _union_all(
            _select_amounts(
                items, has_type(*rt.ITEM_LINES), amount_or_zero("position_total_amount")
            ),
            _select_amounts(
                documents,
                is_sale_close() | has_type(rt.PRINTER_CLOSING),
                document_total(),
            ),
            _select_amounts(
                payments,
                has_type(*rt.PAYMENTS),
                amount_or_zero("customer_amount_base_currency"),
            ),
            _select_amounts(
                others, has_type(rt.PREPAYMENT), amount_or_zero("prepayment_amount")
            ),
        )
        .groupBy(DOCUMENT_KEY)
        .agg(
            max_by("value", when(has_type(rt.CLOSING), col(ID))).alias("total"),
            _sum_for_types(*rt.ITEM_LINES).alias("item_total"),
            sum_where(has_type(*rt.PAYMENTS, rt.PREPAYMENT), col("value")).alias(
                "paid_total"
            ),
            _sum_for_types(rt.PRINTER_CLOSING).alias("printed_total"),
            bool_or(has_type(*rt.REGISTRATIONS)).alias("has_items"),
        )
        .withColumn("problems", problems)
        .where(total.isNotNull() & col("has_items") & (size("problems") > 0))
        .drop("has_items")
    )


def find_unbalanced_distributions(payments: DataFrame, others: DataFrame) -> DataFrame:
    """Find the discounts and payments in each document whose distributed amounts do not sum to the original amount."""

    def select_distribution_amounts(df: DataFrame) -> DataFrame:
        column_codes = {
            column: [*pairs, *pairs.values()]
            for column, pairs in DISTRIBUTIONS.items()
            if column in df.columns
        }
        value = coalesce(
            *[
                when(has_type(*codes), amount_or_zero(column))
                for column, codes in column_codes.items()
            ]
        )
        return _select_amounts(
            df,
            has_type(*[code for codes in column_codes.values() for code in codes]),
            value,
        )

    type_pairs = {
        original: distributed
        for by_type in DISTRIBUTIONS.values()
        for original, distributed in by_type.items()
    }
    original_type = coalesce(
        *[when(has_type(*pair), pair[0]) for pair in type_pairs.items()]
    ).cast("long")
    return (
        _union_all(
            select_distribution_amounts(payments), select_distribution_amounts(others)
        )
        .groupBy(*DOCUMENT_KEY, original_type.alias("original_type"))
        .agg(
            sum_where(has_type(*type_pairs), col("value")).alias("original_amount"),
            sum_where(~has_type(*type_pairs), col("value")).alias("distributed_amount"),
        )
        .withColumn(
            "difference",
            (col("original_amount") - col("distributed_amount")).cast(TOTAL_TYPE),
        )
        .where(col("difference") != 0)
    )


def reconcile_shift_totals(others: DataFrame) -> DataFrame:
    """Compare the software's closing totals with the fiscal device's per shift, and sum the cash paid in and out."""

    def get_latest_amount(record_type: int, column: str) -> Column:
        return max_by(amount_or_zero(column), when(has_type(record_type), col(ID)))

    no_software = col("software_revenue").isNull()
    no_fiscal = col("fiscal_revenue").isNull()
    status = first_matching_label(
        {
            "not_closed": no_software & no_fiscal,
            "no_fiscal_report": no_fiscal,
            "no_software_close": no_software,
            "mismatch": (col("software_revenue") != col("fiscal_revenue"))
            | (col("software_income") != col("fiscal_income")),
        },
        otherwise="ok",
    )
    shift_key = ["source_folder", "cash_register_code", "shift_number"]
    return (
        others.where(
            has_type(
                rt.CASH_IN,
                rt.CASH_OUT,
                rt.SHIFT_OPENING,
                rt.SHIFT_CLOSING,
                rt.FISCAL_REPORT,
            )
        )
        .dropna(subset=shift_key)
        .groupBy(shift_key)
        .agg(
            get_latest_amount(rt.SHIFT_CLOSING, "shift_revenue").alias(
                "software_revenue"
            ),
            get_latest_amount(rt.FISCAL_REPORT, "shift_revenue").alias(
                "fiscal_revenue"
            ),
            get_latest_amount(rt.SHIFT_CLOSING, "shift_income_total").alias(
                "software_income"
            ),
            get_latest_amount(rt.FISCAL_REPORT, "shift_income_total").alias(
                "fiscal_income"
            ),
            sum_where(has_type(rt.CASH_IN), F.abs("amount_base")).alias("cash_in"),
            sum_where(has_type(rt.CASH_OUT), F.abs("amount_base")).alias("cash_out"),
        )
        .withColumn("status", status)
    )


def reconcile_drawer_movements(others: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the change in drawer balance with the recorded cash flow between a register's consecutive interim reports.

    Each record is tagged with its preceding report, so intervals can be aggregated with a group-by instead of a range join.
    """
    register_key = ["source_folder", "cash_register_code"]
    abs_amount = F.abs(amount_or_zero("amount_base"))
    cash_amount = when(
        col("payment_type_operation") == TENDER_CODES["cash"],
        amount_or_zero("customer_amount_base_currency"),
    )
    drawer_events = others.where(
        has_type(rt.INTERIM_REPORT, rt.CASH_IN, rt.CASH_OUT)
    ).select(
        *register_key,
        ID,
        when(has_type(rt.INTERIM_REPORT), amount_or_zero("cash_in_drawer")).alias(
            "drawer"
        ),
        when(has_type(rt.CASH_IN), abs_amount)
        .when(has_type(rt.CASH_OUT), -abs_amount)
        .alias("flow"),
    )
    payment_events = payments.where(has_type(rt.FISCAL_PAYMENT)).select(
        *register_key,
        ID,
        (zeroifnull(cash_amount) - amount_or_zero("cash_out_amount")).alias("flow"),
    )
    is_report = col("drawer").isNotNull()
    events = materialize(
        drawer_events.unionByName(payment_events, allowMissingColumns=True).where(
            col("cash_register_code").isNotNull() & (is_report | (col("flow") != 0))
        )
    )
    report = when(is_report, struct(ID, "drawer"))
    # A report sorts before a record with the same id, and that record is excluded from both adjacent intervals.
    tagged = with_preceding_max(
        events, register_key, [ID, ~is_report], "opening", report
    )
    drawer_change = col("closing.drawer") - col("opening.drawer")
    return (
        tagged.where(col("opening").isNotNull())
        .groupBy(*register_key, "opening")
        .agg(
            struct(F.max(report[ID]).alias(ID), F.max("drawer").alias("drawer")).alias(
                "closing"
            ),
            sum_where(col(ID) > col("opening")[ID], col("flow")).alias("cash_flow"),
        )
        .where(col("closing.drawer").isNotNull())
        .select(
            "source_folder",
            col("closing")[ID].alias(ID),
            "cash_register_code",
            col("opening")[ID].alias("previous_id"),
            drawer_change.cast(TOTAL_TYPE).alias("drawer_change"),
            "cash_flow",
            (drawer_change - col("cash_flow")).cast(TOTAL_TYPE).alias("unexplained"),
        )
    )
