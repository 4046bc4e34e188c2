"""Reconciliation of returns against their original (base) sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from tillhouse import record_types as rt
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.retail import (
    DOCUMENT_KEY,
    TOTAL_TYPE,
    amount_or_zero,
    has_type,
    in_document,
    is_sales_operation,
    line_sign,
)
from tillhouse.layouts import ID
from tillhouse.operators.joins import broadcast_if_small, join_skewed_lookup
from tillhouse.operators.ordered import with_running_sum
from tillhouse.scratch import stash

RETURN_OPERATION = 1

_BASE_KEY = ["source_folder", "cash_register_code", "base_document_number"]
_BASE_ITEM_KEY = [*_BASE_KEY, "item_identifier"]


def compute_refunds(items: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per completed return and item, with the amount refunded and the amount paid in the base sale.

    ``refunded_so_far`` is the running total per base sale and item, ordered by document number, which exposes duplicate
    refunds. Returns are a small fraction of all receipts, so only lines of returns and their base sales are aggregated.
    """
    completed = stash(_get_completed_documents(documents))
    returns = completed.where(col("operation_type") == RETURN_OPERATION).drop(
        "operation_type"
    )
    relevant_keys = broadcast_if_small(
        stash(returns.select(DOCUMENT_KEY).union(returns.select(_BASE_KEY)).distinct())
    )
    net_items = stash(
        _get_net_items(
            join_skewed_lookup(items, relevant_keys, DOCUMENT_KEY, "left_semi")
        )
    )
    base_sales = (
        completed.where(is_sales_operation())
        .join(relevant_keys, DOCUMENT_KEY, "left_semi")
        .select(DOCUMENT_KEY)
    )

    refunds = join_skewed_lookup(net_items, returns, DOCUMENT_KEY).withColumnRenamed(
        "amount", "refunded"
    )
    refunds = join_skewed_lookup(
        refunds,
        base_sales.toDF(*_BASE_KEY).withColumn("has_base", lit(True)),
        _BASE_KEY,
        "left",
    )
    refunds = stash(
        join_skewed_lookup(
            refunds, net_items.toDF(*_BASE_ITEM_KEY, "paid"), _BASE_ITEM_KEY, "left"
        )
    )
    paid = when(col("has_base"), col("paid"))
    cumulative_refund = col("so_far").cast(TOTAL_TYPE)
    status_conditions = {
        "no_base": col("has_base").isNull(),
        "not_sold": paid.isNull(),
        "over_refunded": cumulative_refund > paid,
    }
    return with_running_sum(
        refunds, _BASE_ITEM_KEY, ["document_number"], "so_far", col("refunded")
    ).select(
        *DOCUMENT_KEY,
        "item_identifier",
        "base_document_number",
        "refunded",
        paid.alias("paid"),
        when(paid.isNotNull(), cumulative_refund).alias("refunded_so_far"),
        first_matching_label(status_conditions, otherwise="ok").alias("status"),
    )


def _get_completed_documents(documents: DataFrame) -> DataFrame:
    """Return closed, never-cancelled documents with the operation type and base document of their latest closing."""
    latest_closing = max_by(struct("operation_type", "base_document_number"), ID)
    return (
        documents.where(in_document() & has_type(rt.CLOSING, rt.CANCELLATION))
        .groupBy(DOCUMENT_KEY)
        .agg(
            bool_or(has_type(rt.CANCELLATION)).alias("cancelled"),
            latest_closing.alias("last"),
        )
        .where(~col("cancelled"))
        .select(*DOCUMENT_KEY, "last.*")
    )


def _get_net_items(items: DataFrame) -> DataFrame:
    """Return the absolute net ``amount`` per document and item, for items with more registrations than voids."""
    net_amount = F.abs(F.sum(amount_or_zero("position_total_amount"))).cast(TOTAL_TYPE)
    return (
        items.where(has_type(*rt.ITEM_LINES) & col("item_identifier").isNotNull())
        .groupBy(*DOCUMENT_KEY, "item_identifier")
        .agg(F.sum(line_sign()).alias("lines"), net_amount.alias("amount"))
        .where(col("lines") > 0)
        .drop("lines")
    )
