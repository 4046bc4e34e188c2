"""Receipt-level transformations: completed sales, receipt assembly and base document lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse import record_types as rt
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.retail import (
    DOCUMENT_KEY,
    document_total,
    has_type,
    in_document,
    is_sale_close,
    line_sign,
    transaction_timestamp,
)
from tillhouse.layouts import ID
from tillhouse.operators.graphs import resolve_roots
from tillhouse.operators.joins import join_skewed_lookup


def get_sales(documents: DataFrame) -> DataFrame:
    """Return the closing records of sales receipts with their ``total``. A receipt closed twice counts as two sales."""
    return documents.where(is_sale_close()).withColumn("total", document_total())


def get_latest_sales(documents: DataFrame) -> DataFrame:
    """Return one row per document that has a sale, with the ``total`` of its latest sale."""
    return (
        get_sales(documents)
        .where(in_document())
        .groupBy(DOCUMENT_KEY)
        .agg(max_by("total", ID).alias("total"))
    )


def get_completed_lines(
    items: DataFrame, documents: DataFrame, closed_by: Column | None = None
) -> DataFrame:
    """Return the registrations and voids of documents that were closed and never cancelled, without duplicating lines.

    ``closed_by`` is an optional predicate that restricts which records count as a closing.
    """
    is_cancellation = has_type(rt.CANCELLATION)
    is_closing = has_type(rt.CLOSING) if closed_by is None else closed_by
    completed_documents = (
        documents.where(in_document() & (is_closing | is_cancellation))
        .groupBy(DOCUMENT_KEY)
        .agg(bool_or(is_cancellation).alias("cancelled"))
        .where(~col("cancelled"))
        .drop("cancelled")
    )
    return join_skewed_lookup(
        items.where(has_type(*rt.ITEM_LINES)), completed_documents, DOCUMENT_KEY
    )


def _last_ending_record() -> Column:
    """Return an aggregate expression for a document's last ending record, such as a closing or cancellation."""
    total = when(has_type(rt.CLOSING, rt.CANCELLATION), document_total())
    return F.max(when(has_type(*rt.DOCUMENT_END_TYPES), _summary_struct(total)))


def _summary_struct(total: Column) -> Column:
    detail_columns = [
        transaction_timestamp().alias("at"),
        "operation_type",
        "base_document_number",
        total.alias("total"),
    ]
    return struct(ID, "transaction_type", *detail_columns)


def assemble_receipts(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per receipt from its first opening and last ending, with its net line count and base document total."""
    boundary_records = documents.where(
        in_document() & has_type(rt.OPENING, *rt.DOCUMENT_END_TYPES)
    )
    first_opening = F.min(when(has_type(rt.OPENING), _summary_struct(lit(0))))
    summaries = boundary_records.groupBy(DOCUMENT_KEY).agg(
        first_opening.alias("opening"), _last_ending_record().alias("ending")
    )
    line_counts = (
        items.where(has_type(*rt.ITEM_LINES))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sum(line_sign()).alias("net_lines"))
    )
    base_key = ["source_folder", "cash_register_code", "base_document_number"]
    ending_records = boundary_records.where(has_type(*rt.DOCUMENT_END_TYPES))
    base_totals = (
        ending_records.groupBy(DOCUMENT_KEY)
        .agg(_last_ending_record()["total"])
        .toDF(*base_key, "base_total")
    )

    latest_record = coalesce("ending", "opening")
    ending_type = col("ending.transaction_type")
    status = first_matching_label(
        {
            "open": ending_type.isNull(),
            "closed": ending_type == rt.CLOSING,
            "cancelled": ending_type == rt.CANCELLATION,
        },
        otherwise="non_financial",
    )
    receipts = summaries.join(line_counts, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        status.alias("status"),
        col("opening.at").alias("opened_at"),
        col("ending.at").alias("ended_at"),
        latest_record["operation_type"].alias("operation_type"),
        col("ending.total").alias("total"),
        zeroifnull("net_lines").alias("net_lines"),
        latest_record["base_document_number"].alias("base_document_number"),
    )
    return join_skewed_lookup(receipts, base_totals, base_key, "left").select(
        *receipts.columns, "base_total"
    )


def resolve_base_chains(documents: DataFrame) -> DataFrame:
    """Follow base document references to find the root and depth of each opened document.

    The status is "rooted" if the root has no base, "dangling" if its base is missing, and "cyclic" if the chain loops.
    """
    register_key = ["source_folder", "cash_register_code"]
    parent_links = (
        documents.where(has_type(rt.OPENING) & in_document())
        .groupBy(*register_key, col("document_number").alias("node"))
        .agg(min_by("base_document_number", ID).alias("parent"))
    )
    status = first_matching_label(
        {"cyclic": col("root").isNull(), "dangling": col("dangling")},
        otherwise="rooted",
    )
    return resolve_roots(parent_links, register_key).select(
        *register_key,
        col("node").alias("document_number"),
        col("root").alias("root_document_number"),
        "depth",
        status.alias("status"),
    )
