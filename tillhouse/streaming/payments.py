"""Stream-stream join of payments to their receipt closings, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse import record_types as rt
from tillhouse.functions.expressions import time_bucket
from tillhouse.functions.retail import (
    AMOUNT_TYPE,
    DOCUMENT_KEY,
    amount_or_zero,
    document_total,
    has_type,
    in_document,
    transaction_timestamp,
)
from tillhouse.layouts import ID
from tillhouse.streaming.runner import start

#: Maximum time by which a payment may precede its receipt closing.
PAYMENT_WINDOW = timedelta(minutes=10)

_SCHEMA = f"""
    source_folder STRING, closing_id BIGINT, payment_type BIGINT, payment_id BIGINT, closed_at TIMESTAMP_NTZ,
    total {AMOUNT_TYPE}, amount {AMOUNT_TYPE}"""


def matched_payments(documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each closing to the same document's payments in the preceding window. Accepts streaming or batch input.

    The join key includes a time bucket to limit skew. If a till is stuck on one document number, its rows are spread
    across many tasks, and each payment is compared only with closings in the same or the next bucket.
    """

    def to_bucket(column_name: str) -> Column:
        return time_bucket(col(column_name), PAYMENT_WINDOW)

    closings_df = (
        documents.where(has_type(rt.CLOSING) & in_document())
        .select(
            *DOCUMENT_KEY,
            col(ID).alias("closing_id"),
            transaction_timestamp().alias("closed_at"),
            document_total().alias("total"),
        )
        .where(col("closed_at").isNotNull())
        .withColumn(
            "slot", explode(array(to_bucket("closed_at") - 1, to_bucket("closed_at")))
        )
    )
    bucketed_payments_df = (
        payments.where(has_type(*rt.PAYMENTS) & in_document())
        .select(
            *DOCUMENT_KEY,
            col("transaction_type").alias("payment_type"),
            col(ID).alias("payment_id"),
            transaction_timestamp().alias("paid_at"),
            amount_or_zero("customer_amount_base_currency").alias("amount"),
        )
        .where(col("paid_at").isNotNull())
        .withColumn("slot", to_bucket("paid_at"))
    )
    return (
        closings_df.join(bucketed_payments_df, [*DOCUMENT_KEY, "slot"])
        .where(
            col("paid_at").between(
                col("closed_at") - lit(PAYMENT_WINDOW), col("closed_at")
            )
        )
        .select(
            "source_folder",
            "closing_id",
            "payment_type",
            "payment_id",
            "closed_at",
            "total",
            "amount",
        )
    )


def start_payment_matching(
    documents: DataFrame, payments: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each matched pair exactly once. Rows stay in the join state indefinitely."""
    writer = (
        matched_payments(documents, payments)
        .writeStream.format("parquet")
        .option("path", f"{root}/pairs")
    )
    return start(documents.sparkSession, writer, root, interval)


def read_matched_payments(spark: SparkSession, root: str) -> DataFrame:
    """Read the matched closing-payment pairs from all committed micro-batches."""
    return spark.read.schema(_SCHEMA).parquet(f"{root}/pairs")
