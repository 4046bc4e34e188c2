"""Sessionize each cashier's sales into periods of continuous activity.

A late-arriving sale can merge two sessions. Spark's session windows would either drop it or rewrite all sessions,
so the sessions table serves as the state: each micro-batch is merged with the affected cashiers' existing sessions.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.expressions import time_bucket
from tillhouse.functions.retail import TOTAL_TYPE, transaction_timestamp
from tillhouse.operators.documents import get_sales
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import Table, partition_by_period
from tillhouse.streaming.runner import REMOVED_COLUMN, UpsertTable, start

#: Maximum gap between consecutive sales in the same session.
SESSION_GAP = timedelta(minutes=30)

_CASHIER_KEY = ["source_folder", "cashier_code"]
SESSIONS = Table(
    "sessions",
    f"""source_folder STRING, cashier_code BIGINT, first_sale_at TIMESTAMP_NTZ, last_sale_at TIMESTAMP_NTZ,
    sale_count BIGINT, revenue {TOTAL_TYPE}""",
    key=(*_CASHIER_KEY, "first_sale_at"),
    partition_by=partition_by_period("date(first_sale_at)", "week"),
)


def open_sessions_table(spark: SparkSession, root: str) -> UpsertTable:
    """Open the sessions table, which has one row per session, including sessions still in progress."""
    return UpsertTable(spark, root, SESSIONS)


def start_cashier_sessions(
    documents: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the sessions table from a stream of document records."""
    table = open_sessions_table(documents.sparkSession, root)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update_once(partial(session_changes, new_sales=batch_df), batch_id)

    sales_df = (
        get_sales(documents)
        .select(*_CASHIER_KEY, transaction_timestamp().alias("sold_at"), "total")
        .dropna()
    )
    return start(
        documents.sparkSession,
        sales_df.writeStream.foreachBatch(merge_batch),
        root,
        interval,
    )


def session_changes(sessions: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return the sessions created or extended by new sales, plus a tombstone for each one merged into another.

    Sales in the same 30-minute bucket always share a session, so they are pre-aggregated. This limits the window
    functions to 48 rows per cashier for each day the batch spans, regardless of that cashier code's sales volume.
    """
    bucket_totals_df = materialize(
        new_sales.groupBy(
            *_CASHIER_KEY, time_bucket(col("sold_at"), SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("sold_at").alias("first_sale_at"),
            F.max("sold_at").alias("last_sale_at"),
            count("*").alias("sale_count"),
            F.sum("total").alias("revenue"),
        )
        .drop("slot")
    )
    max_gap = lit(SESSION_GAP)
    time_bounds_df = bucket_totals_df.groupBy(_CASHIER_KEY).agg(
        (F.min("first_sale_at") - max_gap).alias("reach_from"),
        (F.max("last_sale_at") + max_gap).alias("reach_to"),
    )
    overlaps_bounds = (col("last_sale_at") >= col("reach_from")) & (
        col("first_sale_at") <= col("reach_to")
    )
    candidate_sessions_df = (
        sessions.join(broadcast_if_small(time_bounds_df), _CASHIER_KEY)
        .where(overlaps_bounds)
        .select(sessions.columns)
    )
    intervals_df = candidate_sessions_df.withColumn("is_new", lit(False)).unionByName(
        bucket_totals_df.withColumn("is_new", lit(True))
    )

    cashier_window = Window.partitionBy(_CASHIER_KEY).orderBy("first_sale_at", "is_new")
    session_expiry = (
        F.max("last_sale_at").over(
            cashier_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + max_gap
    )
    session_window = Window.partitionBy(*_CASHIER_KEY, "session_start")
    is_session_start = col("opens")
    is_superseded = ~col("is_new") & (col("first_sale_at") > col("session_start"))
    return (
        intervals_df.withColumn(
            "opens", coalesce(col("first_sale_at") > session_expiry, lit(True))
        )
        .withColumn(
            "session_start",
            F.max(when(is_session_start, col("first_sale_at"))).over(cashier_window),
        )
        .withColumns(
            {
                "last_sale_at": F.max("last_sale_at").over(session_window),
                "sale_count": F.sum("sale_count").over(session_window),
                "revenue": F.sum("revenue").over(session_window).cast(TOTAL_TYPE),
                "changed": bool_or("is_new").over(session_window),
            }
        )
        .where(col("changed") & (is_session_start | is_superseded))
        .select(*sessions.columns, is_superseded.alias(REMOVED_COLUMN))
    )
