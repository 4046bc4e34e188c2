"""Streaming revenue aggregates: daily from delivered files, and hourly from document records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, timestamp_add
from pyspark.sql.streaming import StreamingQuery

from tillhouse import record_types as rt
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.retail import (
    TOTAL_TYPE,
    document_total,
    has_type,
    is_sales_operation,
    transaction_timestamp,
    sum_where,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.restatement import SALES_TABLE
from tillhouse.operators.sales import SOURCE_DAY_KEY, compute_daily_revenue
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import Table, partition_by_period
from tillhouse.sources.tables import Tables
from tillhouse.sources.warehouse import (
    FACTS,
    WarehouseUpdate,
    Warehouse,
    WarehouseSnapshot,
    as_store,
)
from tillhouse.streaming.deliveries import DeliverySource, start_loading
from tillhouse.streaming.runner import UpsertTable, start

DAILY_REVENUE = Table(
    "daily_revenue",
    f"source_folder STRING, transaction_date DATE, sale_count BIGINT, revenue {TOTAL_TYPE}",
    key=tuple(SOURCE_DAY_KEY),
    partition_by=partition_by_period("transaction_date", "month"),
)
HOURLY_REVENUE = Table(
    "hourly_revenue",
    f"source_folder STRING, hour_start TIMESTAMP_NTZ, sale_count BIGINT, cancellations BIGINT, revenue {TOTAL_TYPE}",
    key=("source_folder", "hour_start"),
    partition_by=partition_by_period("date(hour_start)", "week"),
)

_REVENUE_VERSION_KEY = "revenue_stated_at"


def open_revenue_mart(
    spark: SparkSession, root: str, initial_tables: Tables | None = None
) -> Warehouse:
    """Open a warehouse that stores only receipt closings, the only facts needed to restate revenue."""
    return Warehouse(spark, root, initial_tables, fact_tables=[SALES_TABLE])


def start_daily_revenue(
    delivery_source: DeliverySource,
    warehouse: Warehouse,
    interval: str | None = None,
    file_format: FileFormat = TILL_FORMAT,
) -> StreamingQuery:
    """Start a query that loads deliveries and updates revenue per source and day in the same commit."""
    return start_loading(
        delivery_source, warehouse, interval, file_format, before_commit=restate_revenue
    )


def read_daily_revenue(snapshot: WarehouseSnapshot) -> DataFrame:
    """Return revenue per source and day with sales, computing it from the store if no batch has written it yet."""
    if not snapshot.commit.has(DAILY_REVENUE):
        return compute_daily_revenue(snapshot.store.table(SALES_TABLE))
    return snapshot.read(DAILY_REVENUE)


def restate_revenue(update: WarehouseUpdate) -> None:
    """Incrementally update daily revenue with the sales that loads or repairs wrote or replaced since the last refresh."""
    snapshot = update.after
    last_refresh_version = update.attempt.notes.get(_REVENUE_VERSION_KEY, -1)
    update.attempt.notes[_REVENUE_VERSION_KEY] = update.attempt.version
    change_dfs = snapshot.written_since(
        FACTS, last_refresh_version
    ), snapshot.replaced_since(FACTS, last_refresh_version)
    added_df, retracted_df = (
        compute_daily_revenue(as_store(facts_df).table(SALES_TABLE))
        for facts_df in change_dfs
    )
    delta_df = _summed(
        added_df.union(
            retracted_df.select(*SOURCE_DAY_KEY, -col("sale_count"), -col("revenue"))
        )
    )
    delta_df = materialize(
        delta_df.where((col("sale_count") != 0) | (col("revenue") != 0))
    )
    changed_keys_df = delta_df.select(SOURCE_DAY_KEY)
    totals_df = _summed(
        delta_df.unionByName(
            null_safe_join(snapshot.read(DAILY_REVENUE), changed_keys_df, "left_semi")
        )
    )
    update.merge(DAILY_REVENUE, totals_df.where(col("sale_count") > 0), changed_keys_df)


def _summed(revenue_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum("sale_count").alias("sale_count"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
    ]
    return revenue_df.groupBy(SOURCE_DAY_KEY).agg(*sum_exprs)


def open_hourly_revenue_table(spark: SparkSession, root: str) -> UpsertTable:
    """Open the table of sales, cancellations and revenue per source and clock hour."""
    return UpsertTable(spark, root, HOURLY_REVENUE)


def start_hourly_revenue(
    documents: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates document records by hour and upserts them into the hourly revenue table.

    No watermark is set: one till with a wrong clock could advance it by years, causing valid rows to be dropped as late.
    """
    event_time = col("moment")
    is_closing = has_type(rt.CLOSING)
    hour_start = timestamp_add(
        "HOUR", hour(event_time), col("transaction_date").cast("timestamp_ntz")
    )
    hourly_df = (
        documents.withColumn("moment", transaction_timestamp())
        .where(
            has_type(rt.CLOSING, rt.CANCELLATION)
            & is_sales_operation()
            & event_time.isNotNull()
        )
        .groupBy("source_folder", hour_start.alias("hour_start"))
        .agg(
            count_if(is_closing).alias("sale_count"),
            count_if(~is_closing).alias("cancellations"),
            sum_where(is_closing, document_total()).alias("revenue"),
        )
    )
    table = open_hourly_revenue_table(documents.sparkSession, root)
    writer = hourly_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(documents.sparkSession, writer, root, interval)
