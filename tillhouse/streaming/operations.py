"""A continuously updated status table for load and download operations."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.operations import (
    STALE_TIMEOUT,
    is_stale,
    get_merge_expressions,
)
from tillhouse.sources.schemas import Table
from tillhouse.streaming.runner import UpsertTable, start

_MERGED_COLUMNS = [
    "status",
    "started_at",
    "updated_at",
    "error_message",
    "timeout_report_sent",
]
OPERATION_STATUS = Table(
    "operation_status",
    """operation_id STRING, status STRING, started_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, error_message STRING,
    timeout_report_sent BOOLEAN, events BIGINT""",
    key=("operation_id",),
    partition_by=("pmod(hash(operation_id), 16) AS bucket",),
)


def start_operation_status(
    events: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one status row per operation, tolerating out-of-order and duplicate events."""
    merge_exprs = get_merge_expressions()
    status_df = (
        events.dropDuplicates(["event_seq"])
        .groupBy("operation_id")
        .agg(
            *[merge_exprs[column].alias(column) for column in _MERGED_COLUMNS],
            count("*").alias("events"),
        )
    )
    table = UpsertTable(events.sparkSession, root, OPERATION_STATUS)
    writer = status_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(events.sparkSession, writer, root, interval)


def read_operation_status(
    spark: SparkSession, root: str, now: datetime, timeout: timedelta = STALE_TIMEOUT
) -> DataFrame:
    """Read the status table and compute ``stale`` as of ``now``, since no event signals that an operation is stale."""
    return (
        UpsertTable(spark, root, OPERATION_STATUS)
        .read()
        .withColumn("stale", is_stale(now, timeout))
    )
