"""Current state of load and download operations, aggregated from their status events, and derived metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tillhouse import outcomes as oc
from tillhouse.functions.expressions import (
    first_matching_label,
    null_if_empty,
    seconds_between,
    timestamp_literal,
    zero_if_null,
)

STALE_TIMEOUT = timedelta(hours=2)
MAX_ATTEMPTS = 3
LOAD_TYPES = ["load", "cli_load", "cli_local_load"]

# Defaults for fields that an operation's events left unset.
DEFAULT_COMPONENT = "etl"
ABANDONED_MESSAGE = "operation abandoned after restart or stale timeout"
ABANDONED_STAGE = "stale_operation_recovery"


def get_merge_expressions() -> dict[str, Column]:
    """Return the aggregate expression for each operation column. Events are ordered by arrival, never by timestamp."""

    def latest(value: str | Column) -> Column:
        return max_by(value, "event_seq")

    def latest_non_empty(column: str) -> Column:
        return max_by(column, when(col(column) != "", col("event_seq")))

    return {
        "request_id": latest_non_empty("request_id"),
        "operation_type": latest_non_empty("operation_type"),
        "status": latest("status"),
        "requested_date": latest_non_empty("requested_date"),
        "source_folder": latest_non_empty("source_folder"),
        "component": latest(
            coalesce(null_if_empty("component"), lit(DEFAULT_COMPONENT))
        ),
        "instance_id": latest_non_empty("instance_id"),
        "started_at": min_by(coalesce("started_at", "updated_at"), "event_seq"),
        "updated_at": latest("updated_at"),
        "finished_at": max_by(
            "finished_at", when(col("finished_at").isNotNull(), col("event_seq"))
        ),
        "error_message": latest_non_empty("error_message"),
        "failed_stage": latest_non_empty("failed_stage"),
        "timeout_report_sent": bool_or("timeout_report_sent"),
        "crash_suspected": latest("crash_suspected"),
    }


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate status events into one current-state row per operation."""
    return events.groupBy("operation_id").agg(
        *[expr.alias(column) for column, expr in get_merge_expressions().items()]
    )


def is_stale(now: datetime, timeout: timedelta = STALE_TIMEOUT) -> Column:
    """Return whether an operation has a running status but has not been updated within the timeout."""
    return col("status").isin(oc.RUNNING_STATUSES) & (
        col("updated_at") < timestamp_literal(now - timeout)
    )


def mark_stale_abandoned(
    operations: DataFrame, now: datetime, timeout: timedelta = STALE_TIMEOUT
) -> DataFrame:
    """Mark stale operations as abandoned and flag them as ``recovered``, preserving any existing end time or error."""
    now_ts = timestamp_literal(now)
    updates = {
        "status": lit(oc.ABANDONED),
        "crash_suspected": lit(True),
        "updated_at": now_ts,
        "finished_at": coalesce("finished_at", now_ts),
        "error_message": coalesce("error_message", lit(ABANDONED_MESSAGE)),
        "failed_stage": coalesce("failed_stage", lit(ABANDONED_STAGE)),
    }
    return operations.withColumn("recovered", is_stale(now, timeout)).withColumns(
        {
            column: when(col("recovered"), value).otherwise(col(column))
            for column, value in updates.items()
        }
    )


def compute_daily_metrics(
    operations: DataFrame, lifecycle_events: DataFrame
) -> DataFrame:
    """Compute daily metrics: loads started, success rate, mean duration, files processed and records loaded."""
    duration_seconds = seconds_between(col("started_at"), col("finished_at"))
    load_metrics = (
        operations.where(col("operation_type").isin(LOAD_TYPES))
        .groupBy(col("started_at").cast("date").alias("run_date"))
        .agg(
            count("*").alias("loads"),
            count_if(col("status") == oc.COMPLETED).alias("completed"),
            (count_if(col("status") == oc.COMPLETED) / count("*")).alias(
                "success_rate"
            ),
            try_divide(
                F.sum(duration_seconds).cast("double"), count(duration_seconds)
            ).alias("mean_seconds"),
        )
    )
    file_metrics = (
        lifecycle_events.where(col("stage") == oc.STAGE_COMPLETED)
        .select(
            "event_seq",
            col("updated_at").cast("date").alias("run_date"),
            "transaction_count",
        )
        .distinct()
        .groupBy("run_date")
        .agg(
            count("*").alias("files_processed"),
            F.sum("transaction_count").alias("transactions_loaded"),
        )
    )
    counts = zero_if_null(
        "loads", "completed", "files_processed", "transactions_loaded"
    )
    return load_metrics.join(file_metrics, "run_date", "full").withColumns(counts)


def summarize_errors(operations: DataFrame) -> DataFrame:
    """Return the operation count, first and last occurrence, and latest operation per failed stage and error message."""
    return (
        operations.where(col("error_message").isNotNull())
        .groupBy("failed_stage", "error_message")
        .agg(
            count("*").alias("operations"),
            F.min("updated_at").alias("first_occurrence"),
            F.max("updated_at").alias("last_occurrence"),
            F.max(struct("updated_at", "operation_id"))["operation_id"].alias(
                "last_operation_id"
            ),
        )
    )


def get_failed_requests(
    operations: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return load requests that failed at least once, with an ``action`` of ``resolved``, ``retry`` or ``give_up``."""
    is_failed = col("status").isin(oc.UNSUCCESSFUL_STATUSES)
    failed_at = when(is_failed, col("updated_at"))
    action = first_matching_label(
        {
            "resolved": col("completed_at") >= col("last_failed_at"),
            "retry": col("attempts") < max_attempts,
        },
        otherwise="give_up",
    )
    return (
        operations.where(
            (col("operation_type") == "load") & col("request_id").isNotNull()
        )
        .groupBy("request_id")
        .agg(
            count_if(is_failed).alias("attempts"),
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            max_by(
                "error_message", when(is_failed, struct("updated_at", "operation_id"))
            ).alias("last_error"),
            F.max(when(col("status") == oc.COMPLETED, col("updated_at"))).alias(
                "completed_at"
            ),
        )
        .where(col("attempts") > 0)
        .withColumn("action", action)
        .drop("completed_at")
    )
