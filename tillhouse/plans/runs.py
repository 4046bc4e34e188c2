"""Loader monitoring reports: runs, errors, operations and file lifecycle stages."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import save_table
from tillhouse.operators import operations, run_reports
from tillhouse.operators.inventory import is_queued, with_disposition
from tillhouse.operators.lifecycle import get_version_states
from tillhouse.plans.inputs import outcomes
from tillhouse.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import Tables
from tillhouse.sources.warehouse import open_tables

logger = logging.getLogger(__name__)


def _build_delivery_log(tables: Tables) -> DataFrame:
    return run_reports.delivery_log(
        with_disposition(tables.export_files.drop("content")), outcomes(tables)
    )


def _get_issues(tables: Tables) -> DataFrame:
    return run_reports.issues(
        materialize(_build_delivery_log(tables)), tables.load_runs, tables.source_roster
    )


def _read_operations(spark: SparkSession, data: str) -> DataFrame:
    return operations.aggregate_events(open_tables(spark, data).operation_events)


def folder_report(spark: SparkSession, data: str) -> DataFrame:
    """Count the found, skipped, processed, recovered and failed files per run and source."""
    tables = open_tables(spark, data)
    report_df = run_reports.folder_reports(
        _build_delivery_log(tables), tables.load_runs, tables.source_roster
    )
    return report_df.drop("last_issue_message")


def run_report(spark: SparkSession, data: str) -> DataFrame:
    """Return the totals and status that each pending run would report. This is a dry run and writes nothing."""
    tables = open_tables(spark, data)
    return run_reports.run_totals(
        _build_delivery_log(tables), tables.load_runs, tables.source_roster
    )


def error_breakdown(spark: SparkSession, data: str) -> DataFrame:
    """Count each run's errors by stage, with a total per run."""
    tables = open_tables(spark, data)
    return run_reports.errors_by_stage(_get_issues(tables), tables.load_runs)


def error_samples(
    spark: SparkSession, data: str, limit: int = run_reports.ERROR_SAMPLES
) -> DataFrame:
    """Return the first ``limit`` issues of each run."""
    return run_reports.first_issues(_get_issues(open_tables(spark, data)), limit).drop(
        "error"
    )


def missing_deliveries(spark: SparkSession, data: str) -> DataFrame:
    """Find the sources with no delivery for a requested day, so that the request can be retried."""
    tables = open_tables(spark, data)
    queued_files_df = with_disposition(tables.export_files).where(is_queued())
    return run_reports.unanswered_days(
        queued_files_df, tables.load_runs, tables.source_roster, tables.load_ledger
    )


def file_lifecycle_state(spark: SparkSession, data: str) -> DataFrame:
    """Return each file version's current stage and last error, and identify each file's last completed version."""
    return get_version_states(open_tables(spark, data).lifecycle_events)


def fold_operation_runs(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write and return the current state of each load or download, one row per operation."""
    return save_table(
        _read_operations(spark, data), out or new_scratch_path(spark, "operations")
    )


def recover_stale_operations(
    spark: SparkSession,
    data: str,
    now: datetime = datetime(2025, 3, 10, 12),
    timeout: timedelta = operations.STALE_TIMEOUT,
    out: str | None = None,
) -> DataFrame:
    """Write the operations table with stale operations marked as abandoned, and log their count."""
    updated_df = operations.mark_stale_abandoned(
        _read_operations(spark, data), now, timeout
    )
    saved_df = save_table(updated_df, out or new_scratch_path(spark, "operations"))
    logger.info(
        "%d stale operations were marked as abandoned",
        saved_df.where("recovered").count(),
    )
    outcome_columns = [
        "finished_at",
        "error_message",
        "failed_stage",
        "crash_suspected",
    ]
    return saved_df.select(
        "operation_id", "status", "updated_at", *outcome_columns, "recovered"
    )


def daily_run_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily load metrics: load count, success rate, mean duration, and completed files and records."""
    return operations.compute_daily_metrics(
        _read_operations(spark, data), open_tables(spark, data).lifecycle_events
    )


def recurring_errors(spark: SparkSession, data: str) -> DataFrame:
    """Summarize load and download error messages by frequency and last occurrence."""
    return operations.summarize_errors(_read_operations(spark, data))


def retry_candidates(
    spark: SparkSession,
    data: str,
    max_attempts: int = operations.MAX_ATTEMPTS,
    out: str | None = None,
) -> DataFrame:
    """Write and return the failed load requests, each classified as resolved, retryable or permanently failed."""
    failed_requests_df = operations.get_failed_requests(
        _read_operations(spark, data), max_attempts
    )
    return save_table(
        failed_requests_df, out or new_scratch_path(spark, "failed-requests")
    )
