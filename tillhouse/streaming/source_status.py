"""Incrementally maintained table of delivery outcomes and stored data volume per source."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, max_by, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.run_reports import source_statuses
from tillhouse.sources.schemas import DELIVERY_LOG, Table
from tillhouse.sources.warehouse import (
    FACTS,
    WarehouseUpdate,
    Warehouse,
    WarehouseSnapshot,
    as_store,
)
from tillhouse.streaming.deliveries import DeliverySource, start_loading

SOURCE_STATUS = Table(
    "source_status",
    """source_folder STRING, files_queued BIGINT, files_loaded BIGINT, files_failed BIGINT, stored_records BIGINT,
    stored_chars BIGINT, last_issue_seq BIGINT, last_issue_stage STRING, last_issue_message STRING""",
)

_STATUS_VERSION_KEY = "status_stated_at"
_FILE_COUNT_COLUMNS = ["files_queued", "files_loaded", "files_failed"]
_SIZE_COLUMNS = ["stored_records", "stored_chars"]
_LAST_ISSUE_COLUMNS = ["last_issue_seq", "last_issue_stage", "last_issue_message"]


def start_source_status(
    delivery_source: DeliverySource,
    warehouse: Warehouse,
    interval: str | None = None,
    file_format: FileFormat = TILL_FORMAT,
) -> StreamingQuery:
    """Start a query that loads deliveries and updates ``source_status`` in the same commit."""
    return start_loading(
        delivery_source, warehouse, interval, file_format, before_commit=_refresh_status
    )


def read_source_status(snapshot: WarehouseSnapshot) -> DataFrame:
    """Return the file counts, stored data size and latest issue for each source that has had a file queued."""
    return _compute_current_status(snapshot).where(col("files_queued") > 0)


def _refresh_status(update: WarehouseUpdate) -> None:
    update.attempt.overwrite(
        SOURCE_STATUS, _compute_current_status(update.after), partitions=[()]
    )
    update.attempt.notes[_STATUS_VERSION_KEY] = update.attempt.version


def _compute_current_status(snapshot: WarehouseSnapshot) -> DataFrame:
    """Return the persisted status with all loads, replacements and repairs since its last refresh applied."""
    status_df = snapshot.read(SOURCE_STATUS)
    last_refresh_version = snapshot.commit.notes.get(_STATUS_VERSION_KEY, -1)
    if last_refresh_version == snapshot.version:
        return status_df
    file_stats_df = status_df.drop(*_SIZE_COLUMNS)
    log_df = snapshot.written_since(DELIVERY_LOG, last_refresh_version)
    # Reprocessed files would be double-counted, so recompute their sources' file stats from the full delivery log.
    reloaded_sources_df = (
        log_df.where(col("base_version") < last_refresh_version)
        .select("source_folder")
        .distinct()
    )
    if not reloaded_sources_df.isEmpty():
        prior_log_df = snapshot.read(DELIVERY_LOG).where(
            col("version") <= last_refresh_version
        )
        log_df = log_df.unionByName(
            filter_by_keys(prior_log_df, reloaded_sources_df, "source_folder")
        )
        file_stats_df = file_stats_df.join(
            reloaded_sources_df, "source_folder", "left_anti"
        )
    partial_aggregates = [
        file_stats_df,
        source_statuses(log_df),
        status_df.select("source_folder", *_SIZE_COLUMNS),
        _aggregate_sizes(snapshot.written_since(FACTS, last_refresh_version), sign=1),
        _aggregate_sizes(snapshot.replaced_since(FACTS, last_refresh_version), sign=-1),
    ]
    sum_exprs = [
        zeroifnull(F.sum(column)).alias(column)
        for column in [*_FILE_COUNT_COLUMNS, *_SIZE_COLUMNS]
    ]
    last_issue_exprs = [
        max_by(column, "last_issue_seq").alias(column) for column in _LAST_ISSUE_COLUMNS
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_aggregates
    )
    return combined_df.groupBy("source_folder").agg(*sum_exprs, *last_issue_exprs)


def _aggregate_sizes(facts_df: DataFrame, sign: int) -> DataFrame:
    lines_by_source = as_store(facts_df).lines().groupBy("source_folder")
    return lines_by_source.agg(
        sign * count("*"), sign * F.sum(length("record_line"))
    ).toDF("source_folder", *_SIZE_COLUMNS)
