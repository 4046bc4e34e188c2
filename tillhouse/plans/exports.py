"""Exports, archiving and item lookups over the stored records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import record_types as rt
from tillhouse.concurrency import run_concurrently
from tillhouse.jobs.archiving import archive_store, restore_archive
from tillhouse.jobs.exporting import (
    RANGE_FORMATS,
    export_type_range,
    read_type_range,
    process_export_requests,
    create_request_df,
)
from tillhouse.layouts import ID, RECORD_KEY
from tillhouse.operators import exports, lookups
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse, open_tables


def export_source_days(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write one file in the native POS format per requested selector and day, and return the exported lines."""
    tables = open_tables(spark, data)
    return process_export_requests(
        tables.store, tables.export_requests, out or new_scratch_path(spark, "exports")
    ).lines()


def export_request_report(spark: SparkSession, data: str) -> DataFrame:
    """Return the outcome (rejected, empty or fulfilled) and record count of each export request."""
    tables = open_tables(spark, data)
    record_counts_df = exports.count_records_per_export(
        tables.store.keys(), exports.get_requested_exports(tables.export_requests)
    )
    report_df = exports.build_request_report(tables.export_requests, record_counts_df)
    return report_df.select("request_seq", "outcome", "file_name", "rows_written")


def export_type_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Count the records of each type in each requested export."""
    tables = open_tables(spark, data)
    return exports.count_records_by_type(
        tables.store.keys(), exports.get_requested_exports(tables.export_requests)
    )


def export_reload_round_trip(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Archive the store, restore it into an empty warehouse, and return the restored records."""
    out = out or new_scratch_path(spark, "archive")
    archive_store(spark, open_tables(spark, data).store, f"{out}/archive")
    restored_tables = restore_archive(
        Warehouse(spark, f"{out}/restored"), f"{out}/archive"
    )
    return restored_tables.store.lines().select(
        *RECORD_KEY, "transaction_date", "line_no", "record_line"
    )


def export_range(
    spark: SparkSession,
    data: str,
    first_day: date = date(2025, 2, 10),
    last_day: date = date(2025, 2, 23),
    kassas: Sequence[str] = (),
    out: str | None = None,
) -> DataFrame:
    """Export the receipt closings in a date range as CSV and JSON, then read back and return their main columns."""
    out, store = out or new_scratch_path(spark, "range"), open_tables(spark, data).store
    export_closings = partial(
        export_type_range, store, rt.CLOSING, first_day, last_day, kassas=kassas
    )
    run_concurrently(
        spark,
        [
            partial(export_closings, file_format, f"{out}/{file_format}")
            for file_format in RANGE_FORMATS
        ],
    )
    id_columns = [
        "source_folder",
        ID,
        "transaction_date",
        "transaction_time",
        "document_number",
    ]
    output_columns = [
        *id_columns,
        "reserved_12",
        "customer_card_numbers",
        "external_comment",
    ]
    exported_dfs = [
        read_type_range(spark, rt.CLOSING, file_format, f"{out}/{file_format}").select(
            lit(file_format).alias("format"), *output_columns
        )
        for file_format in RANGE_FORMATS
    ]
    return reduce(DataFrame.union, exported_dfs)


def items_by_register(
    spark: SparkSession, data: str, register: int = 1, day: date = date(2025, 2, 14)
) -> DataFrame:
    """Return the item registrations for a register and day, ordered by time."""
    return lookups.get_registrations_by_register(
        open_tables(spark, data).tx_item, register, day
    )


def items_by_source(
    spark: SparkSession, data: str, selector: str | None = None, day: date | None = None
) -> DataFrame:
    """Return a shop's or folder's item registrations for a day, ordered by time. Defaults to all export requests."""
    tables = open_tables(spark, data)
    requests_df = (
        create_request_df(spark, selector, day)
        if selector or day
        else tables.export_requests
    )
    return lookups.get_registrations_by_selectors(
        tables.tx_item, exports.get_requested_exports(requests_df)
    )


def items_since(
    spark: SparkSession, data: str, first_day: date = date(2025, 2, 24)
) -> DataFrame:
    """Return all item registrations on or after ``first_day``."""
    return lookups.get_registrations_since(open_tables(spark, data).tx_item, first_day)


def available_sources_and_registers(spark: SparkSession, data: str) -> DataFrame:
    """Return the sources and register codes that have item data, for use as filter options."""
    return lookups.get_filter_options(open_tables(spark, data).tx_item)


def latest_activity(spark: SparkSession, data: str, limit: int = 10) -> DataFrame:
    """Return the most recent item activity by second, as a data freshness check."""
    return lookups.get_latest_activity(open_tables(spark, data).tx_item, limit)
