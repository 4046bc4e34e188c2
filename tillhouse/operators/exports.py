"""Batch processing of export requests, each for one shop or folder on one date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    posexplode,
    translate,
    when,
)

from tillhouse.file_format import EXPORT_HEADER, HEADER_LINES
from tillhouse.functions.expressions import first_matching_label, null_if_empty
from tillhouse.functions.keys import source_selectors
from tillhouse.functions.partitions import prune_partitions, filter_by_days
from tillhouse.layouts import ID
from tillhouse.operators.joins import broadcast_within, join_skewed_lookup, total_bytes
from tillhouse.scratch import materialize
from tillhouse.store import FactStore, Transform

#: Columns that uniquely identify an export.
EXPORT_KEY = ["source_selector", "export_date"]
#: Sort order of the records in an exported file.
EXPORT_ORDER = ["transaction_time", ID, "source_folder", "table_name"]

SENT = "sent"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``export_date`` and ``refusal``, which is null for a valid request. Inputs are not trimmed or case-folded."""
    raw_date = col("requested_date")
    parsed_date = when(
        raw_date.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), raw_date.try_cast("date")
    )
    rejection_reason = first_matching_label(
        {
            "invalid_source_folder": null_if_empty("source_selector").isNull(),
            "invalid_date": parsed_date.isNull()
            | (parsed_date > col("requested_at").cast("date")),
        }
    )
    return requests.withColumns(
        {"export_date": parsed_date, "refusal": rejection_reason}
    )


def get_requested_exports(requests: DataFrame) -> DataFrame:
    """Materialize and return the distinct selector and date pairs of the valid requests."""
    return materialize(
        validate_requests(requests)
        .where(col("refusal").isNull())
        .select(EXPORT_KEY)
        .distinct()
    )


def filter_by_exports(requested_exports: DataFrame) -> Transform:
    """Return a transform that emits each row once per matching requested export, with the export key added.

    The distinct dates are few regardless of the number of requests, so they are pushed down to the scan as a filter.
    When reading from a warehouse, partitions are pruned to the requested shops and dates.
    """
    dates, size_bytes = requested_exports.agg(
        collect_set("export_date"), total_bytes(requested_exports)
    ).first()
    hinted_exports = broadcast_within(requested_exports, size_bytes)

    def apply_filter(df: DataFrame) -> DataFrame:
        pruned_df = filter_by_days(
            prune_partitions(df, requested_exports, *EXPORT_KEY), dates
        )
        key_columns = {
            "source_selector": explode(source_selectors()),
            "export_date": col("transaction_date"),
        }
        return join_skewed_lookup(
            pruned_df.withColumns(key_columns), hinted_exports, EXPORT_KEY
        )

    return apply_filter


def select_export_records(store: FactStore, requested_exports: DataFrame) -> DataFrame:
    """Return the record lines of the requested exports from all fact tables, with their sort columns."""
    return (
        store.narrowed(filter_by_exports(requested_exports), adds=EXPORT_KEY)
        .lines()
        .select(*EXPORT_KEY, *EXPORT_ORDER, "record_line")
    )


def export_file_name() -> Column:
    """Build the file name ``kassa_<selector>_<date>.txt``, replacing slashes with underscores."""
    selector = translate("source_selector", "/", "_")
    return concat(
        lit("kassa_"),
        selector,
        lit("_"),
        col("export_date").cast("string"),
        lit(".txt"),
    )


def build_export_lines(records: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Build the header and body lines of every export, with their ``line_number`` and ``file_name``.

    ``records`` holds each record's ``line`` and ``position``. ``record_counts`` holds each export's ``records`` count.
    """
    header = array(*map(lit, EXPORT_HEADER), col("records").cast("string"))
    header_lines = record_counts.select(
        *EXPORT_KEY, posexplode(header).alias("index", "line")
    )
    header_lines = header_lines.select(
        *EXPORT_KEY, (col("index") + 1).cast("long").alias("line_number"), "line"
    )
    body_lines = records.select(*EXPORT_KEY, col("position") + HEADER_LINES, "line")
    return header_lines.union(body_lines).select(
        *EXPORT_KEY, "line_number", export_file_name().alias("file_name"), "line"
    )


def count_records_by_type(
    stored_keys: DataFrame, requested_exports: DataFrame
) -> DataFrame:
    """Count the records of each type in each requested export."""
    return _count_export_records(stored_keys, requested_exports, "transaction_type")


def _count_export_records(
    stored_keys: DataFrame, requested_exports: DataFrame, *group_columns: str
) -> DataFrame:
    daily_counts = stored_keys.groupBy(
        "source_folder", "transaction_date", *group_columns
    ).count()
    return (
        filter_by_exports(requested_exports)(daily_counts)
        .groupBy(*EXPORT_KEY, *group_columns)
        .agg(F.sum("count").alias("records"))
    )


def count_records_per_export(
    stored_keys: DataFrame, requested_exports: DataFrame
) -> DataFrame:
    """Count the ``records`` in each requested export, omitting empty exports."""
    return _count_export_records(stored_keys, requested_exports)


def build_request_report(requests: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Report each request's outcome (rejected, not found or sent), with its file name and record count."""
    requests_with_counts = join_skewed_lookup(
        validate_requests(requests), record_counts, EXPORT_KEY, "left"
    )
    outcome = coalesce(
        "refusal", when(col("records").isNull(), "not_found").otherwise(SENT)
    )
    return requests_with_counts.select(
        *requests.columns,
        outcome.alias("outcome"),
        when(outcome == SENT, export_file_name()).alias("file_name"),
        when(outcome == SENT, col("records")).otherwise(0).alias("rows_written"),
    )
