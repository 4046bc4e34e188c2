"""Reports on delivered files and their records, independent of previous loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillhouse import record_types as rt
from tillhouse.frames import save_table
from tillhouse.functions.retail import has_type
from tillhouse.jobs.unpacking import quarantine_invalid_files, unpack_files
from tillhouse.layouts import DOCUMENT, ITEM, RECORD_KEY, Layout
from tillhouse.operators import decoding, files
from tillhouse.operators.ledger import explode_manifest_tables
from tillhouse.plans.inputs import read_delivered_records, queued
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.fact_tables import LINEAGE_COLUMNS
from tillhouse.sources.warehouse import open_tables


def fingerprint_files(spark: SparkSession, data: str) -> DataFrame:
    """Return the keys, content hash, header fields and record count of each queued file."""
    parsed_files_df = files.parse_files(
        files.with_version_keys(queued(open_tables(spark, data)))
    )
    header_columns = ["readable", "processed", "db_id", "report_num", "records"]
    return parsed_files_df.select(
        "delivery_seq", "logical_key", "content_hash", "version_key", *header_columns
    )


def route_records(spark: SparkSession, data: str) -> DataFrame:
    """Return every raw record in the queued files with its record type and target fact table."""
    return read_delivered_records(open_tables(spark, data)).select(
        *LINEAGE_COLUMNS,
        "raw_line",
        decoding.field_count().alias("field_count"),
        "transaction_type",
        "table_name",
    )


def reject_records(spark: SparkSession, data: str, out: str | None = None) -> DataFrame:
    """Write and return the delivered records that cannot be loaded, each with its first validation error."""
    validated_df = decoding.with_validation_error(
        decoding.extract_numbered_lines(
            files.parse_files(queued(open_tables(spark, data)))
        )
    )
    return save_table(
        decoding.get_rejected_records(validated_df),
        out or new_scratch_path(spark, "rejects"),
    )


def quarantine_files(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Quarantine file versions that contain an unparseable record, and pass the remaining files' records through."""
    return quarantine_invalid_files(
        queued(open_tables(spark, data)), out or new_scratch_path(spark, "screening")
    ).drop("content")


def build_manifests(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write each loadable file version's manifest as JSON, and return its IDs per fact table."""
    manifests_df = files.build_version_manifests(queued(open_tables(spark, data)))
    saved_df = save_table(manifests_df, out or new_scratch_path(spark, "manifests"))
    return explode_manifest_tables(saved_df, ["version_key"]).withColumn(
        "records", size("ids").cast("long")
    )


def decode_all_tables(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Decode the mixed-type feed into the 50 typed fact tables, and return each record as stored."""
    store = unpack_files(
        queued(open_tables(spark, data)), out or new_scratch_path(spark, "unpacked")
    )
    return store.lines().select(*LINEAGE_COLUMNS, *RECORD_KEY, "record_line")


def decode_item_records(spark: SparkSession, data: str) -> DataFrame:
    """Decode the delivered item registrations and voids into typed columns."""
    return _decode_records(spark, data, ITEM, rt.ITEM_LINES)


def decode_document_records(spark: SparkSession, data: str) -> DataFrame:
    """Decode the delivered receipt openings, closings and cancellations into typed columns."""
    return _decode_records(spark, data, DOCUMENT, DOCUMENT.types)


def silent_value_loss(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the values that decoding silently discards, such as weights with three digits after a decimal comma."""
    return decoding.summarize_discarded_values(
        decoding.filter_valid_records(read_delivered_records(open_tables(spark, data)))
    )


def _decode_records(
    spark: SparkSession, data: str, layout: Layout, types: Sequence[int]
) -> DataFrame:
    records_df = read_delivered_records(open_tables(spark, data)).where(
        has_type(*types)
    )
    return decoding.decode(
        decoding.filter_valid_records(records_df),
        layout.fields,
        [*LINEAGE_COLUMNS, "source_folder"],
    )
