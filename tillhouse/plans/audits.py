"""Data quality audits and repairs for missing, duplicate and invalid records in the store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import nullifzero

from tillhouse import record_types as rt
from tillhouse.frames import create_literal_df
from tillhouse.jobs.manual import repair_column
from tillhouse.layouts import ID, RECORD_KEY, get_table_name
from tillhouse.operators import audits, quality
from tillhouse.operators.decoding import error_stage, with_validation_error
from tillhouse.operators.files import PARSE_STAGE
from tillhouse.operators.ledger import reconcile_ledger
from tillhouse.operators.repairs import get_latest_repairs
from tillhouse.plans.inputs import read_delivered_records
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse, open_tables

BANKNOTES_TABLE = get_table_name(rt.BANKNOTE_COUNT)


def check_missing_transactions(
    spark: SparkSession, data: str, ids: Sequence[int] = ()
) -> DataFrame:
    """Check whether each ID is in the banknote table, in another table or missing. Defaults to the audit probe IDs."""
    tables = open_tables(spark, data)
    lookup_ids_df = (
        create_literal_df(spark, f"{ID} BIGINT", [{ID: record_id} for record_id in ids])
        if ids
        else tables.audit_probes
    )
    return audits.locate_ids(
        tables.store.keys(), lookup_ids_df, BANKNOTES_TABLE, found_label="bill"
    )


def repair_column_by_id(
    spark: SparkSession,
    data: str,
    table: str = BANKNOTES_TABLE,
    column: str = "document_info",
    out: str | None = None,
) -> DataFrame:
    """Write a copy of a fact table with the reported repairs applied, and return the changes and unmatched IDs."""
    tables = open_tables(spark, data)
    warehouse = Warehouse(
        spark,
        out or new_scratch_path(spark, "repaired"),
        opening=tables,
        fact_tables=[table],
    )
    return repair_column(
        warehouse, table, column, get_latest_repairs(tables.audit_probes)
    )


def id_range_by_source(
    spark: SparkSession, data: str, record_type: int = rt.BANKNOTE_COUNT
) -> DataFrame:
    """Return the row count and ID range of a record type per source and day, to detect incomplete loads."""
    return audits.compute_id_ranges(
        open_tables(spark, data).store.table(get_table_name(record_type)), record_type
    )


def suspect_counts(
    spark: SparkSession,
    data: str,
    day: date = date(2025, 2, 14),
    record_type: int = rt.BANKNOTE_COUNT,
    kassa: str = "K1",
) -> DataFrame:
    """Report the records affected by an incident per source, matched by reported ID or by shop, day and type."""
    tables = open_tables(spark, data)
    return audits.find_incident_rows(
        tables.store.table(get_table_name(record_type)),
        tables.audit_probes,
        day,
        record_type,
        kassa,
    )


def column_completeness(spark: SparkSession, data: str) -> DataFrame:
    """Report how often each field is populated for each stored record type."""
    return audits.field_completeness(open_tables(spark, data).store)


def table_census(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the row count, sources and date range of each of the 50 fact tables, with a grand total."""
    return audits.summarize_tables(open_tables(spark, data).store.keys())


def key_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report the tables that would have null or duplicate keys if all parseable delivered records were appended."""
    tables = open_tables(spark, data)
    parsed_df = with_validation_error(read_delivered_records(tables)).where(
        ~error_stage().eqNullSafe(PARSE_STAGE)
    )
    incoming_keys_df = parsed_df.withColumn(ID, nullifzero(ID)).select(RECORD_KEY)
    return audits.count_key_violations(
        tables.store.keys().select(RECORD_KEY).union(incoming_keys_df)
    )


def ledger_store_check(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile the ledger with the store to find records missing from either or listed by multiple files."""
    tables = open_tables(spark, data)
    return reconcile_ledger(tables.load_ledger, tables.store.keys())


def transaction_id_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find gaps in each source's ID sequence, which indicate missing lines or days."""
    return audits.find_id_gaps(open_tables(spark, data).store.keys())


def cross_source_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Find days that are stored under two sources and would be double-counted."""
    return audits.find_duplicate_days(open_tables(spark, data).store.keys())


def quality_violations(
    spark: SparkSession,
    data: str,
    today: date = date(2025, 3, 10),
    rules_file: str | None = None,
) -> DataFrame:
    """Return all data quality violations in the store, using the rules in ``rules_file`` or the default rules."""
    rules = (
        quality.parse_rules(Path(rules_file).read_text(encoding="utf-8"))
        if rules_file
        else quality.load_default_rules()
    )
    return quality.find_violations(open_tables(spark, data).store, rules, today)
