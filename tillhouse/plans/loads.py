"""Incremental loads of pending deliveries, and reports on the resulting changes to the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import save_table
from tillhouse.jobs.loading import load_deliveries
from tillhouse.jobs.manual import upsert_records
from tillhouse.layouts import RECORD_KEY
from tillhouse.operators import changes, ledger, restatement
from tillhouse.operators.batch import get_latest_ledger_entries
from tillhouse.operators.run_reports import loaded_counts
from tillhouse.operators.sales import compute_daily_revenue
from tillhouse.plans.inputs import read_loadable_records, outcomes, build_pending_batch
from tillhouse.scratch import materialize, new_scratch_path, stash
from tillhouse.sources.deliveries import DeliveryTable
from tillhouse.sources.warehouse import Warehouse, open_tables


def classify_deliveries(spark: SparkSession, data: str) -> DataFrame:
    """Classify each queued file as new, a correction, a duplicate, recovered or failed."""
    return outcomes(open_tables(spark, data)).select(
        "delivery_seq", "logical_key", "outcome", "records_loaded"
    )


def load_backlog(spark: SparkSession, data: str, out: str | None = None) -> DataFrame:
    """Load all pending deliveries into a warehouse initialized from the stored state, and return all its records."""
    tables = open_tables(spark, data)
    warehouse = Warehouse(
        spark, out or new_scratch_path(spark, "warehouse"), opening=tables
    )
    loaded_tables = load_deliveries(warehouse, DeliveryTable(tables.export_files))
    return loaded_tables.store.lines().select(
        *RECORD_KEY, "transaction_date", "record_line"
    )


def upsert_transactions(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Upsert all loadable records into the stored tables, bypassing the ledger, and return the outcome per key."""
    tables = open_tables(spark, data)
    warehouse = Warehouse(
        spark, out or new_scratch_path(spark, "warehouse"), opening=tables
    )
    return upsert_records(warehouse, read_loadable_records(tables))


def reconcile_corrections(spark: SparkSession, data: str) -> DataFrame:
    """Report the records that each corrected file retains, adds and deletes."""
    return build_pending_batch(open_tables(spark, data)).corrections()


def ledger_after_load(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write the ledger with the pending deliveries upserted, and return its entries with their manifest sizes."""
    tables = open_tables(spark, data)
    entries_df = get_latest_ledger_entries(build_pending_batch(tables).entries())
    ledger_df = save_table(
        ledger.upsert_ledger(tables.load_ledger, entries_df),
        out or new_scratch_path(spark, "ledger"),
    )
    id_columns = [
        "logical_key",
        "remote_path",
        "requested_date",
        "source_folder",
        "content_hash",
    ]
    return ledger.with_manifest_sizes(ledger_df).select(
        *id_columns, "manifest_tables", "manifest_ids", "updated_at"
    )


def loaded_table_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the records, distinct keys and files that each run loads per fact table, with a total."""
    entries_df = build_pending_batch(open_tables(spark, data)).entries()
    return loaded_counts(
        ledger.explode_manifest_tables(
            entries_df, ["run_id", "delivery_seq", "source_folder"]
        )
    )


def record_change_history(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write and return the change data feed (inserts, updates and deletes) for each pending file."""
    tables = open_tables(spark, data)
    batch = build_pending_batch(tables)
    edits_df = stash(batch.edits())
    existing_df = changes.prefilter_store(tables.store, edits_df).lines()
    history_df = changes.build_change_history(
        edits_df, existing_df, batch.most_commits_of_a_source()
    )
    return save_table(history_df, out or new_scratch_path(spark, "change-feed"))


def restated_daily_revenue(spark: SparkSession, data: str) -> DataFrame:
    """Return the daily revenue figures that the pending deliveries add, update or remove."""
    tables = open_tables(spark, data)
    sale_changes_df = materialize(
        restatement.filter_sale_changes(
            changes.compute_net_changes(build_pending_batch(tables).edits())
        )
    )
    revenue_deltas_df = restatement.compute_revenue_deltas(
        tables.tx_document, sale_changes_df
    )
    return restatement.restate_daily_revenue(
        compute_daily_revenue(tables.tx_document), revenue_deltas_df
    )


def late_arrivals(spark: SparkSession, data: str) -> DataFrame:
    """Report the delay in days between the transaction date and first arrival of new records, per source."""
    tables = open_tables(spark, data)
    return changes.compute_arrival_delays(read_loadable_records(tables), tables.store)
