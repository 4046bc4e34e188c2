"""Input preparation steps shared by multiple reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.batch import Batch
from tillhouse.operators.decoding import extract_records
from tillhouse.operators.files import get_loadable_files, parse_files
from tillhouse.operators.inventory import Listing, get_queued_files
from tillhouse.sources.deliveries import DeliveryTable, rebalance_files
from tillhouse.sources.tables import Tables


def queued(tables: Tables) -> DataFrame:
    """Return the delivered files queued for loading, including their binary content."""
    return get_queued_files(
        rebalance_files(tables.export_files), listing=tables.export_files
    )


def read_delivered_records(tables: Tables) -> DataFrame:
    """Read all records from the queued files, including invalid ones."""
    return extract_records(parse_files(queued(tables)))


def read_loadable_records(tables: Tables) -> DataFrame:
    """Read the records from queued files that pass validation and are not flagged as processed."""
    return extract_records(get_loadable_files(queued(tables)))


def outcomes(tables: Tables) -> DataFrame:
    """Return the outcome each queued file would have if the whole queue were loaded now."""
    return build_pending_batch(tables, manifests=False).outcomes


def build_pending_batch(tables: Tables, manifests: bool = True) -> Batch:
    """Classify all queued files as a single batch."""
    deliveries = DeliveryTable(tables.export_files)
    state_dfs = (tables.load_ledger, tables.lifecycle_events)
    return Batch.classify(
        Listing.of(deliveries.listing), deliveries, *state_dfs, manifests=manifests
    )
