"""The load ledger, which tracks the latest committed version of each logical file and the record ids it loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    lit,
    map_filter,
    map_keys,
    map_values,
    sort_array,
    transform,
    try_element_at,
)

from tillhouse.functions.expressions import evaluate_once, first_matching_label
from tillhouse.functions.keys import remote_path
from tillhouse.layouts import RECORD_KEY_ID_FIRST, ID, RECORD_KEY


def parse_manifest(column: str = "transaction_manifest") -> Column:
    """Parse a JSON manifest into a map from fact table name to an array of ids."""
    return from_json(column, "map<string, array<bigint>>")


def has_manifest_ids() -> Column:
    """Return whether ``transaction_manifest`` contains any id. Stops at the first match, without parsing the JSON."""
    return coalesce(col("transaction_manifest").rlike(r"\[\s*-?\d"), lit(False))


def explode_manifest_tables(entries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each manifest into one row per table, with the ``keep`` columns, ``table_name`` and ``ids``."""
    return entries.select(*keep, explode(parse_manifest()).alias("table_name", "ids"))


def explode_manifest_ids(entries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each manifest into one row per distinct ``table_name`` and id pair, with the ``keep`` columns."""
    return explode_manifest_tables(entries, keep).select(
        *keep, "table_name", explode(array_distinct("ids")).alias(ID)
    )


def build_ledger_entries(commits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build a ledger entry for each committed file, appending the ``keep`` columns."""
    return commits.select(
        "logical_key",
        remote_path().alias("remote_path"),
        "requested_date",
        "source_folder",
        "content_hash",
        "transaction_manifest",
        col("received_at").alias("updated_at"),
        *keep,
    )


def upsert_ledger(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the ledger by logical key. ``entries`` must have at most one row per key."""
    return ledger.join(
        entries.select("logical_key"), "logical_key", "left_anti"
    ).unionByName(entries)


def with_manifest_sizes(ledger: DataFrame) -> DataFrame:
    """Add ``manifest_tables``, the number of tables with ids, and ``manifest_ids``, the id count including duplicates."""
    id_counts = coalesce(
        transform(map_values(parse_manifest()), lambda ids: array_size(ids)), array()
    )
    return (
        ledger.withColumn(
            "sizes", evaluate_once(F.filter(id_counts, lambda size: size > 0))
        )
        .withColumn("manifest_tables", F.size("sizes").cast("long"))
        .withColumn(
            "manifest_ids",
            aggregate("sizes", lit(0).cast("long"), lambda acc, size: acc + size),
        )
        .drop("sizes")
    )


def diff_manifests(corrections: DataFrame) -> DataFrame:
    """Compare the old and new manifests per corrected file and table, counting kept and added ids and listing removed ids.

    Both manifests (``replaced_manifest`` and ``transaction_manifest``) are in the same row, so the diff uses array
    set operations and needs no shuffle.
    """

    def table_ids(manifest_column: str) -> Column:
        return coalesce(try_element_at(manifest_column, col("table_name")), array())

    def table_names(manifest_column: str) -> Column:
        non_empty_tables = map_filter(manifest_column, lambda _, ids: F.size(ids) > 0)
        return coalesce(map_keys(non_empty_tables), array())

    return (
        corrections.withColumn("new", evaluate_once(parse_manifest()))
        .withColumn("old", evaluate_once(parse_manifest("replaced_manifest")))
        .withColumn(
            "table_name", explode(array_union(table_names("old"), table_names("new")))
        )
        .select(
            "delivery_seq",
            "table_name",
            "logical_key",
            F.size(array_intersect(table_ids("new"), table_ids("old")))
            .cast("long")
            .alias("kept"),
            F.size(array_except(table_ids("new"), table_ids("old")))
            .cast("long")
            .alias("added"),
            sort_array(array_except(table_ids("old"), table_ids("new"))).alias(
                "withdrawn_ids"
            ),
        )
    )


def reconcile_ledger(ledger: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return record keys that are missing from the store ("lost") or ledger ("unlisted"), or in several files ("shared").

    A shared record is at risk because correcting any one of its files deletes it.
    """
    ledger_keys = explode_manifest_ids(ledger, ["source_folder"]).select(
        *RECORD_KEY, lit(False).alias("stored")
    )
    key_counts = (
        ledger_keys.unionByName(
            stored_keys.select(*RECORD_KEY, lit(True).alias("stored"))
        )
        .groupBy(RECORD_KEY_ID_FIRST)
        .agg(
            bool_or("stored").alias("stored"), count_if(~col("stored")).alias("entries")
        )
    )
    entry_count = col("entries")
    finding = first_matching_label(
        {
            "lost": ~col("stored"),
            "unlisted": entry_count == 0,
            "shared": entry_count > 1,
        }
    )
    return key_counts.select(*RECORD_KEY, finding.alias("finding"), entry_count).where(
        col("finding").isNotNull()
    )
