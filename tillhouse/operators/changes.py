"""Derive the store's inserts, updates and deletes from delivered records.

This module operates on *edits*: rows with a record key, the ``delivery_seq`` and ``line_no`` they originate from,
and a ``raw_line``. An edit with a null line is a delete. ``replaced_at`` identifies the later delivery, if any, that
retracts a written record. Stale deletes ignore ownership: they remove a key even if another file has overwritten it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.expressions import first_matching_label
from tillhouse.layouts import RECORD_KEY_ID_FIRST, ID, ITEM, RECORD_KEY
from tillhouse.operators.decoding import decode, with_record_line
from tillhouse.operators.joins import broadcast_within, total_bytes
from tillhouse.operators.ledger import explode_manifest_ids
from tillhouse.operators.ordered import with_lead, with_lag
from tillhouse.scratch import materialize, persist_with_metrics
from tillhouse.store import FactStore

#: The columns of a change: the net edit for a record key at the end of a load.
CHANGE_COLUMNS = [*RECORD_KEY, "delivery_seq", "line_no", "raw_line"]

_KEYS_PER_BROADCAST = 250_000
_MOST_BLOCKS = 1_000_000
_PLACE_BITS = 6
_MAX_BLOCK_BITS = 63
_RUN_BITS = 6


def is_write() -> Column:
    """Return whether an edit or change is a write rather than a delete."""
    return col("raw_line").isNotNull()


def build_edits(records: DataFrame, replaced_entries: DataFrame) -> DataFrame:
    """Return a write for each committed record and a delete for each id in the replaced ledger entries."""
    deletes = explode_manifest_ids(replaced_entries, ["source_folder", "delivery_seq"])
    return records.select(*CHANGE_COLUMNS, "replaced_at").unionByName(
        deletes, allowMissingColumns=True
    )


def _group_by_record_key(edits: DataFrame) -> GroupedData:
    """Group by record key, optimized for mostly unique keys.

    Map-side aggregation would sort each task's entire input on disk for almost no reduction, so rows are shuffled
    unaggregated. Short id ranges share a partition because adjacent lines are similar and compress well.
    """
    partitioned = edits.withColumn("id_run", shiftright(ID, _RUN_BITS)).repartition(
        "source_folder", "id_run"
    )
    return partitioned.groupBy("source_folder", "table_name", ID, "id_run")


def get_latest_records(records: DataFrame, keys_repeat: bool = False) -> DataFrame:
    """Return the latest record for each key, ordered by delivery and then by line number.

    Set ``keys_repeat`` to deduplicate map-side when duplicates are common, e.g. when many tills share one source.
    """
    latest = F.max(struct("delivery_seq", "line_no", "raw_line"))
    grouped = (
        records.groupBy(RECORD_KEY_ID_FIRST)
        if keys_repeat
        else _group_by_record_key(records.select(CHANGE_COLUMNS))
    )
    return grouped.agg(latest.alias("latest")).select(*RECORD_KEY, "latest.*")


def compute_net_changes(edits: DataFrame) -> DataFrame:
    """Reduce the edits to one net change per record key in a single aggregation.

    A file's deletes apply before its writes, so a record is retained unless a strictly later file deletes its key.
    """
    aggregated = _group_by_record_key(edits).agg(
        F.max(struct("delivery_seq", "line_no", "raw_line")).alias("latest"),
        F.max("replaced_at").alias("replaced_at"),
    )
    is_retained = col("replaced_at").isNull() | (
        col("replaced_at") <= col("latest.delivery_seq")
    )
    return aggregated.select(
        *RECORD_KEY,
        greatest("latest.delivery_seq", "replaced_at").alias("delivery_seq"),
        when(is_retained, col("latest.line_no")).alias("line_no"),
        when(is_retained, col("latest.raw_line")).alias("raw_line"),
    )


def build_key_prefilter(keys: DataFrame) -> Callable[..., DataFrame]:
    """Build a filter that keeps all records with the given keys, plus a few false positives. ``left_anti`` inverts it.

    Tills assign ids sequentially, so even a huge load touches few id blocks. Each block has a bitmask marking which of
    its 64 subranges contain keys. Unlike the keys, the masks can be broadcast, so the rest of the store is filtered at
    the scan instead of being shuffled. Sparse ids get wider blocks.
    """
    bits = max((keys.count() // _KEYS_PER_BROADCAST).bit_length(), _PLACE_BITS)
    while True:
        block = shiftright(ID, bits)
        subrange_bit = expr(
            f"shiftleft(1L, int(shiftright({ID}, {bits - _PLACE_BITS}) & {2**_PLACE_BITS - 1}))"
        )
        blocks = keys.groupBy(
            col("source_folder").alias("block_source"), block.alias("block")
        )
        masks = blocks.agg(bit_or(subrange_bit).alias("places"))
        masks, metrics = persist_with_metrics(
            materialize, masks, count=count("*"), size=total_bytes(masks)
        )
        if metrics.count <= _MOST_BLOCKS or bits == _MAX_BLOCK_BITS:
            break
        bits = min(bits + _PLACE_BITS, _MAX_BLOCK_BITS)
    masks = broadcast_within(masks, metrics.size)
    in_block = (col("source_folder") == col("block_source")) & (block == col("block"))
    return lambda df, how="left_semi": df.join(
        masks, in_block & (subrange_bit.bitwiseAND(col("places")) != 0), how
    )


def prefilter_store(store: FactStore, keys: DataFrame) -> FactStore:
    """Return the store filtered by :func:`build_key_prefilter`."""
    return store.narrowed(build_key_prefilter(keys))


def classify_upserts(
    latest_records: DataFrame,
    stored_lines: DataFrame,
    file_format: FileFormat = TILL_FORMAT,
) -> DataFrame:
    """Classify each deduplicated record as inserted, updated or unchanged, and include its old and new dates."""
    stored = stored_lines.select(
        *RECORD_KEY,
        col("record_line").alias("old_line"),
        col("transaction_date").alias("old_date"),
    )
    decoded = decode(
        latest_records, [ITEM.field("transaction_date")], CHANGE_COLUMNS, file_format
    )
    is_stored = col("old_line").isNotNull()
    # Only records that match a stored key need to be formatted for the comparison.
    joined = decoded.join(stored, RECORD_KEY_ID_FIRST, "left").withColumn(
        "raw_line", when(is_stored, col("raw_line"))
    )
    action = first_matching_label(
        {"inserted": ~is_stored, "unchanged": col("old_line") == col("record_line")},
        otherwise="updated",
    )
    return with_record_line(joined, file_format).select(
        *RECORD_KEY,
        "delivery_seq",
        "line_no",
        action.alias("action"),
        "old_date",
        col("transaction_date").alias("new_date"),
    )


def build_change_history(
    edits: DataFrame,
    stored_lines: DataFrame,
    files_per_source: int,
    file_format: FileFormat = TILL_FORMAT,
) -> DataFrame:
    """Return one row per file and record key that the file actually changed, with the old and new record lines.

    A key has at most one state per file of its source. ``files_per_source`` is the maximum file count of any source,
    so it determines whether a key's history is guaranteed to fit in one task.
    """
    seq = col("delivery_seq")
    old_line = col("old_line")
    new_line = col("new_line")
    # The stored record has a null delivery_seq, so it sorts first.
    stored = stored_lines.select(*RECORD_KEY, col("record_line").alias("new_line"))
    states = _states_after_each_file(edits, file_format).unionByName(
        stored, allowMissingColumns=True
    )
    lagged = with_lag(
        states,
        RECORD_KEY_ID_FIRST,
        "delivery_seq",
        "old_line",
        new_line,
        largest_group=files_per_source,
    )
    changed = lagged.where(seq.isNotNull() & ~old_line.eqNullSafe(new_line))
    change_type = first_matching_label(
        {"inserted": old_line.isNull(), "deleted": new_line.isNull()},
        otherwise="updated",
    )
    history = with_lead(
        changed,
        RECORD_KEY_ID_FIRST,
        "delivery_seq",
        "next_delivery_seq",
        seq,
        largest_group=files_per_source,
    )
    return history.select(
        *RECORD_KEY,
        seq,
        change_type.alias("change"),
        old_line,
        new_line,
        "next_delivery_seq",
    )


def _states_after_each_file(edits: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return each record key's ``new_line`` after every file that edits it; null if the file deletes the key."""
    edit_state = struct("delivery_seq", "line_no", col("record_line").alias("new_line"))
    tombstone = struct(
        col("replaced_at").alias("delivery_seq"),
        lit(None).alias("line_no"),
        lit(None).alias("new_line"),
    )
    return (
        with_record_line(edits, file_format)
        .select(*RECORD_KEY, inline(array(edit_state, tombstone)))
        .where(col("delivery_seq").isNotNull())
        .groupBy(*RECORD_KEY_ID_FIRST, "delivery_seq")
        .agg(max_by("new_line", "line_no").alias("new_line"))
    )


def compute_arrival_delays(records: DataFrame, store: FactStore) -> DataFrame:
    """Count new record keys and their files by source and by days from transaction date to first arrival."""
    delay = datediff(col("received_at").cast("date"), "transaction_date").cast("long")
    first_arrival = F.min(struct("delivery_seq", "line_no", delay.alias("delay_days")))
    arrivals = materialize(
        records.groupBy(RECORD_KEY_ID_FIRST).agg(first_arrival.alias("first"))
    )
    return (
        arrivals.join(
            prefilter_store(store, arrivals).keys(), RECORD_KEY_ID_FIRST, "left_anti"
        )
        .groupBy("source_folder", "first.delay_days")
        .agg(
            count("*").alias("records"),
            count_distinct("first.delivery_seq").alias("files"),
        )
    )
