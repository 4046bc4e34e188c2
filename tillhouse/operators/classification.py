"""Classify the outcome of every delivery in a batch of any size.

Each file's outcome depends on the state left by earlier deliveries of the same logical file. Instead of processing
files sequentially, that state is derived with window functions over each logical file's deliveries, so outcomes do
not depend on how files are batched. A file name is unique per run and source, so a window partition holds at most
one row per run. Only file summaries are shuffled, never file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    lit,
    struct,
    when,
)

from tillhouse import outcomes as oc
from tillhouse.functions.expressions import first_matching_label
from tillhouse.operators.files import LOAD_STAGE, PARSE_STAGE, is_loadable
from tillhouse.operators.ledger import has_manifest_ids
from tillhouse.operators.lifecycle import get_current_stages


def is_commit() -> Column:
    """Return whether a classified file changes the store and the ledger."""
    return col("outcome").isin(oc.COMMIT_OUTCOMES)


def _preceding_deliveries_window(*keys: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy("delivery_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_entry_where(condition: Column) -> Column:
    """Return the ledger entry that the latest preceding delivery matching ``condition`` would write, or null."""
    entry = struct(
        col("content_hash").alias("hash"), (col("records") > 0).alias("lists_ids")
    )
    return last(when(condition, entry), ignorenulls=True).over(
        _preceding_deliveries_window("logical_key")
    )


def _replaces_entry(entry: Column) -> Column:
    """Return whether a loadable file replaces ``entry``: the hash differs and there are records to add or remove."""
    return ~col("content_hash").eqNullSafe(entry["hash"]) & (
        (col("records") > 0) | entry["lists_ids"]
    )


def with_saved_state(
    versions: DataFrame, ledger: DataFrame, events: DataFrame
) -> DataFrame:
    """Join hashed files with the state saved by earlier loads, as input for :func:`classify`.

    ``is_known`` is true if a file's hash matches the ledger and no other version precedes it in the batch. Such files
    skip validation.
    """
    saved_entries = ledger.select(
        "logical_key",
        col("content_hash").alias("hash"),
        has_manifest_ids().alias("lists_ids"),
    )
    is_saved = col("content_hash").eqNullSafe(col("hash"))
    is_first_occurrence = (
        count("*").over(_preceding_deliveries_window("logical_key", "content_hash"))
        == 0
    )
    early_outcome = first_matching_label(
        {
            oc.EMPTY: col("size_bytes") == 0,
            oc.RECOVERED: (col("stage") == oc.STAGE_PENDING) & is_first_occurrence,
            oc.QUARANTINED: col("stage") == oc.STAGE_PARSE_FAILED,
        }
    )
    return (
        versions.join(get_current_stages(events), "version_key", "left")
        .join(saved_entries, "logical_key", "left")
        .repartition("logical_key")
        .select(
            *versions.columns,
            struct("hash", coalesce("lists_ids", lit(False)).alias("lists_ids")).alias(
                "saved_entry"
            ),
            early_outcome.alias("settled"),
            (
                is_saved
                & (
                    count_if(~is_saved).over(
                        _preceding_deliveries_window("logical_key")
                    )
                    == 0
                )
            ).alias("is_known"),
        )
    )


def _with_ledger_entry(files: DataFrame) -> DataFrame:
    """Add ``entry``, the logical file's ledger entry just before each delivery, and ``replaces_saved``.

    Until the first commit, candidates are compared with the saved entry. After that, comparing with the previous
    candidate is equivalent, whether it committed, duplicated the entry, or was another file without records.
    """
    is_candidate = col("settled").isNull() & is_loadable()
    replaces_saved = is_candidate & _replaces_entry(col("saved_entry"))
    has_prior_commit = (
        count_if(replaces_saved).over(_preceding_deliveries_window("logical_key")) > 0
    )
    should_commit = when(
        has_prior_commit, is_candidate & _replaces_entry(col("previous"))
    ).otherwise(replaces_saved)
    is_first_correction = (
        replaces_saved & ~has_prior_commit & col("saved_entry.hash").isNotNull()
    )
    return (
        files.withColumn("previous", _last_entry_where(is_candidate))
        .withColumns({"commits": should_commit, "replaces_saved": is_first_correction})
        .withColumn("entry", coalesce(_last_entry_where(col("commits")), "saved_entry"))
    )


def classify(summaries: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``records_loaded`` to queued files.

    Each file must have its saved state and, unless ``is_known``, a validation result. ``replaced_at`` is the next
    delivery that commits under the same logical key, if any. ``replaces_saved`` is true if the file corrects an entry
    that was in the ledger before the batch.
    """
    entry = col("entry")
    error_stage = col("fault_stage")
    outcome = first_matching_label(
        {
            oc.DUPLICATE: col("content_hash") == entry["hash"],
            oc.PARSE_ERROR: error_stage == PARSE_STAGE,
            oc.ALREADY_PROCESSED: col("processed"),
            oc.NO_TRANSACTIONS: (col("records") == 0) & ~entry["lists_ids"],
            oc.LOAD_ERROR: error_stage == LOAD_STAGE,
            oc.CORRECTED: entry["hash"].isNotNull(),
        },
        otherwise=oc.NEW,
    )
    is_parse_error = col("outcome") == oc.PARSE_ERROR
    has_prior_failure = (
        count_if(is_parse_error).over(
            _preceding_deliveries_window("logical_key", "content_hash")
        )
        > 0
    )
    following_window = (
        Window.partitionBy("logical_key")
        .orderBy(desc("delivery_seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_ledger_entry(summaries)
        .withColumn("outcome", coalesce("settled", outcome))
        .select(
            *[
                column
                for column in summaries.columns
                if column not in ("saved_entry", "settled")
            ],
            "replaces_saved",
            when(is_parse_error & has_prior_failure, oc.QUARANTINED)
            .otherwise(col("outcome"))
            .alias("outcome"),
            when(is_commit(), col("records")).otherwise(0).alias("records_loaded"),
            F.min(when(is_commit(), col("delivery_seq")))
            .over(following_window)
            .alias("replaced_at"),
        )
    )
