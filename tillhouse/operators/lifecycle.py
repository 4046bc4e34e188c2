"""Track the lifecycle stage of each file version in an append-only event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, max_by, struct, when

from tillhouse import outcomes as oc
from tillhouse.functions.keys import remote_path
from tillhouse.operators.files import format_error_message
from tillhouse.operators.joins import join_skewed_lookup


def get_current_stages(events: DataFrame) -> DataFrame:
    """Return each version's latest ``stage``, ordering by ``event_seq`` because loader clocks may lag."""
    return events.groupBy("version_key").agg(
        max_by("stage", "event_seq").alias("stage")
    )


def get_version_states(events: DataFrame) -> DataFrame:
    """Return each version's latest event, its event count, and whether it is its file's latest completed version."""
    latest_event = max_by(
        struct("logical_key", "stage", "last_error", "updated_at"), "event_seq"
    )
    versions = (
        events.groupBy("version_key")
        .agg(latest_event.alias("last"), count_distinct("event_seq").alias("saves"))
        .select("version_key", "last.*", "saves")
    )
    latest_completed = (
        events.where(col("stage") == oc.STAGE_COMPLETED)
        .groupBy("logical_key")
        .agg(max_by("version_key", "event_seq").alias("completed_version"))
    )
    return join_skewed_lookup(
        versions, latest_completed, ["logical_key"], "left"
    ).select(
        *versions.columns,
        col("version_key")
        .eqNullSafe(col("completed_version"))
        .alias("latest_completed"),
    )


def build_stage_events(outcomes: DataFrame, seq_offset: int) -> DataFrame:
    """Build the stage events for a load's classified files, numbered ``delivery_seq + seq_offset``.

    Load errors produce no event, so that the same content can be retried.
    """
    outcome = col("outcome")
    is_parse_error = outcome == oc.PARSE_ERROR
    return outcomes.where(is_parse_error | ~outcome.isin(oc.FAILURE_OUTCOMES)).select(
        (col("delivery_seq") + seq_offset).alias("event_seq"),
        "version_key",
        "logical_key",
        remote_path().alias("remote_path"),
        col("requested_date").cast("string"),
        col("file_name").alias("filename"),
        "source_folder",
        "db_id",
        "report_num",
        "content_hash",
        col("records_loaded").alias("transaction_count"),
        when(is_parse_error, oc.STAGE_PARSE_FAILED)
        .otherwise(oc.STAGE_COMPLETED)
        .alias("stage"),
        col("received_at").alias("updated_at"),
        when(is_parse_error, format_error_message()).alias("last_error"),
    )
