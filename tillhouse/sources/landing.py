"""The landing directory, where the transport writes the files it fetches from the tills.

Tills reuse the same file name, so each delivery gets its own directory::

    <landing>/<requested date>/<run_id>/<kassa>/<folder>/<delivery_seq>/<file name>

The transport assigns unique sequence numbers in processing order and never modifies a file after it has landed. Any
other file is reported as a *stray* and does not fail the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    regexp_extract,
    row_number,
    when,
    zeroifnull,
)

from tillhouse.file_format import MARKER_SUFFIX
from tillhouse.functions.expressions import first_matching_label
from tillhouse.operators.inventory import is_hidden, is_marker
from tillhouse.scratch import materialize, persist_with_metrics
from tillhouse.sources.loose_files import (
    FileDeliveries,
    list_files,
    repartition_by_path,
    write_files,
)

_LANDING_PATH_PATTERN = r"(?s)^((?!0000)\d{4}-\d\d-\d\d)/(-?\d+)/(.+)/(-?\d+)/([^/]+)\z"
# Matches paths with a dot-prefixed component, and writers' staging directories.
_HIDDEN_PATH_PATTERN = r"^_|(^|/)\."


@dataclass(frozen=True)
class Run:
    """A request to load one day of data from all sources."""

    run_id: int
    requested_date: date


def landing_path() -> Column:
    """Build a listed file's path relative to the landing directory."""
    return concat_ws(
        "/", "requested_date", "run_id", "source_folder", "delivery_seq", "file_name"
    )


def open_landing(spark: SparkSession, root: str, runs: Sequence[Run]) -> FileDeliveries:
    """List the current deliveries for the given runs. Listing is parallelized by source folder."""
    return parse_landed_files(
        root,
        list_files(
            spark, root, [f"{run.requested_date}/{run.run_id}" for run in runs], 2
        ),
    )


def parse_landed_files(root: str, files_df: DataFrame) -> FileDeliveries:
    """Classify files as deliveries or strays, given their ``path`` under ``root``, ``size_bytes`` and ``modified_at``.

    A file outside a delivery directory is a stray, unless it is hidden, in which case it is ignored. If several files
    share a ``delivery_seq``, the earliest to arrive is the delivery and the rest are strays.
    """

    def extract_path_group(group_index: int) -> Column:
        return nullif(
            regexp_extract("path", _LANDING_PATH_PATTERN, group_index), lit("")
        )

    parsed_df = files_df.select(
        extract_path_group(4).try_cast("long").alias("delivery_seq"),
        extract_path_group(2).try_cast("long").alias("run_id"),
        extract_path_group(3).alias("source_folder"),
        extract_path_group(1).try_cast("date").alias("requested_date"),
        extract_path_group(5).alias("file_name"),
        col("modified_at").alias("received_at"),
        "path",
        "size_bytes",
    )
    is_misplaced = (
        col("delivery_seq").isNull()
        | col("run_id").isNull()
        | col("requested_date").isNull()
    )
    is_data_file = ~is_hidden() & ~is_marker()
    dedup_window = Window.partitionBy(
        "delivery_seq", when(is_misplaced | ~is_data_file, col("path"))
    )
    stray_reason = first_matching_label(
        {
            "not in a delivery's folder": is_misplaced,
            "another file has landed as this delivery": row_number().over(
                dedup_window.orderBy("received_at", "path")
            )
            > 1,
        }
    )
    classified_df = parsed_df.where(
        ~(is_misplaced & col("path").rlike(_HIDDEN_PATH_PATTERN))
    ).withColumn("reason", stray_reason)
    # Files may arrive during a load, so materialize the listing to give every step the same snapshot.
    classified_df, metrics = persist_with_metrics(
        materialize,
        classified_df,
        strays=count("reason"),
        size=zeroifnull(F.sum("size_bytes")),
    )
    valid_df = classified_df.where(col("reason").isNull()).drop("reason")
    strays_df = classified_df.dropna(subset="reason").select(
        "path", "size_bytes", "received_at", "reason"
    )
    return FileDeliveries(
        root,
        valid_df,
        valid_df.where(is_data_file),
        metrics.size,
        strays_df if metrics.strays else None,
    )


def mark_processed(deliveries: FileDeliveries, processed_df: DataFrame) -> int:
    """Write an empty ``<name>.processed`` marker next to each processed delivery that lacks one. No files are moved."""
    unmarked_df = deliveries.readable.join(
        processed_df, ["delivery_seq", "file_name"], "left_semi"
    ).join(deliveries.located.where(is_marker()), "delivery_seq", "left_anti")
    markers_df = unmarked_df.select(
        concat("path", lit(MARKER_SUFFIX)).alias("path"), lit(b"").alias("content")
    )
    return write_files(repartition_by_path(markers_df), deliveries.root)
