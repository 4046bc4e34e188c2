"""Select which files in the landing folders to load, based on file names only and never on content."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, left, length, lit, when

from tillhouse.file_format import EXCLUDED_NAMES, MARKER_SUFFIX
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.keys import folder_name, kassa_code
from tillhouse.operators.joins import broadcast_if_small, broadcast_within, total_bytes
from tillhouse.scratch import materialize, persist_with_metrics
from tillhouse.store import Transform

QUEUED = "queued"
HIDDEN = "hidden"
HAS_MARKER = "has_marker"

RUN_FILE_KEY = ["run_id", "source_folder", "file_name"]

# Upper bound on the size of a file's load metadata, including keys and hashes, as a multiple of its listing row.
_LISTING_ROW_EXPANSION_FACTOR = 8


def is_hidden() -> Column:
    """Return whether the file name starts with a dot, as it does for incomplete uploads."""
    return col("file_name").startswith(".")


def is_marker() -> Column:
    """Return whether the file is a marker indicating that another file has been processed."""
    return col("file_name").endswith(MARKER_SUFFIX)


def is_queued() -> Column:
    """Return whether the file's ``disposition`` is queued for loading."""
    return col("disposition") == QUEUED


def is_skipped() -> Column:
    """Return whether the file was skipped. Hidden files are ignored entirely and do not count as skipped."""
    return ~col("disposition").isin(QUEUED, HIDDEN)


def get_marked_file_names(files: DataFrame) -> DataFrame:
    """Return the run, source and name of every file that a marker in ``files`` flags as processed."""
    marked_name = left("file_name", length("file_name") - len(MARKER_SUFFIX))
    return (
        files.where(is_marker())
        .withColumn("file_name", marked_name)
        .select(RUN_FILE_KEY)
        .distinct()
    )


def with_disposition(
    files: DataFrame,
    marked_files: DataFrame | None = None,
    hint: Transform = broadcast_if_small,
) -> DataFrame:
    """Add ``disposition``: hidden, marker, has_marker, excluded or queued.

    ``marked_files`` lists the distinct files that have a marker. Pass it if there are markers outside ``files``.
    ``hint`` decides whether that side of the join is broadcast.
    """
    marked_files = (
        get_marked_file_names(files) if marked_files is None else marked_files
    )
    disposition = first_matching_label(
        {
            HIDDEN: is_hidden(),
            "marker": is_marker(),
            HAS_MARKER: col("has_marker"),
            "excluded": col("file_name").isin(EXCLUDED_NAMES),
        },
        otherwise=QUEUED,
    )
    marker_flags = hint(marked_files.withColumn("has_marker", lit(True)))
    return files.join(marker_flags, RUN_FILE_KEY, "left").select(
        *files.columns, disposition.alias("disposition")
    )


def get_queued_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the files to load. Markers are looked up in ``listing``, which does not need to include file content."""
    return (
        with_disposition(files, get_marked_file_names(listing))
        .where(is_queued())
        .drop("disposition")
    )


def build_inventory(listing: DataFrame) -> DataFrame:
    """Return every listed file with its shop, folder, size and disposition."""
    return with_disposition(listing).select(
        "delivery_seq",
        kassa_code().alias("kassa_code"),
        folder_name().alias("folder_name"),
        "file_name",
        "size_bytes",
        "disposition",
    )


@dataclass(frozen=True)
class Listing:
    """A materialized file listing with each file's ``disposition`` and the statistics needed to plan a load."""

    files: DataFrame
    count: int
    size: int
    first_seq: int | None
    last_seq: int | None
    days: list[date]
    marked_runs: list[int]

    @classmethod
    def of(cls, names: DataFrame, previous_files: DataFrame | None = None) -> Listing:
        """Build a listing from file metadata without content. Markers in ``previous_files`` also apply."""
        known_files = (
            names
            if previous_files is None
            else names.select(RUN_FILE_KEY).union(previous_files.select(RUN_FILE_KEY))
        )
        files, metrics = persist_with_metrics(
            materialize,
            with_disposition(
                names, get_marked_file_names(known_files), hint=lambda df: df
            ),
            count=F.count("*"),
            size=total_bytes(names),
            first_seq=F.min("delivery_seq"),
            last_seq=F.max("delivery_seq"),
            days=collect_set("requested_date"),
            marked_runs=collect_set(when(is_marker(), col("run_id"))),
        )
        return cls(files, **vars(metrics))

    def queued(self) -> DataFrame:
        return self.files.where(is_queued()).drop("disposition")

    def per_file(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame with one row of names and hashes per file, if the listing is small enough.

        Otherwise hint a shuffle hash join, to avoid sorting the other side, which holds file content or manifests.
        """
        hinted_df = broadcast_within(df, self.size * _LISTING_ROW_EXPANSION_FACTOR)
        return df.hint("shuffle_hash") if hinted_df is df else hinted_df
