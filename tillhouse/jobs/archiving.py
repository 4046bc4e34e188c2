"""Archive the entire store as till-format files, one per source and day, and restore it from such an archive."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    substring_index,
    try_element_at,
    when,
    zeroifnull,
)

from tillhouse.errors import CorruptArchiveError, InvalidRequestError
from tillhouse.file_format import ARCHIVE_FORMAT, EXPORT_HEADER, HEADER_LINES
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.records import record_error_sql
from tillhouse.layouts import ID
from tillhouse.operators.changes import get_latest_records
from tillhouse.operators.decoding import route_records
from tillhouse.scratch import materialize, releasing_stashes, stash_lines
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.text_files import (
    encode_folder_name,
    read_numbered_lines,
    sort_record_lines,
    decode_folder_name,
    write_export_files,
)
from tillhouse.sources.warehouse import Warehouse, WarehouseSnapshot
from tillhouse.store import FactStore

SUMMARY_FILE = "summary.json"
_MAX_CORRUPT_FILES_SHOWN = 5

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveSummary:
    """File and record counts for an archive. Undated records cannot be assigned to a daily file and are excluded."""

    files: int
    records: int
    undated_records: int


def archive_store(
    spark: SparkSession, store: FactStore, output_dir: str
) -> ArchiveSummary:
    """Write all dated records to ``<output_dir>/<encoded source>/<date>.txt``, then write the summary file last."""
    folder = HadoopFolder(spark, output_dir)
    if folder.has(SUMMARY_FILE):
        raise InvalidRequestError(f"{output_dir} already holds an archive")
    file_keys = ["source_folder", "transaction_date"]
    sort_cols = ["transaction_time", ID, "table_name"]
    day = col("transaction_date")
    path = concat(
        encode_folder_name(col("source_folder")),
        lit("/"),
        day.cast("string"),
        lit(".txt"),
    )
    with releasing_stashes(spark):
        # Scan the store only once. The later count of these rows reads only file footers.
        records = stash_lines(
            store.lines().select(*file_keys, *sort_cols, "record_line")
        )
        files = write_export_files(
            sort_record_lines(records.where(day.isNotNull()), file_keys, sort_cols),
            path,
            output_dir,
        )
        file_count, record_count = files.agg(
            count("*"), zeroifnull(F.sum("records"))
        ).first()
        summary = ArchiveSummary(
            file_count, record_count, records.count() - record_count
        )
    folder.publish(SUMMARY_FILE, json.dumps(vars(summary)))
    if summary.undated_records:
        logger.warning(
            "%d records have no date and were left out of the archive",
            summary.undated_records,
        )
    return summary


def restore_archive(warehouse: Warehouse, archive_dir: str) -> WarehouseSnapshot:
    """Load an archive in a single commit, each file under its original source. Any corrupt file aborts the restore."""
    folder = HadoopFolder(warehouse.spark, archive_dir)
    if not folder.has(SUMMARY_FILE):
        raise CorruptArchiveError(
            f"{archive_dir} has no {SUMMARY_FILE}, so it was never finished"
        )
    update = warehouse.begin()
    with releasing_stashes(warehouse.spark):
        lines = read_numbered_lines(warehouse.spark, archive_dir)
        _validate_archive(
            lines, ArchiveSummary(**json.loads(folder.read(SUMMARY_FILE)))
        )
        update.apply(
            get_latest_records(route_records(_extract_records(lines))),
            ARCHIVE_FORMAT,
            by_hand=True,
        )
    return update.commit()


def _extract_records(lines: DataFrame) -> DataFrame:
    source = decode_folder_name(
        substring_index(substring_index("uri", "/", -2), "/", 1)
    )
    return lines.where(col("line_number") > HEADER_LINES).select(
        source.alias("source_folder"),
        lit(None).cast("long").alias("delivery_seq"),
        (col("line_number") - HEADER_LINES).alias("line_no"),
        col("line").alias("raw_line"),
    )


def _validate_archive(lines: DataFrame, summary: ArchiveSummary) -> None:
    """Raise ``CorruptArchiveError`` if a file is missing or has a bad header, record count or record."""
    line_number = col("line_number")
    line = col("line")
    expected_header_line = try_element_at(
        lit(EXPORT_HEADER), line_number.try_cast("int")
    )
    file_stats = materialize(
        lines.groupBy("uri").agg(
            count_if(line == expected_header_line).alias("header_lines"),
            F.max(when(line_number == HEADER_LINES, line.try_cast("long"))).alias(
                "declared"
            ),
            count_if(line_number > HEADER_LINES).alias("records"),
            count_if(
                (line_number > HEADER_LINES)
                & expr(record_error_sql("line")).isNotNull()
            ).alias("faulty"),
        )
    )
    corruption_reason = first_matching_label(
        {
            "wrong header": (col("header_lines") != len(EXPORT_HEADER))
            | col("declared").isNull(),
            "wrong number of records": col("declared") != col("records"),
            "faulty records": col("faulty") > 0,
        }
    )
    if (
        corrupt_files := file_stats.select("uri", corruption_reason.alias("damage"))
        .dropna()
        .take(_MAX_CORRUPT_FILES_SHOWN)
    ):
        raise CorruptArchiveError(
            "; ".join(f"{file.uri}: {file.damage}" for file in corrupt_files)
        )
    if (file_count := file_stats.count()) != summary.files:
        raise CorruptArchiveError(f"{file_count} of {summary.files} files are there")
