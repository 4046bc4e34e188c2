"""Manual loads and repairs. These bypass the ledger, so no file is skipped as a duplicate and nothing is deleted."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, zeroifnull

from tillhouse import outcomes as oc
from tillhouse.concurrency import run_concurrently
from tillhouse.errors import InvalidRequestError
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.expressions import first_matching_label
from tillhouse.layouts import ID, get_layout
from tillhouse.operators.audits import filter_by_ids
from tillhouse.operators.changes import get_latest_records, classify_upserts
from tillhouse.operators.decoding import extract_records
from tillhouse.operators.files import (
    LOAD_STAGE,
    PARSE_STAGE,
    format_error_message,
    is_loadable,
    parse_files,
    verdicts,
)
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.repairs import build_repair_report, apply_repairs
from tillhouse.scratch import materialize, persist_with_metrics, releasing_stashes
from tillhouse.sources.fact_tables import PHYSICAL_TABLE_BY_LAYOUT
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.loose_files import FileDeliveries, list_files
from tillhouse.sources.operation_log import Operation
from tillhouse.sources.schemas import MANUAL_COUNTS, MANUAL_FILES
from tillhouse.sources.warehouse import FACTS, Warehouse, as_store
from tillhouse.store import ALL_RECORDS, FactStore

LOCAL_SOURCE = "local"
LOADED = "loaded"

logger = logging.getLogger(__name__)


def upsert_records(
    warehouse: Warehouse, records: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Upsert valid records into the store (last write wins) and return the outcome for each key."""
    update = warehouse.begin()
    upserted = update.apply(get_latest_records(records), file_format, by_hand=True)
    replaced = update.commit().replaced_since(FACTS, update.before.version)
    return classify_upserts(upserted, as_store(replaced).lines(), file_format)


def load_paths(
    warehouse: Warehouse,
    paths: Sequence[str],
    source: str = LOCAL_SOURCE,
    file_format: FileFormat = TILL_FORMAT,
) -> DataFrame:
    """Load files or folders under a single source, in the given order and by file name within each folder.

    Each file is loaded atomically. Returns one row per file with its ``path``, its ``delivery_seq`` in this load,
    its ``outcome``, its ``records`` and any ``error``. These rows are also saved to ``manual_files``, and the record
    counts per fact table to ``manual_counts``.
    """
    operation = Operation("cli_local_load", source_folder=source)
    with warehouse.operations.track([operation]):
        files = _list_numbered_files(warehouse.spark, paths)
        file_parts = materialize(
            files.hashed(files.listing).select("delivery_seq", "parts")
        )
        validated = verdicts(files.fetch(file_parts), "delivery_seq", file_format)
        outcome = first_matching_label(
            {
                oc.PARSE_ERROR: col("fault_stage") == PARSE_STAGE,
                oc.ALREADY_PROCESSED: col("processed"),
                oc.LOAD_ERROR: col("fault_stage") == LOAD_STAGE,
                LOADED: is_loadable(),
            }
        )
        result_cols = [
            outcome.alias("outcome"),
            "records",
            format_error_message().alias("error"),
            "table_counts",
        ]
        file_results = validated.select("delivery_seq", *result_cols)
        full_path = concat(lit(files.root), "path").alias("path")
        file_results = materialize(
            files.located.select(full_path, "delivery_seq").join(
                file_results, "delivery_seq"
            )
        )
        report = file_results.drop("table_counts")
        loaded = file_results.where(col("outcome") == LOADED)

        accepted = loaded.select("delivery_seq", lit(source).alias("source_folder"))
        records = extract_records(
            parse_files(
                files.fetch(file_parts.join(accepted, "delivery_seq")), file_format
            ),
            file_format,
        )
        per_file_counts = loaded.select(
            explode("table_counts").alias("table_name", "records")
        )
        table_counts = per_file_counts.groupBy("table_name").agg(
            F.sum("records").alias("records")
        )
        update = warehouse.begin()
        operation_id = lit(operation.operation_id)
        with releasing_stashes(warehouse.spark):
            run_concurrently(
                warehouse.spark,
                [
                    lambda: update.apply(
                        get_latest_records(records, keys_repeat=True),
                        file_format,
                        by_hand=True,
                    ),
                    lambda: update.merge(
                        MANUAL_FILES, report.withColumn("operation_id", operation_id)
                    ),
                    lambda: update.merge(
                        MANUAL_COUNTS,
                        table_counts.withColumn("operation_id", operation_id),
                    ),
                ],
            )
        update.commit()
        if rejected_count := report.where(
            col("outcome").isin(oc.FAILURE_OUTCOMES)
        ).count():
            operation.status, operation.failed_stage = oc.PARTIAL, "validation"
            operation.error_message = f"{rejected_count} files were refused"
            logger.warning(operation.error_message)
    return report


def _list_numbered_files(spark: SparkSession, paths: Sequence[str]) -> FileDeliveries:
    inputs = [HadoopFolder(spark, path) for path in paths]
    if missing := [folder.uri for folder in inputs if not folder.exists()]:
        raise InvalidRequestError(f"no such file or folder: {', '.join(missing)}")
    uri_parts = [
        re.fullmatch(r"(?s)(\w+:(?://[^/]*)?/)(.*)", folder.uri).groups()
        for folder in inputs
    ]
    roots = {root for root, _ in uri_parts}
    if len(roots) != 1:
        raise InvalidRequestError("give at least one path, and all on one file system")
    files = list_files(spark, *roots, [path for _, path in uri_parts])
    files, metrics = persist_with_metrics(
        materialize, files, size=zeroifnull(F.sum("size_bytes"))
    )
    numbered = with_row_number(files, [], ["origin", "path"], "delivery_seq")
    located = materialize(numbered.select("delivery_seq", "path", "size_bytes"))
    return FileDeliveries(*roots, located, readable=located, size=metrics.size)


def repair_column(
    warehouse: Warehouse, table: str, column: str, repairs: DataFrame
) -> DataFrame:
    """Update one column of a fact table by id, across all sources, and report the changes and unmatched ids.

    ``repairs`` has one row per id, with the new value as a string in ``new_value``. The value is parsed like a field
    in an input file, so an empty string means null. No rows are inserted.
    """
    layout = get_layout(table)
    field = layout.field(column)
    if column in (ID, "transaction_type"):
        raise InvalidRequestError(
            f"{column} says which record a row is, and cannot be repaired"
        )
    if duplicate := repairs.groupBy(ID).count().where(col("count") > 1).first():
        raise InvalidRequestError(
            f"there is more than one repair for id {duplicate[ID]}"
        )
    update = warehouse.begin()
    store = as_store(update.before.read(FACTS))
    repaired_df = materialize(
        apply_repairs(filter_by_ids(store.table(table), repairs), field, repairs)
    )
    with releasing_stashes(warehouse.spark):
        update.put(
            FactStore(
                [PHYSICAL_TABLE_BY_LAYOUT[layout]],
                lambda _: repaired_df,
                store.extra_columns,
            ).restacked(ALL_RECORDS)
        )
    update.commit()
    return build_repair_report(repaired_df, field, repairs)
