"""Parse delivered files for inspection, without reading the ledger or modifying the store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.frames import save_table
from tillhouse.layouts import LAYOUTS, RECORD_KEY, Layout
from tillhouse.operators.decoding import (
    extract_records,
    get_rejected_records,
    with_validation_error,
)
from tillhouse.operators.files import (
    parse_files,
    get_quarantined_versions,
    validate_files,
    with_version_keys,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import materialize
from tillhouse.sources.fact_tables import (
    LAYOUT_COLUMN,
    LINEAGE_COLUMNS,
    PHYSICAL_TABLE_BY_LAYOUT,
    to_table_definition,
    prepare_for_write,
    range_partition_records,
    decode_layout_records,
)
from tillhouse.store import PhysicalTable, FactStore

_RECORD_COLUMNS = [*LINEAGE_COLUMNS, *RECORD_KEY, "raw_line"]


def unpack_files(
    files: DataFrame, output_dir: str, file_format: FileFormat = TILL_FORMAT
) -> FactStore:
    """Write valid records, including duplicates, to their typed tables and invalid ones to ``<output_dir>/rejects``.

    Tables are written to ``<output_dir>/facts/<layout>/table_name=<table>``.
    """
    validated = with_validation_error(
        extract_records(parse_files(files, file_format), file_format).select(
            _RECORD_COLUMNS
        ),
        file_format,
    )
    staged_records = save_table(
        range_partition_records(materialize(validated)),
        f"{output_dir}/feed",
        partition_by=[LAYOUT_COLUMN],
    )

    def write_table(layout: Layout) -> None:
        decoded_df = decode_layout_records(
            staged_records.where(col("fault").isNull()), layout, file_format
        )
        prepare_for_write(decoded_df, layout).write.partitionBy("table_name").parquet(
            f"{output_dir}/{PHYSICAL_TABLE_BY_LAYOUT[layout].name}"
        )

    def write_rejects() -> None:
        get_rejected_records(staged_records, file_format).write.parquet(
            f"{output_dir}/rejects"
        )

    def read_table(table: PhysicalTable) -> DataFrame:
        return files.sparkSession.read.schema(
            to_table_definition(table).schema
        ).parquet(f"{output_dir}/{table.name}")

    run_concurrently(
        files.sparkSession,
        [*[partial(write_table, layout) for layout in LAYOUTS], write_rejects],
    )
    return FactStore(
        list(PHYSICAL_TABLE_BY_LAYOUT.values()), read_table, LINEAGE_COLUMNS
    )


def quarantine_invalid_files(
    files: DataFrame, output_dir: str, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Write the file versions that fail to parse to ``<output_dir>/quarantine`` and return them.

    Records from the remaining files are written to ``<output_dir>/records``.
    """
    versions = with_version_keys(files)
    quarantine = save_table(
        get_quarantined_versions(validate_files(versions, file_format)),
        f"{output_dir}/quarantine",
    )
    valid_files = versions.join(
        broadcast_if_small(quarantine.select("version_key")), "version_key", "left_anti"
    )
    extract_records(parse_files(valid_files, file_format), file_format).select(
        _RECORD_COLUMNS
    ).write.parquet(f"{output_dir}/records")
    return quarantine
