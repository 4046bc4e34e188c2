"""Definitions of the non-fact tables. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from tillhouse.functions.partitions import period_sql


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage settings.

    Attributes:
        key: The key columns used to match rows in an upsert.
        partition_by: Partition columns or ``<SQL> AS <name>`` expressions. Commits require non-null integer values.
        sort_by: The sort order within each file.
        options: Parquet writer options.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    options: tuple[tuple[str, str], ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def partition_columns(self) -> list[str]:
        return [expr.split()[-1] for expr in self.partition_by]

    @cached_property
    def history(self) -> Table:
        """The history table for replaced rows, if any are retained, partitioned by the version that replaced them."""
        return Table(
            f"replaced_{self.name}",
            f"{self.schema}, replaced_in BIGINT",
            partition_by=("replaced_in",),
        )


def partition_by_period(date_expr: str, period: str) -> tuple[str]:
    """Build a ``partition_by`` spec for the day, week or month of a date. The column is named after ``period``."""
    return (f"{period_sql(date_expr, period)} AS {period}",)


_LOGICAL_KEY_DATE_SQL = "try_cast(substring_index(logical_key, '|', -1) AS DATE)"

#: Metadata that is available without reading the delivered file.
LISTING_DDL = """
    delivery_seq BIGINT, run_id BIGINT, source_folder STRING, requested_date DATE, file_name STRING,
    received_at TIMESTAMP_NTZ"""

#: One row per file that a run found in a source's folder.
EXPORT_FILES = Table("export_files", f"{LISTING_DDL}, content BINARY")

#: One row per accepted request to load a day from all sources.
LOAD_RUNS = Table(
    "load_runs", "run_id BIGINT, requested_date DATE, started_at TIMESTAMP_NTZ"
)

#: The sources that are expected to respond.
SOURCE_ROSTER = Table("source_roster", "kassa_code STRING, folder_name STRING")

#: Requests to export a day's records, stored as raw user input.
EXPORT_REQUESTS = Table(
    "export_requests",
    "request_seq BIGINT, source_selector STRING, requested_date STRING, requested_at TIMESTAMP_NTZ",
)

#: Transaction IDs reported as missing or corrupt, with an optional repair value.
AUDIT_PROBES = Table(
    "audit_probes",
    "probe_seq BIGINT, transaction_id_unique BIGINT, new_document_info STRING",
)

#: The latest committed version of each logical file. The manifest is a JSON object mapping fact tables to IDs.
LOAD_LEDGER = Table(
    "load_ledger",
    """logical_key STRING, remote_path STRING, requested_date DATE, source_folder STRING, content_hash STRING,
    transaction_manifest STRING, updated_at TIMESTAMP_NTZ""",
    key=("logical_key",),
)

#: One row per update of a file version's lifecycle stage.
LIFECYCLE_EVENTS = Table(
    "lifecycle_events",
    """event_seq BIGINT, version_key STRING, logical_key STRING, remote_path STRING, requested_date STRING,
    filename STRING, source_folder STRING, db_id STRING, report_num STRING, content_hash STRING,
    transaction_count BIGINT, stage STRING, updated_at TIMESTAMP_NTZ, last_error STRING""",
)

#: Warehouse variants of the two tables above: partitioned by requested date, with each row's commit version.
LEDGER = Table(
    LOAD_LEDGER.name,
    f"{LOAD_LEDGER.schema}, version BIGINT",
    partition_by=partition_by_period(_LOGICAL_KEY_DATE_SQL, "day"),
)
STAGES = Table(
    LIFECYCLE_EVENTS.name,
    f"{LIFECYCLE_EVENTS.schema}, version BIGINT",
    partition_by=partition_by_period(_LOGICAL_KEY_DATE_SQL, "week"),
)

#: One row per status update of a load or download.
OPERATION_EVENTS = Table(
    "operation_events",
    """event_seq BIGINT, operation_id STRING, request_id STRING, operation_type STRING, status STRING,
    requested_date STRING, source_folder STRING, component STRING, instance_id STRING, started_at TIMESTAMP_NTZ,
    updated_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, error_message STRING, failed_stage STRING,
    timeout_report_sent BOOLEAN, crash_suspected BOOLEAN""",
)

#: The processing result of each delivered file. ``outcome`` is null for a file that was not queued.
#: ``version`` is the commit that processed it; ``base_version`` is a commit with the prior state of its source.
DELIVERY_LOG = Table(
    "delivery_log",
    f"""{LISTING_DDL}, disposition STRING, version_key STRING, outcome STRING, records_loaded BIGINT, error STRING,
    table_counts MAP<STRING, BIGINT>, version BIGINT, base_version BIGINT""",
    partition_by=("run_id",),
)

#: File versions that failed to parse, with their raw bytes. Large landed files keep only the part with the first error.
QUARANTINE = Table(
    "quarantine",
    """version_key STRING, logical_key STRING, first_delivery_seq BIGINT, deliveries BIGINT, reason STRING,
    line_no BIGINT, faulty_records BIGINT, withheld_records BIGINT, content BINARY, version BIGINT""",
    partition_by=partition_by_period(_LOGICAL_KEY_DATE_SQL, "week"),
)

#: Files in the landing folder that are not recognized as deliveries, with the reason.
STRAY_FILES = Table(
    "stray_files",
    "path STRING, size_bytes BIGINT, received_at TIMESTAMP_NTZ, reason STRING",
)

#: One report per run, reflecting its latest attempt.
RUN_REPORTS = Table(
    "run_reports",
    """run_id BIGINT, requested_date DATE, status STRING, files_processed BIGINT, files_skipped BIGINT,
    files_recovered BIGINT, transactions_loaded BIGINT, errors BIGINT, error_breakdown MAP<STRING, BIGINT>,
    error_samples ARRAY<STRUCT<position: BIGINT, stage: STRING, path: STRING, file_name: STRING, error: STRING>>,
    table_details MAP<STRING, BIGINT>, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, seconds DOUBLE,
    seconds_per_file DOUBLE""",
    key=("run_id",),
)

#: The details of a run's report, one row per source.
FOLDER_REPORTS = Table(
    "folder_reports",
    """run_id BIGINT, source_folder STRING, status STRING, files_found BIGINT, files_queued BIGINT,
    files_skipped BIGINT, files_processed BIGINT, files_recovered BIGINT, files_failed BIGINT,
    last_issue_stage STRING, last_issue_message STRING""",
    key=("run_id", "source_folder"),
    partition_by=("run_id",),
)

#: The outcome of each manually loaded file.
MANUAL_FILES = Table(
    "manual_files",
    """path STRING, delivery_seq BIGINT, outcome STRING, records BIGINT, error STRING, operation_id STRING,
    version BIGINT""",
    partition_by=("version",),
)

#: Record counts per manual load and fact table.
MANUAL_COUNTS = Table(
    "manual_counts", "table_name STRING, records BIGINT, operation_id STRING"
)
