"""Daily job that loads a requested date from the landing folder and writes the run reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tillhouse import outcomes as oc
from tillhouse.concurrency import run_concurrently
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.frames import create_literal_df
from tillhouse.jobs.dates import parse_requested_day
from tillhouse.jobs.loading import stage_deliveries
from tillhouse.operators.run_reports import folder_reports, run_reports, with_timing
from tillhouse.sources import schemas
from tillhouse.sources.landing import Run, mark_processed, open_landing
from tillhouse.sources.operation_log import Operation, utc_now
from tillhouse.sources.warehouse import WarehouseUpdate, Warehouse


def load_day(
    warehouse: Warehouse,
    landing: str,
    roster: DataFrame,
    requested_date: str | date,
    run_id: int,
    file_format: FileFormat = TILL_FORMAT,
    today: date | None = None,
) -> DataFrame:
    """Execute a single run and return its report. A malformed or future date is rejected before any side effects.

    The date selects which files to load. It does not filter records, so a file may contain records from other dates.
    """
    return load_runs(
        warehouse,
        landing,
        roster,
        [Run(run_id, parse_requested_day(requested_date, today))],
        file_format,
    )


def load_runs(
    warehouse: Warehouse,
    landing: str,
    roster: DataFrame,
    runs: Sequence[Run],
    file_format: FileFormat = TILL_FORMAT,
) -> DataFrame:
    """Execute the runs in a single commit, as if they ran sequentially, and return one report per run.

    Reruns are incremental: they load only newly landed files and update the run's report. Unexpected files are
    listed in ``stray_files`` and excluded from all reports.
    """
    operations = {
        run.run_id: Operation(
            "load", f"run-{run.run_id}", run.requested_date.isoformat()
        )
        for run in runs
    }
    run_filter = col("run_id").isin(list(operations))
    with warehouse.operations.track(list(operations.values())):
        run_rows = [
            {**vars(run), "started_at": operations[run.run_id].started_at}
            for run in runs
        ]
        deliveries = open_landing(warehouse.spark, landing, runs)
        update = warehouse.begin()
        stage_deliveries(update, deliveries, file_format)
        delivery_log = update.after.read(
            schemas.DELIVERY_LOG, [(run_id,) for run_id in operations]
        )
        _stage_reports(
            update,
            delivery_log,
            create_literal_df(warehouse.spark, schemas.LOAD_RUNS.schema, run_rows),
            roster,
        )
        reports = update.commit().read(schemas.RUN_REPORTS).where(run_filter)

        # Marker files only inform the file transfer process. The delivery log is what prevents duplicate loads.
        mark_processed(
            deliveries, delivery_log.where(~col("outcome").isin(oc.FAILURE_OUTCOMES))
        )
        for report in (
            reports.where(col("errors") > 0)
            .select("run_id", "errors", "error_samples")
            .collect()
        ):
            _record_errors(operations[report.run_id], report)
    return reports


def _stage_reports(
    update: WarehouseUpdate, delivery_log: DataFrame, runs: DataFrame, roster: DataFrame
) -> None:
    def write_run_reports() -> None:
        update.upsert(
            schemas.RUN_REPORTS,
            with_timing(run_reports(delivery_log, runs, roster), runs, utc_now()),
        )

    def write_folder_reports() -> None:
        update.upsert(
            schemas.FOLDER_REPORTS, folder_reports(delivery_log, runs, roster)
        )

    run_concurrently(
        delivery_log.sparkSession, [write_run_reports, write_folder_reports]
    )


def _record_errors(operation: Operation, report: Row) -> None:
    first_error = report.error_samples[0]
    location = "/".join(filter(None, [first_error.path, first_error.file_name]))
    operation.status = oc.PARTIAL
    operation.failed_stage = first_error.stage
    operation.error_message = f"{report.errors} errors; the first is {first_error.error or first_error.stage} in {location}"
