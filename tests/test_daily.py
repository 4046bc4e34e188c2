"""Integration tests for the daily job, using files on disk in a landing directory."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, content, line
from tillhouse.errors import InvalidRequestError
from tillhouse.frames import create_literal_df
from tillhouse.jobs.daily import load_day
from tillhouse.jobs.recovery import recover_operations
from tillhouse.layouts import ID
from tillhouse.operators.inventory import build_inventory
from tillhouse.operators.operations import aggregate_events
from tillhouse.sources.landing import Run, open_landing
from tillhouse.sources.operation_log import Operation, OperationLog, utc_now
from tillhouse.sources.schemas import (
    FOLDER_REPORTS,
    RUN_REPORTS,
    SOURCE_ROSTER,
    STRAY_FILES,
)
from tillhouse.sources.warehouse import Warehouse

# The truncated file (_torn.txt) is synthetic test data.
FIRST_RUN = {
    "K1/MAIN/1/response.txt": content(line(1), line(2), line(3, 55)),
    "K1/MAIN/1/.response.txt.crc": b"sum",
    "K1/MAIN/2/SaveResult001.txt": b"ok",
    "K1/MAIN/3/.upload": b"...",
    "K1/MAIN/4/_torn.txt": content(line(8), "9;14.02"),
    "K2/Зал 1/5/response.txt": b"",
    "K9/MAIN/6/response.txt": content(line(7)),
    "K9/MAIN/7/response.txt.processed": b"",
}


def write_landing_files(base_dir, run_id: int, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        path = base_dir / "landing" / str(DAY) / str(run_id) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(base_dir / "landing")


@pytest.fixture
def roster(spark):
    sources = [
        {"kassa_code": kassa_code, "folder_name": "MAIN"} for kassa_code in ("K1", "K3")
    ]
    return create_literal_df(spark, SOURCE_ROSTER.schema, sources)


def test_listing_includes_hidden_and_empty_files(spark, tmp_path):
    landing = open_landing(
        spark, write_landing_files(tmp_path, 1, FIRST_RUN), [Run(1, DAY), Run(2, DAY)]
    )
    assert_same_rows(
        build_inventory(landing.located).where("delivery_seq > 1").drop("folder_name"),
        [
            (2, "K1", "SaveResult001.txt", 2, "excluded"),
            (3, "K1", ".upload", 3, "hidden"),
            (4, "K1", "_torn.txt", 52, "queued"),
            (5, "K2", "response.txt", 0, "queued"),
            (6, "K9", "response.txt", 43, "has_marker"),
            (7, "K9", "response.txt.processed", 0, "marker"),
        ],
    )


def test_unexpected_files_are_reported_without_failing_load(spark, tmp_path, roster):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    delivery_path = "K3/MAIN/1/response.txt"
    os.utime(
        f"{write_landing_files(tmp_path, 1, {delivery_path: content(line(1))})}/{DAY}/1/{delivery_path}",
        (0, 0),
    )
    hidden = ["K1/MAIN/.keep", ".DS_Store", "K1/.trash/response.txt"]
    misplaced = ["K1/MAIN/response.txt", "notes.txt", f"K1/MAIN/{10**30}/response.txt"]
    conflicting = ["K3/MAIN/1/Thumbs.db", "K1/MAIN/1/response.txt"]
    landing_dir = write_landing_files(
        tmp_path,
        1,
        dict.fromkeys([*hidden, *misplaced, *conflicting], content(line(2))),
    )
    for _ in range(2):
        assert load_day(warehouse, landing_dir, roster, DAY, 1).first()[3:8] == (
            1,
            0,
            0,
            1,
            1,
        )

    assert_same_rows(
        warehouse.view().store.keys().select("source_folder", ID), [("K3/MAIN", 1)]
    )
    paths_by_reason = {
        "not in a delivery's folder": misplaced,
        "another file has landed as this delivery": conflicting,
    }
    expected = [
        (f"{DAY}/1/{path}", reason)
        for reason, paths in paths_by_reason.items()
        for path in paths
    ]
    assert_same_rows(
        warehouse.view().read(STRAY_FILES).select("path", "reason"), expected
    )


def test_run_is_loaded_reported_and_idempotent(spark, tmp_path, roster):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    landing_dir = write_landing_files(tmp_path, 1, FIRST_RUN)
    report = load_day(warehouse, landing_dir, roster, "2025-02-14", 1).first()

    assert report[:8] == (1, DAY, "partial", 1, 3, 0, 3, 3)
    assert report.error_breakdown == {
        "empty_response": 1,
        "file_parse_error": 1,
        "no_response": 1,
    }
    assert report.error_samples[0] == (
        1,
        "file_parse_error",
        "/response/K1/MAIN",
        "_torn.txt",
        "line 2: few_fields",
    )
    assert report.table_details == {
        "tx_item_registration_1_11": 2,
        "tx_document_close_55": 1,
    }
    statuses = [
        ("K1/MAIN", "partial"),
        ("K2/Зал 1", "empty_response"),
        ("K3/MAIN", "no_response"),
    ]
    assert_same_rows(
        warehouse.view().read(FOLDER_REPORTS).select("source_folder", "status"),
        statuses,
    )
    messages = {
        row.last_issue_message
        for row in warehouse.view().read(FOLDER_REPORTS).collect()
    }
    assert messages == {
        "_torn.txt does not parse: line 2: few_fields",
        "response.txt is empty",
        "no file arrived",
    }
    marker_dirs = {path.parent.name for path in tmp_path.glob("landing/**/*.processed")}
    assert marker_dirs == {"1", "7"}
    operation = aggregate_events(warehouse.operations.events()).first()
    assert (operation.status, operation.failed_stage) == ("partial", "file_parse_error")
    assert operation.requested_date == "2025-02-14"

    write_landing_files(
        tmp_path,
        2,
        {
            "K1/MAIN/10/response.txt": content(line(2)),
            "K3/MAIN/11/response.txt": content(),
        },
    )
    assert (
        load_day(warehouse, landing_dir, roster, DAY, 2).first().status == "completed"
    )
    assert load_day(warehouse, landing_dir, roster, DAY, 1).first()[:11] == report[:11]
    assert_same_rows(warehouse.view().store.keys().select(ID), [(2,)])
    assert warehouse.view().read(RUN_REPORTS).count() == 2


def test_loads_file_previously_listed_as_partial_upload(spark, tmp_path, roster):
    def run_load(files: dict[str, bytes]) -> tuple:
        return load_day(
            warehouse, write_landing_files(tmp_path, 1, files), roster, DAY, 1
        ).first()[3:8]

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert run_load({"K1/MAIN/1/.response.txt": b"#"}) == (0, 0, 0, 0, 2)
    assert run_load({"K1/MAIN/1/response.txt": content(line(1), line(2))}) == (
        1,
        0,
        0,
        2,
        1,
    )
    stored_keys_df = warehouse.view().store.keys()
    assert run_load({}) == (1, 0, 0, 2, 1)
    assert_same_rows(stored_keys_df.select(ID), [(1,), (2,)])
    assert warehouse.view().store.keys().inputFiles() == stored_keys_df.inputFiles()


@pytest.mark.parametrize(
    "day",
    [
        "",
        "14.02.2025",
        "2025-2-14",
        "20250214",
        "2025-02-30",
        "2025-02-14 ",
        "2025-02-16",
    ],
)
def test_rejects_malformed_and_future_dates(spark, tmp_path, roster, day):
    with pytest.raises(InvalidRequestError):
        load_day(
            Warehouse(spark, tmp_path),
            str(tmp_path),
            roster,
            day,
            1,
            today=date(2025, 2, 15),
        )
    assert not list(tmp_path.iterdir())


def test_run_is_recorded_as_failed_on_exception(spark, tmp_path, roster):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    failing_roster_df = roster.where("raise_error('the roster is gone') IS NULL")
    with pytest.raises(Exception, match="the roster is gone"):
        load_day(
            warehouse,
            write_landing_files(
                tmp_path, 1, {"K1/MAIN/1/response.txt": content(line(1))}
            ),
            failing_roster_df,
            DAY,
            1,
        )
    assert aggregate_events(warehouse.operations.events()).first().status == "failed"
    assert warehouse.view().version == 0


def test_stale_operation_is_marked_abandoned_once(spark, tmp_path):
    log = OperationLog(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), log.track([Operation("load")]):
        raise KeyboardInterrupt
    with log.track([Operation("download")]):
        pass
    later = utc_now() + timedelta(hours=3)
    assert [
        recover_operations(log),
        recover_operations(log, later),
        recover_operations(log, later),
    ] == [0, 1, 0]
    statuses_df = aggregate_events(log.events()).select(
        "operation_type", "status", "crash_suspected"
    )
    assert_same_rows(
        statuses_df, [("load", "abandoned", True), ("download", "completed", False)]
    )
