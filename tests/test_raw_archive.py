"""Tests for the archive of raw cash register files. All test files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, content, line
from tillhouse.cli import main
from tillhouse.jobs import raw_archive
from tillhouse.jobs.raw_archive import (
    RAW_CHUNKS,
    archive_runs,
    audit_archive,
    restore_runs,
)
from tillhouse.layouts import ID
from tillhouse.sources import file_tasks
from tillhouse.sources.commits import Attempt, Commit
from tillhouse.sources.landing import Run
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.deliveries import LandingFolderSource, start_loading

RUNS = [Run(1, DAY), Run(2, DAY)]


def write_landing_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        path = folder / str(DAY) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return str(folder)


def read_landing_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder / str(DAY))): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_archive_round_trips_files_and_deduplicates_content(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_archive, "CHUNK_BYTES", 100)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    large_content = random.Random(1).randbytes(5000)
    files = {
        "1/K1/MAIN/1/response.txt": large_content,
        "1/K1/MAIN/1/response.txt.processed": b"",
        "1/K2/Зал 1/2/_torn.gz": large_content[:101],
        "2/K1/MAIN/3/response.txt": large_content,
        "2/K1/MAIN/4/empty.txt": b"",
        "2/K1/MAIN/5/SaveResult001.txt": b"ok",
    }
    skipped_files = {
        "1/K1/MAIN/6/.upload": b"...",
        "2/K1/notes.txt": b"?",
        "3/K1/MAIN/7/response.txt": b"under way",
    }
    landing = write_landing_files(tmp_path / "landing", files | skipped_files)
    archive = str(tmp_path / "archive")
    assert (
        main(["archive-raw", "--landing", landing, "--archive", archive, f"{DAY}/1"])
        == 0
    )
    assert_same_rows(
        archive_runs(spark, landing, archive, RUNS),
        [
            (1, "K1/MAIN", 2, 5000, 0, None),
            (1, "K2/Зал 1", 1, 101, 0, None),
            (2, "K1/MAIN", 3, 5002, 0, None),
            (2, None, 0, 0, 1, f"{DAY}/2/K1/notes.txt: not in a delivery's folder"),
        ],
    )
    archive_runs(spark, landing, archive, RUNS)
    commit = Commit.last(spark, archive)
    assert (
        commit.version == 2
        and read_landing_files(tmp_path / "landing") == files | skipped_files
    )
    assert (
        sum(len(chunk.content) for chunk in commit.read(RAW_CHUNKS).collect())
        == 5000 + 101 + 2
    )

    contents = list(files.values())
    expected = [
        (hashlib.sha256(data).hexdigest(), contents.count(data), True)
        for data in contents
    ]
    assert_same_rows(
        audit_archive(spark, archive).select("content_hash", "copies", "is_intact"),
        expected,
    )

    existing_files = {"2/K1/MAIN/3/response.txt": b"already there"}
    assert (
        restore_runs(
            spark,
            write_landing_files(tmp_path / "restored", existing_files),
            archive,
            RUNS,
        )
        == len(files) - 1
    )
    assert read_landing_files(tmp_path / "restored") == files | existing_files


def test_archive_is_atomic_and_detects_modified_files_and_corruption(
    spark, tmp_path, monkeypatch
):
    def archive_and_get_issues() -> list[str]:
        report = archive_runs(spark, landing, archive, RUNS).collect()
        return sorted(
            row.first_issue.split("/")[-1] for row in report if row.files_left
        )

    def interrupt_commit(_: Attempt) -> None:
        raise KeyboardInterrupt

    def modify_file_and_store(*args):
        write_landing_files(tmp_path / "landing", {"1/K2/MAIN/2/b.txt": b"SECOND"})
        return original_store(*args)

    landing = write_landing_files(
        tmp_path / "landing",
        {"1/K1/MAIN/1/a.txt": b"first", "1/K2/MAIN/2/b.txt": b"second"},
    )
    archive = str(tmp_path / "archive")
    original_store = raw_archive._store_contents
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Attempt, "commit", interrupt_commit)
        archive_and_get_issues()
    assert audit_archive(spark, archive).isEmpty()

    with monkeypatch.context() as patch:
        patch.setattr(raw_archive, "_store_contents", modify_file_and_store)
        assert archive_and_get_issues() == ["b.txt: changed while it was copied"]
    write_landing_files(
        tmp_path / "landing",
        {"1/K1/MAIN/1/a.txt": b"FIRST", "1/K2/MAIN/2/b.txt": b"second"},
    )
    assert archive_and_get_issues() == ["a.txt: changed since it was archived"]

    (path,) = tmp_path.glob("archive/raw_chunks/*/stored_in=2/*.parquet")
    chunks = pq.ParquetFile(path).read()
    pq.write_table(
        chunks.drop_columns("content").append_column("content", [[b"rotten"]]), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    audit_df = audit_archive(spark, archive).select("file_name", "is_intact")
    assert_same_rows(audit_df, [("a.txt", True), ("b.txt", False)])
    assert main(["audit-raw", "--archive", archive]) == 1
    with pytest.raises(OSError, match="b.txt"):
        restore_runs(spark, str(tmp_path / "restored"), archive, RUNS)
    assert read_landing_files(tmp_path / "restored") == {}


def test_unreadable_file_does_not_fail_task(tmp_path):
    (tmp_path / "here").write_bytes(b"abc")
    input_batch = pa.record_batch(
        {"path": ["gone", "here"], "start": [0, 1], "size_bytes": [3, 3]}
    )
    root = f"file:{tmp_path}"
    ((missing, readable),) = (
        batch.to_pylist() for batch in file_tasks.try_hashing(iter([input_batch]), root)
    )
    assert missing["content_hash"] is None and missing["issue"].startswith(
        "cannot be read"
    )
    assert (readable["content_hash"], readable["issue"]) == (
        hashlib.sha256(b"abc").hexdigest(),
        None,
    )
    assert next(file_tasks.read_chunks(iter([input_batch]), root, 10))[
        "content"
    ].to_pylist() == [b"", b"bc"]


def test_late_marker_reloads_purged_run_from_archive(spark, tmp_path):
    def load_and_get_ids(landing: str) -> list[int]:
        start_loading(
            LandingFolderSource(spark, landing, 1, timedelta(0), archive), warehouse
        ).awaitTermination()
        return sorted(row[ID] for row in warehouse.view().store.keys().collect())

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    archive = str(tmp_path / "archive")
    full_landing = write_landing_files(
        tmp_path / "full",
        {"1/K1/MAIN/1/a.txt": content(line(1)), "2/K1/MAIN/2/b.txt": content(line(2))},
    )
    assert load_and_get_ids(full_landing) == [1, 2]
    archive_runs(spark, full_landing, archive, RUNS)
    assert load_and_get_ids(
        write_landing_files(tmp_path / "cleared", {"1/K1/MAIN/3/a.txt.processed": b""})
    ) == [2]
