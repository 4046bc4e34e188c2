"""Test incremental file discovery in the landing folder, which skips completed runs between full scans."""

from __future__ import annotations

import json
from datetime import timedelta

from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, content, line
from tillhouse.layouts import ID
from tillhouse.sources.landing_stream import LandingReader
from tillhouse.sources.schemas import STRAY_FILES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.deliveries import LandingFolderSource
from tillhouse.streaming.source_status import read_source_status, start_source_status

INFINITE_DURATION = timedelta(days=100_000)


def write_landing_files(folder, files: dict[str, bytes]) -> None:
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)


def test_micro_batch_lists_only_open_runs_and_full_scan_lists_all_files(tmp_path):
    def run_micro_batch(elapsed_seconds: int = 0) -> list[str]:
        reader = LandingReader(
            f"file:{tmp_path}", open_runs=2, sweep_seconds=3600, tasks=3
        )
        start = offsets[-1] if offsets else reader.initialOffset()
        offsets.append(
            {
                **reader.latestOffset(),
                "listed_at": start["listed_at"] + elapsed_seconds * 10**9 + 1,
            }
        )
        batches = [
            batch
            for partition in reader.partitions(start, offsets[-1])
            for batch in reader.read(partition)
        ]
        return sorted(
            row["path"]
            for batch in batches
            for row in batch.to_pylist()
            if not row["is_folder"]
        )

    def make_run_paths(runs) -> list[str]:
        day_by_run = {run: DAY - timedelta(run % 4) for run in runs}
        return sorted(
            f"{day}/{run}/K{shop}/MAIN/{run}{shop}/_empty"
            for run, day in day_by_run.items()
            for shop in range(5)
        )

    offsets = []
    assert run_micro_batch() == []
    write_landing_files(tmp_path, dict.fromkeys(make_run_paths(range(30)), b""))
    assert run_micro_batch() == make_run_paths(range(30))
    assert run_micro_batch() == make_run_paths([28, 29])

    write_landing_files(tmp_path, dict.fromkeys(make_run_paths(range(30, 35)), b""))
    assert run_micro_batch() == make_run_paths(range(28, 35))

    late_paths = [
        f"{DAY}/0/K1/MAIN/999/late.txt",
        f"{DAY}/notes.txt",
        "old/files/a.txt",
        "readme",
    ]
    write_landing_files(
        tmp_path, dict.fromkeys([*late_paths, ".keep", "_work/draft"], b"")
    )
    assert run_micro_batch() == make_run_paths([33, 34])
    assert run_micro_batch(elapsed_seconds=3600) == sorted(
        [*make_run_paths(range(35)), *late_paths]
    )
    assert run_micro_batch() == make_run_paths([33, 34])


def test_stream_finds_late_files_and_markers_and_tolerates_unrecognized_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    landing = tmp_path / "landing"

    def ingest_and_get_ids(
        files: dict[str, bytes], full_scan_interval: timedelta
    ) -> list[int]:
        write_landing_files(landing / str(DAY), files)
        start_source_status(
            LandingFolderSource(spark, str(landing), 1, full_scan_interval), warehouse
        ).awaitTermination()
        return sorted(row[ID] for row in warehouse.view().store.keys().collect())

    initial_files = {
        "1/K1/MAIN/1/a.txt": content(line(1)),
        "2/K1/MAIN/2/b.txt": content(line(2)),
    }
    assert ingest_and_get_ids(
        {**initial_files, "2/K1/MAIN/.keep": b"", "2/K1/notes.txt": b"?"},
        INFINITE_DURATION,
    ) == [1, 2]
    offset = json.loads(
        (tmp_path / "warehouse/checkpoint/offsets/0").read_text().splitlines()[-1]
    )
    assert offset["first_open_run"] == 2

    late_files = {
        "1/K1/MAIN/3/a.txt.processed": b"",
        "1/K2/MAIN/4/c.txt": content(line(4)),
        "1/K2/MAIN/5/empty.txt": b"",
    }
    assert (
        ingest_and_get_ids(late_files, INFINITE_DURATION) == [1, 2]
        and warehouse.view().version == 1
    )
    assert ingest_and_get_ids({}, timedelta(0)) == [2, 4]

    view = warehouse.view()
    assert_same_rows(
        view.read(STRAY_FILES).select("path"), [(f"{DAY}/2/K1/notes.txt",)]
    )
    status_df = read_source_status(view)
    line_length = len(view.store.lines().first().record_line)
    expected_counts = [
        ("K1/MAIN", 1, 1, 0, 1, line_length),
        ("K2/MAIN", 2, 1, 1, 1, line_length),
    ]
    assert_same_rows(status_df.select(status_df.columns[:6]), expected_counts)
    assert all("source_status" in file for file in status_df.inputFiles())
