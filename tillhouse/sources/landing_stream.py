"""A streaming source for the landing directory whose micro-batches do not grow with the history of finished runs.

Spark's file stream source lists the full history on every trigger, and skips both empty files, such as markers, and
names that start with an underscore. Here only the latest runs are *open*, and the checkpointed offset records the
earliest of them. A batch lists the runs that were open at its start offset plus all later ones, so each run is listed
once more after it finishes and none is missed, regardless of downtime. Late-arriving files in a finished run are picked
up by the next *sweep*, a batch that performs a full listing.

A file is listed repeatedly while its run is open. Deduplication against the delivery log prevents loading it twice.
"""

from __future__ import annotations

import re
import sys
import time
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tillhouse.sources.file_tasks import LISTED_FILES_DDL, list_folders, open_filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN_FOLDER_PATTERN = r"\d{4}-\d\d-\d\d/(-?\d+)"


class LandingSource(DataSource):
    """Streaming data source for the landing directory. Its options are the arguments of :class:`LandingReader`."""

    @classmethod
    def name(cls) -> str:
        return "tillhouse_landing"

    def schema(self) -> str:
        return LISTED_FILES_DDL

    def streamReader(self, schema: StructType) -> LandingReader:
        int_options = {
            name: int(self.options[name])
            for name in ("open_runs", "sweep_seconds", "tasks")
        }
        return LandingReader(self.options["root"], **int_options)


class LandingReader(DataSourceStreamReader):
    """Stream reader that lists landed files, with shops hash-partitioned across tasks.

    Planning uses only the run directory names, whose count grows with time rather than with data volume.

    Args:
        root: The fully qualified path of the landing directory.
        open_runs: The number of latest runs that every batch lists.
        sweep_seconds: The sweep interval. The first batch in each interval is a sweep; with 0, every batch is.
        tasks: The number of tasks to distribute the shops across.
    """

    def __init__(
        self, root: str, open_runs: int, sweep_seconds: int, tasks: int
    ) -> None:
        self._root = root
        self._open_runs = open_runs
        self._sweep_seconds = sweep_seconds
        self._tasks = tasks

    def initialOffset(self) -> dict:
        return {"listed_at": 0, "first_open_run": None}

    def latestOffset(self) -> dict:
        open_run_ids = sorted(
            {run_id for run_id in self._tops().values() if run_id is not None}
        )[-self._open_runs :]
        return {
            "listed_at": time.time_ns(),
            "first_open_run": min(open_run_ids, default=None),
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        sweep_interval_ns = max(self._sweep_seconds * 10**9, 1)
        first_open_run = start["first_open_run"]
        is_sweep = (
            first_open_run is None
            or start["listed_at"] // sweep_interval_ns
            != end["listed_at"] // sweep_interval_ns
        )
        run_id_by_path = self._tops()
        run_paths = [
            path
            for path, run_id in run_id_by_path.items()
            if run_id is not None and (is_sweep or run_id >= first_open_run)
        ]
        other_paths = [
            path
            for path, run_id in run_id_by_path.items()
            if run_id is None and is_sweep
        ]
        # List the newest run first, so a listed file's earlier deliveries from that shop are included even as files arrive.
        paths = [*sorted(run_paths, key=run_id_by_path.get, reverse=True), *other_paths]
        return [
            InputPartition((paths, task_index)) for task_index in range(self._tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        (paths, task_index), filesystem = partition.value, open_filesystem(self._root)
        for path in paths:
            assigned_paths = [
                shop_path
                for shop_path in _list_children(filesystem, path)
                if zlib.crc32(_basename(shop_path).encode()) % self._tasks == task_index
            ]
            paths_batch = pa.record_batch(
                {"origin": [0] * len(assigned_paths), "path": assigned_paths}
            )
            yield from list_folders(iter([paths_batch]), self._root, recursive=True)

    def _tops(self) -> dict[str, int | None]:
        """Map each second-level entry and top-level file to its ``run_id``, or to None if it is not a run directory."""
        filesystem = open_filesystem(self._root)
        date_paths = [
            path
            for path in _list_children(filesystem, "")
            if not path.startswith((".", "_"))
        ]
        paths = chain.from_iterable(
            _list_children(filesystem, path) for path in date_paths
        )
        return {
            path: (
                int(run_match[1])
                if (run_match := re.fullmatch(_RUN_FOLDER_PATTERN, path))
                else None
            )
            for path in paths
        }


def _list_children(filesystem: fs.FileSystem, path: str) -> list[str]:
    """List a directory's immediate children, or the path itself if it is a file."""
    if path and filesystem.get_file_info(path).is_file:
        return [path]
    return [
        entry.path
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    ]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
