"""Distributed listing, reading and writing of individual files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.frames import create_literal_df
from tillhouse.sources import file_tasks
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.hadoop import HadoopFolder

BYTES_PER_TASK = 64 * 1024 * 1024
#: The approximate number of bytes of file content per row.
PART_BYTES = 8 * 1024 * 1024


def repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by ``path``. Rows are tiny but expensive to process, so Spark must not coalesce the partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "path")


def repartition_by_size(df: DataFrame, total_bytes: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``total_bytes`` and using at least one per core."""
    return df.repartition(
        max(
            total_bytes // BYTES_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def list_files(
    spark: SparkSession, root: str, paths: Sequence[str], fanout_depth: int = 1
) -> DataFrame:
    """Recursively list the files at or under ``paths``, including hidden and empty ones. Paths are relative to ``root``.

    ``origin`` is the index of the input path under which a file was found. The first ``fanout_depth`` directory levels
    are listed one at a time, repartitioning after each to distribute the subdirectories across all tasks.
    """
    list_fn = partial(file_tasks.list_folders, root=HadoopFolder(spark, root).uri)
    path_rows = [
        {"origin": index, "path": path}
        for index, path in enumerate(dict.fromkeys(paths))
    ]
    paths_df = create_literal_df(spark, "origin INT, path STRING", path_rows)
    for _ in range(fanout_depth):
        paths_df = repartition_by_path(
            paths_df.mapInArrow(
                partial(list_fn, recursive=False), file_tasks.LISTED_FILES_DDL
            )
        )
    entries_df = paths_df.mapInArrow(
        partial(list_fn, recursive=True), file_tasks.LISTED_FILES_DDL
    )
    return entries_df.where(~col("is_folder")).drop("is_folder")


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``root``, and return the number of files written."""
    root = HadoopFolder(files_df.sparkSession, root).uri
    with file_tasks.work_folder(root) as staging_dir:
        write_fn = partial(file_tasks.write_files, root=root, work=staging_dir)
        return (
            files_df.select("path", "content")
            .mapInArrow(write_fn, "path STRING")
            .count()
        )


@dataclass(frozen=True)
class FileDeliveries(Deliveries):
    """Deliveries stored as files under ``root``. Large files are split into parts that are read and parsed in parallel.

    Attributes:
        located: The file listing, including each file's ``path`` and ``size_bytes``.
        readable: The rows of ``located`` that can be fetched, at most one per ``delivery_seq``.
        size: The total size of the files in bytes.
    """

    root: str
    located: DataFrame
    readable: DataFrame
    size: int
    strays: DataFrame | None = None

    @property
    def listing(self) -> DataFrame:
        return self.located.drop("path", "size_bytes")

    def hashed(self, selection: DataFrame) -> DataFrame:
        return self._read(
            selection,
            partial(file_tasks.hash_files, part_bytes=PART_BYTES),
            file_tasks.HASH_RESULT_DDL,
        )

    def fetch(self, selection: DataFrame, line: str | None = None) -> DataFrame:
        parts_sql = (
            f"slice(filter(parts, part -> part.lines_before < coalesce({line}, 1)), -1, 1)"
            if line
            else "parts"
        )
        parts_df = selection.selectExpr("* EXCEPT (parts)", f"inline({parts_sql})")
        return self._read(
            parts_df, file_tasks.read_parts, "content BINARY", "start"
        ).drop("header_size", "start", "size")

    def _read(
        self,
        selection: DataFrame,
        task_fn: Callable,
        added_columns_ddl: str,
        *partition_keys: str,
    ) -> DataFrame:
        spark = selection.sparkSession
        files_df = self.readable.select("delivery_seq", "path")
        files_df = files_df.join(selection, "delivery_seq")
        read_fn = partial(task_fn, root=HadoopFolder(spark, self.root).uri)
        schema = StructType([*files_df.schema, *StructType.fromDDL(added_columns_ddl)])
        return (
            repartition_by_size(files_df, self.size, "path", *partition_keys)
            .mapInArrow(read_fn, schema)
            .drop("path")
        )
