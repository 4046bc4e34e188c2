"""Atomic partition overwrite across multiple Parquet tables.

A writer stages each changed partition in a new directory, ``<table>/write=<version>-<id>/<partition>``. It then
publishes a small manifest, ``commits/<version>.json``, which maps every partition to its current directory. Only the
latest manifest is read, and reading a table is a plain scan. A failed write leaves only unreferenced directories.
A single writer is assumed; a concurrent writer fails at commit time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConcurrentWriteError
from tillhouse.frames import create_literal_df
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import unless_set
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.schemas import Table

#: The values of a table's partition columns.
Partition = tuple[int, ...]

# Each task reads only a few partitions, so keeping one writer open per partition avoids a sort before the write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


@dataclass(frozen=True)
class Commit:
    """A snapshot of the tables under a root directory. Version 0 is the empty state before the first commit.

    Attributes:
        writes: Maps each table and partition directory to the ID of the write that contains its data.
        notes: Metadata committed along with the data, such as the last processed streaming batch.
    """

    spark: SparkSession
    root: str
    version: int = 0
    writes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def last(cls, spark: SparkSession, root: str) -> Commit:
        """Load the latest commit. Versions are contiguous, so an exponential search finds it in a few lookups."""
        commits_dir = HadoopFolder(spark, f"{root}/commits")
        version = 0
        step = 1
        while step:
            if commits_dir.has(_commit_file_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return cls(
            spark,
            str(root),
            version,
            **(
                json.loads(commits_dir.read(_commit_file_name(version)))
                if version
                else {}
            ),
        )

    def has(self, table: Table) -> bool:
        return table.name in self.writes

    def partitions(self, table: Table, after: int = 0) -> set[Partition]:
        """Return the table's partitions that were last written in a version later than ``after``."""
        writes = self.writes.get(table.name, {})
        return {
            _parse_partition_values(partition_dir)
            for partition_dir, write_id in writes.items()
            if int(write_id.split("-")[0]) > after
        }

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. Return an empty DataFrame if it has never been written."""
        paths = self._paths(table, partitions)
        if not paths:
            return create_literal_df(self.spark, table.schema)
        reader = self.spark.read.schema(f"{table.schema}, write STRING").option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*paths).selectExpr(*table.columns)

    def has_file_of(
        self, min_bytes: int, table: Table, partitions: Collection[Partition]
    ) -> bool:
        """Return whether any of the given partitions contains a file of at least ``min_bytes`` bytes."""
        return any(
            HadoopFolder(self.spark, path).has_file_of(min_bytes)
            for path in self._paths(table, partitions)
        )

    def _paths(
        self, table: Table, partitions: Collection[Partition] | None
    ) -> list[str]:
        partition_filter = None if partitions is None else set(partitions)
        return [
            f"{self.root}/{table.name}/write={write_id}/{partition_dir}"
            for partition_dir, write_id in self.writes.get(table.name, {}).items()
            if partition_filter is None
            or _parse_partition_values(partition_dir) in partition_filter
        ]


class Attempt:
    """Stages writes that become visible on :meth:`commit`. Different tables may be written concurrently."""

    def __init__(self, base: Commit) -> None:
        self.version = base.version + 1
        self.notes = dict(base.notes)
        self._base = base
        self._writes = dict(base.writes)

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may add new partitions but must not touch other existing ones.

        ``unchanged_df`` holds additional rows read directly from the table's own files. They are already partitioned
        and sorted, so they are rewritten without a shuffle or a sort.
        """
        write_id = f"{self.version}-{uuid.uuid4().hex[:8]}"
        partition_columns = table.partition_columns
        columns = [
            *[name for name in table.columns if name not in partition_columns],
            *table.partition_by,
        ]
        # Rebalancing writes one file per small partition and splits skewed ones, such as a large shop's, into many.
        df = df.selectExpr(*columns).hint("rebalance", *partition_columns)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sort_by)
        path = f"{self._base.root}/{table.name}/write={write_id}"
        df.write.options(**dict(table.options)).partitionBy(*partition_columns).parquet(
            path
        )
        if unchanged_df is not None:
            with unless_set(unchanged_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                unchanged_df.selectExpr(*columns).write.options(
                    **dict(table.options)
                ).parquet(path, "append", partition_columns)

        written_dirs = HadoopFolder(self._base.spark, path).partition_folders(
            len(partition_columns)
        )
        overwritten = set(partitions)
        retained = {
            name: existing_id
            for name, existing_id in self._writes.get(table.name, {}).items()
            if _parse_partition_values(name) not in overwritten
        }
        if conflicts := sorted(retained.keys() & written_dirs):
            raise ValueError(
                f"writing {conflicts[0]} of {table.name} would drop the rows that it holds"
            )
        self._writes[table.name] = retained | dict.fromkeys(written_dirs, write_id)

    def merge(
        self, table: Table, df: DataFrame, delete_keys_df: DataFrame | None = None
    ) -> None:
        """Delete the rows that match ``delete_keys_df`` on all of its columns, then insert ``df``.

        Only the partitions affected by either input are read and rewritten, so ``delete_keys_df`` must include the
        columns that the partition values are derived from.
        """
        snapshot = self.preview()
        affected_partitions = snapshot.partitions(table)
        if affected_partitions and table.partition_by:
            partitions_df = df.selectExpr(*table.partition_by)
            partitions_df = (
                partitions_df
                if delete_keys_df is None
                else partitions_df.union(delete_keys_df.selectExpr(*table.partition_by))
            )
            affected_partitions &= set(map(tuple, partitions_df.distinct().collect()))
        if affected_partitions:
            df = exclude_rows(
                snapshot.read(table, affected_partitions), delete_keys_df
            ).union(df.selectExpr(*table.columns))
        self.overwrite(table, df, affected_partitions)

    def preview(self) -> Commit:
        """Return a snapshot that includes this transaction's uncommitted writes."""
        return replace(
            self._base,
            version=self.version,
            writes=dict(self._writes),
            notes=dict(self.notes),
        )

    def commit(self) -> Commit:
        """Atomically publish all staged writes."""
        commit = self.preview()
        manifest = json.dumps(
            {"writes": commit.writes, "notes": commit.notes}, indent=1, sort_keys=True
        )
        try:
            HadoopFolder(commit.spark, f"{commit.root}/commits").publish(
                _commit_file_name(self.version), manifest
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {self.version} of {commit.root} is already committed"
            ) from error
        return commit


def exclude_rows(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Remove the rows that match ``keys_df`` on all of its columns, using a null-safe anti join."""
    return df if keys_df is None else null_safe_join(df, keys_df, "left_anti")


def _parse_partition_values(partition_dir: str) -> Partition:
    return tuple(
        int(segment.partition("=")[2])
        for segment in partition_dir.split("/")
        if segment
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
