"""Streaming ingestion of deliveries, from rows in a Parquet inbox or from files in the landing folder.

The warehouse itself holds the stream's state. Each micro-batch is one commit, and the delivery log makes replaying a
batch idempotent. A reused file name is treated as a new delivery. Raw file contents are not copied: the rare load that
needs an earlier file re-reads it from its original location.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.jobs.late_markers import find_prematurely_loaded_sources, stage_reload
from tillhouse.jobs.loading import BeforeCommit, stage_listing, stage_strays, unhandled
from tillhouse.jobs.raw_archive import restore_runs
from tillhouse.scratch import releasing_stashes
from tillhouse.sources.deliveries import Deliveries, DeliveryTable
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.landing import Run, parse_landed_files, open_landing
from tillhouse.sources.landing_stream import LandingSource
from tillhouse.sources.schemas import EXPORT_FILES
from tillhouse.sources.warehouse import WarehouseUpdate, Warehouse
from tillhouse.streaming.runner import read_inbox, start


class DeliverySource(Protocol):
    """A source of deliveries, which arrive in ``delivery_seq`` order."""

    def stream(self) -> DataFrame:
        """Return a stream that emits a micro-batch whenever new deliveries may have arrived."""

    def of_batch(self, batch_df: DataFrame) -> Deliveries:
        """Return at least the deliveries that are new in a micro-batch."""

    def of_runs(self, runs: Sequence[Run]) -> Deliveries:
        """Return all deliveries that are still available for the given runs."""


@dataclass(frozen=True)
class InboxSource:
    """A folder that receives Parquet files with the ``export_files`` schema."""

    spark: SparkSession
    folder: str

    def stream(self) -> DataFrame:
        return read_inbox(self.spark, self.folder, EXPORT_FILES.schema)

    def of_batch(self, batch_df: DataFrame) -> Deliveries:
        return DeliveryTable(batch_df)

    def of_runs(self, runs: Sequence[Run]) -> Deliveries:
        files_df = self.spark.read.schema(EXPORT_FILES.schema).parquet(
            self.folder, recursiveFileLookup=True
        )
        return DeliveryTable(
            files_df.where(col("run_id").isin([run.run_id for run in runs]))
        )


@dataclass(frozen=True)
class LandingFolderSource:
    """The landing folder for raw till files, monitored as described in :mod:`tillhouse.sources.landing_stream`.

    Attributes:
        open_runs: The number of most recent runs to list on every trigger.
        sweep_every: The interval between listings of all runs, which bounds the delay for a file in a finished run.
        archive: The raw archive, if finished runs are purged. A run reopened by a late marker is restored from it.
    """

    spark: SparkSession
    folder: str
    open_runs: int = 2
    sweep_every: timedelta = timedelta(hours=1)
    archive: str | None = None

    def __post_init__(self) -> None:
        if self.open_runs < 1 or self.sweep_every < timedelta(0):
            raise ValueError(
                "at least one run must be open, and sweep_every must not be negative"
            )

    def stream(self) -> DataFrame:
        self.spark.dataSource.register(LandingSource)
        options = {
            "root": HadoopFolder(self.spark, self.folder).uri,
            "open_runs": self.open_runs,
            "sweep_seconds": self.sweep_every // timedelta(seconds=1),
            "tasks": self.spark.sparkContext.defaultParallelism,
        }
        return self.spark.readStream.load(format=LandingSource.name(), **options).where(
            ~col("is_folder")
        )

    def of_batch(self, batch_df: DataFrame) -> Deliveries:
        return parse_landed_files(self.folder, batch_df)

    def of_runs(self, runs: Sequence[Run]) -> Deliveries:
        if self.archive:
            restore_runs(self.spark, self.folder, self.archive, runs)
        return open_landing(self.spark, self.folder, runs)


def start_loading(
    delivery_source: DeliverySource,
    warehouse: Warehouse,
    interval: str | None = None,
    file_format: FileFormat = TILL_FORMAT,
    before_commit: BeforeCommit | None = None,
) -> StreamingQuery:
    """Start streaming deliveries into the warehouse. The result does not depend on micro-batch boundaries."""

    def commit(update: WarehouseUpdate) -> None:
        if before_commit:
            before_commit(update)
        update.commit()

    def load_batch(batch_df: DataFrame, _: int) -> None:
        deliveries = delivery_source.of_batch(batch_df)
        listing = unhandled(deliveries, warehouse.view())
        for version, sources in find_prematurely_loaded_sources(
            warehouse.view(), listing
        ):
            update = warehouse.begin()
            with releasing_stashes(warehouse.spark):
                stage_reload(
                    update,
                    version,
                    sources,
                    listing,
                    delivery_source.of_runs,
                    file_format,
                )
            commit(update)
        update = warehouse.begin()
        stage_listing(update, deliveries, listing, update.before.version, file_format)
        if stage_strays(update, deliveries) or listing.count:
            commit(update)

    return start(
        warehouse.spark,
        delivery_source.stream().writeStream.foreachBatch(load_batch),
        warehouse.root,
        interval,
    )
