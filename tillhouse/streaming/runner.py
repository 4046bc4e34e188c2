"""Shared utilities for streaming jobs: the file source, query startup and the upsert sink."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.scratch import materialize
from tillhouse.session import unless_set
from tillhouse.sources.commits import Attempt, Commit
from tillhouse.sources.schemas import Table

#: Tombstone column: an upserted row with this flag set deletes its key.
REMOVED_COLUMN = "removed"

_LAST_BATCH_KEY = "last_batch"
# Without a watermark, state is never evicted and would outgrow Spark's default on-heap state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, oldest first, using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    spark: SparkSession, writer: DataStreamWriter, root: str, interval: str | None
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint, which is stored alongside its output under ``root``.

    With an ``interval`` such as "1 minute", it runs until stopped. Otherwise it processes the available data and stops.
    """
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with unless_set(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{root}/checkpoint").start()


class UpsertTable:
    """A table with one row per key. Each micro-batch rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        self._latest = partial(Commit.last, spark, root)
        self._table = table

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._latest().read(self._table)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, deleting the keys of rows flagged as ``removed``. Idempotent."""
        txn = Attempt(self._latest())
        changes_df = materialize(changes_df)
        upserts_df = (
            changes_df.where(~col(REMOVED_COLUMN).eqNullSafe(True)).drop(REMOVED_COLUMN)
            if REMOVED_COLUMN in changes_df.columns
            else changes_df
        )
        txn.merge(self._table, upserts_df, changes_df.select(*self._table.key))
        txn.notes[_LAST_BATCH_KEY] = batch_id
        txn.commit()

    def update_once(
        self, compute_changes: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Compute changes from the current rows and upsert them, unless this batch has already been committed."""
        if batch_id > self._latest().notes.get(_LAST_BATCH_KEY, -1):
            self.upsert(compute_changes(self.read()), batch_id)
