"""Access to delivered files, with metadata separated from content.

A load selects files by name and hash, and only then fetches their content. This keeps the binary content out of the
joins and window functions used to track deliveries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from tillhouse.operators.batch import FileContents
from tillhouse.operators.joins import broadcast_within

_BYTES_PER_NUMBER = 16


class Deliveries(FileContents, ABC):
    """A set of delivered files."""

    #: Listed files that are not valid deliveries, as ``stray_files`` rows; None if there are none.
    strays: DataFrame | None = None

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """One row per file, with the schema :data:`tillhouse.sources.schemas.LISTING_DDL`."""


@dataclass(frozen=True)
class _SplitStats:
    """Skew statistics for a scan: the total file count (``files``) and the maximum per task (``most``).

    The task count alone does not reveal skew: Parquet files are split by size, but each row group goes to one task.
    """

    files: int
    most: int

    @classmethod
    def of(cls, files: DataFrame) -> _SplitStats:
        task_counts_df = (
            files.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        return cls(
            *task_counts_df.agg(
                zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
            ).first()
        )

    def evened(self, files: DataFrame) -> DataFrame:
        """Repartition ``files``, all or a subset of the scan, if skew would leave half of the cores idle."""
        num_cores = files.sparkSession.sparkContext.defaultParallelism
        return (
            files.repartition(num_cores, "delivery_seq")
            if self.most * num_cores >= 2 * self.files
            else files
        )


def rebalance_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores if they are skewed. A file costs far more to process than its size implies."""
    return _SplitStats.of(files).evened(files)


@dataclass(frozen=True)
class DeliveryTable(Deliveries):
    """Deliveries stored as table rows, including their content. Files are fetched whole rather than in parts."""

    files: DataFrame

    @property
    def listing(self) -> DataFrame:
        return self.files.drop("content")

    def hashed(self, selection: DataFrame) -> DataFrame:
        hash_exprs = [
            "sha2(content, 256) AS content_hash",
            "bigint(length(content)) AS size_bytes",
            "NULL AS parts",
        ]
        hashes_df = self._contents(selection).selectExpr("delivery_seq", *hash_exprs)
        return hashes_df.join(selection, "delivery_seq").select(
            *selection.columns, *hashes_df.columns[1:]
        )

    def fetch(self, selection: DataFrame, line: str | None = None) -> DataFrame:
        return self._splits.evened(self._contents(selection)).join(
            selection.drop("parts"), "delivery_seq"
        )

    def _contents(self, selection: DataFrame) -> DataFrame:
        """Return the selected files' content. Join keys alone can be broadcast even when full rows are too large."""
        keys_df = broadcast_within(
            selection.select("delivery_seq"), self._splits.files * _BYTES_PER_NUMBER
        )
        return self.files.select("delivery_seq", "content").join(
            keys_df, "delivery_seq", "left_semi"
        )

    @cached_property
    def _splits(self) -> _SplitStats:
        return _SplitStats.of(self.files)
