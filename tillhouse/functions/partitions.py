"""The warehouse's partitioning scheme and partition pruning filters."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    crc32,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    substring_index,
    when,
)

from tillhouse.layouts import ID

#: Start date of the period containing ``transaction_date``, as a yyyymmdd integer; 0 if the date is null.
PERIOD = "period"
#: Hash bucket of the shop or, for a large shop, of the id block. Both are derived from the record key.
BUCKET = "bucket"
PERIODS = ("day", "week", "month")

_ID_BLOCK_BITS = 12


def id_block() -> Column:
    """Return the index of the record's block of 4,096 ids. Till ids are sequential, so a file spans few blocks."""
    return shiftright(ID, _ID_BLOCK_BITS).alias("id_block")


def period_sql(date_col: str, period: str) -> str:
    """Build SQL that truncates a date to its day, week or month, as a yyyymmdd integer; 0 for null."""
    start = date_col if period == "day" else f"trunc({date_col}, '{period}')"
    return f"coalesce(year({start}) * 10000 + month({start}) * 100 + day({start}), 0)"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning scheme for the fact tables: one partition per period and shop bucket.

    A load rewrites every partition it changes, so choose ``period`` and ``buckets`` to keep partitions within a few
    gigabytes. Each shop in ``large_shops`` gets its own ``buckets`` extra buckets, with rows distributed by id block.
    """

    period: str = "month"
    buckets: int = 16
    large_shops: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.period not in PERIODS or self.buckets < 1:
            raise ValueError(
                f"the period must be one of {PERIODS}, and there must be a bucket"
            )
        object.__setattr__(self, "large_shops", tuple(self.large_shops))

    @classmethod
    def of(cls, records: DataFrame) -> Partitioning | None:
        """Return the partitioning attached to ``records`` by :meth:`labelled`, or None if there is none."""
        metadata = (
            records.schema[BUCKET].metadata if BUCKET in records.columns else None
        )
        return cls(**metadata) if metadata else None

    def labelled(self, records: DataFrame) -> DataFrame:
        """Store the partitioning in the bucket column's metadata, for use by the pruning filters."""
        return records.withMetadata(BUCKET, asdict(self))

    def columns(self) -> dict[str, Column]:
        """Return the period and bucket partition columns for a record."""
        return self.columns_for(col("source_folder"), "transaction_date", id_block())

    def columns_for(
        self, selector: Column, date_col: str, block: Column
    ) -> dict[str, Column]:
        """Return the partition columns for a given shop or source, date and id block."""
        shop = substring_index(selector, "/", 1)
        bucket = crc32(shop) % self.buckets
        for index, large_shop in enumerate(self.large_shops, 1):
            bucket = when(
                shop == large_shop, index * self.buckets + pmod(block, self.buckets)
            ).otherwise(bucket)
        return {
            PERIOD: expr(period_sql(date_col, self.period)),
            BUCKET: bucket.cast("int"),
        }

    def period_of(self, day: date) -> int:
        start = day - timedelta(
            {"day": 0, "week": day.weekday(), "month": day.day - 1}[self.period]
        )
        return start.year * 10000 + start.month * 100 + start.day


def filter_by_days(records: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter records to the given days, pruning other periods if the data is partitioned."""
    if partitioning := Partitioning.of(records):
        records = records.where(
            col(PERIOD).isin(sorted(set(map(partitioning.period_of, days))))
        )
    return records.where(col("transaction_date").isin(list(days)))


def filter_by_date_range(
    records: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Filter records to an inclusive date range, pruning as in :func:`filter_by_days`. Open-ended without ``end``."""
    if partitioning := Partitioning.of(records):
        records = records.where(
            col(PERIOD).between(*map(partitioning.period_of, (start, end or date.max)))
        )
    transaction_date = col("transaction_date")
    return records.where(
        transaction_date.between(start, end) if end else transaction_date >= start
    )


def prune_partitions(
    records: DataFrame, keys_df: DataFrame, selector_col: str, date_col: str
) -> DataFrame:
    """Keep only the partitions that can contain a selector and date from ``keys_df``. A no-op on unpartitioned data.

    The set of partitions stays small however many keys there are, so this works even when ``keys_df`` is too large
    to broadcast and Spark's dynamic partition pruning would not apply.
    """
    partitioning = Partitioning.of(records)
    if partitioning is None:
        return records
    partition_key = col(PERIOD).cast("long") * partitioning.buckets + col(BUCKET)
    blocks = sequence(
        lit(1), lit(partitioning.buckets if partitioning.large_shops else 1)
    )
    partition_cols = partitioning.columns_for(col(selector_col), date_col, col("block"))
    partitions_df = keys_df.select(
        selector_col, date_col, explode(blocks).alias("block")
    ).withColumns(partition_cols)
    return records.where(
        partition_key.isin(partitions_df.agg(collect_set(partition_key)).first()[0])
    )
