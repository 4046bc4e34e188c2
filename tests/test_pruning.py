"""Test partition pruning: corrections and lookups scan only the relevant shops and dates, not the whole warehouse."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, concat, input_file_name, lit, when

from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, content, make_delivery, line
from tillhouse.errors import InvalidRequestError
from tillhouse.frames import create_literal_df
from tillhouse.functions.partitions import BUCKET, PERIOD, PERIODS, Partitioning
from tillhouse.layouts import ID
from tillhouse.operators.exports import select_export_records
from tillhouse.sources.commits import Commit
from tillhouse.sources.deliveries import DeliveryTable
from tillhouse.sources.schemas import EXPORT_FILES
from tillhouse.sources.warehouse import FACTS, Warehouse

NUM_SOURCES = 1000
DAYS = [DAY + timedelta(weeks=week) for week in range(3)]


def make_weekly_delivery(source: int, week: int, seq: int, *lines: str) -> dict:
    """Build a source's weekly delivery, defaulting to three records with increasing IDs unique to that source."""
    default_lines = [
        line(week * 10**6 + 10 * source + number, day=f"{DAYS[week]:%d.%m.%Y}")
        for number in (1, 2, 3)
    ]
    metadata = {
        "run_id": week,
        "source_folder": f"K{source}/MAIN",
        "requested_date": DAYS[week],
    }
    return make_delivery(seq, content(*lines or default_lines), **metadata)


def make_delivery_table(spark, rows: list[dict]) -> DeliveryTable:
    return DeliveryTable(create_literal_df(spark, EXPORT_FILES.schema, rows))


def get_partition_paths(files: list[str]) -> set[str]:
    return {re.search(r"write=[^/]*/(.*)/", file)[1] for file in files}


def sum_scan_metric(df, metric: str) -> int:
    """Execute the query and sum the given metric across its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@pytest.fixture
def opened(monkeypatch) -> dict[str, list[str]]:
    """Record the input files of every `Commit.read` call during the test, keyed by table name."""
    files_by_table, original_read = {}, Commit.read

    def spy_read(self, table, partitions=None):
        df = original_read(self, table, partitions)
        files_by_table.setdefault(table.name, []).extend(df.inputFiles())
        return df

    monkeypatch.setattr(Commit, "read", spy_read)
    return files_by_table


def test_skewed_source_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    source = concat(lit("K"), when(col("id") % 3 > 0, col("id") % 50).otherwise(0))
    fact_columns = {
        **dict.fromkeys(FACTS.columns, lit(None)),
        ID: col("id"),
        "source_folder": source,
    }
    facts_df = create_literal_df(spark, FACTS.schema).union(
        spark.range(60_000).withColumns(fact_columns).drop("id")
    )
    update = Warehouse(spark, tmp_path).begin()
    update.put(facts_df.withColumn("table_name", lit("tx_cash_in_50")))
    counts_per_file = (
        update.after.read(FACTS)
        .where("source_folder = 'K0'")
        .groupBy(input_file_name())
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in counts_per_file)
        < 10_000
        < 20_000
        < sum(row["count"] for row in counts_per_file)
    )


@pytest.mark.parametrize("period", PERIODS)
def test_filters_and_writes_compute_same_partition_values(spark, period):
    days = [
        date.min,
        date.max,
        *(date(2024, 12, 20) + timedelta(offset) for offset in range(80)),
    ]
    rows = [
        {"day": day, "source": source}
        for day in [*days, None]
        for source in ("Касса", "Касса/1/2")
    ]
    partitioning = Partitioning(period, buckets=1000)
    df = create_literal_df(spark, "day DATE, source STRING", rows)
    df = df.withColumns(partitioning.columns_for(col("source"), "day", lit(0)))
    assert_same_rows(
        df.select(PERIOD),
        [(number,) for number in [*map(partitioning.period_of, days), 0] * 2],
    )
    assert df.select(BUCKET).distinct().count() == 1


def test_warehouse_partitioning_is_fixed_after_first_commit(spark, tmp_path):
    Warehouse(spark, tmp_path, partitioning=Partitioning("day", 64)).begin().commit()
    assert Warehouse(spark, tmp_path).view().partitioning == Partitioning("day", 64)
    with pytest.raises(InvalidRequestError, match="already partitioned"):
        Warehouse(spark, tmp_path, partitioning=Partitioning()).begin()
