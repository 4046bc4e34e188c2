"""Tests that file contents are shuffled only to increase parallelism."""

from __future__ import annotations

from pyspark.sql.functions import broadcast, spark_partition_id

from tests.support.tables import content, make_delivery, line, write_table
from tillhouse.sources import deliveries


def make_single_row_group_table(spark, settings, data_dir):
    """Create a table of 200 deliveries that is read as many input splits, only one of which contains rows."""
    write_table(
        data_dir / "files.parquet",
        "export_files",
        [make_delivery(seq, content(line(seq))) for seq in range(200)],
    )
    split_bytes = (
        data_dir / "files.parquet"
    ).stat().st_size // spark.sparkContext.defaultParallelism
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.read.parquet(str(data_dir / "files.parquet"))


def count_non_empty_partitions(df) -> int:
    return len(set(df.select(spark_partition_id()).collect()))


def test_files_are_hashed_before_shuffle_and_repartitioned_on_fetch(
    spark, settings, tmp_path
):
    table = deliveries.DeliveryTable(
        make_single_row_group_table(spark, settings, tmp_path)
    )
    selection_df = spark.range(150).selectExpr("id AS delivery_seq")
    plan = table.hashed(selection_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("sha2")
    fetched_df = table.fetch(broadcast(selection_df))
    assert (
        fetched_df.count() == 150
        and 2 * count_non_empty_partitions(fetched_df)
        > spark.sparkContext.defaultParallelism
    )


def test_rebalance_does_not_count_empty_splits_toward_parallelism(
    spark, settings, tmp_path
):
    files_df = deliveries.rebalance_files(
        make_single_row_group_table(spark, settings, tmp_path)
    )
    assert (
        files_df.count() == 200
        and 2 * count_non_empty_partitions(files_df)
        > spark.sparkContext.defaultParallelism
    )
