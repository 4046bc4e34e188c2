"""Tests for the optimizations that let jobs scale to large and skewed data."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    nullifzero,
    repeat,
    row_number,
    sequence,
    size,
    spark_partition_id,
    when,
)

from tests.support import expected
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.model import ReferenceModel
from tests.support.tables import read_tables, make_record, get_sample_path, write_tables
from tillhouse import scratch
from tillhouse.operators.batch import Batch
from tillhouse.operators.bonus_lots import compute_bonus_balances
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.lists import explode_head_tail
from tillhouse.operators.ordered import (
    nulls_last,
    with_preceding_max,
    with_row_number,
    with_running_sum,
    with_slice,
)
from tillhouse.plans import audits, deliveries, exports, loads, loyalty, runs, sales
from tillhouse.sources.tables import TableFolder

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share the same group and time, and both columns contain nulls."""
    is_hot_key = col("id") % 2 == 0
    group = when(is_hot_key, 7).otherwise(nullifzero(col("id") % 101))
    time = when(~is_hot_key, nullifzero(F.hash("id") % 50))
    return spark.range(40_000).select("id", group.alias("group"), time.alias("time"))


def test_sliced_windows_match_native_window_functions(skewed):
    order = [*nulls_last("time"), "id"]
    window = Window.partitionBy("group").orderBy(asc_nulls_last("time"), "id")
    sliced_dfs = [
        with_row_number(skewed, ["group"], order),
        with_running_sum(skewed, ["group"], order, "sum", col("id") - 20_000),
        with_preceding_max(skewed, ["group"], order, "highest", col("time")),
    ]
    native_columns = [
        row_number().over(window),
        F.sum(col("id") - 20_000).over(window),
        F.max("time").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    ]
    for result_df, column in zip(sliced_dfs, native_columns):
        assert_same_rows(result_df, skewed.withColumn("wanted", column).collect())


def test_hot_key_is_split_across_slices(skewed):
    sizes_df = (
        with_slice(skewed, ["group", "time", "id"])
        .where("group = 7")
        .groupBy("slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 10_000


def test_slices_are_balanced_and_scale_with_row_count(skewed):
    sizes_df = (
        with_slice(skewed, ["group", "time", "id"], rows_per_slice=100)
        .groupBy("slice")
        .count()
    )
    slice_count, max_slice_size = sizes_df.agg(count("*"), F.max("count")).first()
    assert slice_count == pytest.approx(400, rel=0.05) and max_slice_size < 200


def test_pairs_from_large_array_are_balanced_across_partitions(spark):
    tails_df = explode_head_tail(
        spark.range(1).select(sequence(lit(1), lit(3000)).alias("items")),
        "items",
        "head",
    )
    by_partition = tails_df.withColumn("task", spark_partition_id()).groupBy("task")
    pair_counts = [row[1] for row in by_partition.agg(F.sum(size("items"))).collect()]
    assert len(pair_counts) >= 8 and sum(pair_counts) == 3000 * 2999 // 2 > 4 * max(
        pair_counts
    )


def test_cross_source_duplicates_handles_skewed_source(spark, tmp_path):
    duplicates = [
        make_record(11, id_, source_folder=f"K{2 + id_ % 300}/MAIN")
        for id_ in range(3000)
    ]
    hot_key_records = [
        make_record(11, 5000, source_folder=f"K{number}/MAIN")
        for number in range(1, 100)
    ]
    data = write_tables(
        tmp_path,
        records=[
            *[make_record(11, id_) for id_ in range(4000)],
            *duplicates,
            *hot_key_records,
        ],
    )
    assert_matches_sql(
        audits.cross_source_duplicates(spark, data),
        "tillhouse.plans",
        "cross_source_duplicates",
        data,
    )


@pytest.mark.parametrize("block_bits", [4, 14])
def test_hot_bonus_counter_balance_is_exact_with_lot_blocks(
    spark, tmp_path, block_bits
):
    def make_bonus_transaction(id_: int) -> dict:
        day = date(2025, 2, 24) + timedelta(rng.randrange(8))
        start_date, end_date = (
            f"{day + timedelta(rng.choice(offsets)):%d.%m.%Y}"
            for offsets in ([0, 0, 2], [1, 3, 30])
        )
        values = {
            "activation_date": start_date,
            "expiration_date": rng.choice([end_date, end_date, "never"]),
        }
        values |= dict.fromkeys(["bonus_amount", "payment_amount"], rng.randint(-9, 9))
        values |= {
            "transaction_date": day,
            "transaction_time": f"1{id_ % 9}:00:00" if id_ % 97 else None,
        }
        return make_record(
            rng.choice([9, 9, 9, 9, 33, 10, 32, 32]),
            id_,
            counter_code=max(1, id_ % 2 * id_ % 99),
            **values,
        )

    rng = random.Random(8)
    data = write_tables(
        tmp_path, records=[make_bonus_transaction(id_) for id_ in range(2000)]
    )
    balances_df = compute_bonus_balances(
        TableFolder(spark, data).tx_other, date(2025, 3, 3), block_bits
    )
    assert_same_rows(
        balances_df, expected.bonus_liability(ReferenceModel(read_tables(data)))
    )


def test_hot_bonus_counter_skips_replay_when_limits_are_not_reached(
    spark, tmp_path, monkeypatch
):
    def make_bonus_transaction(id_: int) -> dict:
        day = date(2025, 2, 20) + timedelta(rng.randrange(8))
        values = {
            "activation_date": "20.02.2025",
            "expiration_date": rng.choice(["28.02.2025", "04.03.2025", None]),
        }
        values |= dict.fromkeys(["bonus_amount", "payment_amount"], rng.randint(-9, 9))
        values |= {
            "transaction_date": day,
            "transaction_time": rng.choice([None, "10:00:00"]),
        }
        return make_record(
            rng.choice([9, 9, 9, 33, 10, 32, 32]),
            id_,
            counter_code=max(1, id_ % 2 * id_ % 99),
            **values,
        )

    rng = random.Random(9)
    monkeypatch.setattr("tillhouse.operators.bonus_lots._play", None)
    data = write_tables(
        tmp_path, records=[make_bonus_transaction(id_) for id_ in range(2000)]
    )
    assert_same_rows(
        loyalty.bonus_liability(spark, data),
        expected.bonus_liability(ReferenceModel(read_tables(data))),
    )


def test_change_feed_matches_reference_model_when_key_may_exceed_task_size(
    spark, awkward, awkward_world, monkeypatch
):
    monkeypatch.setattr(Batch, "most_commits_of_a_source", lambda _: 10**9)
    assert_same_rows(
        loads.record_change_history(spark, awkward),
        expected.record_change_history(awkward_world),
    )


def test_hot_document_triggers_skew_join(spark, settings, tmp_path):
    line_items = [
        make_record(
            11, id_, document_number=max(1, id_ % 3 * id_), item_identifier=str(id_)
        )
        for id_ in range(9000)
    ]
    data = write_tables(
        tmp_path,
        records=[make_record(55, id_, document_number=id_) for id_ in range(1, 3000)],
    )
    (tmp_path / "tx_item.parquet").unlink()
    spark.read.parquet(
        f"{write_tables(tmp_path / 'one', records=line_items)}/tx_item.parquet"
    ).repartition(8).write.parquet(f"{data}/tx_item.parquet")
    settings(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    result_df = sales.net_item_sales(spark, data)
    assert_matches_sql(result_df, "tillhouse.plans", "net_item_sales", data)
    assert "skew=true" in get_executed_plan(result_df)


def test_broadcasts_only_below_size_limit(spark, settings):
    settings(NO_AUTOMATIC_BROADCAST)
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    assert "Broadcast" in get_executed_plan(
        spark.range(5).join(broadcast_if_small(lookup_df, limit=200_000), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        spark.range(5).join(broadcast_if_small(lookup_df, limit=50_000), "id")
    )


def test_base_document_chains_handles_long_chains_cycles_and_high_fan_in(
    spark, tmp_path
):
    chain = {number: number - 1 or None for number in range(1, 301)}
    cycles_with_tail = {
        number: 1000 + (number + 1) % 7 for number in range(1000, 1007)
    } | {1100: 1100, 1101: 1003}
    star = dict.fromkeys(range(2000, 4000), 150)
    base_by_document = chain | cycles_with_tail | star | {5000: 9999, 5001: 5000}
    open_records = [
        make_record(42, number, document_number=number, base_document_number=base)
        for number, base in base_by_document.items()
    ]
    data = write_tables(tmp_path, records=open_records)
    assert_matches_sql(
        sales.base_document_chains(spark, data),
        "tillhouse.plans",
        "base_document_chains",
        data,
    )


def test_linked_cards_handles_long_paths_and_high_degree_nodes(spark, tmp_path):
    path_cards = [f"p{number}" for number in random.Random(5).sample(range(1000), 1000)]
    card_lists = (
        [f"{a}|{b}" for a, b in zip(path_cards, path_cards[1:])]
        + [f"s{number}|shop" for number in range(2000)]
        + ["alone"]
    )
    close_records = [
        make_record(55, id_, customer_card_numbers=card_list)
        for id_, card_list in enumerate(card_lists)
    ]
    data = write_tables(tmp_path, records=close_records)
    groups_df = (
        loyalty.linked_cards(spark, data).groupBy("group_card", "group_size").count()
    )
    assert_same_rows(
        groups_df, [("p0", 1000, 1000), ("s0", 2001, 2001), ("alone", 1, 1)]
    )


@pytest.mark.parametrize(
    "report",
    [
        deliveries.decode_item_records,
        deliveries.silent_value_loss,
        loads.classify_deliveries,
        audits.key_audit,
    ],
)
def test_files_are_parsed_without_python_udfs(spark, report):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(report(spark, get_sample_path("sf0.001"))),
    )


@pytest.mark.parametrize(
    "report",
    [runs.folder_report, runs.missing_deliveries, exports.export_request_report],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, settings, report):
    settings(NO_AUTOMATIC_BROADCAST)
    assert not re.search(
        "Cartesian|NestedLoop",
        get_executed_plan(report(spark, get_sample_path("sf0.001"))),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(exports.items_since(spark, get_sample_path("sf0.001")))
    assert (
        "GreaterThanOrEqual(transaction_date,2025-02-24)" in plan
        and "marking_code" not in plan
    )
    assert "content" not in get_executed_plan(
        runs.missing_deliveries(spark, get_sample_path("sf0.001"))
    )


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark, "anything")
