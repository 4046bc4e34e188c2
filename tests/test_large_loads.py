"""Test that a large load shuffles only the changed records, not the rest of the store."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_same_rows
from tillhouse.frames import create_literal_df
from tillhouse.layouts import ID
from tillhouse.operators.changes import build_key_prefilter
from tillhouse.sources.commits import Attempt
from tillhouse.sources.warehouse import FACTS, Warehouse


def make_facts_df(spark, ids: range, line_no: int):
    values = {
        "source_folder": "K1/MAIN",
        "table_name": "tx_cash_in_50",
        "line_no": line_no,
        "version": line_no,
    }
    columns = [
        col("id") if name == ID else lit(values.get(name)) for name in FACTS.columns
    ]
    return create_literal_df(spark, FACTS.schema).union(
        spark.range(ids.start, ids.stop, ids.step, 1).select(columns)
    )


@pytest.mark.parametrize("limit", [0, 10**6])
def test_unchanged_records_in_large_files_are_not_shuffled(
    spark, tmp_path, monkeypatch, limit
):
    def spy_overwrite(self, table, rows, *args):
        if table == FACTS:
            shuffled_counts.append(rows.count())
        original_overwrite(self, table, rows, *args)

    shuffled_counts = []
    original_overwrite = Attempt.overwrite
    update = Warehouse(spark, tmp_path).begin()
    update.put(make_facts_df(spark, range(1000), 1))
    update.commit()
    monkeypatch.setattr("tillhouse.sources.warehouse.BROADCAST_BYTES_LIMIT", limit)
    monkeypatch.setattr("tillhouse.sources.warehouse._BYTES_WORTH_A_FILE", 1)
    monkeypatch.setattr(Attempt, "overwrite", spy_overwrite)
    same_id_other_table_df = make_facts_df(spark, range(7, 8), 2).withColumn(
        "table_name", lit("tx_cash_out_51")
    )
    update = Warehouse(spark, tmp_path).begin()
    update.put(
        make_facts_df(spark, range(998, 1002), 2),
        deleted=make_facts_df(spark, range(1), 2).union(same_id_other_table_df),
    )
    view = update.commit()

    assert shuffled_counts == [4 if limit else 5]
    assert_same_rows(
        view.read(FACTS).select(ID, "line_no"),
        [(id_, 1 + (id_ >= 998)) for id_ in range(1, 1002)],
    )
    assert_same_rows(view.replaced_since(FACTS, 1).select(ID), [(0,), (998,), (999,)])


def test_key_prefilter_widens_blocks_for_sparse_keys_without_losing_records(
    spark, monkeypatch
):
    def make_keys_df(ids):
        return create_literal_df(
            spark,
            f"source_folder STRING, {ID} BIGINT",
            [{"source_folder": "K1", ID: n} for n in ids],
        )

    monkeypatch.setattr("tillhouse.operators.changes._MOST_BLOCKS", 4)
    keys = [-(2**63), -1, 0, 1000, 2000, 2**63 - 1]
    unmatched_keys = [500, 10**6, None]
    prefilter = build_key_prefilter(make_keys_df(keys))
    stored_df = make_keys_df([*keys, 1, *unmatched_keys])
    assert_same_rows(prefilter(stored_df).select(ID), zip([*keys, 1]))
    assert_same_rows(prefilter(stored_df, "left_anti").select(ID), zip(unmatched_keys))
