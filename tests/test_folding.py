"""Test deduplication of edits into one net change per record key."""

from __future__ import annotations

from tests.support.compare import assert_same_rows
from tillhouse.layouts import ID
from tillhouse.operators import changes


def edits(spark):
    """Return a DataFrame with two writes for each of 100 keys."""
    key_exprs = [
        "concat('K', id % 2) AS source_folder",
        "'tx_cash_in_50' AS table_name",
        f"id % 100 AS {ID}",
    ]
    value_exprs = [
        "id AS delivery_seq",
        "1L AS line_no",
        "string(id) AS raw_line",
        "bigint(NULL) AS replaced_at",
    ]
    return spark.range(200).selectExpr(*key_exprs, *value_exprs)


def assert_deduplicated_with_one_shuffle(df) -> None:
    _, pre_shuffle_plan = (
        df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "Sort" not in pre_shuffle_plan
    assert_same_rows(
        df.select(ID, "raw_line"), [(id_, str(id_ + 100)) for id_ in range(100)]
    )


def test_net_changes_do_not_sort_before_shuffle(spark):
    assert_deduplicated_with_one_shuffle(changes.compute_net_changes(edits(spark)))


def test_upsert_sorts_before_shuffle_only_when_keys_repeat(spark):
    assert_deduplicated_with_one_shuffle(changes.get_latest_records(edits(spark)))
    assert_same_rows(
        changes.get_latest_records(edits(spark), keys_repeat=True),
        changes.get_latest_records(edits(spark)).collect(),
    )
