"""Tests for transactional warehouse loads: batching, interruptions, retries, corrections and manual loads."""

from __future__ import annotations

import json
import re
import shutil
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import content, line, make_record, write_tables
from tillhouse.errors import ConcurrentWriteError, InvalidRequestError
from tillhouse.file_format import FileFormat
from tillhouse.frames import create_literal_df
from tillhouse.jobs.manual import load_paths, repair_column
from tillhouse.layouts import ID, LAYOUT_BY_TABLE, RECORD_KEY
from tillhouse.operators.operations import aggregate_events
from tillhouse.plans import audits, exports
from tillhouse.sources.commits import Attempt, Commit
from tillhouse.sources.deliveries import DeliveryTable
from tillhouse.sources.schemas import DELIVERY_LOG, EXPORT_FILES, MANUAL_COUNTS, Table
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.warehouse import FACTS, Warehouse

ITEM_TABLE = "tx_item_registration_1_11"


def make_delivery_table(spark, *rows: dict) -> DeliveryTable:
    return DeliveryTable(create_literal_df(spark, EXPORT_FILES.schema, rows))


def get_item_ids(view) -> list[int]:
    return sorted(row[ID] for row in view.store.table(ITEM_TABLE).select(ID).collect())


def get_record_lines(view):
    return view.store.lines().select(*RECORD_KEY, "transaction_date", "record_line")


def test_initial_state_round_trips_all_layout_columns(spark, awkward, tmp_path):
    tables = TableFolder(spark, awkward)
    view = Warehouse(spark, tmp_path, opening=tables).begin().commit()
    # The data generator also populates this column for transaction types whose layout does not define it.
    expected_reserved_20 = when(col("transaction_type").isin(9, 10), col("reserved_20"))
    expected_dfs = [
        tables.tx_item,
        tables.tx_document,
        tables.tx_payment,
        tables.tx_other.withColumn("reserved_20", expected_reserved_20),
    ]
    for stack, expected_df in zip(tables.store.stacks, expected_dfs, strict=True):
        assert_same_rows(
            view.stacked(stack).drop("period", "bucket"), expected_df.collect()
        )
    for name in ("audit_probes", "export_requests"):
        shutil.copy(f"{awkward}/{name}.parquet", tmp_path)
    for report in (
        audits.quality_violations,
        audits.check_missing_transactions,
        exports.items_by_source,
    ):
        assert_matches_sql(
            report(spark, str(tmp_path)), "tillhouse.plans", report.__name__, awkward
        )


def test_merge_compacts_small_files_and_rejects_concurrent_writer(spark, tmp_path):
    def stage_insert(number: int) -> Attempt:
        transaction = Attempt(Commit.last(spark, tmp_path))
        transaction.merge(numbers_table, spark.range(number, number + 1))
        return transaction

    numbers_table = Table("numbers", "id BIGINT", partition_by=("id div 4 AS quarter",))
    for number in range(9):
        assert (
            len(stage_insert(number).commit().read(numbers_table).inputFiles())
            == number // 4 + 1
        )
    first_transaction = stage_insert(9)
    second_transaction = stage_insert(10)
    first_transaction.commit()
    with pytest.raises(ConcurrentWriteError):
        second_transaction.commit()
    latest_commit = Commit.last(spark, tmp_path)
    assert (
        latest_commit.version,
        sorted(row.id for row in latest_commit.read(numbers_table).collect()),
    ) == (10, list(range(10)))
    with pytest.raises(ValueError, match="would drop"):
        Attempt(latest_commit).overwrite(numbers_table, spark.range(1))


def test_manual_load_preserves_file_order_and_is_atomic_per_file(spark, tmp_path):
    files = {
        "z.txt": content(line(1, 11, "first"), line(2, 11, "first")),
        "folder/_a.txt": content(line(2, 11, "second"), line(3, 11, "second")),
        "folder/b/c.gz": "#\n1\n1\n".encode() + line(3, 11, "третий").encode(),
        "folder/empty.txt": b"",
        "folder/flagged.txt": content(line(4), flag="@"),
        "folder/no id.txt": content(line(5), line(0)),
    }
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    report_df = load_paths(
        warehouse,
        [tmp_path / "z.txt", tmp_path / "folder"],
        file_format=FileFormat("utf-8"),
    )

    outcomes = [
        "loaded",
        "loaded",
        "loaded",
        "file_parse_error",
        "already_processed",
        "file_load_error",
    ]
    assert_same_rows(
        report_df.select("path", "outcome"),
        zip([f"file:{tmp_path}/{name}" for name in files], outcomes),
    )
    stored_df = (
        warehouse.view()
        .store.table(ITEM_TABLE)
        .select("source_folder", ID, "item_identifier")
    )
    assert_same_rows(
        stored_df,
        [("local", 1, "first"), ("local", 2, "second"), ("local", 3, "третий")],
    )
    operation = aggregate_events(warehouse.operations.events()).first()
    assert (operation.status, operation.error_message) == (
        "partial",
        "2 files were refused",
    )
    with pytest.raises(InvalidRequestError, match="no such file"):
        load_paths(warehouse, [tmp_path / "absent.txt"])


def test_repair_updates_only_target_column(spark, tmp_path):
    table = "tx_bill_registration_21_23"
    initial_records = [
        make_record(21, 1, bill_code="a"),
        make_record(23, 1, source_folder="K2/MAIN"),
        make_record(21, 2),
        make_record(22, 1),
    ]
    initial_tables = TableFolder(spark, write_tables(tmp_path, records=initial_records))
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        initial_tables,
        fact_tables=[table, "tx_bill_storno_22_24"],
    )

    def repair(*values: str, column: str = "bill_quantity"):
        rows = [{ID: 1, "new_value": value} for value in values]
        return repair_column(
            warehouse,
            table,
            column,
            create_literal_df(spark, f"{ID} BIGINT, new_value STRING", rows),
        )

    repair("2,5")
    assert {row.old_value for row in repair("2,5").collect()} == {Decimal("2.5")}
    with pytest.raises(Exception, match="not a value for bill_quantity: many"):
        repair("many")
    with pytest.raises(InvalidRequestError, match="more than one repair"):
        repair("1", "2")
    with pytest.raises(InvalidRequestError, match="cannot be repaired"):
        repair("5", column=ID)
    store = warehouse.view().store
    expected_rows = [
        (1, "a", Decimal("2.5")),
        (1, None, Decimal("2.5")),
        (2, None, None),
    ]
    assert_same_rows(
        store.table(table).select(ID, "bill_code", "bill_quantity"), expected_rows
    )
    assert_same_rows(
        store.table("tx_bill_storno_22_24").select(ID, "bill_quantity"), [(1, None)]
    )


def test_facts_and_staged_lines_use_zstd_compression(spark, tmp_path):
    key_exprs = [
        "'K1/MAIN' AS source_folder",
        f"'{ITEM_TABLE}' AS table_name",
        f"1L AS {ID}",
    ]
    changes_df = spark.range(1).selectExpr(
        *key_exprs, "id AS delivery_seq", "id AS line_no", f"'{line(1)}' AS raw_line"
    )
    transaction = Warehouse(spark, tmp_path).begin()
    for df in (transaction.apply(changes_df), transaction.commit().read(FACTS)):
        footers = [
            pq.read_metadata(uri.removeprefix("file://")) for uri in df.inputFiles()
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_manual_load_counts_records_without_rereading_files(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_merge(self, table, rows, replaced=None):
        plans[table.name] = rows._jdf.queryExecution().optimizedPlan().toString()
        original_merge(self, table, rows, replaced)

    plans = {}
    original_merge = Attempt.merge
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    monkeypatch.setattr(Attempt, "merge", capture_plan_and_merge)
    (tmp_path / "sound.txt").write_bytes(content(line(1), line(1), line(2, 50)))
    (tmp_path / "refused.txt").write_bytes(content(line(5), line(0)))
    load_paths(warehouse, [tmp_path / "sound.txt", tmp_path / "refused.txt"])
    counts_df = warehouse.view().read(MANUAL_COUNTS).select("table_name", "records")
    assert_same_rows(counts_df, [(ITEM_TABLE, 2), ("tx_cash_in_50", 1)])
    assert "MapInArrow" not in plans[MANUAL_COUNTS.name]
