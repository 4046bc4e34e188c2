"""Test that streaming results match their batch equivalents regardless of micro-batch boundaries and replays."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tests.support import expected
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import (
    DAY,
    SCHEMAS,
    content,
    make_delivery,
    line,
    make_record,
    write_table,
    write_tables,
)
from tillhouse.frames import create_literal_df
from tillhouse.jobs.manual import load_paths, repair_column
from tillhouse.layouts import ID, RECORD_KEY
from tillhouse.sources.schemas import DELIVERY_LOG, LEDGER, Table
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import operations, payments, revenue, runner, sessions
from tillhouse.streaming.deliveries import InboxSource, LandingFolderSource
from tillhouse.streaming.source_status import read_source_status, start_source_status


class StreamFeeder:
    """Writes rows to inbox directories and runs a streaming query until it has processed them."""

    def __init__(self, spark, folder, start, *names: str) -> None:
        self.root = str(folder / "job")
        self._spark = spark
        self._folder = folder
        self._start = start
        self._names = names
        self._arrivals = 0

    def _run(self):
        if self._names == ("export_files",):
            return self._start(
                InboxSource(self._spark, str(self._folder / "export_files")), self.root
            )
        input_streams = [
            runner.read_inbox(self._spark, str(self._folder / name), SCHEMAS[name])
            for name in self._names
        ]
        return self._start(*input_streams, self.root)

    def send(self, *tables: list[dict]) -> None:
        for name, rows in zip(self._names, tables):
            write_table(self._folder / name / f"{self._arrivals}.parquet", name, rows)
        self._arrivals += 1
        self._run().awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        for name in (f"{self._arrivals - 1}", f".{self._arrivals - 1}.crc"):
            (self._folder / "job/checkpoint/commits" / name).unlink()
        self._run().awaitTermination()

    def send_all(self, *tables: list[dict]) -> None:
        for batch_index in range(3):
            self.send(
                *[
                    rows[
                        len(rows)
                        * batch_index
                        // 3 : len(rows)
                        * (batch_index + 1)
                        // 3
                    ]
                    for rows in tables
                ]
            )
            if batch_index == 1:
                self.repeat_last_batch()


def shuffled(rows: list[dict]) -> list[dict]:
    return random.Random(len(rows)).sample(rows, len(rows))


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def test_deliveries_update_store_and_daily_revenue(
    spark, awkward, awkward_world, tmp_path
):
    def start(source, root):
        return revenue.start_daily_revenue(
            source, Warehouse(spark, root, opening=TableFolder(spark, awkward))
        )

    feeder = StreamFeeder(spark, tmp_path, start, "export_files")
    feeder.send_all(
        sorted(
            awkward_world.tables["export_files"], key=lambda row: row["delivery_seq"]
        )
    )

    view = Warehouse(spark, feeder.root).view()
    expected_store = awkward_world.after.store
    lines_df = view.store.lines().select(
        *RECORD_KEY, "delivery_seq", "line_no", "record_line"
    )
    assert_same_rows(
        lines_df,
        [
            (*key, row.delivery_seq, row.line_no, row.line)
            for key, row in expected_store.items()
        ],
    )
    outcomes_df = view.read(DELIVERY_LOG).select("delivery_seq", "outcome").dropna()
    assert_same_rows(outcomes_df, awkward_world.after.outcomes.items())
    expected_revenue = [
        (*key, *values)
        for key, values in expected.daily_revenue(expected_store).items()
    ]
    assert_same_rows(revenue.read_daily_revenue(view), expected_revenue)


def test_revenue_reflects_corrections_and_late_markers(spark, tmp_path):
    def make_sale_line(id_: int, total: str, day: str = "14.02.2025") -> str:
        return line(id_, 55, "", "", "", "", total, day=day)

    def get_daily_totals() -> dict:
        rows = revenue.read_daily_revenue(
            Warehouse(spark, feeder.root).view()
        ).collect()
        return {row.transaction_date.day: (row.sale_count, row.revenue) for row in rows}

    def start(source, root):
        return revenue.start_daily_revenue(
            source, revenue.open_revenue_mart(spark, root)
        )

    feeder = StreamFeeder(spark, tmp_path, start, "export_files")
    feeder.send(
        [make_delivery(1, content(make_sale_line(1, "10"), make_sale_line(2, "5")))]
    )
    assert get_daily_totals() == {14: (2, 15)}
    feeder.send([make_delivery(2, content(make_sale_line(1, "12", day="15.02.2025")))])
    assert get_daily_totals() == {15: (1, 12)}
    markers = {3: "response.txt.processed", 4: "next.txt.processed"}
    feeder.send(
        [
            make_delivery(seq, b"", run_id=2, file_name=name)
            for seq, name in markers.items()
        ]
    )
    assert get_daily_totals() == {14: (2, 15)}
    feeder.send(
        [
            make_delivery(
                5, content(make_sale_line(9, "100")), run_id=2, file_name="next.txt"
            )
        ]
    )
    assert get_daily_totals() == {14: (2, 15)}


def test_successive_late_markers_roll_back_landing_files_and_preserve_manual_changes(
    spark, tmp_path
):
    item_table = "tx_item_registration_1_11"
    initial_records = [make_record(11, 1, item_identifier="stored")]
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        TableFolder(spark, write_tables(tmp_path, records=initial_records)),
    )

    def ingest_and_get_items(files: dict[str, bytes]) -> dict[int, str]:
        for name, data in files.items():
            path = tmp_path / f"landing/{DAY}/1" / name
            path.parent.mkdir(parents=True)
            path.write_bytes(data)
        start_source_status(
            LandingFolderSource(spark, str(tmp_path / "landing")), warehouse
        ).awaitTermination()
        return dict(
            warehouse.view()
            .store.table(item_table)
            .select(ID, "item_identifier")
            .collect()
        )

    first_files = {
        "K1/MAIN/1/a.txt": content(
            line(1, 11, "a"), line(2, 11, "a"), line(6, 11, "a")
        ),
        "K1/MAIN/2/_b.txt": content(line(3, 11, "b")),
        "K1/MAIN/3/c.txt": content(line(4, 11, "c")),
        "K2/MAIN/4/a.txt": content(line(5, 11, "other")),
        "K2/MAIN/5/empty.txt": b"",
    }
    assert ingest_and_get_items(first_files) == {
        1: "a",
        2: "a",
        3: "b",
        4: "c",
        5: "other",
        6: "a",
    }
    warehouse = Warehouse(spark, warehouse.root)
    repairs = [{ID: id_, "new_value": "repaired"} for id_ in (2, 4)]
    repair_column(
        warehouse,
        item_table,
        "item_identifier",
        create_literal_df(spark, f"{ID} BIGINT, new_value STRING", repairs),
    )
    (tmp_path / "loose.txt").write_bytes(content(line(6, 11, "by hand")))
    load_paths(warehouse, [tmp_path / "loose.txt"], source="K1/MAIN")

    remaining_items = {1: "stored", 4: "repaired", 5: "other", 6: "by hand"}
    assert ingest_and_get_items({"K1/MAIN/6/a.txt.processed": b""}) == {
        **remaining_items,
        3: "b",
    }
    assert ingest_and_get_items({"K1/MAIN/7/_b.txt.processed": b""}) == remaining_items
    view = warehouse.view()
    assert (
        ingest_and_get_items({}) == remaining_items
        and warehouse.view().version == view.version
    )

    ledger_paths = {row.remote_path for row in view.load_ledger.collect()}
    assert ledger_paths == {"/response/K1/MAIN/c.txt", "/response/K2/MAIN/a.txt"}
    rolled_back_df = view.replaced_since(LEDGER, 1).select("remote_path")
    assert_same_rows(
        rolled_back_df,
        [(f"/response/K1/MAIN/{name}.txt",) for name in ("a", "_b", "c")],
    )
    assert (
        view.read(DELIVERY_LOG)
        .where("source_folder = 'K2/MAIN' AND version > 1")
        .isEmpty()
    )
    assert_same_rows(
        read_source_status(view).drop("stored_chars"),
        [
            ("K1/MAIN", 1, 1, 0, 3, None, None, None),
            ("K2/MAIN", 2, 1, 1, 1, 5, "empty_response", "empty.txt is empty"),
        ],
    )


def test_operation_status(spark, awkward, awkward_world, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, operations.start_operation_status, "operation_events"
    )
    feeder.send_all(awkward_world.tables["operation_events"])
    status_df = operations.read_operation_status(
        spark, feeder.root, datetime(2025, 3, 10, 12)
    )
    assert_matches_sql(status_df, "tillhouse.streaming", "operation_status", awkward)


def test_hourly_revenue(spark, awkward, awkward_world, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, revenue.start_hourly_revenue, "tx_document")
    feeder.send_all(awkward_world.tables["tx_document"])
    hourly_df = revenue.open_hourly_revenue_table(spark, feeder.root).read()
    assert_matches_sql(hourly_df, "tillhouse.streaming", "hourly_revenue", awkward)


def test_matched_payments(spark, data, world, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, payments.start_payment_matching, "tx_document", "tx_payment"
    )
    feeder.send_all(
        shuffled(world.tables["tx_document"]), shuffled(world.tables["tx_payment"])
    )
    matched_df = payments.read_matched_payments(spark, feeder.root)
    assert_matches_sql(matched_df, "tillhouse.streaming", "matched_payments", data)


def test_payment_window_bounds_are_inclusive(spark, tmp_path):
    times = ["11:54:59", "11:55:00", "12:00:00", "12:05:00", "12:05:01"]
    payment_records = [
        make_record(40, id_, transaction_time=time) for id_, time in enumerate(times, 1)
    ]
    tables = TableFolder(
        spark,
        write_tables(
            tmp_path,
            records=[make_record(55, 9, transaction_time="12:05:00"), *payment_records],
        ),
    )
    matched_df = payments.matched_payments(tables.tx_document, tables.tx_payment)
    assert_same_rows(matched_df.select("payment_id"), [(2,), (3,), (4,)])


def test_cashier_sessions(spark, data, world, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, sessions.start_cashier_sessions, "tx_document"
    )
    feeder.send_all(shuffled(world.tables["tx_document"]))
    sessions_df = sessions.open_sessions_table(spark, feeder.root).read()
    assert_matches_sql(sessions_df, "tillhouse.streaming", "cashier_sessions", data)


def test_late_sale_merges_two_sessions(spark, tmp_path):
    def make_sale(id_: int, time: str) -> dict:
        return make_record(
            55, id_, transaction_time=time, cashier_code=7, reserved_12=id_
        )

    def get_sessions() -> list[tuple]:
        rows = sessions.open_sessions_table(spark, feeder.root).read().collect()
        return sorted(
            (f"{row.first_sale_at:%H:%M}", f"{row.last_sale_at:%H:%M}", row.revenue)
            for row in rows
        )

    feeder = StreamFeeder(
        spark, tmp_path, sessions.start_cashier_sessions, "tx_document"
    )
    feeder.send(
        [make_sale(1, "10:00:00"), make_sale(2, "11:00:00"), make_sale(4, "11:30:01")]
    )
    assert get_sessions() == [
        ("10:00", "10:00", 1),
        ("11:00", "11:00", 2),
        ("11:30", "11:30", 4),
    ]
    feeder.send([make_sale(8, "10:30:00"), make_sale(16, "10:00:00")])
    assert get_sessions() == [("10:00", "11:00", 27), ("11:30", "11:30", 4)]


def test_upsert_table_keeps_only_current_rows(spark, tmp_path):
    table = runner.UpsertTable(
        spark, str(tmp_path), Table("values", f"{ID} BIGINT, value STRING", key=(ID,))
    )
    batches = [
        [{ID: 1, "value": "a"}, {ID: 2, "value": "b"}],
        [{ID: 1}],
        [{ID: 2, "removed": True}],
        [{"value": "c"}],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            create_literal_df(
                spark, f"{ID} BIGINT, value STRING, removed BOOLEAN", rows
            ),
            batch_id,
        )
    assert_same_rows(table.read(), [(1, None), (None, "c")])
    assert len(table.read().inputFiles()) == 1
