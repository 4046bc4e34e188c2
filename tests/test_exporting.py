"""Test the files written by export and archive jobs."""

from __future__ import annotations

import csv
from decimal import Decimal
from urllib.parse import quote

import pytest

from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, line, make_record, write_tables
from tillhouse.errors import CorruptArchiveError, InvalidRequestError
from tillhouse.jobs.archiving import ArchiveSummary, archive_store, restore_archive
from tillhouse.jobs.exporting import (
    export_day,
    export_type_range,
    read_type_range,
    process_export_requests,
)
from tillhouse.operators.operations import aggregate_events
from tillhouse.sources.operation_log import OperationLog
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.text_files import read_numbered_lines
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def store(spark, tmp_path):
    records = [
        make_record(50, 2, amount_base=Decimal("1.50"), document_info='Зал, "1"'),
        make_record(51, 3, transaction_time=None),
        make_record(50, 4, transaction_date=None),
        make_record(50, 5, source_folder="K10/MAIN"),
    ]
    return TableFolder(spark, write_tables(tmp_path / "tables", records=records)).store


def test_each_requested_export_is_written_to_one_file(
    spark, awkward, awkward_world, tmp_path
):
    tables = TableFolder(spark, awkward)
    results_df = process_export_requests(
        tables.store, tables.export_requests, str(tmp_path)
    ).answers

    expected_rows = expected.group_by(
        expected.export_source_days(awkward_world), lambda row: (row[0], row[3])
    )
    expected_files = {
        f"source-{quote(selector, safe='')}/{name}": "".join(
            row[4] + "\n" for row in rows
        ).encode()
        for (selector, name), rows in expected_rows.items()
    }
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.glob("source-*/*")
    } == expected_files
    assert not list(tmp_path.glob("_*"))
    sent_df = (
        results_df.where("outcome = 'sent'")
        .select("source_selector", "file_name", "rows_written")
        .distinct()
    )
    assert_same_rows(
        sent_df, [(*key, len(rows) - 3) for key, rows in expected_rows.items()]
    )


def test_export_day_filters_by_shop_and_date(spark, store, tmp_path):
    assert export_day(spark, store, "K1", "2025-02-14", str(tmp_path)).rows_written == 2
    assert (tmp_path / "source-K1/kassa_K1_2025-02-14.txt").read_bytes().decode() == (
        "#\n1\n2\n"
        "3;14.02.2025;;51;1;1;;;;;;;0;;;;0;;;;;;;;;;;;;;;;;;;\n"
        '2;14.02.2025;12:00:00;50;1;1;;;;;;1.5;0;;;;0;;;;;;;;;Зал, "1";;;;;;;;;;\n'
    )
    assert (
        aggregate_events(OperationLog(spark, str(tmp_path)).events()).first().status
        == "completed"
    )
    assert (
        export_day(spark, store, "K2", "2025-02-14", str(tmp_path)).outcome
        == "not_found"
    )
    assert not list(tmp_path.glob("source-K2"))


@pytest.mark.parametrize(
    ("selector", "day"),
    [("", "2025-02-14"), ("K1", "14.02.2025"), ("K1", "2999-01-01")],
)
def test_export_day_rejects_invalid_request(spark, store, tmp_path, selector, day):
    with pytest.raises(InvalidRequestError):
        export_day(spark, store, selector, day, str(tmp_path))


def test_range_export_writes_standard_csv_for_selected_shops(store, tmp_path):
    export_type_range(
        store,
        50,
        "2025-02-14",
        "2025-02-14",
        "csv",
        str(tmp_path / "out"),
        kassas=["K1"],
    )
    (path,) = tmp_path.glob("out/*.csv")
    (row,) = csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    assert (row["transaction_id_unique"], row["amount_base"], row["document_info"]) == (
        "2",
        "1.500000",
        'Зал, "1"',
    )


@pytest.mark.parametrize("output_format", ["csv", "json"])
def test_range_export_round_trips_all_columns(spark, awkward, tmp_path, output_format):
    store = TableFolder(spark, awkward).store
    output_path = str(tmp_path / "out")
    export_type_range(store, 11, "2024-01-01", "2031-12-31", output_format, output_path)
    stored_df = store.table("tx_item_registration_1_11").where(
        "transaction_type = 11 AND transaction_date IS NOT NULL"
    )
    assert_same_rows(
        read_type_range(spark, 11, output_format, output_path), stored_df.collect()
    )


def test_csv_distinguishes_empty_string_from_null(spark, tmp_path):
    store = TableFolder(
        spark, write_tables(tmp_path, records=[make_record(55, 1, external_comment="")])
    ).store
    export_type_range(store, 55, DAY, DAY, "csv", str(tmp_path / "out"))
    row = read_type_range(spark, 55, "csv", str(tmp_path / "out")).first()
    assert (row.external_comment, row.user_variables, row.reserved_12) == (
        "",
        None,
        None,
    )


def test_archive_counts_skipped_records_and_rejects_overwrite(spark, store, tmp_path):
    archive = str(tmp_path / "archive")
    assert archive_store(spark, store, archive) == ArchiveSummary(
        files=2, records=3, undated_records=1
    )
    with pytest.raises(InvalidRequestError, match="already holds"):
        archive_store(spark, store, archive)


def test_restoring_corrupt_archive_commits_nothing(spark, store, tmp_path):
    archive = tmp_path / "archive"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    with pytest.raises(CorruptArchiveError, match="never finished"):
        restore_archive(warehouse, str(archive))
    archive_store(spark, store, str(archive))
    # These corruption cases are synthetic.
    corrupt_content_by_error = {
        "2025-02-14.txt: wrong number of records$": f"#\n1\n2\n{line(1)}\n",
        "2025-02-14.txt: faulty records$": f"#\n1\n1\n{line('x')}\n",
        "2025-02-14.txt: wrong header$": f"{line(1)}\n",
        "1 of 2 files": "",
    }
    for message, text in corrupt_content_by_error.items():
        (archive / "source-K1%2FMAIN/2025-02-14.txt").write_text(text)
        with pytest.raises(CorruptArchiveError, match=message):
            restore_archive(warehouse, str(archive))
    assert warehouse.view().version == 0


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    lines = [f"строка\r{number}" * (number % 7) for number in range(1, 3001)]
    (tmp_path / "long.txt").write_bytes("".join(text + "\n" for text in lines).encode())
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    assert_same_rows(
        read_numbered_lines(spark, str(tmp_path)).select("line_number", "line"),
        enumerate(lines, 1),
    )


def test_text_files_are_listed_and_split_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameReader.text", None)
    monkeypatch.setattr("tillhouse.sources.text_files.PART_BYTES", 7)
    lines = ["#", "", "Чай" * 20, "", "a\r", "last"]
    contents = {
        "a%2F b/ended.txt": "\ufeff" + "\n".join(lines) + "\n",
        "open.txt": "\n".join(lines),
        "empty.txt": "",
    }
    for name, text in (
        contents | dict.fromkeys(["_work/a.txt", "c/.a.txt", "summary.json"], "ignored")
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected_rows = [
        (f"file:{tmp_path}/{name}", *line)
        for name in contents
        if contents[name]
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), expected_rows)
