"""Helpers to build, write and read test tables without Spark."""

from __future__ import annotations

import os
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.layouts import ID, get_layout, get_table_name
from tillhouse.sources import schemas
from tillhouse.store import ANALYSIS_TABLES

SCHEMAS = {
    table.name: table.schema
    for table in (
        schemas.EXPORT_FILES,
        schemas.LOAD_RUNS,
        schemas.SOURCE_ROSTER,
        schemas.LOAD_LEDGER,
        schemas.LIFECYCLE_EVENTS,
        schemas.OPERATION_EVENTS,
        schemas.EXPORT_REQUESTS,
        schemas.AUDIT_PROBES,
        *ANALYSIS_TABLES,
    )
}
DAY = date(2025, 2, 14)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DECIMAL(18,6)": pa.decimal128(18, 6),
}


def get_sample_path(name: str) -> str:
    """Return the path of a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = re.findall(r"(\w+) ([A-Z_]+(?:\(18,6\))?)", SCHEMAS[name])
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet, empty by default. Rows in ``records`` are routed to wide tables by record type."""
    for wide_table in ANALYSIS_TABLES:
        rows = [
            row
            for row in tables.get("records", [])
            if get_layout(row["table_name"]) in wide_table.layouts
        ]
        tables.setdefault(wide_table.name, rows)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def make_record(record_type: int, id_: int, **values) -> dict:
    """Build a stored record, defaulting to shop K1, register 1, document 1 and a time of 12:00:00."""
    table = get_table_name(record_type)
    return {
        **{field.name: 0 for field in get_layout(table).fields if field.keeps_zero},
        ID: id_,
        "source_folder": "K1/MAIN",
        "table_name": table,
        "transaction_date": DAY,
        "transaction_time": "12:00:00",
        "transaction_type": record_type,
        "cash_register_code": 1,
        "document_number": 1,
        **values,
    }


def line(
    id_: int | str,
    record_type: int | str = 11,
    *extra_fields: str,
    day: str = "14.02.2025",
) -> str:
    """Build one line of an export file. ``extra_fields`` starts at the eighth field."""
    return ";".join(
        [str(id_), day, "9:05:10", str(record_type), "1", "1", "7", *extra_fields]
    )


def content(*lines: str, flag: str = "#", ending: str = "\r\n") -> bytes:
    """Build the bytes of a cash register export file, including its header."""
    return "".join(text + ending for text in [flag, "7", "5120", *lines]).encode(
        "windows-1251"
    )


def make_delivery(seq: int, data: bytes, **values) -> dict:
    """Build an ``export_files`` row, defaulting to shop K1's ``response.txt`` with one run per delivery."""
    return {
        "delivery_seq": seq,
        "run_id": seq,
        "source_folder": "K1/MAIN",
        "requested_date": DAY,
        "file_name": "response.txt",
        "received_at": datetime(2025, 2, 15, 2),
        "content": data,
        **values,
    }
