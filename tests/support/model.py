"""Pure-Python reference implementation of the file format and loader, processing lines and files sequentially.

Used as the test oracle for the Spark jobs. It shares only the record layouts with them, and none of their optimizations.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

from tillhouse.layouts import BONUS, ID, LAYOUT_BY_TABLE, TABLE_BY_TYPE, Field, Kind

MALFORMED = object()
FAILED_STAGES = {
    "empty_response",
    "file_quarantined",
    "file_parse_error",
    "file_load_error",
}
RECOVERED_STAGES = {"recovered", "duplicate", "already_processed"}
STRICT_POSITIONS = {
    1: "bad_id",
    2: "bad_date",
    3: "bad_time",
    5: "bad_register",
    6: "bad_document",
}
LOAD_ERRORS = {"no_id", "overflow"}


def parse_value(text: str, kind: Kind):
    """Parse a non-empty field, returning MALFORMED if it is invalid."""
    if kind is Kind.TEXT:
        return text
    if kind is Kind.INTEGER:
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else MALFORMED
        )
    if kind is Kind.TIME:
        match = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text)
        return (
            text.zfill(8)
            if match and int(match[1]) < 24 and max(match[2], match[3]) < "60"
            else MALFORMED
        )
    if kind is Kind.DATE:
        match = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", text)
        try:
            return date(*map(int, reversed(match.groups()))) if match else MALFORMED
        except ValueError:
            return MALFORMED
    if text.count(",") > 1 or ("." not in text and re.search(r",[0-9]{3}\Z", text)):
        return MALFORMED
    if "," in text:
        text = ".".join(text.replace(",", ".").split(".")[:2])
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return MALFORMED
    number = Decimal(text)
    return (
        number
        if number.copy_abs() >= 10**12
        else number.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    )


def decode_value(text: str, field: Field):
    value = parse_value(text, field.kind) if text else None
    if value is None or value is MALFORMED or value == 0:
        return 0 if field.keeps_zero else None
    return value


def show(value) -> str:
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, date):
        return f"{value.day:02}.{value.month:02}.{value.year:04}"
    return "" if value is None else str(value)


@dataclass
class StoredRecord:
    """A record in the store, with its source file and line number."""

    values: dict
    delivery_seq: int | None = None
    line_no: int | None = None

    @cached_property
    def line(self) -> str:
        return ";".join(map(show, self.values.values()))

    @property
    def date(self) -> date | None:
        return self.values["transaction_date"]


class ParsedRecord:
    """A record parsed from a non-empty line after the file header."""

    def __init__(self, file: ParsedFile, line_no: int, text: str) -> None:
        self.file = file
        self.line_no = line_no
        self.text = text
        self.texts = text.split(";")
        type_code = (
            parse_value(self.texts[3], Kind.INTEGER)
            if len(self.texts) > 3
            else MALFORMED
        )
        self.type = None if type_code is MALFORMED else type_code
        self.table = TABLE_BY_TYPE.get(self.type)
        layout_fields = LAYOUT_BY_TABLE[self.table].fields if self.table else ()
        self.fields = list(zip(layout_fields, self.texts + [""] * len(layout_fields)))
        self.fault, self.fault_position = self._first_fault()

    def _first_fault(self) -> tuple[str | None, int | None]:
        if len(self.texts) < 4:
            return "few_fields", None
        if self.table is None:
            return "bad_type" if self.type is None else "unknown_type", 4
        for position, error_code in STRICT_POSITIONS.items():
            if position in self.malformed:
                return error_code, position
        if not self.texts[0] or int(self.texts[0]) == 0:
            return "no_id", 1
        for field, text in self.fields:
            value = decode_value(text, field) if field.kind is Kind.DECIMAL else None
            if value and value.copy_abs() >= 10**12:
                return "overflow", field.position
        return None, None

    @cached_property
    def malformed(self) -> dict[int, str]:
        non_empty = [(field, text) for field, text in self.fields if text]
        return {
            field.position: text
            for field, text in non_empty
            if parse_value(text, field.kind) is MALFORMED
        }

    @cached_property
    def stored(self) -> StoredRecord:
        values = {field.name: decode_value(text, field) for field, text in self.fields}
        return StoredRecord(values, self.file.delivery_seq, self.line_no)

    @property
    def key(self) -> tuple:
        return self.table, self.file.source_folder, self.stored.values[ID]


class ParsedFile:
    """A file parsed from one row of ``export_files``."""

    def __init__(self, row: dict, encoding: str = "windows-1251") -> None:
        vars(self).update(row)
        self.remote_path = f"/response/{self.source_folder}/{self.file_name}"
        self.logical_key = f"{self.remote_path}|{self.requested_date}"
        self.hash = hashlib.sha256(self.content).hexdigest()
        self.version_key = hashlib.sha256(
            f"{self.logical_key}|{self.hash}".encode()
        ).hexdigest()
        raw_lines = self.content.removesuffix(b"\n").split(b"\n")
        self.readable = (
            len(raw_lines) >= 3 and max(map(len, raw_lines)) < 4 * 1024 * 1024
        )
        lines = (
            [line.strip(b" \t\r\v\f").decode(encoding, "replace") for line in raw_lines]
            if self.readable
            else []
        )
        self.header = lines[:3]
        self.flagged = self.readable and lines[0] in ("1", "@")
        self.records = [
            ParsedRecord(self, line_no, line)
            for line_no, line in enumerate(lines[3:], 1)
            if line
        ]
        self.parse_faults = [
            record
            for record in self.records
            if record.fault and record.fault not in LOAD_ERRORS
        ]
        self.parses = self.readable and not self.parse_faults
        self.loadable = (
            self.readable
            and not self.flagged
            and not any(record.fault for record in self.records)
        )

    @property
    def manifest(self) -> dict[str, list[int]]:
        ids_by_table = defaultdict(list)
        for record in self.records:
            ids_by_table[record.table].append(record.key[2])
        return dict(ids_by_table)


def dispositions(rows: list[dict]) -> dict[int, str]:
    """Return the disposition of each ``export_files`` row, keyed by delivery_seq."""
    file_keys = {
        (row["run_id"], row["source_folder"], row["file_name"]) for row in rows
    }

    def get_disposition(run_id: int, source_folder: str, file_name: str, **_) -> str:
        if file_name.startswith("."):
            return "hidden"
        if file_name.endswith(".processed"):
            return "marker"
        if (run_id, source_folder, f"{file_name}.processed") in file_keys:
            return "has_marker"
        return "excluded" if file_name == "SaveResult001.txt" else "queued"

    return {row["delivery_seq"]: get_disposition(**row) for row in rows}


def index_stored_records(tables: dict[str, list[dict]]) -> dict[tuple, StoredRecord]:
    """Index the records of the four wide tables by record key."""
    store = {}
    for name in ("tx_item", "tx_document", "tx_payment", "tx_other"):
        for row in tables[name]:
            layout = LAYOUT_BY_TABLE[row["table_name"]]
            values = {field.name: row.get(field.name) for field in layout.fields}
            if name == "tx_other" and layout is not BONUS and "reserved_20" in values:
                values["reserved_20"] = None
            store[row["table_name"], row["source_folder"], row[ID]] = StoredRecord(
                values
            )
    return store


@dataclass
class ReferenceLoader:
    """An in-memory loader that updates the store, ledger and lifecycle stages one file at a time."""

    store: dict[tuple, StoredRecord]
    ledger: dict[str, dict]
    stages: dict[str, str]
    outcomes: dict[int, str] = field(default_factory=dict)
    replaced_manifests: dict[int, dict] = field(default_factory=dict)
    changes: list[tuple] = field(default_factory=list)

    @classmethod
    def opening(cls, tables: dict[str, list[dict]]) -> ReferenceLoader:
        events = sorted(
            tables["lifecycle_events"], key=lambda event: event["event_seq"]
        )
        ledger = {entry["logical_key"]: entry for entry in tables["load_ledger"]}
        return cls(
            index_stored_records(tables),
            ledger,
            {event["version_key"]: event["stage"] for event in events},
        )

    def manifest(self, logical_key: str) -> dict[str, list[int]]:
        return json.loads(
            self.ledger.get(logical_key, {}).get("transaction_manifest") or "{}"
        )

    def handle(self, file: ParsedFile) -> None:
        outcome = self.outcomes[file.delivery_seq] = self._outcome(file)
        if outcome == "recovered":
            self.stages[file.version_key] = "completed"
        elif outcome == "file_parse_error":
            self.stages[file.version_key] = "parse_failed"
        elif outcome in ("new", "corrected"):
            self._commit(file)

    def _outcome(self, file: ParsedFile) -> str:
        entry = self.ledger.get(file.logical_key)
        stage = self.stages.get(file.version_key)
        conditions = {
            "empty_response": not file.content,
            "recovered": stage == "pending_finalize",
            "file_quarantined": stage == "parse_failed",
            "duplicate": entry and entry["content_hash"] == file.hash,
            "file_parse_error": not file.parses,
            "already_processed": file.flagged,
            "no_transactions": not file.records
            and not any(self.manifest(file.logical_key).values()),
            "file_load_error": not file.loadable,
            "corrected": entry,
            "new": True,
        }
        return next(outcome for outcome, matches in conditions.items() if matches)

    def _commit(self, file: ParsedFile) -> None:
        old_manifest = self.replaced_manifests[file.delivery_seq] = self.manifest(
            file.logical_key
        )
        stale_keys = [
            (table, file.source_folder, id_)
            for table, ids in old_manifest.items()
            for id_ in ids
        ]
        old_records = {
            key: self.store.get(key)
            for key in stale_keys + [record.key for record in file.records]
        }
        for key in stale_keys:
            self.store.pop(key, None)
        for record in file.records:
            self.store[record.key] = record.stored
        for key, old_record in old_records.items():
            old_line = old_record and old_record.line
            new_line = self.store[key].line if key in self.store else None
            if old_line != new_line:
                self.changes.append((key, file.delivery_seq, old_line, new_line))
        self.ledger[file.logical_key] = {
            "logical_key": file.logical_key,
            "remote_path": file.remote_path,
            "requested_date": file.requested_date,
            "source_folder": file.source_folder,
            "content_hash": file.hash,
            "transaction_manifest": json.dumps(file.manifest),
            "updated_at": file.received_at,
        }


class ReferenceModel:
    """The input tables, their queued files, and the loader state before and after loading those files."""

    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.tables = tables
        self.dispositions = dispositions(tables["export_files"])
        rows = sorted(tables["export_files"], key=lambda row: row["delivery_seq"])
        self.files = [
            ParsedFile(row)
            for row in rows
            if self.dispositions[row["delivery_seq"]] == "queued"
        ]
        self.records = [record for file in self.files for record in file.records]
        self.before, self.after = ReferenceLoader.opening(tables), self.loaded(
            self.files
        )
        self.commits = [
            file for file in self.files if self.outcome(file) in ("new", "corrected")
        ]
        self.roster = {
            f"{row['kassa_code']}/{row['folder_name']}"
            for row in tables["source_roster"]
        }

    def loaded(self, files: list[ParsedFile]) -> ReferenceLoader:
        loader = ReferenceLoader.opening(self.tables)
        for file in files:
            loader.handle(file)
        return loader

    def outcome(self, file: ParsedFile) -> str:
        return self.after.outcomes[file.delivery_seq]
