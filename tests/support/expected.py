"""Expected rows for reports that cannot be expressed in SQL, computed from the pure-Python reference model."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date

from tests.support.model import (
    FAILED_STAGES,
    LOAD_ERRORS,
    RECOVERED_STAGES,
    StoredRecord,
    ReferenceModel,
    parse_value,
)
from tillhouse.layouts import DOCUMENT, ID, LAYOUT_BY_TABLE, Kind


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def fingerprint_files(model: ReferenceModel):
    for file in model.files:
        header = (
            (file.flagged, *file.header[1:], len(file.records))
            if file.readable
            else (None,) * 4
        )
        yield file.delivery_seq, file.logical_key, file.hash, file.version_key, file.readable, *header


def route_records(model: ReferenceModel):
    return [
        (r.file.delivery_seq, r.line_no, r.text, len(r.texts), r.type, r.table)
        for r in model.records
    ]


def reject_records(model: ReferenceModel):
    for record in filter(lambda record: record.fault, model.records):
        stage = "load" if record.fault in LOAD_ERRORS else "parse"
        yield record.file.delivery_seq, record.line_no, stage, record.fault, record.fault_position, record.text


def quarantine_files(model: ReferenceModel):
    failed_files = [file for file in model.files if file.content and not file.parses]
    for first, *duplicates in group_by(
        failed_files, lambda file: file.version_key
    ).values():
        parse_errors = first.parse_faults
        error = (
            (parse_errors[0].fault, parse_errors[0].line_no)
            if parse_errors
            else ("unreadable", None)
        )
        counts = len(parse_errors), len(first.records)
        yield first.version_key, first.logical_key, first.delivery_seq, 1 + len(
            duplicates
        ), *error, *counts


def build_manifests(model: ReferenceModel):
    versions = {file.version_key: file for file in model.files if file.loadable}
    return [
        (key, table, ids, len(ids))
        for key, file in versions.items()
        for table, ids in file.manifest.items()
    ]


def decode_all_tables(model: ReferenceModel):
    return [
        (r.file.delivery_seq, r.line_no, *r.key, r.stored.line)
        for r in model.records
        if not r.fault
    ]


def _decoded_rows(model: ReferenceModel, type_codes):
    valid_records = [
        record
        for record in model.records
        if record.type in type_codes and not record.fault
    ]
    return [
        (
            r.file.delivery_seq,
            r.line_no,
            r.file.source_folder,
            *r.stored.values.values(),
        )
        for r in valid_records
    ]


def decode_item_records(model: ReferenceModel):
    return _decoded_rows(model, (1, 11, 2, 12))


def decode_document_records(model: ReferenceModel):
    return _decoded_rows(model, DOCUMENT.types)


def silent_value_loss(model: ReferenceModel):
    discarded = [
        (r, position, text)
        for r in model.records
        if not r.fault
        for position, text in r.malformed.items()
    ]
    for key, group in group_by(
        discarded, lambda item: (item[0].file.source_folder, item[0].table, item[1])
    ).items():
        yield *key, len(group), len({record.file for record, _, _ in group}), min(
            text for _, _, text in group
        )


def classify_deliveries(model: ReferenceModel):
    commits = set(model.commits)
    return [
        (
            f.delivery_seq,
            f.logical_key,
            model.outcome(f),
            len(f.records) * (f in commits),
        )
        for f in model.files
    ]


def load_backlog(model: ReferenceModel):
    return [
        (*key, stored.date, stored.line) for key, stored in model.after.store.items()
    ]


def upsert_transactions(model: ReferenceModel):
    for key, new in {
        record.key: record.stored for record in model.records if record.file.loadable
    }.items():
        old = model.before.store.get(key)
        action = (
            "inserted"
            if old is None
            else "unchanged" if old.line == new.line else "updated"
        )
        yield *key, new.delivery_seq, new.line_no, action, old and old.date, new.date


def reconcile_corrections(model: ReferenceModel):
    for file in filter(lambda file: model.outcome(file) == "corrected", model.files):
        old_manifest = model.after.replaced_manifests[file.delivery_seq]
        new_manifest = file.manifest
        for table in old_manifest.keys() | new_manifest.keys():
            old = set(old_manifest.get(table, []))
            new = set(new_manifest.get(table, []))
            if old or new:
                yield file.delivery_seq, table, file.logical_key, len(old & new), len(
                    new - old
                ), sorted(old - new)


def ledger_after_load(model: ReferenceModel):
    for key, entry in model.after.ledger.items():
        id_counts = [len(ids) for ids in model.after.manifest(key).values() if ids]
        metadata = [
            entry[column]
            for column in (
                "remote_path",
                "requested_date",
                "source_folder",
                "content_hash",
            )
        ]
        yield key, *metadata, len(id_counts), sum(id_counts), entry["updated_at"]


def loaded_table_counts(model: ReferenceModel):
    records = [record for file in model.commits for record in file.records]
    groups = group_by(records, lambda r: (r.file.run_id, r.table)) | group_by(
        records, lambda r: (r.file.run_id, "total")
    )
    for key, group in groups.items():
        yield *key, len(group), len({record.key for record in group}), len(
            {record.file for record in group}
        )


def record_change_history(model: ReferenceModel):
    for changes in group_by(model.after.changes, lambda change: change[0]).values():
        for (key, seq, old, new), next_change in zip(changes, [*changes[1:], None]):
            change_type = (
                "inserted" if old is None else "deleted" if new is None else "updated"
            )
            yield *key, seq, change_type, old, new, next_change and next_change[1]


def daily_revenue(store: dict[tuple, StoredRecord]) -> dict[tuple, tuple]:
    """Aggregate stored records into sale count and revenue by source and date."""
    amounts_by_key = defaultdict(list)
    for (table, source, _), stored in store.items():
        if table == "tx_document_close_55" and stored.values["operation_type"] == 0:
            amounts_by_key[source, stored.date].append(
                stored.values["reserved_12"] or 0
            )
    return {
        key: (len(amounts), sum(amounts)) for key, amounts in amounts_by_key.items()
    }


def restated_daily_revenue(model: ReferenceModel):
    before = daily_revenue(model.before.store)
    after = daily_revenue(model.after.store)
    for key in before.keys() | after.keys():
        old = before.get(key, (0, 0))
        new = after.get(key, (0, 0))
        if old != new:
            kind = (
                "added" if old[0] == 0 else "withdrawn" if new[0] == 0 else "restated"
            )
            yield *key, kind, old[0], new[0], old[1], new[1], new[1] - old[1]


def late_arrivals(model: ReferenceModel):
    def get_source_and_delay(record):
        day = record.stored.date
        return (
            record.file.source_folder,
            day and (record.file.received_at.date() - day).days,
        )

    first_arrivals = {
        r.key: r
        for r in reversed(model.records)
        if r.file.loadable and r.key not in model.before.store
    }
    for key, group in group_by(first_arrivals.values(), get_source_and_delay).items():
        yield *key, len(group), len({record.file for record in group})


def key_audit(model: ReferenceModel):
    keys = [
        *model.before.store,
        *(r.key for r in model.records if r.fault is None or r.fault in LOAD_ERRORS),
    ]
    for table, group in group_by(keys, lambda key: key[0]).items():
        counts = Counter(key for key in group if key[2] is not None).values()
        yield table, len(group), len(group) - sum(counts), sum(
            n > 1 for n in counts
        ), sum(counts) - len(counts)


def _count_skipped_files(model: ReferenceModel) -> Counter:
    rows = model.tables["export_files"]
    skipped = [
        row
        for row in rows
        if model.dispositions[row["delivery_seq"]] not in ("queued", "hidden")
    ]
    return Counter((row["run_id"], row["source_folder"]) for row in skipped)


def _get_run_issues(model: ReferenceModel, run_id: int) -> list[tuple]:
    files = [file for file in model.files if file.run_id == run_id]
    failed = [
        (f.source_folder, f.file_name, model.outcome(f))
        for f in files
        if model.outcome(f) in FAILED_STAGES
    ]
    missing_sources = model.roster - {file.source_folder for file in files}
    return sorted(
        failed + [(source, None, "no_response") for source in missing_sources]
    )


def folder_report(model: ReferenceModel):
    files = group_by(model.files, lambda file: (file.run_id, file.source_folder))
    skipped = _count_skipped_files(model)
    for key in files.keys() | {
        (run["run_id"], source)
        for run in model.tables["load_runs"]
        for source in model.roster
    }:
        outcomes = [model.outcome(file) for file in files[key]]
        failures = (
            [outcome for outcome in outcomes if outcome in FAILED_STAGES]
            if outcomes
            else ["no_response"]
        )
        processed = sum(outcome not in FAILED_STAGES for outcome in outcomes)
        status = "loaded" if not failures else "partial" if processed else failures[-1]
        recovered = sum(outcome in RECOVERED_STAGES for outcome in outcomes)
        counts = len(outcomes), skipped[key], processed, recovered, len(failures)
        yield *key, status, len(outcomes) + skipped[key], *counts, (
            failures[-1] if failures else None
        )


def run_report(model: ReferenceModel):
    for run in model.tables["load_runs"]:
        run_id = run["run_id"]
        outcomes = [
            model.outcome(file) for file in model.files if file.run_id == run_id
        ]
        error_count = len(_get_run_issues(model, run_id))
        yield (
            run_id,
            run["requested_date"],
            "partial" if error_count else "completed",
            sum(outcome not in FAILED_STAGES for outcome in outcomes),
            sum(
                count
                for (file_run_id, _), count in _count_skipped_files(model).items()
                if file_run_id == run_id
            ),
            sum(outcome in RECOVERED_STAGES for outcome in outcomes),
            sum(len(file.records) for file in model.commits if file.run_id == run_id),
            error_count,
        )


def error_breakdown(model: ReferenceModel):
    for run in model.tables["load_runs"]:
        stages = [stage for _, _, stage in _get_run_issues(model, run["run_id"])]
        for stage, error_count in {**Counter(stages), "total": len(stages)}.items():
            yield run["run_id"], stage, error_count


def error_samples(model: ReferenceModel):
    for run in model.tables["load_runs"]:
        issues = _get_run_issues(model, run["run_id"])
        for position, (source, file_name, stage) in enumerate(issues[:5], 1):
            yield run["run_id"], position, stage, f"/response/{source}", file_name, len(
                issues
            )


def _sort_in_file_order(
    records: Iterable[tuple[tuple, StoredRecord]],
) -> list[tuple[tuple, StoredRecord]]:
    return sorted(
        records,
        key=lambda item: (item[1].values["transaction_time"] or "", *reversed(item[0])),
    )


def _get_valid_requests(model: ReferenceModel) -> set[tuple[str, date]]:
    stored_dates = {
        str(stored.date): stored.date
        for stored in model.before.store.values()
        if stored.date
    }
    return {
        (request["source_selector"], day)
        for request in model.tables["export_requests"]
        if request["source_selector"]
        and (day := stored_dates.get(request["requested_date"]))
        if day <= request["requested_at"].date()
    }


def export_source_days(model: ReferenceModel):
    by_day = group_by(model.before.store.items(), lambda item: item[1].date)
    for selector, day in _get_valid_requests(model):
        pattern = re.compile(re.escape(selector) + ("" if "/" in selector else "/.*"))
        lines = [
            stored.line
            for key, stored in _sort_in_file_order(by_day[day])
            if pattern.fullmatch(key[1])
        ]
        for line_number, line in enumerate(
            ["#", "1", str(len(lines)), *lines] if lines else [], 1
        ):
            yield selector, day, line_number, f"kassa_{selector.replace('/', '_')}_{day}.txt", line


def export_reload_round_trip(model: ReferenceModel):
    for (_, day), records in group_by(
        model.before.store.items(), lambda item: (item[0][1], item[1].date)
    ).items():
        for line_no, (key, stored) in enumerate(
            _sort_in_file_order(records) if day else [], 1
        ):
            # Decoding always reads an empty keeps_zero field as 0, so its nulls do not survive the round trip.
            zero_filled = {
                f.name: stored.values[f.name] or 0
                for f in LAYOUT_BY_TABLE[key[0]].fields
                if f.keeps_zero
            }
            yield *key, day, line_no, StoredRecord(stored.values | zero_filled).line


def bonus_liability(model: ReferenceModel, today: date = date(2025, 3, 3)):
    def get_validity_date(row: dict, column: str, default: date) -> date:
        value = parse_value(row[column] or "", Kind.DATE)
        return (
            value
            if row["transaction_type"] == 9 and isinstance(value, date)
            else default
        )

    def sort_key(row: dict) -> tuple:
        timestamp = (
            f"{row['transaction_date']} {row['transaction_time']}"
            if row["transaction_time"]
            else ""
        )
        return timestamp, row["source_folder"], row[ID], row["transaction_type"]

    movements = [
        row
        for row in model.tables["tx_other"]
        if row["transaction_type"] in (9, 10, 32, 33)
    ]
    movements = [
        row
        for row in movements
        if row["counter_code"] is not None
        and (row["transaction_date"] or today) < today
    ]
    for counter_key, rows in group_by(
        movements, lambda row: (row["counter_type_code"], row["counter_code"])
    ).items():
        lots, credited, uncovered = [], 0, 0
        for row in sorted(rows, key=sort_key):
            amount = abs(
                row[
                    (
                        "bonus_amount"
                        if row["transaction_type"] in (9, 10)
                        else "payment_amount"
                    )
                ]
                or 0
            )
            if row["transaction_type"] in (9, 33):
                lots.append(
                    [
                        amount,
                        get_validity_date(row, "activation_date", date.min),
                        get_validity_date(row, "expiration_date", date.max),
                    ]
                )
                credited += amount
                continue
            for lot in lots:
                debited = (
                    min(amount, lot[0])
                    if lot[1] <= row["transaction_date"] < lot[2]
                    else 0
                )
                lot[0], amount = lot[0] - debited, amount - debited
            uncovered += amount
        remaining = sum(lot[0] for lot in lots)
        expired = sum(lot[0] for lot in lots if lot[2] <= today)
        yield *counter_key, credited, credited - remaining, uncovered, expired, remaining - expired


def export_range(model: ReferenceModel):
    id_columns = [
        "source_folder",
        "transaction_id_unique",
        "transaction_date",
        "transaction_time",
        "document_number",
    ]
    columns = [*id_columns, "reserved_12", "customer_card_numbers", "external_comment"]
    for row in model.tables["tx_document"]:
        if (
            row["transaction_type"] == 55
            and "2025-02-10" <= str(row["transaction_date"]) <= "2025-02-23"
        ):
            yield from [
                (file_format, *(row[column] for column in columns))
                for file_format in ("csv", "json")
            ]


def column_completeness(model: ReferenceModel):
    for type_code, group in group_by(
        model.before.store.values(), lambda stored: stored.values["transaction_type"]
    ).items():
        for position, column in enumerate(group[0].values, 1):
            non_empty_count = sum(
                stored.values[column] not in (None, "") for stored in group
            )
            yield type_code, position, len(group), non_empty_count, len(
                group
            ) - non_empty_count


def table_census(model: ReferenceModel):
    by_table = group_by(model.before.store.items(), lambda item: item[0][0])
    by_table["total"] = list(model.before.store.items())
    for table in [*LAYOUT_BY_TABLE, "total"]:
        dates = [stored.date for _, stored in by_table[table] if stored.date]
        sources = {key[1] for key, _ in by_table[table]}
        yield table, len(by_table[table]), len(sources), min(dates, default=None), max(
            dates, default=None
        )
