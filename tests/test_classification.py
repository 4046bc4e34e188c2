"""Compare outcomes and record changes with the reference model for every short history of one logical file."""

from __future__ import annotations

import itertools
from datetime import datetime

from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.model import ParsedFile, ReferenceModel
from tests.support.tables import (
    content,
    make_delivery,
    line,
    read_tables,
    make_record,
    write_tables,
)
from tillhouse.plans.loads import classify_deliveries, record_change_history

# The invalid versions are synthetic test data.
VERSIONS = {
    "first": content(line(1), line(2), line(2, 11, "later line")),
    "second": content(line(2), line(3)),
    "header": content(),
    "other header": content(""),
    "unparsable": content(line("x")),
    "unloadable": content(line(0)),
    "flagged": content(line(4), flag="1"),
}
MANIFESTS = [None, '{"tx_item_registration_1_11": [2, 9]}']


def generate_all_histories() -> dict[str, list[dict]]:
    """Generate tables with one source per combination of ledger entry, saved stage and three deliveries."""
    entries = [None, *itertools.product(["first", "header", "unparsable"], MANIFESTS)]
    stages = [
        None,
        ("first", "pending_finalize"),
        ("first", "parse_failed"),
        ("unparsable", "pending_finalize"),
    ]
    tables = {
        "export_files": [],
        "load_ledger": [],
        "lifecycle_events": [],
        "records": [],
    }
    for case_id, (entry, stage, *history) in enumerate(
        itertools.product(entries, stages, *[VERSIONS] * 3)
    ):
        source = f"K{case_id}/MAIN"
        tables["records"].append(make_record(11, 9, source_folder=source))
        for run_id, version in enumerate(history):
            seq = run_id * 100_000 + case_id
            tables["export_files"].append(
                make_delivery(
                    seq, VERSIONS[version], run_id=run_id, source_folder=source
                )
            )
        if entry:
            tables["load_ledger"].append(
                {**make_saved_state(source, entry[0]), "transaction_manifest": entry[1]}
            )
        if stage:
            tables["lifecycle_events"].append(
                {
                    **make_saved_state(source, stage[0]),
                    "event_seq": case_id,
                    "stage": stage[1],
                }
            )
    return tables


def make_saved_state(source: str, version: str) -> dict:
    file = ParsedFile(make_delivery(0, VERSIONS[version], source_folder=source))
    keys = {
        "logical_key": file.logical_key,
        "version_key": file.version_key,
        "content_hash": file.hash,
    }
    return {**keys, "source_folder": source, "updated_at": datetime(2025, 2, 1)}


def test_all_three_delivery_histories_match_reference_model(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_all_histories())
    reference = ReferenceModel(read_tables(data_dir))
    assert_same_rows(
        classify_deliveries(spark, data_dir), expected.classify_deliveries(reference)
    )
    assert_same_rows(
        record_change_history(spark, data_dir),
        expected.record_change_history(reference),
    )


def test_classifies_typical_delivery_history(spark, tmp_path):
    history = [
        ("header", "no_transactions"),
        ("first", "new"),
        ("first", "duplicate"),
        ("second", "corrected"),
        ("first", "corrected"),
        ("unparsable", "file_parse_error"),
        ("unparsable", "file_quarantined"),
        ("unloadable", "file_load_error"),
        ("unloadable", "file_load_error"),
        ("flagged", "already_processed"),
        ("header", "corrected"),
        ("other header", "no_transactions"),
    ]
    data_dir = write_tables(
        tmp_path,
        export_files=[
            make_delivery(seq, VERSIONS[name]) for seq, (name, _) in enumerate(history)
        ],
    )
    outcomes = classify_deliveries(spark, data_dir).orderBy("delivery_seq").collect()
    assert [row.outcome for row in outcomes] == [outcome for _, outcome in history]
