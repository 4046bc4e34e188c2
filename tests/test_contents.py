"""Tests for which file contents a load parses and how they are split into parts. All corrupt files are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.support.compare import assert_same_rows
from tests.support.tables import DAY, content, make_delivery, line
from tillhouse.file_format import MAX_LINE_BYTES
from tillhouse.frames import create_literal_df
from tillhouse.layouts import ID
from tillhouse.operators.batch import Batch
from tillhouse.operators.decoding import extract_records
from tillhouse.operators.files import parse_files, verdicts
from tillhouse.operators.inventory import Listing
from tillhouse.sources.deliveries import DeliveryTable
from tillhouse.sources.landing import Run, open_landing
from tillhouse.sources.schemas import EXPORT_FILES, LIFECYCLE_EVENTS, LOAD_LEDGER

LINES = [
    line(id_, [11, 55, 40][id_ % 3], "Чай №1") if id_ % 7 else " "
    for id_ in range(1, 600)
]
FILES = [
    content(*LINES),
    content(*LINES, ending="\n").rstrip(),
    content(*LINES[:100], line(0), *LINES[100:400], "9;14.02", *LINES[400:], line("x")),
    content(*LINES, line(0)),
    content(*LINES, flag="@"),
    content(*LINES, flag="#" * 5000),
    content(*LINES[:50], line(1, 11, "long" * 3000), *LINES[50:]),
    content(*LINES, "x" * (5 * MAX_LINE_BYTES), *LINES),
    content(),
    b"#\n7\n",
    b"",
]


def create_landing(spark, base_dir, files: list[bytes]):
    for seq, data in enumerate(files):
        path = base_dir / f"landing/{DAY}/1/K{seq}/MAIN/{seq}/response.txt"
        path.parent.mkdir(parents=True)
        path.write_bytes(data)
    return open_landing(spark, str(base_dir / "landing"), [Run(1, DAY)])


def make_delivery_table(spark, rows: list[dict]) -> DeliveryTable:
    return DeliveryTable(create_literal_df(spark, EXPORT_FILES.schema, rows))


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr("tillhouse.sources.loose_files.PART_BYTES", 1000)


def test_splitting_files_preserves_hashes_validation_results_and_line_numbers(
    spark, tmp_path, small_parts
):
    landing = create_landing(spark, tmp_path, FILES)
    hashed_df = landing.hashed(landing.listing.select("delivery_seq"))
    assert_same_rows(
        hashed_df.drop("parts"),
        [(n, hashlib.sha256(f).hexdigest(), len(f)) for n, f in enumerate(FILES)],
    )

    parts_df = landing.fetch(hashed_df)
    unsplit_df = make_delivery_table(
        spark, [make_delivery(*file) for file in enumerate(FILES)]
    ).files
    actual, expected = (
        verdicts(df, "delivery_seq").orderBy("delivery_seq").collect()
        for df in (parts_df, unsplit_df)
    )
    assert actual == expected and (
        actual[2].fault_line,
        actual[2].fault,
        actual[2].parse_faults,
    ) == (402, "few_fields", 2)
    record_dfs = [
        extract_records(parse_files(df)).where("delivery_seq <> 7")
        for df in (parts_df, unsplit_df)
    ]
    assert_same_rows(
        *[
            df.select("delivery_seq", "line_no", "raw_line").collect()
            for df in record_dfs
        ]
    )

    part_stats = parts_df.select(
        "delivery_seq", spark_partition_id(), length("content")
    ).collect()
    partition_ids, sizes = zip(
        *[part[1:] for part in part_stats if part.delivery_seq == 0]
    )
    assert len(set(partition_ids)) > 3 and max(sizes) < 1100


def test_validation_deduplicates_content_and_skips_already_loaded_files(spark):
    content_a = content(line(1))
    content_b = content(line(2))
    loaded_content = content(line(3))
    history = [
        ("K1", content_a, "new"),
        ("K1", content_b, "corrected"),
        ("K1", content_a, "corrected"),
        ("K2", content_a, "new"),
    ]
    history += [
        ("K3", loaded_content, "duplicate"),
        ("K3", loaded_content, "duplicate"),
        ("K3", content_b, "corrected"),
    ]
    table = make_delivery_table(
        spark,
        [
            make_delivery(seq, data, source_folder=shop)
            for seq, (shop, data, _) in enumerate(history)
        ],
    )
    ledger_entry = {
        "logical_key": f"/response/K3/response.txt|{DAY}",
        "content_hash": hashlib.sha256(loaded_content).hexdigest(),
    }
    fetched_seqs = []

    class SpyDeliveryTable(DeliveryTable):
        def fetch(self, selection, line=None):
            fetched_seqs.extend(row.delivery_seq for row in selection.collect())
            return super().fetch(selection, line)

    state_dfs = create_literal_df(
        spark, LOAD_LEDGER.schema, [ledger_entry]
    ), create_literal_df(spark, LIFECYCLE_EVENTS.schema)
    batch = Batch.classify(
        Listing.of(table.listing), SpyDeliveryTable(table.files), *state_dfs
    )
    assert sorted(fetched_seqs) == [0, 1]
    assert [
        row.outcome for row in batch.outcomes.orderBy("delivery_seq").collect()
    ] == [file[2] for file in history]
    assert_same_rows(
        batch.records().select("delivery_seq", ID),
        [(0, 1), (1, 2), (2, 1), (3, 1), (6, 2)],
    )
