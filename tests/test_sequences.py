"""Audits that follow records in order, where one sale, counter, register or product has most of the rows."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.tables import DAY, make_record, write_tables
from tillhouse.plans import balances, loyalty, sales
from tillhouse.scratch import materialize


@pytest.fixture
def checked(spark, tmp_path):
    def check(report, records: list[dict]) -> list:
        data = write_tables(tmp_path, records=records)
        result = materialize(report(spark, data))
        assert_matches_sql(result, "tillhouse.plans", report.__name__, data)
        return result.collect()

    return check


def generate_random_records(count: int, types: list[int], **choices) -> list[dict]:
    rng = random.Random(count)
    choices = {
        "transaction_time": [None, "09:00:00", "10:00:00", "10:00:00", "23:00:00"],
        **choices,
    }
    return [
        make_record(
            rng.choice(types),
            id_,
            **{name: rng.choice(values) for name, values in choices.items()},
        )
        for id_ in range(1, count + 1)
    ]


def test_refunds_add_up_over_all_returns_of_a_sale(checked):
    numbers = range(1, 400)
    closings = generate_random_records(
        500, [55] * 9 + [56], document_number=numbers, operation_type=[0, 1, 1, 1, 2]
    )
    closings = [
        {**row, "base_document_number": [0, 0, None, id_][id_ % 4]}
        for id_, row in enumerate(closings)
    ]
    goods = {
        "item_identifier": ["tea", "tea", "Tea", "jam", None],
        "position_total_amount": [None, -1, -2, 3],
    }
    sale = [
        make_record(55, 9000, document_number=0),
        make_record(11, 9001, document_number=0, position_total_amount=20),
    ]
    sale[1]["item_identifier"] = "tea"
    rows = checked(
        sales.return_audit,
        [
            *closings,
            *generate_random_records(
                2000, [1, 11, 12], document_number=numbers, **goods
            ),
            *sale,
        ],
    )
    assert {row.status for row in rows} == {
        "ok",
        "over_refunded",
        "not_sold",
        "no_base",
    }


def test_a_balance_jumps_unless_a_gift_card_was_just_activated(checked):
    where = {
        "source_folder": ["K1/MAIN", "K2/MAIN", "local"],
        "document_number": [*range(1, 20), None],
    }
    counter = {"counter_code": [1, 1, 1, 2, None], "counter_type_code": [None, None, 1]}
    amounts = {
        "value_after_changes": [None, 1, 2],
        "change_amount": [None, 0, 0, 1, -1],
    }
    changes = generate_random_records(
        2000, [57], card_or_client_code=["a", "A", None], **where, **counter, **amounts
    )
    statuses = generate_random_records(
        900,
        [27],
        card_number=["a", None],
        card_type=[0, 1],
        new_card_status=[1, 2],
        **where,
    )
    assert len(checked(loyalty.counter_continuity_check, changes + statuses)) > 300


def test_spells_of_unsent_documents_ignore_reports_without_a_count(checked):
    values = {
        "unreported_docs_count": [
            "0",
            "00",
            "1",
            "007",
            "9" * 18,
            "9" * 19,
            " 1",
            "-1",
            "1\r",
            "٣",
            None,
        ],
        "earliest_unreported_doc_datetime": [
            None,
            None,
            DAY - timedelta(3),
            DAY + timedelta(1),
        ],
        "cash_register_code": [1, 1, 1, 2, None],
        "exchange_error_codes": [None, "E1", "E2"],
    }
    assert (
        len(
            checked(
                balances.unsent_fiscal_documents,
                generate_random_records(3000, [60, 61, 62, 63, 64], **values),
            )
        )
        > 100
    )


def test_spellings_and_barcodes_unite_a_product_over_many_steps(checked):
    pairs = [(f"Чай {step // 2}", str((step + 1) // 2)) for step in range(60)]
    pairs += [
        (" ЧАЙ 29 ", None),
        (None, "7"),
        (None, "unknown"),
        ("7", None),
        *[("чай 3", None)] * 500,
    ]
    lines = [
        make_record(11, id_, item_identifier=name, registration_barcode=code)
        for id_, (name, code) in enumerate(pairs)
    ]
    rows = checked(sales.item_catalogue, lines)
    assert {row.item_identifier: row.registrations for row in rows} == {
        "чай 3": 562,
        "7": 1,
    }
