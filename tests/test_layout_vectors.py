"""Decode one hand-written test vector per layout to catch incorrect field positions, types and zero defaults.

From position 8 onward, each input field contains its own position, except date fields, which contain a fixed date.
Expected values are strings, integers or, for decimal fields, floats. Fields shared by all layouts are listed once.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.support.tables import line
from tillhouse.frames import create_literal_df
from tillhouse.layouts import LAYOUTS, get_layout, get_table_name
from tillhouse.operators.decoding import decode

MARCH_1 = date(2025, 3, 1)
SHARED_FIELDS = dict(
    operation_type=13,
    shift_number=14,
    document_type_code=23,
    document_info="26",
    enterprise_id=27,
)
PRINT_GROUP_FIELDS = dict(print_group_code=17)
PROMOTION_FIELDS = dict(promotion_code=15, event_code=16)
COUNTER_FIELDS = dict(counter_type_code=21, counter_code=22)
PAYMENT_FIELDS = (
    PROMOTION_FIELDS
    | COUNTER_FIELDS
    | dict(card_number="8", payment_type_code="9", payment_type_operation=10.0)
)
PAYMENT_FIELDS |= dict(
    customer_amount_payment_currency=11.0,
    customer_amount_base_currency=12.0,
    current_print_group_code=17,
)
PAYMENT_FIELDS |= dict(currency_code=19, cash_out_amount=20.0, ps_protocol_number=29)


class LayoutVector(NamedTuple):
    named: dict
    zeros: tuple[int, ...] = (13, 17)
    length: int = 36
    dates: tuple[int, ...] = (36,)


VECTORS = {
    11: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(
            item_identifier="8",
            dimension_value_codes="9",
            price_without_discounts=10.0,
            quantity=11.0,
        )
        | dict(
            position_amount_with_rounding=12.0,
            final_price=15.0,
            position_total_amount=16.0,
            article_sku="18",
        )
        | dict(
            registration_barcode="19",
            position_amount_base=20.0,
            kkt_section=21,
            comment_code=24,
            employee_code=28,
        )
        | dict(
            split_pack_quantity=29,
            gift_card_external_number="30",
            pack_quantity=31,
            item_type_code=32,
        )
        | dict(
            marking_code="33",
            excise_marks="34",
            personal_modifier_group_code="35",
            stoloto_ticket_id=37,
        )
        | dict(
            stoloto_registration_time=MARCH_1,
            alc_code="39",
            prescription_data_1="41",
            prescription_data_2="42",
        )
        | dict(position_coupons="43"),
        zeros=(13, 17, 32),
        length=44,
        dates=(36, 44),
    ),
    55: LayoutVector(
        dict(
            customer_card_numbers="8",
            dimension_value_codes="9",
            customer_code=15.0,
            document_print_group_code=17,
        )
        | dict(
            order_id="19",
            document_amount_without_discounts=20.0,
            visitor_count=21,
            comment_code=24,
        )
        | dict(
            base_document_number=25,
            employee_code=28,
            employee_edit_document_number=29,
            department_code="30",
        )
        | dict(
            hall_code=31,
            service_point_code=32,
            reservation_id="33",
            user_variables="34",
            external_comment="35",
        )
        | dict(
            revaluation_datetime=MARCH_1,
            contractor_code=37,
            subdivision_id="38",
            document_coupons="40",
        ),
        zeros=(13,),
        length=41,
        dates=(36, 41),
    ),
    40: LayoutVector(PAYMENT_FIELDS, zeros=(10, 13, 20)),
    36: LayoutVector(PAYMENT_FIELDS, zeros=(10, 13, 17)),
    15: LayoutVector(
        PRINT_GROUP_FIELDS
        | PROMOTION_FIELDS
        | dict(
            discount_info="8",
            discount_type=10.0,
            discount_value=11.0,
            discount_amount_base=12.0,
        ),
        zeros=(10, 13, 17),
    ),
    4: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(
            dimension_value_codes="9",
            tax_group_code=10,
            tax_rate_code=11,
            tax_amount_base=12.0,
        )
        | dict(
            total_amount_base_with_discounts=16.0, amount_base_without_discounts=20.0
        )
    ),
    3: LayoutVector(
        PRINT_GROUP_FIELDS
        | PROMOTION_FIELDS
        | dict(
            price_list_code="8",
            price_type=10.0,
            special_price=11.0,
            product_card_price=12.0,
        ),
        zeros=(10, 13, 17),
    ),
    9: LayoutVector(
        (PRINT_GROUP_FIELDS | PROMOTION_FIELDS | COUNTER_FIELDS)
        | dict(
            bonus_type=10.0,
            bonus_amount=12.0,
            ps_protocol_number=29,
            activation_date="33",
            expiration_date="34",
        ),
        zeros=(10, 13, 17),
    ),
    32: LayoutVector(
        (PRINT_GROUP_FIELDS | PROMOTION_FIELDS | COUNTER_FIELDS)
        | dict(
            bonus_card_number="8",
            bonus_payment_type=10.0,
            counter_change_amount=11.0,
            payment_amount=12.0,
        )
        | dict(ps_protocol_number=29),
        zeros=(10, 13, 17),
    ),
    27: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(
            card_number="8",
            card_type_code="9",
            card_type=10.0,
            promotion_code=15.0,
            event_code=16.0,
        )
        | dict(
            old_card_status=31,
            new_card_status=32,
            new_valid_from="33",
            new_valid_to="34",
        ),
        zeros=(10, 13, 31, 32),
    ),
    57: LayoutVector(
        (PRINT_GROUP_FIELDS | PROMOTION_FIELDS | COUNTER_FIELDS)
        | dict(
            card_or_client_code="8",
            card_type_code="9",
            binding_type=10.0,
            value_after_changes=11.0,
        )
        | dict(
            change_amount=12.0,
            counter_valid_from="30",
            card_valid_from="33",
            card_valid_to="34",
        )
        | dict(counter_valid_to="35"),
        zeros=(12, 13),
    ),
    21: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(
            bill_code="8",
            bill_denomination=10.0,
            bill_quantity=11.0,
            bill_amount_base=12.0,
        ),
        (13,),
    ),
    25: LayoutVector(PRINT_GROUP_FIELDS | dict(employee_code="8"), zeros=(13,)),
    30: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(item_identifier="8", item_quantity=11.0, modifier_code="35"),
        zeros=(13,),
    ),
    34: LayoutVector(
        PRINT_GROUP_FIELDS | dict(prepayment_type=10.0, prepayment_amount=12.0)
    ),
    50: LayoutVector(PRINT_GROUP_FIELDS | dict(amount_base=12.0, order_id=19)),
    88: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(
            vat_0_amount=28.0,
            vat_10_amount=29.0,
            vat_20_amount=30.0,
            no_vat_amount=31.0,
            vat_10_110_amount=32.0,
        )
        | dict(vat_20_120_amount=33.0),
        length=40,
    ),
    61: LayoutVector(
        PRINT_GROUP_FIELDS
        | dict(
            shift_revenue=10.0,
            cash_in_drawer=11.0,
            shift_income_total=12.0,
            unreported_docs_count="34",
        )
        | dict(exchange_error_codes="35", earliest_unreported_doc_datetime=MARCH_1),
        zeros=(17,),
        length=37,
        dates=(36, 37),
    ),
    121: LayoutVector(PRINT_GROUP_FIELDS, length=41),
}


def test_every_layout_has_a_vector():
    assert {get_layout(get_table_name(code)) for code in VECTORS} == set(LAYOUTS)


@pytest.mark.parametrize("code", VECTORS)
def test_decodes_full_and_empty_lines(spark, code):
    vector = VECTORS[code]
    full_line = line(
        1,
        code,
        *[
            "01.03.2025" if position in vector.dates else str(position)
            for position in range(8, 50)
        ],
    )
    lines_df = create_literal_df(
        spark, "raw_line STRING", [{"raw_line": full_line}, {"raw_line": line(2, code)}]
    ).coalesce(1)
    full_row, empty_row = decode(
        lines_df, get_layout(get_table_name(code)).fields, keep=[]
    ).collect()

    assert full_row[:7] == (1, date(2025, 2, 14), "09:05:10", code, 1, 1, 7)
    assert len(full_row) == vector.length and None not in tuple(full_row)
    named_fields = {
        name: value
        for name, value in list(full_row.asDict().items())[7:]
        if not name.startswith("reserved_")
    }
    actual_reprs = {
        name: repr(float(value) if isinstance(value, Decimal) else value)
        for name, value in named_fields.items()
    }
    assert actual_reprs == {
        name: repr(value) for name, value in (SHARED_FIELDS | vector.named).items()
    }
    non_null_values = {
        position: value
        for position, value in enumerate(empty_row[7:], 8)
        if value is not None
    }
    assert non_null_values == dict.fromkeys(vector.zeros, 0)
