"""The POS record format: 56 record types, the 50 fact tables they map to, and the fields of each.

A record is a line of semicolon-separated fields. Its fourth field, the record type, determines the fact table,
and the table determines the layout: the name and data type of every position. All layouts extend one
base layout, so each is defined here as overrides of that base. Decoders, formatters, table
schemas and database definitions are all generated from this module; adding a record type takes one entry.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from tillhouse.errors import InvalidRequestError


class Kind(Enum):
    """The data type of a field. The value is the type code used in layout specs."""

    TEXT = "s"
    INTEGER = "i"
    DECIMAL = "f"
    DATE = "d"
    TIME = "t"

    @property
    def is_number(self) -> bool:
        return self in (Kind.INTEGER, Kind.DECIMAL)

    @property
    def sql_type(self) -> str:
        """The Spark SQL type of a decoded value. Times remain ``HH:MM:SS`` strings, which sort correctly."""
        return {
            Kind.INTEGER: "BIGINT",
            Kind.DECIMAL: "DECIMAL(18,6)",
            Kind.DATE: "DATE",
        }.get(self, "STRING")


@dataclass(frozen=True)
class Field:
    """A field in a layout. POS terminals write 0 for missing values, so zero decodes to null unless ``keeps_zero``."""

    position: int
    name: str
    kind: Kind
    keeps_zero: bool = False

    @property
    def is_reserved(self) -> bool:
        return self.name.startswith("reserved_")


@dataclass(frozen=True, eq=False)
class Layout:
    """The record schema shared by one or more fact tables, with fields in file order."""

    name: str
    tables: tuple[str, ...]
    fields: tuple[Field, ...]

    @cached_property
    def types(self) -> tuple[int, ...]:
        return tuple(code for table in self.tables for code in get_record_types(table))

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise InvalidRequestError(f"the {self.name} layout has no field {name!r}")


def get_record_types(table: str) -> tuple[int, ...]:
    """Return the record types of a fact table, parsed from the numeric suffixes of its name."""
    return tuple(int(code) for code in re.findall(r"_(\d+)", table))


_FIELD_SPEC_PATTERN = re.compile(
    r"(?P<first>\d+)(?:-(?P<last>\d+))? (?:(?P<name>\w+) )?(?P<kind>[sifdt])(?P<zero>!?)"
)


def _build_layout(name: str, tables: str, *overrides: str) -> Layout:
    by_position = {}
    for spec in ",".join((_BASE_SPEC, *overrides)).split(","):
        match = _FIELD_SPEC_PATTERN.fullmatch(spec.strip())
        if match is None:
            raise ValueError(f"bad entry {spec.strip()!r} in the {name} layout")
        for position in range(
            int(match["first"]), int(match["last"] or match["first"]) + 1
        ):
            field_name = match["name"] or f"reserved_{position}"
            by_position[position] = Field(
                position, field_name, Kind(match["kind"]), bool(match["zero"])
            )
    return Layout(
        name,
        tuple(tables.split()),
        tuple(by_position[p] for p in range(1, max(by_position) + 1)),
    )


# POS field specs, as "position name kind". A "!" suffix preserves zeros; unnamed fields become reserved_<position>.
_BASE_SPEC = """
    1 transaction_id_unique i, 2 transaction_date d, 3 transaction_time t, 4 transaction_type i,
    5 cash_register_code i, 6 document_number i, 7 cashier_code i, 8-9 s, 10-12 f, 13 operation_type i!,
    14 shift_number i, 15-16 f, 17 print_group_code i!, 18 s, 19 i, 20 f, 21-22 i, 23 document_type_code i,
    24-25 i, 26 document_info s, 27 enterprise_id i, 28-29 i, 30 s, 31-32 i, 33-35 s, 36 d"""
_PROMOTION_SPEC = "15 promotion_code i, 16 event_code i"
_COUNTER_SPEC = "21 counter_type_code i, 22 counter_code i"
_OPTIONAL_PRINT_GROUP_SPEC = "17 print_group_code i"
_PAYMENT_SPEC = f"""
    8 card_number s, 9 payment_type_code s, 10 payment_type_operation f!, 11 customer_amount_payment_currency f,
    12 customer_amount_base_currency f, {_PROMOTION_SPEC}, 19 currency_code i, {_COUNTER_SPEC}, 29 ps_protocol_number i"""

ITEM = _build_layout(
    "item",
    "tx_item_registration_1_11 tx_item_storno_2_12 tx_item_kkt_6_16",
    """8 item_identifier s, 9 dimension_value_codes s, 10 price_without_discounts f, 11 quantity f,
    12 position_amount_with_rounding f, 15 final_price f, 16 position_total_amount f, 18 article_sku s,
    19 registration_barcode s, 20 position_amount_base f, 21 kkt_section i, 24 comment_code i, 28 employee_code i,
    29 split_pack_quantity i, 30 gift_card_external_number s, 31 pack_quantity i, 32 item_type_code i!,
    33 marking_code s, 34 excise_marks s, 35 personal_modifier_group_code s, 36 stoloto_registration_time d,
    37 stoloto_ticket_id i, 38 i, 39 alc_code s, 40 f, 41 prescription_data_1 s, 42 prescription_data_2 s,
    43 position_coupons s, 44 d""",
)
DOCUMENT = _build_layout(
    "document",
    """tx_document_open_42 tx_document_close_kkt_45 tx_document_close_gp_49 tx_document_close_55
    tx_document_cancel_56 tx_document_non_fin_close_58 tx_document_clients_65 tx_document_egais_120""",
    """8 customer_card_numbers s, 9 dimension_value_codes s, 15 customer_code f, 17 document_print_group_code i,
    19 order_id s, 20 document_amount_without_discounts f, 21 visitor_count i, 24 comment_code i,
    25 base_document_number i, 28 employee_code i, 29 employee_edit_document_number i, 30 department_code s,
    31 hall_code i, 32 service_point_code i, 33 reservation_id s, 34 user_variables s, 35 external_comment s,
    36 revaluation_datetime d, 37 contractor_code i, 38 subdivision_id s, 39 s, 40 document_coupons s,
    41 reserved_44 d""",
)
FISCAL_PAYMENT = _build_layout(
    "fiscal_payment",
    "tx_fiscal_payment_40 tx_fiscal_payment_43",
    _PAYMENT_SPEC,
    "17 current_print_group_code i, 20 cash_out_amount f!",
)
NON_FISCAL_PAYMENT = _build_layout(
    "non_fiscal_payment",
    "tx_non_fiscal_payment_36 tx_non_fiscal_payment_86",
    _PAYMENT_SPEC,
    "17 current_print_group_code i!, 20 cash_out_amount f",
)
DISCOUNT = _build_layout(
    "discount",
    """tx_position_discount_15 tx_position_discount_17 tx_document_discount_35 tx_document_discount_37
    tx_document_rounding_38 tx_document_discount_85 tx_document_discount_87""",
    "8 discount_info s, 10 discount_type f!, 11 discount_value f, 12 discount_amount_base f",
    _PROMOTION_SPEC,
)
LINE_TAX = _build_layout(
    "line_tax",
    "tx_item_tax_4_14",
    """9 dimension_value_codes s, 10 tax_group_code i, 11 tax_rate_code i, 12 tax_amount_base f,
    16 total_amount_base_with_discounts f, 20 amount_base_without_discounts f""",
)
SPECIAL_PRICE = _build_layout(
    "special_price",
    "tx_special_price_3",
    "8 price_list_code s, 10 price_type f!, 11 special_price f, 12 product_card_price f",
    _PROMOTION_SPEC,
)
BONUS = _build_layout(
    "bonus",
    "tx_bonus_accrual_9 tx_bonus_refund_10",
    "10 bonus_type f!, 12 bonus_amount f, 29 ps_protocol_number i, 33 activation_date s, 34 expiration_date s",
    _PROMOTION_SPEC,
    _COUNTER_SPEC,
)
BONUS_PAYMENT = _build_layout(
    "bonus_payment",
    "tx_bonus_payment_32 tx_bonus_payment_33 tx_bonus_payment_82 tx_bonus_payment_83",
    """8 bonus_card_number s, 10 bonus_payment_type f!, 11 counter_change_amount f, 12 payment_amount f,
    29 ps_protocol_number i""",
    _PROMOTION_SPEC,
    _COUNTER_SPEC,
)
CARD_STATUS = _build_layout(
    "card_status",
    "tx_card_status_change_27",
    """8 card_number s, 9 card_type_code s, 10 card_type f!, 15 promotion_code f, 16 event_code f,
    31 old_card_status i!, 32 new_card_status i!, 33 new_valid_from s, 34 new_valid_to s""",
    _OPTIONAL_PRINT_GROUP_SPEC,
)
COUNTER_CHANGE = _build_layout(
    "counter_change",
    "tx_counter_change_57",
    """8 card_or_client_code s, 9 card_type_code s, 10 binding_type f, 11 value_after_changes f, 12 change_amount f!,
    30 counter_valid_from s, 33 card_valid_from s, 34 card_valid_to s, 35 counter_valid_to s""",
    _PROMOTION_SPEC,
    _OPTIONAL_PRINT_GROUP_SPEC,
    _COUNTER_SPEC,
)
BANKNOTE = _build_layout(
    "banknote",
    "tx_bill_registration_21_23 tx_bill_storno_22_24",
    "8 bill_code s, 10 bill_denomination f, 11 bill_quantity f, 12 bill_amount_base f",
    _OPTIONAL_PRINT_GROUP_SPEC,
)
EMPLOYEE = _build_layout(
    "employee",
    "tx_employee_registration_25 tx_employee_accounting_doc_26 tx_employee_accounting_pos_29",
    "8 employee_code s",
    _OPTIONAL_PRINT_GROUP_SPEC,
)
MODIFIER = _build_layout(
    "modifier",
    "tx_modifier_registration_30 tx_modifier_storno_31",
    "8 item_identifier s, 11 item_quantity f, 35 modifier_code s",
    _OPTIONAL_PRINT_GROUP_SPEC,
)
PREPAYMENT = _build_layout(
    "prepayment",
    "tx_prepayment_34 tx_prepayment_84",
    "10 prepayment_type f, 12 prepayment_amount f",
)
CASH_MOVE = _build_layout(
    "cash_move", "tx_cash_in_50 tx_cash_out_51", "12 amount_base f, 19 order_id i"
)
VAT = _build_layout(
    "vat",
    "tx_vat_kkt_88",
    """15-16 i, 28 vat_0_amount f, 29 vat_10_amount f, 30 vat_20_amount f, 31 no_vat_amount f,
    32 vat_10_110_amount f, 33 vat_20_120_amount f, 37 i, 38-40 s""",
)
SHIFT_REPORT = _build_layout(
    "shift_report",
    "tx_report_zless_60 tx_shift_close_61 tx_shift_open_62 tx_report_z_63 tx_shift_open_doc_64",
    """10 shift_revenue f, 11 cash_in_drawer f, 12 shift_income_total f, 13 operation_type i, 25 s,
    34 unreported_docs_count s, 35 exchange_error_codes s, 36 earliest_unreported_doc_datetime d, 37 d""",
)
MARKING_REPORT = _build_layout(
    "marking_report",
    "tx_mark_unit_121",
    "15-16 i, 19 s, 31 s, 37 s, 38 f, 39-40 s, 41 i",
)

LAYOUTS = (
    ITEM,
    DOCUMENT,
    FISCAL_PAYMENT,
    NON_FISCAL_PAYMENT,
    DISCOUNT,
    LINE_TAX,
    SPECIAL_PRICE,
    BONUS,
    BONUS_PAYMENT,
    CARD_STATUS,
    COUNTER_CHANGE,
    BANKNOTE,
    EMPLOYEE,
    MODIFIER,
    PREPAYMENT,
    CASH_MOVE,
    VAT,
    SHIFT_REPORT,
    MARKING_REPORT,
)
LAYOUT_BY_TABLE = {table: layout for layout in LAYOUTS for table in layout.tables}
TABLE_BY_TYPE = {
    code: table for table in LAYOUT_BY_TABLE for code in get_record_types(table)
}

#: The leading fields of every record: id, date, time, type, register, document and cashier.
COMMON_FIELDS = ITEM.fields[:7]

ID = "transaction_id_unique"
#: The primary key of a stored record. It excludes the date, so an update may change a record's date.
RECORD_KEY = ["table_name", "source_folder", ID]
#: The same key, ordered for grouping and joins. Spark sorts on an 8-byte key prefix, and only the id's is selective.
RECORD_KEY_ID_FIRST = RECORD_KEY[::-1]


def get_layout(table: str) -> Layout:
    """Return the layout of a fact table. Raises ``InvalidRequestError`` if the table is unknown."""
    if table not in LAYOUT_BY_TABLE:
        raise InvalidRequestError(f"unknown fact table {table!r}")
    return LAYOUT_BY_TABLE[table]


def get_table_name(record_type: int) -> str:
    """Return the fact table for a record type. Raises ``InvalidRequestError`` if the type is unknown."""
    if record_type not in TABLE_BY_TYPE:
        raise InvalidRequestError(f"unknown record type {record_type!r}")
    return TABLE_BY_TYPE[record_type]
