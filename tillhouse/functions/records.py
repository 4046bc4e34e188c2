"""SQL builders for parsing, validating and formatting records, generated from the layouts.

Each expression selects the layout by record type, so a feed that mixes all 56 types needs only one pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.expressions import let_sql, literal_sql, without_codegen_sql
from tillhouse.functions.fields import (
    format_sql,
    malformed_sql,
    overflows_sql,
    parse_sql,
)
from tillhouse.layouts import ID, ITEM, LAYOUTS, TABLE_BY_TYPE, Field, Kind, Layout

_ID_FIELD = ITEM.field(ID)
_TYPE_FIELD = ITEM.field("transaction_type")

#: Fields that invalidate the record when malformed, in validation order. Other malformed values are discarded.
STRICT_FIELDS = {
    "bad_id": _ID_FIELD,
    "bad_date": ITEM.field("transaction_date"),
    "bad_time": ITEM.field("transaction_time"),
    "bad_register": ITEM.field("cash_register_code"),
    "bad_document": ITEM.field("document_number"),
}
_LAST_STRICT_POSITION = max(field.position for field in STRICT_FIELDS.values())
#: Error codes for records that parse but cannot be stored. All other codes are parse errors.
LOAD_ERRORS = ["no_id", "overflow"]


def field_sql(fields: str, field: Field) -> str:
    """Build SQL for a field's raw value, or null if the record has too few fields."""
    return f"get({fields}, {field.position - 1})"


def leading_fields_sql(line: str) -> str:
    """Build SQL that splits a line only up to the type field, which is enough to extract its key and date."""
    return f"split({line}, ';', {_TYPE_FIELD.position + 1})"


def type_sql(fields: str) -> str:
    """Build SQL for a record's type code, or null if it is missing, empty or malformed."""
    return parse_sql(field_sql(fields, _TYPE_FIELD), Kind.INTEGER)


def id_sql(fields: str) -> str:
    """Build SQL for a record's id, or null if it is empty or malformed."""
    return parse_sql(field_sql(fields, _ID_FIELD), Kind.INTEGER)


def date_sql(fields: str) -> str:
    """Build SQL for a record's date, or null if it is empty or malformed."""
    return parse_sql(field_sql(fields, STRICT_FIELDS["bad_date"]), Kind.DATE)


def table_sql(record_type: str) -> str:
    """Build SQL that maps a type code to its fact table, or null if the code is unknown."""
    return f"try_element_at({literal_sql(TABLE_BY_TYPE)}, {record_type})"


def _layout_lookup_sql(record_type: str, get_values: Callable[[Layout], list]) -> str:
    layout_index_by_type = {
        code: index for index, layout in enumerate(LAYOUTS) for code in layout.types
    }
    layout_values = [get_values(layout) for layout in LAYOUTS]
    return f"get({literal_sql(layout_values)}, try_element_at({literal_sql(layout_index_by_type)}, {record_type}))"


def _decimal_positions(layout: Layout) -> list[int]:
    return [field.position for field in layout.fields if field.kind is Kind.DECIMAL]


def _first_overflow_sql(fields: str, record_type: str, file_format: FileFormat) -> str:
    overflows = overflows_sql(f"get({fields}, place - 1)", file_format)
    return f"get(filter({_layout_lookup_sql(record_type, _decimal_positions)}, place -> {overflows}), 0)"


def fast_path_valid_pattern() -> str:
    """Build a regex that matches nearly all records that tills write and never matches an invalid one.

    It requires short unsigned numbers, a day that exists in every year, a known type, and decimal fields too
    short to overflow. One match is much cheaper than splitting the line and validating each field.
    """
    day_and_month = r"(?:(?:0[1-9]|1\d|2[0-8])\.(?:0[1-9]|1[0-2])|(?:29|30)\.(?:0[13-9]|1[0-2])|31\.(?:0[13578]|1[02]))"
    prefix = rf"^[1-9]\d{{0,17}}+;{day_and_month}\.[1-9]\d{{3}};(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d;"
    types_by_decimal_positions = defaultdict(list)
    for layout in LAYOUTS:
        types_by_decimal_positions[tuple(_decimal_positions(layout))].extend(
            layout.types
        )
    suffixes = [
        rf"(?:{'|'.join(map(str, codes))});\d{{0,18}}+;\d{{0,18}}+(?![^;])"
        + "".join(
            ";?+[^;eE]{0,11}+(?![^;])" if position in decimal_positions else ";?+[^;]*+"
            for position in range(_LAST_STRICT_POSITION + 1, decimal_positions[-1] + 1)
        )
        for decimal_positions, codes in types_by_decimal_positions.items()
    ]
    return f"{prefix}(?:{'|'.join(suffixes)})"


def record_error_sql(line: str, file_format: FileFormat = TILL_FORMAT) -> str:
    """Build SQL for the code of a line's first validation error, or null if the record is valid."""
    strict_checks = " ".join(
        f"WHEN {malformed_sql(field_sql('fields', field), field.kind)} THEN '{error_code}'"
        for error_code, field in STRICT_FIELDS.items()
    )
    checks = f"""CASE
        WHEN size(fields) < {_TYPE_FIELD.position} THEN 'few_fields'
        WHEN code IS NULL THEN 'bad_type'
        WHEN {table_sql("code")} IS NULL THEN 'unknown_type'
        {strict_checks}
        WHEN coalesce({id_sql("fields")}, 0) = 0 THEN 'no_id'
        WHEN {_first_overflow_sql("fields", "code", file_format)} IS NOT NULL THEN 'overflow'
    END"""
    slow_path = let_sql(
        "fields", f"split({line}, ';')", let_sql("code", type_sql("fields"), checks)
    )
    return f"IF({line} RLIKE r'{fast_path_valid_pattern()}', NULL, {slow_path})"


def error_position_sql(
    fields: str, error_code: str, file_format: FileFormat = TILL_FORMAT
) -> str:
    """Build SQL for the position of the invalid field, or null if the record has too few fields."""
    field_by_error = {
        **STRICT_FIELDS,
        "bad_type": _TYPE_FIELD,
        "unknown_type": _TYPE_FIELD,
        "no_id": _ID_FIELD,
    }
    positions = literal_sql(
        {name: field.position for name, field in field_by_error.items()}
    )
    first_overflow = _first_overflow_sql(fields, type_sql(fields), file_format)
    return f"IF({error_code} = 'overflow', {first_overflow}, try_element_at({positions}, {error_code}))"


def per_position_sql(
    layouts: Sequence[Layout], build_expr: Callable[[Layout, Field], str]
) -> list[str]:
    """Build one SQL expression per field position, applying ``build_expr`` to the row's ``transaction_type`` layout.

    Positions past the end of that layout are null. Layouts mostly share the same expression at a given position,
    so few positions need more than one CASE branch.
    """
    cases_by_position = defaultdict(lambda: defaultdict(list))
    for layout in layouts:
        for field in layout.fields:
            cases_by_position[field.position][build_expr(layout, field)].extend(
                layout.types
            )
    type_count = sum(len(layout.types) for layout in layouts)
    return [case_by_type_sql(cases, type_count) for cases in cases_by_position.values()]


def case_by_type_sql(
    types_by_value: Mapping[str, list[int]], type_count: int | None = None
) -> str:
    """Build a CASE on ``transaction_type``. If fewer than ``type_count`` types are listed, the rest yield null."""
    cases = sorted(types_by_value.items(), key=lambda case: len(case[1]))
    otherwise = (
        cases.pop()[0]
        if type_count in (None, sum(len(codes) for _, codes in cases))
        else "NULL"
    )
    branches = [
        f"WHEN transaction_type IN ({', '.join(map(str, codes))}) THEN {value}"
        for value, codes in cases
    ]
    return f"CASE {' '.join(branches)} ELSE {otherwise} END" if branches else otherwise


def joined_line_sql(
    layouts: Sequence[Layout], format_field: Callable[[Layout, Field], str]
) -> str:
    """Build SQL that joins the fields of the row's layout with semicolons. ``format_field`` must never yield null."""
    first, *rest = per_position_sql(layouts, format_field)
    return f"concat_ws(';', {', '.join([without_codegen_sql(first), *rest])})"


def record_line_sql(fields: str, file_format: FileFormat = TILL_FORMAT) -> str:
    """Build SQL for a raw record's *record line*: its canonical form after a decode, store and export round trip.

    Two records have the same values if and only if their record lines are equal.
    """

    def canonicalize_field(_: Layout, field: Field) -> str:
        text = field_sql(fields, field)
        value = (
            text
            if field.kind is Kind.TEXT
            else parse_sql(text, field.kind, file_format)
        )
        if field.kind.is_number:
            # Use array_remove rather than nullif, which would parse the field twice.
            value = (
                f"coalesce({value}, 0)"
                if field.keeps_zero
                else f"get(array_remove(array({value}), 0), 0)"
            )
        return f"coalesce({format_sql(value, field.kind)}, '')"

    return joined_line_sql(LAYOUTS, canonicalize_field)


def malformed_texts_sql(fields: str, file_format: FileFormat = TILL_FORMAT) -> str:
    """Build SQL for an array of the malformed raw values that decoding silently discards, with null elsewhere."""

    def extract_malformed_value(_: Layout, field: Field) -> str:
        if field.kind is Kind.TEXT or field.position <= _LAST_STRICT_POSITION:
            return "NULL"
        text = field_sql(fields, field)
        return f"IF({malformed_sql(text, field.kind, file_format)}, {text}, NULL)"

    first, *rest = per_position_sql(LAYOUTS, extract_malformed_value)
    return f"array({', '.join([without_codegen_sql(first), *rest])})"
