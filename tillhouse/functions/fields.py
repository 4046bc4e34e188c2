"""SQL builders for parsing, validating and formatting individual fields.

These return SQL strings because they are generated for hundreds of columns, and sending one expression to the JVM
is much faster than making thousands of ``Column`` calls. Every parsing cast is guarded by a regex: Spark's casts
accept padding that the format does not, and a failing ``try_cast`` is much slower than a failing match.
"""

from __future__ import annotations

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.layouts import Field, Kind

_PATTERNS = {
    Kind.INTEGER: r"^[+-]?\d++\z",
    Kind.DATE: r"^\d\d\.\d\d\.(?!0000)\d{4}\z",
    Kind.TIME: r"^(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z",
}


def _decimal_pattern(file_format: FileFormat) -> str:
    exponent = r"(?:[eE][+-]?\d++)?"
    full_number = rf"(?:\d++(?:[.,]\d*+)?|[.,]\d++){exponent}\z"
    up_to_second_separator = (
        rf"(?=[^,]*+,[^,]*+\z)(?:\d++[.,]\d*+|[.,]\d++){exponent}[.,]"
    )
    thousands_guard = (
        "" if file_format.comma_is_always_decimal else r"(?![^.,]*+,\d{3}\z)"
    )
    return rf"^{thousands_guard}[+-]?(?:{full_number}|{up_to_second_separator})"


def _decimal_digits_sql(text: str) -> str:
    return f"substring_index(replace({text}, ',', '.'), '.', 2)"


def _in_decimal_range_sql(text: str) -> str:
    """Build a predicate that is false if a number in scientific notation is certain to round to zero or overflow.

    Checking the magnitude as a double is cheap, whereas scaling a decimal by an extreme exponent would take minutes.
    """
    magnitude = f"log10(abs(try_cast({_decimal_digits_sql(text)} AS DOUBLE)))"
    return f"(NOT (contains({text}, 'e') OR contains({text}, 'E')) OR abs({magnitude}) < 13)"


def parse_sql(text: str, kind: Kind, file_format: FileFormat = TILL_FORMAT) -> str:
    """Build SQL that parses a raw field, yielding null if it is missing, empty or malformed.

    The decimal separator may be a dot or a comma. A value containing a comma is truncated at its second separator,
    so ``2,150.75`` parses as 2.15. A value with two commas is malformed.
    """
    if kind is Kind.TEXT:
        return f"IF({text} <> '', {text}, NULL)"
    pattern = _decimal_pattern(file_format) if kind is Kind.DECIMAL else _PATTERNS[kind]
    normalized = {
        Kind.INTEGER: text,
        Kind.DECIMAL: _decimal_digits_sql(text),
        Kind.DATE: f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))",
        Kind.TIME: f"lpad({text}, 8, '0')",
    }[kind]
    checks = [f"{text} <> ''", f"{text} RLIKE r'{pattern}'"]
    if kind is Kind.DECIMAL:
        checks.append(_in_decimal_range_sql(text))
    return (
        f"IF({' AND '.join(checks)}, try_cast({normalized} AS {kind.sql_type}), NULL)"
    )


def malformed_sql(text: str, kind: Kind, file_format: FileFormat = TILL_FORMAT) -> str:
    """Build a predicate that is true if a raw field is non-empty and invalid for its data type."""
    if kind is Kind.DECIMAL:
        return f"({text} <> '' AND NOT {text} RLIKE r'{_decimal_pattern(file_format)}')"
    return f"({text} <> '' AND {parse_sql(text, kind)} IS NULL)"


def overflows_sql(text: str, file_format: FileFormat = TILL_FORMAT) -> str:
    """Build a predicate that is true if a well-formed decimal overflows: a magnitude of 10^12 or more once rounded."""
    may_overflow = (
        f"octet_length({text}) >= 12 OR contains({text}, 'e') OR contains({text}, 'E')"
    )
    return f"""(
        ({may_overflow})
        AND NOT {malformed_sql(text, Kind.DECIMAL, file_format)}
        AND abs(try_cast({_decimal_digits_sql(text)} AS DOUBLE)) > 1
        AND {parse_sql(text, Kind.DECIMAL, file_format)} IS NULL)"""


def normalize_zero_sql(field: Field) -> str:
    """Build SQL that normalizes zero to null in a parsed numeric column, or null to zero if ``keeps_zero`` is set."""
    if not field.kind.is_number:
        return field.name
    return (
        f"coalesce({field.name}, 0)"
        if field.keeps_zero
        else f"IF({field.name} = 0, NULL, {field.name})"
    )


def format_sql(value: str, kind: Kind) -> str:
    """Build SQL that formats a typed value for a till file. Decimals drop trailing zeros; nulls are preserved."""
    if kind is Kind.DECIMAL:
        return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM try_cast({value} AS STRING)))"
    if kind is Kind.DATE:
        return f"date_format({value}, 'dd.MM.yyyy')"
    return f"CAST({value} AS STRING)"
