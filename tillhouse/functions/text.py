"""Expressions that decode file bytes to text entirely in the JVM.

Spark cannot decode Windows-1251, so bytes are first read as Latin-1, which gives one character per byte.
Line endings, separators and digits are all ASCII, so splitting and validation run on the Latin-1 text, and
only the few lines that contain non-ASCII characters are transcoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    length,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

_SINGLE_BYTE_ENCODING = "ISO-8859-1"
_HIGH_BYTES = bytes(range(0x80, 0x100))
_ASCII_WHITE_SPACE = " \t\r\v\f"


def decode_latin1(content: Column) -> Column:
    """Decode binary content as Latin-1, giving one character per byte."""
    return decode(content, _SINGLE_BYTE_ENCODING)


def transcode(text: Column, encoding: str) -> Column:
    """Reinterpret Latin-1 text in its actual ``encoding``. Invalid bytes are replaced with U+FFFD."""
    if encoding == "utf-8":
        decoded = make_valid_utf8(encode(text, _SINGLE_BYTE_ENCODING).cast("string"))
    else:
        decoded = translate(
            text,
            _HIGH_BYTES.decode("latin-1"),
            _HIGH_BYTES.decode(encoding, errors="replace"),
        )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(decoded)


def trim_sql(line: str) -> str:
    """Build SQL that trims ASCII whitespace from both ends of a line. Non-breaking spaces are preserved."""
    return f"btrim({line}, '{_ASCII_WHITE_SPACE}')"
