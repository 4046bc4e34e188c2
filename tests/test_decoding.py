"""Tests for decoding fields, records and files. The malformed lines are synthetic test data."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import avg, col

from tests.support import awkward, model
from tests.support.compare import assert_same_rows
from tests.support.tables import content, make_delivery, line, get_sample_path
from tillhouse.file_format import MAX_LINE_BYTES, FileFormat
from tillhouse.frames import create_literal_df
from tillhouse.functions.fields import format_sql, parse_sql
from tillhouse.functions.records import fast_path_valid_pattern
from tillhouse.layouts import FISCAL_PAYMENT, ITEM, TABLE_BY_TYPE, Kind
from tillhouse.operators import decoding, files
from tillhouse.plans.deliveries import route_records
from tillhouse.sources.schemas import EXPORT_FILES

VALUES = {
    Kind.INTEGER: {
        "+7": 7,
        "007": 7,
        "-0": 0,
        " 1": None,
        "1\r": None,
        "1.0": None,
        "9223372036854775808": None,
    },
    Kind.DECIMAL: {
        "1.25": Decimal("1.25"),
        "1,25": Decimal("1.25"),
        "42": 42,
        "-2,5": Decimal("-2.5"),
        "1,234.56": Decimal("1.234"),
        "1.5e2": 150,
        "-0.0000005": Decimal("-0.000001"),
        **dict.fromkeys(["1,000", "1,234,567", "1.2.3", "abc", "NaN", ""]),
    },
    Kind.DATE: {
        "29.02.2024": date(2024, 2, 29),
        **dict.fromkeys(["29.02.2025", "1.12.2024", "32.13.2024", "01.01.0000"]),
    },
    Kind.TIME: {
        "9:05:10": "09:05:10",
        "23:59:59": "23:59:59",
        **dict.fromkeys(["24:00:00", "9:5:10", "09:05:10.5"]),
    },
}


def make_export_files_df(spark, *contents: bytes):
    return create_literal_df(
        spark,
        EXPORT_FILES.schema,
        [make_delivery(seq, data) for seq, data in enumerate(contents)],
    )


def evaluate_sql(spark, sql: str, texts) -> dict:
    df = create_literal_df(spark, "text STRING", [{"text": text} for text in texts])
    return dict(df.selectExpr("text", sql).collect())


@pytest.mark.parametrize("kind", VALUES)
def test_parses_field_values(spark, kind):
    assert evaluate_sql(spark, parse_sql("text", kind), VALUES[kind]) == VALUES[kind]


def test_parses_decimals_with_extreme_mantissa_and_exponent(spark):
    zeros = "0" * 9999
    expected = {
        f"5{zeros}e-10000": Decimal("0.5"),
        f"0.{zeros}5e10000": 5,
        "5e-9999999999": None,
        "0e9999999999": None,
    }
    lines = [
        line(1, 11, "", "", text)
        for text in [*expected, f"5{zeros}e-9987", "5e2147483647"]
    ]
    validated_df = decoding.with_validation_error(
        decoding.extract_records(
            files.parse_files(make_export_files_df(spark, content(*lines)))
        )
    )
    rows = decoding.decode(
        validated_df, [ITEM.field("price_without_discounts")], keep=["fault"]
    ).collect()
    assert rows == [
        *[(None, value) for value in expected.values()],
        *[("overflow", None)] * 2,
    ]


def test_comma_is_always_decimal_allows_three_fractional_digits(spark):
    sql = parse_sql("text", Kind.DECIMAL, FileFormat(comma_is_always_decimal=True))
    assert evaluate_sql(spark, sql, ["0,485", "1,2,3"]) == {
        "0,485": Decimal("0.485"),
        "1,2,3": None,
    }


def test_formats_decimals_without_trailing_zeros_or_exponent(spark):
    expected = {
        "1,50": "1.5",
        "2": "2",
        "1e7": "10000000",
        "1e-6": "0.000001",
        "0.00": "0",
        "-.25": "-0.25",
    }
    assert (
        evaluate_sql(
            spark, format_sql(parse_sql("text", Kind.DECIMAL), Kind.DECIMAL), expected
        )
        == expected
    )


def test_zero_decodes_to_null_unless_field_keeps_zero(spark):
    records_df = decoding.extract_records(
        files.parse_files(
            make_export_files_df(spark, content(line(1, 40, "", "0", "0", "0", "0,00")))
        )
    )
    row = decoding.decode(records_df, FISCAL_PAYMENT.fields, keep=[]).first()
    assert (
        row.card_number,
        row.payment_type_code,
        row.customer_amount_base_currency,
    ) == (None, "0", None)
    assert (row.payment_type_operation, row.operation_type, row.cash_out_amount) == (
        0,
        0,
        0,
    )


def test_decodes_non_ascii_bytes_exactly_once(spark):
    high_bytes = bytes(range(0x80, 0x100))
    parsed_df = files.parse_files(
        make_export_files_df(
            spark, content() + b"\xcf\xf0\xe8\xe2\xe5\xf2\n" + high_bytes
        )
    )
    expected = [(1, "Привет"), (2, high_bytes.decode("windows-1251", "replace"))]
    assert_same_rows(
        decoding.extract_numbered_lines(parsed_df).select("line_no", "raw_line"),
        expected,
    )


def test_reads_utf8_files(spark):
    utf8_format = FileFormat("utf-8")
    parsed_df = files.parse_files(
        make_export_files_df(spark, "#\nбаза\n1\nЧай ☕\n".encode() + b"\xff"),
        utf8_format,
    )
    lines_df = decoding.extract_numbered_lines(parsed_df, utf8_format).select(
        "db_id", "raw_line"
    )
    assert_same_rows(lines_df, [("база", "Чай ☕"), ("база", "\ufffd")])


def test_parses_headers(spark):
    expected = {
        b"": (False, None, None),
        b"#\n7": (False, None, None),
        b"#\n7\n": (False, None, None),
        b"#\n7\n\n": (True, False, 0),
        b"0\r\n7\r\n8": (True, False, 0),
        b"1\n7\n8\nx\n\ny": (True, True, 2),
        b" @\t\n7\n8\n": (True, True, 0),
        b"\xef\xbb\xbf1\n7\n8\n": (True, False, 0),
    }
    parsed_df = files.parse_files(make_export_files_df(spark, *expected)).orderBy(
        "delivery_seq"
    )
    assert parsed_df.select("readable", "processed", "records").collect() == list(
        expected.values()
    )


def test_file_with_4_mib_line_is_unreadable(spark):
    lines = [
        line(1, 11, "").ljust(size, "я")
        for size in (MAX_LINE_BYTES - 1, MAX_LINE_BYTES)
    ]
    validated_df = files.validate_files(
        make_export_files_df(spark, *[content(text, ending="\n") for text in lines])
    )
    assert_same_rows(
        validated_df.select("delivery_seq", "fault", "records"),
        [(0, None, 1), (1, "unreadable", 0)],
    )


def test_fuzzed_lines_match_reference_model_errors_and_values(spark):
    rng = random.Random(7)
    edge_cases = [text for texts in awkward.FIELD_TEXTS.values() for text in texts] + [
        "1000000000000",
        "1e12",
        "9E11",
    ]
    lines = awkward.PARSE_ERROR_LINES + awkward.LOAD_ERROR_LINES
    for _ in range(6000):
        year = rng.choice([1900, 2000, 2024, 2025])
        day = f"{rng.choice([0, 1, 28, 29, 30, 31, 32]):02}.{rng.randint(1, 12):02}.{year}"
        fields = line(
            rng.randint(1, 99), rng.choice(list(TABLE_BY_TYPE)), *[""] * 38, day=day
        ).split(";")
        for _ in range(rng.randint(0, 8)):
            noise = "".join(
                rng.choices("0123456789" * 2 + ".,.,eE+- ", k=rng.randint(1, 4))
            )
            fields[rng.randrange(len(fields))] = rng.choice(
                [rng.choice(edge_cases), noise]
            )
        lines.append(";".join(fields[: rng.randint(3, 60)]))
    data = content(*lines)
    expected = model.ParsedFile(make_delivery(0, data)).records

    validated_df = decoding.with_validation_error(
        decoding.extract_records(files.parse_files(make_export_files_df(spark, data)))
    )
    rejected_df = decoding.get_rejected_records(validated_df).select(
        "line_no", "reason", "position"
    )
    assert_same_rows(
        rejected_df,
        [(r.line_no, r.fault, r.fault_position) for r in expected if r.fault],
    )
    valid_df = decoding.with_record_line(validated_df.where("fault IS NULL")).select(
        "line_no", "record_line"
    )
    assert_same_rows(
        valid_df, [(r.line_no, r.stored.line) for r in expected if not r.fault]
    )


def test_most_sample_records_use_validation_fast_path(spark):
    matches_fast_path = col("raw_line").rlike(fast_path_valid_pattern()).cast("int")
    assert (
        route_records(spark, get_sample_path("sf0.01"))
        .agg(avg(matches_fast_path))
        .first()[0]
        > 0.95
    )


def test_record_type_filter_is_pushed_down_below_transcoding(spark):
    records_df = decoding.extract_records(
        files.parse_files(
            make_export_files_df(
                spark, content(line(1, 55, "Чай"), line(2, 11, "Кофе"))
            )
        )
    )
    document_close_df = records_df.where("transaction_type = 55").select(
        "line_no", "raw_line"
    )
    plan = document_close_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("translate") < plan.index("= 55")
    assert_same_rows(document_close_df, [(1, line(1, 55, "Чай"))])
