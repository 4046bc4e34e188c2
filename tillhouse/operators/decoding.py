"""Decode the lines of parsed files into typed records."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    posexplode,
    posexplode_outer,
    size,
    split,
    when,
)

from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions import records as rules
from tillhouse.functions.expressions import evaluate_once, let_sql, without_codegen_sql
from tillhouse.functions.fields import parse_sql, normalize_zero_sql
from tillhouse.functions.text import transcode
from tillhouse.layouts import ID, TABLE_BY_TYPE, Field
from tillhouse.operators.files import LOAD_STAGE, PARSE_STAGE, line_number_offset
from tillhouse.store import ALL_RECORDS


def extract_numbered_lines(
    parsed_files: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Return one row per record, with its text in ``raw_line``. ``line_no`` skips the header but counts empty lines."""
    return _transcode_lines(_explode_byte_lines(parsed_files), file_format)


def _transcode_lines(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    return lines.withColumn(
        "raw_line", evaluate_once(transcode(col("raw_line"), file_format.encoding))
    )


def _explode_byte_lines(parsed_files: DataFrame) -> DataFrame:
    passthrough_columns = [
        column for column in parsed_files.columns if column not in ("content", "body")
    ]
    return (
        parsed_files.select(
            *passthrough_columns, posexplode("body").alias("line_index", "line")
        )
        .where(col("line") != "")
        .select(
            *passthrough_columns,
            (line_number_offset(parsed_files) + col("line_index") + 1).alias("line_no"),
            col("line").alias("raw_line"),
        )
    )


def route_records(lines: DataFrame) -> DataFrame:
    """Add each record's ``transaction_type``, ``table_name``, id and date. Missing or invalid values become null."""
    return (
        lines.withColumn(
            "first_fields", evaluate_once(F.expr(rules.leading_fields_sql("raw_line")))
        )
        .withColumn(
            "transaction_type", evaluate_once(F.expr(rules.type_sql("first_fields")))
        )
        .withColumns(
            {
                "table_name": F.expr(rules.table_sql("transaction_type")),
                ID: F.expr(rules.id_sql("first_fields")),
                "transaction_date": F.expr(rules.date_sql("first_fields")),
            }
        )
        .drop("first_fields")
    )


def extract_records(
    parsed_files: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Extract numbered and routed records from parsed files.

    Routing only reads digits, so it runs first, and lines dropped by a filter on type are never transcoded.
    """
    return _transcode_lines(
        route_records(_explode_byte_lines(parsed_files)), file_format
    )


def field_count() -> Column:
    """Return the number of fields in ``raw_line``. Quotes do not escape the delimiter."""
    return size(split("raw_line", ";")).cast("long")


def with_validation_error(
    records: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Add ``fault``: the first validation error that prevents storing the record, or null."""
    return records.withColumn(
        "fault", evaluate_once(F.expr(rules.record_error_sql("raw_line", file_format)))
    )


def filter_valid_records(
    records: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Return the records that pass validation, checking each one independently."""
    return (
        with_validation_error(records, file_format)
        .where(col("fault").isNull())
        .drop("fault")
    )


def error_stage() -> Column:
    """Return the stage at which a record with a ``fault`` fails: parse or load."""
    is_load_error = col("fault").isin(rules.LOAD_ERRORS)
    return when(is_load_error, LOAD_STAGE).when(~is_load_error, PARSE_STAGE)


def get_rejected_records(
    validated_records: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Return the records that have a ``fault``, with the error stage and the position of the invalid field."""
    position = let_sql(
        "fields",
        "split(raw_line, ';')",
        rules.error_position_sql("fields", "fault", file_format),
    )
    return validated_records.where(col("fault").isNotNull()).select(
        "delivery_seq",
        "line_no",
        error_stage().alias("stage"),
        col("fault").alias("reason"),
        F.expr(position).cast("long").alias("position"),
        "raw_line",
    )


def with_record_line(
    records: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Add ``record_line``: a valid ``raw_line`` normalized to its stored form, or null if ``raw_line`` is null."""
    line_expr = f"IF(fields IS NULL, NULL, {rules.record_line_sql('fields', file_format)}) AS record_line"
    return (
        records.withColumn("fields", split("raw_line", ";"))
        .withColumn("transaction_type", F.expr(rules.type_sql("fields")))
        .selectExpr(*records.columns, line_expr)
    )


def decode(
    records: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str],
    file_format: FileFormat = TILL_FORMAT,
) -> DataFrame:
    """Return the columns in ``keep``, followed by the given fields of ``raw_line`` as typed columns.

    Missing, empty, malformed and numeric zero values all become null, or 0 for fields that preserve zero.
    """
    first, *rest = [
        parse_sql(rules.field_sql("fields", field), field.kind, file_format)
        for field in fields
    ]
    parse_exprs = [
        f"{expr} AS {field.name}"
        for expr, field in zip([without_codegen_sql(first), *rest], fields)
    ]
    return (
        records.select(*keep, evaluate_once(split("raw_line", ";")).alias("fields"))
        .selectExpr(*keep, *parse_exprs)
        .selectExpr(
            *keep, *[f"{normalize_zero_sql(field)} AS {field.name}" for field in fields]
        )
    )


def decode_records(
    records: DataFrame, keep: Sequence[str], file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Decode routed records of any layout into the ``ALL_RECORDS`` columns, followed by those in ``keep``.

    Each field is parsed once, using the data type that the record's layout defines for its position.
    """
    parse_cases = defaultdict(lambda: defaultdict(list))
    normalize_cases = defaultdict(lambda: defaultdict(list))
    for field, types in ALL_RECORDS.types_with.items():
        column = ALL_RECORDS.column(field)
        parse_cases[column][
            parse_sql(rules.field_sql("fields", field), field.kind, file_format)
        ].extend(types)
        normalize_cases[column][normalize_zero_sql(replace(field, name=column))].extend(
            types
        )
    parse_exprs = {
        column: rules.case_by_type_sql(cases, len(TABLE_BY_TYPE))
        for column, cases in parse_cases.items()
    }
    parse_exprs |= {
        ID: without_codegen_sql(parse_exprs[ID]),
        "transaction_type": "transaction_type",
    }
    normalize_exprs = {
        column: rules.case_by_type_sql(cases)
        for column, cases in normalize_cases.items()
    }
    first, *rest = [
        f"{expr} AS {column}"
        for column, expr in (
            normalize_exprs | {ID: without_codegen_sql(normalize_exprs[ID])}
        ).items()
    ]
    key_columns = ["source_folder", "table_name"]
    return (
        records.select(
            *key_columns, *keep, evaluate_once(split("raw_line", ";")).alias("fields")
        )
        .withColumn("transaction_type", F.expr(rules.type_sql("fields")))
        .selectExpr(
            *key_columns,
            *keep,
            *[f"{expr} AS {column}" for column, expr in parse_exprs.items()],
        )
        .selectExpr(first, *key_columns, *rest, *keep)
    )


def summarize_discarded_values(
    valid_records: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Count values discarded by decoding, and affected files, per source, table and field position, with an example."""
    return (
        valid_records.withColumn("fields", split("raw_line", ";"))
        .withColumn("texts", F.expr(rules.malformed_texts_sql("fields", file_format)))
        .select(
            "source_folder",
            "table_name",
            "delivery_seq",
            posexplode_outer("texts").alias("index", "text"),
        )
        .where(col("text").isNotNull())
        .withColumn("position", (col("index") + 1).cast("long"))
        .groupBy("source_folder", "table_name", "position")
        .agg(
            count("*").alias("lost_values"),
            count_distinct("delivery_seq").alias("files"),
            F.min("text").alias("example"),
        )
    )
