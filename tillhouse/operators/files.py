"""File-level parsing and validation: version keys, headers, errors and manifests.

Each file is one row and is validated within that row, so its lines are never shuffled. A large file may also be split
into several rows, called *parts*. Each part is a small file with the same header, and its ``lines_before`` column holds
the number of body lines in earlier parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    expr,
    flatten,
    get,
    length,
    lit,
    map_entries,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform_values,
    when,
    zeroifnull,
)

from tillhouse.file_format import (
    HEADER_LINES,
    MAX_LINE_BYTES,
    PROCESSED_FLAGS,
    TILL_FORMAT,
    FileFormat,
)
from tillhouse.functions.expressions import evaluate_once, first_matching_label, let_sql
from tillhouse.functions.keys import logical_key, version_key
from tillhouse.functions.records import (
    LOAD_ERRORS,
    record_error_sql,
    id_sql,
    leading_fields_sql,
    table_sql,
    type_sql,
)
from tillhouse.functions.text import decode_latin1, transcode, trim_sql

PARSE_STAGE = "parse"
LOAD_STAGE = "load"

_HEADER_COLUMNS = ["processed", "db_id", "report_num"]
_COUNT_COLUMNS = ["records", "parse_faults"]
_FIRST_ERROR_COLUMNS = ["fault_line", "fault_stage", "fault"]


def with_version_keys(files: DataFrame) -> DataFrame:
    """Add ``logical_key``, ``content_hash`` (SHA-256 of the raw bytes) and ``version_key``."""
    keyed_files = files.withColumns(
        {"logical_key": logical_key(), "content_hash": sha2("content", 256)}
    )
    return keyed_files.withColumn("version_key", version_key())


def line_number_offset(files: DataFrame) -> Column:
    """Return the offset that converts a line number within a part to a line number within the whole file."""
    return (
        col("lines_before") if "lines_before" in files.columns else lit(0).cast("long")
    )


def parse_files(files: DataFrame, file_format: FileFormat = TILL_FORMAT) -> DataFrame:
    """Add ``readable``, the header fields (``processed``, ``db_id``, ``report_num``), ``body`` and ``records``.

    ``body`` holds the trimmed lines after the header, including empty ones, as raw bytes decoded with Latin-1.
    ``records`` counts the non-empty lines. A file with an incomplete header or an oversized line is unreadable, and
    all of these columns except ``readable`` are null for it.
    """
    lines = col("lines")
    line_count = size(lines) - (element_at(lines, -1) == "").cast("int")
    has_oversized_line = (length("content") >= MAX_LINE_BYTES) & exists(
        lines, lambda x: length(x) >= MAX_LINE_BYTES
    )
    trimmed_lines = when(
        (line_count >= HEADER_LINES) & ~has_oversized_line,
        expr(f"transform(lines, x -> {trim_sql('x')})"),
    )
    body = F.slice(lines, HEADER_LINES + 1, size(lines))
    return (
        files.withColumn("lines", split(decode_latin1(col("content")), "\n"))
        .withColumn("lines", evaluate_once(trimmed_lines))
        .withColumns(
            {
                "readable": lines.isNotNull(),
                "processed": lines[0].isin(PROCESSED_FLAGS),
                "db_id": transcode(lines[1], file_format.encoding),
                "report_num": transcode(lines[2], file_format.encoding),
                "body": body,
                "records": array_size(array_remove(body, "")).cast("long"),
            }
        )
        .drop("lines")
    )


def validate_files(
    files: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Parse files and validate every record. A single invalid record rejects the whole file.

    Adds ``fault_stage`` (parse, load, or null for a valid file), the ``fault`` and ``fault_line`` of the first
    record that fails at that stage, and ``parse_faults``, the number of records that fail to parse.
    """
    line_check_sql = f"named_struct('line_no', index + 1L, 'fault', IF(line = '', NULL, {record_error_sql('line', file_format)}))"
    errors = expr(
        f"filter(transform(body, (line, index) -> {line_check_sql}), found -> found.fault IS NOT NULL)"
    )
    parse_errors = F.filter("faults", lambda error: ~error["fault"].isin(LOAD_ERRORS))
    first_error = coalesce(get(parse_errors, 0), get("faults", 0))
    stage = first_matching_label(
        {
            PARSE_STAGE: ~col("readable") | (size(parse_errors) > 0),
            LOAD_STAGE: size("faults") > 0,
        }
    )
    return (
        parse_files(files, file_format)
        .withColumn("faults", evaluate_once(errors))
        .withColumns(
            {
                "fault_stage": stage,
                "fault": when(col("readable"), first_error["fault"]).otherwise(
                    "unreadable"
                ),
                "fault_line": line_number_offset(files) + first_error["line_no"],
                "parse_faults": zeroifnull(array_size(parse_errors)).cast("long"),
                "records": zeroifnull("records"),
            }
        )
        .drop("faults")
    )


def is_loadable() -> Column:
    """Return whether a validated file has no errors and is not flagged as processed."""
    return col("fault_stage").isNull() & ~col("processed")


def format_error_message() -> Column:
    """Format a validated file's error as a message such as ``line 12: bad_date``, or null if there is no error."""
    return coalesce(concat(lit("line "), "fault_line", lit(": "), "fault"), "fault")


def get_loadable_files(
    files: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Return the parsed files that pass validation and are not flagged as processed."""
    return validate_files(files, file_format).where(is_loadable())


def verdicts(
    files: DataFrame,
    key: str,
    file_format: FileFormat = TILL_FORMAT,
    include_manifests: bool = True,
) -> DataFrame:
    """Return one validation result per file, identified by ``key``, with header, counts and first error but no content.

    If ``include_manifests`` is true, loadable files also get a JSON ``transaction_manifest`` and ``table_counts``.
    """
    file_manifest = (
        when(is_loadable(), manifest())
        if include_manifests
        else lit(None).cast("map<string, array<bigint>>")
    )
    validated_files = validate_files(files, file_format).withColumn(
        "listed", evaluate_once(file_manifest)
    )
    if "lines_before" in files.columns:
        validated_files = _merge_part_validations(validated_files, key)
    table_counts = transform_values(
        "listed", lambda _, ids: size(ids).cast("long")
    ).alias("table_counts")
    manifest_json = to_json("listed").alias("transaction_manifest")
    return validated_files.select(
        key,
        *_HEADER_COLUMNS,
        *_COUNT_COLUMNS,
        *_FIRST_ERROR_COLUMNS,
        table_counts,
        manifest_json,
    )


def _merge_part_validations(parts: DataFrame, key: str) -> DataFrame:
    """Merge per-part validation results into the result that validating the unsplit file would produce."""
    stage = col("fault_stage")
    all_readable = bool_and("readable")
    part_manifests = sort_array(
        collect_list(struct("lines_before", map_entries("listed").alias("lists")))
    )["lists"]
    ids_by_table_sql = """map_from_entries(transform(
        sort_array(array_distinct(lists.key)),
        name -> struct(name, flatten(filter(lists, list -> list.key = name).value))))"""
    return (
        parts.groupBy(key)
        .agg(
            *[when(all_readable, F.max(name)).alias(name) for name in _HEADER_COLUMNS],
            *[
                when(all_readable, F.sum(name)).otherwise(0).alias(name)
                for name in _COUNT_COLUMNS
            ],
            F.min(
                when(
                    stage.isNotNull(),
                    struct(stage != PARSE_STAGE, *_FIRST_ERROR_COLUMNS),
                )
            ).alias("first"),
            # flatten returns null unless every part is loadable, which leaves the file without a manifest.
            flatten(part_manifests).alias("lists"),
        )
        .select(
            key,
            *_HEADER_COLUMNS,
            *_COUNT_COLUMNS,
            "first.*",
            expr(ids_by_table_sql).alias("listed"),
        )
    )


def manifest() -> Column:
    """Build a map from fact table to a loadable file's record ids, preserving line order and duplicates.

    The ledger stores it so that a later correction of the file can delete these records.
    """
    record_key_sql = f"named_struct('table_name', {table_sql(type_sql('fields'))}, 'id', {id_sql('fields')})"
    all_keys_sql = f"transform(array_remove(body, ''), line -> {let_sql('fields', leading_fields_sql('line'), record_key_sql)})"
    ids_by_table_sql = """map_from_entries(transform(
        sort_array(array_distinct(listed.table_name)),
        name -> struct(name, filter(listed, entry -> entry.table_name = name).id)))"""
    return expr(let_sql("listed", all_keys_sql, ids_by_table_sql))


def build_version_manifests(
    files: DataFrame, file_format: FileFormat = TILL_FORMAT
) -> DataFrame:
    """Return one row per loadable file version, with its manifest as JSON in ``transaction_manifest``."""
    versions = get_loadable_files(with_version_keys(files), file_format)
    return versions.select(
        "version_key", to_json(manifest()).alias("transaction_manifest")
    ).distinct()


def get_quarantined_versions(validated_files: DataFrame) -> DataFrame:
    """Return one row per version that fails to parse, with its content, first error and delivery count.

    Empty files are excluded because they do not count as versions. Files with only load errors are excluded because
    they may load under a different schema.
    """
    failed_files = validated_files.where(
        (col("fault_stage") == PARSE_STAGE) & (length("content") > 0)
    )
    return failed_files.groupBy("version_key", "logical_key").agg(
        F.min("delivery_seq").alias("first_delivery_seq"),
        count("*").alias("deliveries"),
        any_value("fault").alias("reason"),
        any_value("fault_line").alias("line_no"),
        any_value("parse_faults").alias("faulty_records"),
        any_value("records").alias("withheld_records"),
        any_value("content").alias("content"),
    )
