"""Export stored records in the native till format, or as CSV or JSON for downstream tools."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillhouse import outcomes as oc
from tillhouse.errors import InvalidRequestError
from tillhouse.frames import create_literal_df, save_table
from tillhouse.functions.keys import kassa_code, matches_selector
from tillhouse.functions.partitions import filter_by_date_range
from tillhouse.jobs.dates import parse_day, parse_requested_day
from tillhouse.layouts import get_layout, get_table_name
from tillhouse.operators import exports
from tillhouse.scratch import materialize, releasing_stashes, stash
from tillhouse.sources import schemas
from tillhouse.sources.operation_log import Operation, OperationLog, utc_now
from tillhouse.sources.text_files import (
    encode_folder_name,
    sort_record_lines,
    with_record_number,
    write_export_files,
)
from tillhouse.store import PhysicalTable, FactStore

# Spark's CSV defaults trim values, escape with a backslash and end a row at any line break. These options produce
# standard CSV that round-trips every value exactly.
_RANGE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}
RANGE_FORMATS = tuple(_RANGE_OPTIONS)


@dataclass(frozen=True)
class ExportResult:
    """The result of processing a batch of export requests.

    Attributes:
        answers: One report row per request, also saved under ``<out>/answers``.
        records: The exported record lines, in sorted order.
        files: One row per output file.
    """

    answers: DataFrame
    records: DataFrame
    files: DataFrame

    def lines(self) -> DataFrame:
        """Return all lines of the exported files with their line numbers."""
        return exports.build_export_lines(
            with_record_number(self.records, self.files, exports.EXPORT_KEY), self.files
        )


def export_path() -> Column:
    """Return an export's relative path. Each selector gets a folder, as ``A/B`` and ``A_B`` map to one file name."""
    return concat(
        encode_folder_name(col("source_selector")), lit("/"), exports.export_file_name()
    )


def process_export_requests(
    store: FactStore, requests: DataFrame, out: str
) -> ExportResult:
    """Write one file under ``out`` for each distinct valid request that has matching records."""
    return _process_requests(store, requests, out, Operation("download"))


def create_request_df(
    spark: SparkSession, selector: str | None, day: str | date | None
) -> DataFrame:
    """Create a DataFrame of one request, timestamped now. Rejects a missing selector or a malformed or future date."""
    if not selector:
        raise InvalidRequestError("a shop or a source folder is required")
    request = {
        "source_selector": selector,
        "requested_date": parse_requested_day(day).isoformat(),
        "requested_at": utc_now(),
    }
    return create_literal_df(
        spark, schemas.EXPORT_REQUESTS.schema, [{"request_seq": 1, **request}]
    )


def export_day(
    spark: SparkSession, store: FactStore, selector: str, day: str | date, out: str
) -> Row:
    """Export one day of records for a shop (``K1``) or a source (``K1/MAIN``) and return the request's report row."""
    request = create_request_df(spark, selector, day)
    filtered_store = store.narrowed(lambda df: df.where(matches_selector(selector)))
    result = _process_requests(
        filtered_store,
        request,
        out,
        Operation("download", requested_date=str(day), source_folder=selector),
    )
    return result.answers.first()


def _process_requests(
    store: FactStore, requests: DataFrame, out: str, operation: Operation
) -> ExportResult:
    with OperationLog(requests.sparkSession, out).track([operation]):
        requested_exports = exports.get_requested_exports(requests)
        with releasing_stashes(requests.sparkSession):
            records = stash(exports.select_export_records(store, requested_exports))
            lines = materialize(
                sort_record_lines(records, exports.EXPORT_KEY, exports.EXPORT_ORDER)
            )
        files = write_export_files(lines, export_path(), out)
        files = materialize(
            requested_exports.withColumn("path", export_path()).join(files, "path")
        )
        record_counts = files.select(*exports.EXPORT_KEY, "records")
        report = save_table(
            exports.build_request_report(requests, record_counts),
            f"{out}/answers/{operation.operation_id}",
        )
        if unfulfilled_count := report.where(col("outcome") != exports.SENT).count():
            operation.status, operation.failed_stage = oc.PARTIAL, "request"
            operation.error_message = (
                f"{unfulfilled_count} requests were refused or found nothing"
            )
    return ExportResult(report, lines, files)


def export_type_range(
    store: FactStore,
    record_type: int,
    first_day: str | date,
    last_day: str | date,
    output_format: str,
    out: str,
    kassas: Sequence[str] = (),
) -> None:
    """Write all records of one type in a date range to a new folder. An empty ``kassas`` selects all shops."""
    if output_format not in RANGE_FORMATS:
        raise InvalidRequestError(f"the format must be one of {RANGE_FORMATS}")
    first_day, last_day = parse_day(first_day), parse_day(last_day)
    if first_day > last_day:
        raise InvalidRequestError(f"the range from {first_day} to {last_day} is empty")
    store = store.narrowed(lambda df: filter_by_date_range(df, first_day, last_day))
    predicate = col("transaction_type") == record_type
    if kassas:
        predicate &= kassa_code().isin(*kassas)
    export_df = (
        store.table(get_table_name(record_type))
        .where(predicate)
        .drop(*store.extra_columns)
    )
    export_df.write.format(output_format).options(**_RANGE_OPTIONS[output_format]).save(
        out
    )


def read_type_range(
    spark: SparkSession, record_type: int, output_format: str, folder: str
) -> DataFrame:
    """Read the output of :func:`export_type_range` with the fact table's schema. A malformed row fails the read."""
    table = get_table_name(record_type)
    reader = spark.read.schema(
        PhysicalTable(table, (get_layout(table),)).schema
    ).format(output_format)
    # Use a nullValue that no field can contain, so quoted empty strings are kept and only unquoted ones become null.
    return reader.options(
        mode="FAILFAST", nullValue="\n", **_RANGE_OPTIONS[output_format]
    ).load(folder)
