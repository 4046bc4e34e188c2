"""Load, export, publish and report on till files.

The exit status is 0 on success, 1 if a job ended with errors in its input, and 2 if the request was refused.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import outcomes as oc
from tillhouse.errors import InvalidRequestError
from tillhouse.file_format import ENCODINGS, FileFormat
from tillhouse.functions.partitions import PERIODS, Partitioning
from tillhouse.jobs import archiving, daily, exporting, manual, publishing, raw_archive
from tillhouse.jobs.dates import parse_day
from tillhouse.jobs.recovery import recover_operations
from tillhouse.layouts import ID
from tillhouse.operators.exports import SENT
from tillhouse.plans.catalogue import REPORTS
from tillhouse.scratch import materialize
from tillhouse.session import build_session
from tillhouse.sources import schemas
from tillhouse.sources.database import Database
from tillhouse.sources.landing import Run
from tillhouse.sources.operation_log import utc_now
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.warehouse import Warehouse, open_tables
from tillhouse.streaming.deliveries import InboxSource, LandingFolderSource
from tillhouse.streaming.source_status import start_source_status

Arguments = argparse.Namespace

_VALUE_PARSERS = {
    date: parse_day,
    datetime: datetime.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args) or 0
    except InvalidRequestError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 2


def _load_day(spark: SparkSession, args: Arguments) -> int:
    """Load one requested day from the landing folder."""
    warehouse = _warehouse(spark, args)
    roster_df = spark.read.csv(
        args.roster, schema=schemas.SOURCE_ROSTER.schema, header=True, mode="FAILFAST"
    )
    recover_operations(warehouse.operations)
    report = daily.load_day(
        warehouse,
        args.landing,
        roster_df,
        args.date,
        args.run_id,
        _get_file_format(args),
    ).first()
    _print_json(report.asDict(recursive=True))
    return int(report.status != oc.COMPLETED)


def _load_files(spark: SparkSession, args: Arguments) -> int:
    """Load loose files or folders by hand, and list the refused ones."""
    report_df = manual.load_paths(
        _warehouse(spark, args), args.paths, args.source, _get_file_format(args)
    )
    rejected_df = report_df.where(col("outcome").isin(oc.FAILURE_OUTCOMES))
    rejected_df.show(truncate=False)
    return int(not rejected_df.isEmpty())


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load deliveries as they appear in the landing folder or in an inbox of Parquet files."""
    poll_args = args.open_runs, timedelta(minutes=args.sweep_minutes), args.archive
    source = (
        LandingFolderSource(spark, args.landing, *poll_args)
        if args.landing
        else InboxSource(spark, args.inbox)
    )
    start_source_status(
        source, _warehouse(spark, args), args.interval, _get_file_format(args)
    ).awaitTermination()


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Overwrite one column of a fact table by id."""
    schema = f"{ID} BIGINT, new_value STRING"
    repairs_df = spark.read.csv(
        args.repairs, schema=schema, header=True, escape='"', mode="FAILFAST"
    )
    manual.repair_column(
        _warehouse(spark, args), args.table, args.column, repairs_df
    ).groupBy("result").count().show()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Bring a relational database up to the warehouse's last commit."""
    database = Database(spark, args.url, _read_json(args.properties))
    _print_json(
        {
            "version": publishing.publish(
                _warehouse(spark, args), database, _read_json(args.column_names)
            )
        }
    )


def _export(spark: SparkSession, args: Arguments) -> int:
    """Write a shop's or a folder's day in the tills' format."""
    result = exporting.export_day(
        spark, open_tables(spark, args.data).store, args.selector, args.date, args.out
    )
    _print_json(result.asDict())
    return int(result.outcome != SENT)


def _export_range(spark: SparkSession, args: Arguments) -> None:
    """Write one record type for a range of days as CSV or JSON."""
    store = open_tables(spark, args.data).store
    exporting.export_type_range(
        store, args.type, args.first, args.last, args.format, args.out, args.kassas
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Write the whole store as one file per source and day."""
    _print_json(
        vars(
            archiving.archive_store(
                spark, open_tables(spark, args.data).store, args.out
            )
        )
    )


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Load an archive into a warehouse."""
    _print_json(
        {
            "version": archiving.restore_archive(
                _warehouse(spark, args), args.archive
            ).version
        }
    )


def _archive_raw(spark: SparkSession, args: Arguments) -> int:
    """Copy the landed files of finished runs into the raw archive, and list the sources with files left out."""
    report_df = raw_archive.archive_runs(spark, args.landing, args.archive, args.runs)
    incomplete_df = report_df.where(col("files_left") > 0)
    incomplete_df.show(truncate=False)
    return int(not incomplete_df.isEmpty())


def _restore_raw(spark: SparkSession, args: Arguments) -> None:
    """Put the files of archived runs back into a landing folder."""
    _print_json(
        {
            "files": raw_archive.restore_runs(
                spark, args.landing, args.archive, args.runs
            )
        }
    )


def _audit_raw(spark: SparkSession, args: Arguments) -> int:
    """Read the whole raw archive back, and list the files whose bytes are damaged."""
    corrupt_df = materialize(
        raw_archive.audit_archive(spark, args.archive)
        .where(~col("is_intact"))
        .select("path")
    )
    corrupt_df.show(truncate=False)
    return int(not corrupt_df.isEmpty())


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a named report, and show its first rows or save all of them."""
    report_fn = REPORTS[args.name]
    result_df = report_fn(
        spark, args.data, **_parse_report_options(report_fn, args.options)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=80)


def _parse_report_options(
    report_fn: Callable[..., DataFrame], options: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` options into report keyword arguments. Lists are comma-separated; durations are minutes."""
    names = list(inspect.signature(report_fn).parameters)[2:]
    type_hints = typing.get_type_hints(report_fn)
    kwargs = {
        name: value
        for name, value in {"now": utc_now(), "today": utc_now().date()}.items()
        if name in names
    }
    for name, _, raw_value in (option.partition("=") for option in options):
        if name not in names:
            raise InvalidRequestError(
                f"{report_fn.__name__} takes {', '.join(names) or 'no options'}, not {name}"
            )
        value_type = (*typing.get_args(type_hints[name]), type_hints[name])[0]
        parse = _VALUE_PARSERS.get(value_type, value_type)
        try:
            is_list = typing.get_origin(type_hints[name]) is Sequence
            kwargs[name] = (
                [parse(item) for item in raw_value.split(",")]
                if is_list
                else parse(raw_value)
            )
        except ValueError as error:
            raise InvalidRequestError(f"{name}: {error}") from error
    return kwargs


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    seed_tables = TableFolder(spark, args.opening) if args.opening else None
    overrides = {
        name: value
        for name in ("period", "buckets", "large_shops")
        if (value := getattr(args, name))
    }
    return Warehouse(
        spark,
        args.warehouse,
        seed_tables,
        partitioning=Partitioning(**overrides) if overrides else None,
    )


def _run_folder(text: str) -> Run:
    day, _, run_id = text.partition("/")
    return Run(int(run_id), date.fromisoformat(day))


def _get_file_format(args: Arguments) -> FileFormat:
    return FileFormat(args.encoding, args.comma_is_always_decimal)


def _read_json(path: str | None) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8")) if path else {}


def _print_json(values: dict) -> None:
    print(json.dumps(values, default=str, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    warehouse.add_argument(
        "--opening", help="a folder of Parquet tables that a new warehouse starts from"
    )
    warehouse.add_argument(
        "--period",
        choices=PERIODS,
        help="what a new warehouse's folders span; a month by default",
    )
    warehouse.add_argument(
        "--buckets",
        type=int,
        help="its folders per period, among which the shops are dealt out",
    )
    warehouse.add_argument(
        "--large-shop",
        dest="large_shops",
        action="append",
        help="a shop to divide by id ranges",
    )
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument("--encoding", choices=ENCODINGS, default=ENCODINGS[0])
    format_parser.add_argument(
        "--comma-is-always-decimal", action="store_true", help="read 0,485 as a number"
    )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of Parquet tables"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--master", help="where Spark runs, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("load-day", _load_day, warehouse, format_parser)
    command.add_argument("--landing", required=True)
    command.add_argument(
        "--roster",
        required=True,
        help="a CSV file with the columns kassa_code and folder_name",
    )
    command.add_argument(
        "--date", default=utc_now().date(), help="YYYY-MM-DD; today by default"
    )
    command.add_argument("--run-id", type=int, required=True)

    command = add_command("load-files", _load_files, warehouse, format_parser)
    command.add_argument("--source", default=manual.LOCAL_SOURCE)
    command.add_argument("paths", nargs="+")

    command = add_command("stream", _stream, warehouse, format_parser)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing")
    source_group.add_argument("--inbox")
    command.add_argument(
        "--interval",
        help='such as "1 minute"; without it, the stream ends once it is drained',
    )
    command.add_argument(
        "--open-runs",
        type=int,
        default=2,
        help="how many of the newest runs every tick lists",
    )
    command.add_argument(
        "--sweep-minutes",
        type=float,
        default=60,
        help="how often finished runs are listed too",
    )
    command.add_argument(
        "--archive",
        help="the raw archive of the runs that were cleared from the landing folder",
    )

    command = add_command("repair", _repair, warehouse)
    command.add_argument("--table", required=True)
    command.add_argument("--column", required=True)
    command.add_argument(
        "--repairs",
        required=True,
        help=f"a CSV file with the columns {ID} and new_value",
    )

    command = add_command("publish", _publish, warehouse)
    command.add_argument("--url", required=True, help="a JDBC URL")
    command.add_argument(
        "--properties",
        help="a JSON file of connection properties, such as user and password",
    )
    command.add_argument(
        "--column-names",
        help='a JSON file like {"<fact table>": {"<field>": "<column name>"}}',
    )

    command = add_command("export", _export, data_parser)
    command.add_argument(
        "--selector",
        required=True,
        help="a shop, such as K1, or a source, such as K1/MAIN",
    )
    command.add_argument("--date", required=True)
    command.add_argument("--out", required=True)

    command = add_command("export-range", _export_range, data_parser)
    command.add_argument(
        "--type", type=int, required=True, help="the record type's code"
    )
    command.add_argument("--first", required=True)
    command.add_argument("--last", required=True)
    command.add_argument("--kassas", nargs="*", default=(), help="all shops by default")
    command.add_argument("--format", choices=exporting.RANGE_FORMATS, required=True)
    command.add_argument("--out", required=True)

    add_command("archive", _archive, data_parser).add_argument("--out", required=True)
    add_command("restore", _restore, warehouse).add_argument("--archive", required=True)

    for command in (
        add_command("archive-raw", _archive_raw),
        add_command("restore-raw", _restore_raw),
    ):
        command.add_argument("--landing", required=True)
        command.add_argument("--archive", required=True)
        command.add_argument("runs", nargs="+", type=_run_folder, metavar="DATE/RUN_ID")
    add_command("audit-raw", _audit_raw).add_argument("--archive", required=True)

    command = add_command("report", _report, data_parser)
    command.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    command.add_argument(
        "--set", dest="options", action="append", default=[], metavar="NAME=VALUE"
    )
    command.add_argument("--rows", type=int, default=20)
    command.add_argument("--save", help="a new folder for the whole result, as Parquet")
    return parser
