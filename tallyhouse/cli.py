"""Command-line interface: run a load, show or export a report, execute a SQL query, or run a built-in job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import as_date
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.etl import run_etl
from tallyhouse.reports.catalog import (
    Report,
    quantity_report,
    revenue_report,
    stock_report,
)
from tallyhouse.reports.database import database_tables
from tallyhouse.reports.periods import Period
from tallyhouse.reports.regions import regional_orders
from tallyhouse.reports.views import ReportViews
from tallyhouse.session import build_session
from tallyhouse.sources.databases import is_database
from tallyhouse.sources.order_files import file_events
from tallyhouse.storage.audit_log import AuditLog
from tallyhouse.storage.database import Database
from tallyhouse.warehouse.relational import RelationalWarehouse
from tallyhouse.warehouse.tables import Tables, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result there as CSV instead of showing it",
    )
    output_options.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to show (default: %(default)s)",
    )
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse",
        required=True,
        help="a folder; to read from, also a JDBC URL or SQLite file",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[warehouse_options],
        help="load what is new and publish the stock",
    )
    run_parser.add_argument("--inbox", required=True, metavar="FOLDER")
    run_parser.add_argument(
        "--source",
        required=True,
        help="a JDBC URL, a SQLite file or a folder of Parquet tables",
    )
    run_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="for the audit log and stock snapshots",
    )
    run_parser.add_argument(
        "--run-date", type=_date, help="later dates are rejected (default: today)"
    )
    run_parser.set_defaults(command=_run)

    stock_parser = subparsers.add_parser(
        "stock",
        parents=[warehouse_options, output_options],
        help="stock of every product",
    )
    stock_parser.add_argument(
        "--day", type=_date, help="at the end of this day instead of now"
    )
    stock_parser.set_defaults(command=_stock)

    for name, handler in (("quantities", _quantities), ("revenue", _revenue)):
        report_parser = subparsers.add_parser(
            name, parents=[warehouse_options, output_options], help=f"{name} by region"
        )
        report_parser.add_argument(
            "--start", type=_date, help="first order date to include"
        )
        report_parser.add_argument(
            "--end", type=_date, help="last order date to include"
        )
        report_parser.set_defaults(command=handler)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_options, output_options],
        help="query the views and tables",
    )
    sql_parser.add_argument("text")
    sql_parser.set_defaults(command=_sql)

    sync_parser = subparsers.add_parser(
        "sync",
        parents=[warehouse_options],
        help="bring a relational database up to date",
    )
    sync_parser.add_argument("--database", required=True, metavar="JDBC_URL")
    sync_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="for the audit log"
    )
    sync_parser.set_defaults(command=_sync)

    job_command = subparsers.add_parser(
        "job", help="run a ready-made job on a data folder"
    )
    job_subparsers = job_command.add_subparsers(required=True, metavar="JOB")
    for name, function in discover_jobs().items():
        job_parser = job_subparsers.add_parser(
            name,
            parents=[output_options],
            help=inspect.getdoc(function).splitlines()[0],
        )
        job_parser.add_argument("data_dir")
        if "output" in inspect.signature(function).parameters:
            job_parser.add_argument(
                "--output",
                metavar="FOLDER",
                help="keep the tables and logs that the job writes",
            )
        job_parser.set_defaults(command=_job, job=function)
    return parser


def _date(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = {
        name: getattr(arguments, name)
        for name in ("inbox", "source", "warehouse", "output", "run_date")
    }
    if is_database(arguments.warehouse):
        raise SystemExit(
            "a run loads into a folder; 'tallyhouse sync' then brings a database up to date"
        )
    result = run_etl(spark, **settings)
    print(f"status: {result.status}")
    for table in result.batch.counts:
        rejected = table.extracted - table.loaded
        print(
            f"{table.table_name}: {table.extracted} rows extracted, {table.cleaned} cleaned, {rejected} rejected"
        )
    for table, count in result.batch.loaded.items():
        print(f"{table}: {count} rows loaded")
    for status, file_name, reason in file_events(
        result.refused_files
    ).toLocalIterator():
        print(f"refused {file_name}: {status}, {reason}")
    if result.snapshot:
        print(f"stock exported to {result.snapshot.path}")
    if result.snapshot and (count := result.snapshot.oversold.count()):
        print(f"{count} products have negative stock")
        result.snapshot.oversold.show(truncate=False)


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = _load_snapshot(spark, arguments)
    target = RelationalWarehouse(Database(spark, arguments.database))
    target.create()
    with AuditLog(spark, f"{arguments.output}/log", datetime.now()) as log:
        for table, result in target.sync(tables, log).items():
            print(f"{table}: {result.inserted} rows inserted, {result.refused} refused")


def _stock(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_report(
        stock_report(_load_snapshot(spark, arguments), arguments.day), arguments
    )


def _quantities(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_report(
        quantity_report(_load_snapshot(spark, arguments), _get_period(arguments)),
        arguments,
    )


def _revenue(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_report(
        revenue_report(
            regional_orders(_load_snapshot(spark, arguments)), _get_period(arguments)
        ),
        arguments,
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_report(
        _as_report(
            "query",
            ReportViews(_load_snapshot(spark, arguments))
            .create()
            .select(arguments.text),
        ),
        arguments,
    )


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {"output": arguments.output} if "output" in arguments else {}
    _output_report(
        _as_report(
            arguments.job.__name__, arguments.job(spark, arguments.data_dir, **options)
        ),
        arguments,
    )


def _load_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    if is_database(arguments.warehouse):
        return database_tables(spark, arguments.warehouse)
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.exists():
        raise SystemExit(
            f"there is no warehouse at {arguments.warehouse}; 'tallyhouse run' creates one"
        )
    return warehouse.snapshot()


def _get_period(arguments: argparse.Namespace) -> Period | None:
    return (
        Period(arguments.start, arguments.end)
        if arguments.start or arguments.end
        else None
    )


def _as_report(name: str, df: DataFrame) -> Report:
    return Report(name, tuple(df.columns), df)


def _output_report(report: Report, arguments: argparse.Namespace) -> None:
    if arguments.export:
        print(f"exported to {report.export(arguments.export, datetime.now())}")
    else:
        report.rows.show(arguments.rows, truncate=False)
