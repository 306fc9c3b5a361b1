"""The command line: set up a warehouse, load deliveries, refresh and export reports, or run any query."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from orderloom.catalog import discover_queries
from orderloom.functions.dates import REPORT_PERIOD, Period
from orderloom.plans.exchange.exports import export_csv
from orderloom.plans.exchange.intake import build_delivery_from_files
from orderloom.plans.migration.load import (
    DeliveryRefused,
    compute_control_totals,
    migrate,
    migrate_strictly,
)
from orderloom.plans.reports.details import (
    DETAIL_VIEW,
    format_details,
    build_order_details,
)
from orderloom.plans.reports.ranking import DEFAULT_POSITION
from orderloom.plans.reports.refresh import refresh_reports
from orderloom.schema import REF_LEN, REPORT_TABLES, STAGING, STORED_TABLES
from orderloom.session import STARTUP_SETTINGS
from orderloom.sources.csv_files import read_file_lines
from orderloom.sources.dataset import Dataset
from orderloom.sources.warehouse import Warehouse


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables that a warehouse lacks."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.start_from:
        warehouse.import_tables(Dataset(spark, args.start_from))
    warehouse.create_tables()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery and print its control totals."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.csv:
        staging = build_delivery_from_files(
            warehouse, read_file_lines(spark, args.staging)
        )
    else:
        staging = spark.read.schema(STAGING.ddl).parquet(args.staging)
    run_load = migrate_strictly if args.strict else migrate
    delivery = args.delivery or args.staging
    load_id = run_load(
        warehouse, staging, delivery, ref_len=args.ref_len, corrected=args.corrected
    )
    compute_control_totals(warehouse, load_id).show(truncate=False)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the invoice report, the supplier report and the ranked-order text."""
    period = Period(args.start, args.end)
    refresh_reports(
        Warehouse(spark, args.warehouse),
        args.ref_len,
        args.position,
        period,
        args.corrected,
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored tables, the detail view and the reports as CSV into the warehouse's exports folder."""
    warehouse = Warehouse(spark, args.warehouse).recover()
    frames = {
        table.name: warehouse.read(table) for table in STORED_TABLES + REPORT_TABLES
    }
    details = format_details(
        build_order_details(warehouse.stored(), args.ref_len, args.corrected)
    )
    export_csv(warehouse, {**frames, DETAIL_VIEW: details})


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show or save its result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name and describe all queries.")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the warehouse's root folder")
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--ref-len", type=int, default=REF_LEN, help="characters in an order ref"
    )
    rules.add_argument(
        "--corrected",
        action="store_true",
        help="do without the standard rules that misstate amounts",
    )

    command(init, warehouse).add_argument(
        "--start-from", metavar="DATA", help="copy the stored tables from this folder"
    )

    loading = command(load, warehouse, rules)
    loading.add_argument("staging", help="the delivery, as a Parquet file or folder")
    loading.add_argument(
        "--csv",
        action="store_true",
        help="the delivery is CSV files with the feed's 17 columns",
    )
    loading.add_argument(
        "--delivery", help="its name in the quarantine (default: its path)"
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="refuse the whole delivery over one fatal row",
    )

    reporting = command(report, warehouse, rules)
    reporting.add_argument(
        "--position",
        type=int,
        default=DEFAULT_POSITION,
        help="which order by size to describe",
    )
    reporting.add_argument(
        "--start", type=date.fromisoformat, default=REPORT_PERIOD.start
    )
    reporting.add_argument("--end", type=date.fromisoformat, default=REPORT_PERIOD.end)

    command(export, warehouse, rules)

    querying = command(query)
    querying.add_argument("name", choices=discover_queries(), metavar="name")
    querying.add_argument("data", help="a dataset folder or a warehouse")
    querying.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32} {inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        args.action(
            SparkSession.builder.config(map=STARTUP_SETTINGS).getOrCreate(), args
        )
    except DeliveryRefused as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0
