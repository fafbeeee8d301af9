"""Command-line interface: `python -m saldoflow COMMAND ...`."""

from __future__ import annotations

import getpass
import inspect
import socket
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from saldoflow import schemas
from saldoflow.jobs import error_log, ingest, ledger, master_data, publish, staged_load
from saldoflow.jobs.backfill import Backfill
from saldoflow.model import MasterData
from saldoflow.operators.documents import Filing
from saldoflow.operators.master_values import check_master_values
from saldoflow.operators.reports import sort_and_number_report
from saldoflow.operators.requests import (
    MODE_DETAILS,
    MODE_HEADERS,
    MODE_XML,
    build_statement_report,
)
from saldoflow.operators.rules import DateRules
from saldoflow.plans.catalog import PLANS
from saldoflow.session import build_session
from saldoflow.sources.dataset import Dataset, read_tables
from saldoflow.sources.delimited import DEFAULT_ENCODING
from saldoflow.sources.drop_folder import DropFolder
from saldoflow.sources.warehouse import Warehouse
from saldoflow.streaming.intake import (
    FINISHED_DELIVERIES,
    delivery_statuses,
    ingest_new_files,
)

OPTIONS = {
    "--warehouse": dict(required=True, help="root folder of the stored tables"),
    "--tables": dict(
        required=True, help="folder of input tables, each as <name>.parquet"
    ),
    "--drop": dict(required=True, help="root of the drop folder"),
    "--out": dict(required=True, help="folder to write to"),
    "--save": dict(
        help="new folder for the whole result as Parquet; otherwise it is previewed"
    ),
    "--encoding": dict(
        default=DEFAULT_ENCODING, help="UTF-16LE, UTF-8 or windows-1250"
    ),
    "--compare": dict(
        default="typed", choices=["typed", "text"], help="how rules compare dates"
    ),
    "--inclusive": dict(
        action="store_true", help="allow lines on a period's first and last day"
    ),
    "--retry": dict(
        action="store_true", help="take the deliveries that were rejected before"
    ),
    "--every": dict(help="keep running at this interval, such as '1 minute'"),
    "--mode": dict(default=MODE_XML, choices=[MODE_HEADERS, MODE_DETAILS, MODE_XML]),
    "--purpose": dict(type=int, choices=[1, 2], help="1: first filing; 2: correction"),
    "--name": dict(required=True, help="name of the load; give it again to resume"),
    "--headers": dict(help="the delivery's header file"),
    "--lines": dict(help="the delivery's line file"),
    "delivery_id": dict(type=int),
    "numbers": dict(nargs="*", help="statement numbers; all if none is given"),
    "plan": dict(choices=sorted(PLANS), metavar="PLAN", help="one of: %(choices)s"),
}
_RULE_OPTIONS = ("--compare", "--inclusive")
_INTAKE_OPTIONS = ("--drop", "--warehouse", "--encoding", *_RULE_OPTIONS, "--save")


def load_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load entities, accounts and currencies, unless they are already loaded."""
    incoming_master = Dataset(spark, args.tables).master()
    return master_data.load_master_data(
        Warehouse(spark, args.warehouse), incoming_master
    )


def check_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """List null and over-length values in incoming entities and accounts."""
    return check_master_values(*_read_incoming_master_data(spark, args))


def register_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register new entities and accounts, and report the reason for each rejection."""
    return master_data.register_master_data(
        Warehouse(spark, args.warehouse), *_read_incoming_master_data(spark, args)
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a warehouse from an existing ledger and error log, without copying them."""
    warehouse = Warehouse(spark, args.warehouse)
    table_path = Dataset(spark, args.tables).path
    ledger.bootstrap_ledger(
        warehouse,
        table_path(schemas.LEDGER_STATEMENTS),
        table_path(schemas.LEDGER_LINES),
    )
    error_log.bootstrap_error_log(
        warehouse, table_path(schemas.ERROR_EVENTS), table_path(schemas.ERROR_DETAILS)
    )


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Copy a delivery's header file, line file or both into the drop folder."""
    drop = DropFolder(spark, args.drop)
    sender = getpass.getuser(), socket.gethostname()
    for layout in schemas.FILE_LAYOUTS:
        if path := getattr(args, layout.kind):
            drop.deliver(path, args.delivery_id, layout, datetime.now(), *sender)


def ingest_headers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage and validate pending header files."""
    return ingest.ingest_headers(
        *_load_intake_inputs(spark, args), _build_date_rules(args)
    )


def ingest_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage and validate pending line files, and promote their statements."""
    return ingest.ingest_lines(
        *_load_intake_inputs(spark, args), _build_date_rules(args)
    )


def intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest deliveries as a stream, processing each exactly once."""
    drop, warehouse, master = _load_intake_inputs(spark, args)
    ingest_new_files(
        drop, warehouse, master, _build_date_rules(args), args.every
    ).awaitTermination()
    return delivery_statuses(warehouse)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest pending files and write one XML audit file per new statement."""
    inputs = _load_intake_inputs(spark, args)
    return publish.files_to_documents(
        *inputs, args.out, Filing(), _build_date_rules(args)
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new deliveries from staged tables, or reprocess rejected ones with --retry."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = Dataset(spark, args.tables).staged()
    job = (
        staged_load.retry_rejected_deliveries
        if args.retry
        else staged_load.load_deliveries
    )
    job(warehouse, staged, _build_date_rules(args))
    return staged_load.get_delivery_history(warehouse)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Append staged tables to the ledger month by month."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = Dataset(spark, args.tables).staged()
    job = Backfill(warehouse, args.name)
    job.prepare(
        staged, master_data.read_master_data(warehouse), _build_date_rules(args)
    )
    job.run()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staged statements into the ledger, replacing their stored versions."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = Dataset(spark, args.tables).staged()
    master = master_data.read_master_data(warehouse)
    ledger.merge_corrected_statements(
        warehouse, staged, master, _build_date_rules(args)
    )


def file_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a correction document for each replaced statement that has none yet."""
    warehouse = Warehouse(spark, args.warehouse)
    return publish.store_corrections(
        warehouse, master_data.read_master_data(warehouse), Filing()
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a header report or a line report as Parquet, or documents as XML files."""
    warehouse = Warehouse(spark, args.warehouse)
    stored_ledger = ledger.read_ledger(warehouse)
    master = master_data.read_master_data(warehouse)
    filing = Filing(purpose=args.purpose)
    report_df = build_statement_report(
        stored_ledger, master, args.numbers or None, args.mode, filing
    )
    if args.mode == MODE_XML:
        return publish.export_documents(report_df, args.out)
    sort_and_number_report(report_df).write.parquet(args.out)
    return spark.read.parquet(args.out)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the incrementally written tables and list obsolete folders."""
    warehouse = Warehouse(spark, args.warehouse)
    ledger.compact_ledger(warehouse)
    for table in filter(
        warehouse.has_table, (*schemas.JOURNAL_TABLES, FINISHED_DELIVERIES)
    ):
        warehouse.compact(table)
    print("\n".join(warehouse.obsolete_folders()))


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined check, report or analysis on a folder of tables."""
    return PLANS[args.plan](spark, args.tables)


COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], Sequence[str]] = {
    load_master: ("--warehouse", "--tables"),
    check_master: ("--tables", "--save"),
    register_master: ("--warehouse", "--tables", "--save"),
    adopt: ("--warehouse", "--tables"),
    deliver: ("--drop", "--headers", "--lines", "delivery_id"),
    ingest_headers: _INTAKE_OPTIONS,
    ingest_lines: _INTAKE_OPTIONS,
    intake: (*_INTAKE_OPTIONS, "--every"),
    run: (*_INTAKE_OPTIONS, "--out"),
    load: ("--warehouse", "--tables", "--retry", *_RULE_OPTIONS, "--save"),
    backfill: ("--warehouse", "--tables", "--name", *_RULE_OPTIONS),
    merge: ("--warehouse", "--tables", *_RULE_OPTIONS),
    file_corrections: ("--warehouse", "--save"),
    report: ("--warehouse", "--mode", "--purpose", "--out", "numbers"),
    compact: ("--warehouse",),
    plan: ("--tables", "--save", "plan"),
}


def _load_intake_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DropFolder, Warehouse, MasterData]:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.has_table(schemas.ACCOUNTS):
        raise SystemExit(f"{args.warehouse} has no master data; run load-master first")
    drop = DropFolder(spark, args.drop, args.encoding)
    return drop, warehouse, master_data.read_master_data(warehouse)


def _read_incoming_master_data(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return read_tables(spark, args.tables, schemas.ENTITIES, schemas.ACCOUNTS)


def _build_date_rules(args: Namespace) -> DateRules:
    return DateRules(args.compare, args.inclusive)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="saldoflow", description="Bank statements to tax audit files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, save=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.command(build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=40)
