"""Plans that replay a table through a streaming job, restarting the job midway."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saldoflow.schemas import (
    DELIVERIES,
    ERROR_EVENTS,
    INBOX_FILES,
    LEDGER_STATEMENTS,
    RAW_HEADERS,
    RAW_LINES,
    REPORT_REQUESTS,
)
from saldoflow.sources.dataset import Dataset, read_tables
from saldoflow.sources.warehouse import Warehouse
from saldoflow.streaming import operations, statements
from saldoflow.streaming.replay import replay_with_restart


def stream_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each delivered statement's control totals from a stream of lines."""
    lines = (
        Dataset(spark, data_dir)
        .read(RAW_LINES)
        .select("delivery_id", "statement_no", "amount")
    )
    return statements.RUNNING_TOTALS.read(
        _run_stream_replay(lines, statements.stream_control_totals)
    )


def stream_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest balance from a stream of statements."""
    ledger_statements = Dataset(spark, data_dir).read(LEDGER_STATEMENTS)
    return statements.LATEST_BALANCES.read(
        _run_stream_replay(ledger_statements, statements.stream_latest_balances)
    )


def stream_header_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed headers and route each to `passed` or `quarantine`."""
    dataset = Dataset(spark, data_dir)
    headers = dataset.read(RAW_HEADERS)
    deliveries = dataset.read(DELIVERIES)
    warehouse = _run_stream_replay(
        headers, statements.stream_header_checks, deliveries, dataset.master()
    )
    routed_headers = statements.read_routed_headers(warehouse)
    return routed_headers.select(
        "delivery_id", "statement_no", "entity_id", "failed_rule", "route"
    )


def stream_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each delivery's two file arrival times and flag a late or missing second file."""
    arrivals = Dataset(spark, data_dir).read(INBOX_FILES).drop("file_bytes")
    return operations.FILE_PAIRS.read(
        _run_stream_replay(arrivals, operations.stream_pair_files)
    )


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streamed validation failures into bursts per host so retries raise a single alert."""
    events = Dataset(spark, data_dir).read(ERROR_EVENTS)
    return operations.read_error_bursts(
        _run_stream_replay(events, operations.stream_error_bursts)
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report requests per hour and mode from a stream containing duplicates from retries."""
    requests, ledger_statements = read_tables(
        spark, data_dir, REPORT_REQUESTS, LEDGER_STATEMENTS
    )
    warehouse = _run_stream_replay(
        requests, operations.stream_request_counts, ledger_statements
    )
    return operations.REQUEST_COUNTS.read(warehouse)


def _run_stream_replay(
    rows: DataFrame, start_query: Callable[..., StreamingQuery], *static_inputs: object
) -> Warehouse:
    warehouse = Warehouse.scratch(rows.sparkSession)
    replay_with_restart(
        rows, lambda stream: start_query(stream, warehouse, *static_inputs)
    )
    return warehouse
