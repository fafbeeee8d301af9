"""Plans that build reports and audit documents from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldoflow.jobs import publish
from saldoflow.jobs.ledger import merge_corrected_statements
from saldoflow.operators import conversion, documents, readback, reports
from saldoflow.operators.requests import (
    MODE_DETAILS,
    MODE_XML,
    filter_requests_by_mode,
    build_statement_report,
)
from saldoflow.plans.workspace import FILING_METADATA, create_warehouse_with_ledger
from saldoflow.scaling.scratch import materialize, new_scratch_folder
from saldoflow.schemas import (
    CORRECTIONS,
    LEDGER_LINES,
    LEDGER_STATEMENTS,
    LINE_KEY,
    REPORT_REQUESTS,
)
from saldoflow.sources.dataset import Dataset, read_tables
from saldoflow.sources.warehouse import Warehouse

_OWNER_COLUMNS = ["entity_id", "entity_name", "tax_id", "tax_office"]


def select_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger statements referenced by any report request, without duplicates."""
    dataset = Dataset(spark, data_dir)
    return reports.select_statements(
        dataset.ledger(), dataset.read(REPORT_REQUESTS)
    ).statements


def attach_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger statement to the entity that owns its account."""
    dataset = Dataset(spark, data_dir)
    owned_statements = reports.attach_owner(
        dataset.read(LEDGER_STATEMENTS), dataset.master()
    )
    return owned_statements.select(*LEDGER_STATEMENTS.columns, *_OWNER_COLUMNS)


def lines_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ledger line with its statement's account, period and owning entity."""
    dataset = Dataset(spark, data_dir)
    line_columns = ["statement_no", "line_no", "op_date", "amount"]
    statement_columns = ["account_no", "currency", "date_from", "date_to"]
    return reports.attach_statement(dataset.ledger(), dataset.master()).select(
        *line_columns, *statement_columns, *_OWNER_COLUMNS
    )


def debit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum of negative amounts per statement."""
    totals = reports.debit_totals(Dataset(spark, data_dir).ledger())
    return totals.select("statement_no", "debit_total")


def credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum of positive amounts per statement."""
    totals = reports.credit_totals(Dataset(spark, data_dir).ledger())
    return totals.select("statement_no", "credit_total")


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each statement."""
    counts = reports.line_counts(Dataset(spark, data_dir).ledger())
    return counts.select("statement_no", "line_count")


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact debit total, credit total and line count per statement."""
    totals = reports.control_totals(Dataset(spark, data_dir).ledger())
    return totals.select("statement_no", "debit_total", "credit_total", "line_count")


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's amount and balance for filing."""
    amount_columns = ["amount", "balance_after"]
    lines = (
        Dataset(spark, data_dir).read(LEDGER_LINES).select(*LINE_KEY, *amount_columns)
    )
    return conversion.format_amounts(lines, amount_columns)


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each statement's dates for filing."""
    date_columns = ["created_date", "date_from", "date_to"]
    statements = (
        Dataset(spark, data_dir)
        .read(LEDGER_STATEMENTS)
        .select("statement_no", *date_columns)
    )
    return conversion.format_dates(statements, date_columns)


def header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each statement's account, balances, dates and control totals, formatted for filing."""
    dataset = Dataset(spark, data_dir)
    return reports.header_report(dataset.ledger(), dataset.master())


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the header report by statement number and add row numbers."""
    return reports.sort_and_number_report(
        materialize(header_report(spark, data_dir), "report")
    )


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger line, formatted for filing."""
    dataset = Dataset(spark, data_dir)
    return reports.line_report(dataset.ledger(), dataset.master())


def requested_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sorted, numbered line report for all statements requested in `details` mode."""
    return reports.sort_and_number_report(
        materialize(_build_requested_report(spark, data_dir, MODE_DETAILS), "report")
    )


def filing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's filing header: form codes, time, period, currency and tax office."""
    dataset = Dataset(spark, data_dir)
    return documents.filing_sections(
        dataset.read(LEDGER_STATEMENTS), dataset.master(), FILING_METADATA
    )


def owner_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's account owner section."""
    dataset = Dataset(spark, data_dir)
    return documents.owner_sections(dataset.read(LEDGER_STATEMENTS), dataset.master())


def identity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tax identity element of each document's owner section."""
    dataset = Dataset(spark, data_dir)
    return documents.identity_sections(
        dataset.read(LEDGER_STATEMENTS), dataset.master()
    )


def address_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address element of each document's owner section."""
    dataset = Dataset(spark, data_dir)
    return documents.address_sections(dataset.read(LEDGER_STATEMENTS), dataset.master())


def account_balance_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's account number and balance sections."""
    return documents.account_balance_sections(
        *read_tables(spark, data_dir, LEDGER_STATEMENTS)
    )


def line_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the XML element for each line, with its position in the document."""
    return documents.line_sections(*read_tables(spark, data_dir, LEDGER_LINES))


def control_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's control totals section."""
    return documents.control_sections(Dataset(spark, data_dir).ledger())


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each statement's audit document as ordered fragments, and read them back."""
    dataset = Dataset(spark, data_dir)
    return publish.store_documents(
        Warehouse.scratch(spark), dataset.ledger(), dataset.master(), FILING_METADATA
    )


def read_documents_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored documents and reconcile their control totals with their own lines."""
    return readback.parse_and_reconcile_documents(
        render_documents(spark, data_dir)
    ).drop(
        "currency",
        "opening_balance",
        "closing_balance",
        "first_line_no",
        "last_line_no",
    )


def file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivered statements, store corrections twice to test idempotency, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_ledger(dataset)
    master = dataset.master()
    merge_corrected_statements(warehouse, dataset.staged(), master)
    for _ in range(2):
        publish.store_corrections(warehouse, master, FILING_METADATA)
    return warehouse.read(CORRECTIONS)


def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the response to each report request, and report how each was served."""
    dataset = Dataset(spark, data_dir)
    return publish.serve_report_requests(
        Warehouse.scratch(spark),
        dataset.read(REPORT_REQUESTS),
        dataset.ledger(),
        dataset.master(),
        FILING_METADATA,
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a file for each statement requested in `xml` mode, and return the export manifest."""
    fragments = _build_requested_report(spark, data_dir, MODE_XML)
    return publish.export_documents(
        fragments, new_scratch_folder(spark, "export")
    ).selectExpr(
        "statement_no",
        "path",
        "tax_id",
        "account_no",
        "line_elements",
        "first_line_no",
        "last_line_no",
        "string(declared_debit) AS debit_total",
        "string(declared_credit) AS credit_total",
    )


def _build_requested_report(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    requests = filter_requests_by_mode(dataset.read(REPORT_REQUESTS), mode)
    return build_statement_report(
        dataset.ledger(), dataset.master(), requests, mode, FILING_METADATA
    )
