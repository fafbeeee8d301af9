"""Reporting entry point: builds a header report, line report or documents, depending on mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.model import Ledger, MasterData
from saldoflow.operators.documents import Filing, render_documents
from saldoflow.operators.reports import (
    StatementNumbers,
    header_report,
    line_report,
    select_statements,
)

MODE_HEADERS = "headers"
MODE_DETAILS = "details"
MODE_XML = "xml"


def normalize_return_mode(return_mode: Column | str) -> Column:
    """Match `headers` or `details`, ignoring case and trailing spaces; default to `xml`."""
    mode = F.lower(F.rtrim(return_mode))
    return F.when(mode.isin(MODE_HEADERS, MODE_DETAILS), mode).otherwise(MODE_XML)


def filter_requests_by_mode(requests: DataFrame, mode: str) -> DataFrame:
    """Return the requests whose normalized return mode equals `mode`."""
    return requests.filter(normalize_return_mode("return_mode") == mode)


def build_statement_report(
    ledger: Ledger,
    master: MasterData,
    statement_numbers: StatementNumbers = None,
    mode: str | None = MODE_XML,
    filing: Filing | None = None,
) -> DataFrame:
    """Build a report for the given statements. `mode` is interpreted as in `normalize_return_mode`.

    Documents are returned as fragments, which `write_documents` concatenates into files.
    """
    selected_ledger = select_statements(ledger, statement_numbers)
    mode = (mode or MODE_XML).rstrip(" ").lower()
    if mode == MODE_HEADERS:
        return header_report(selected_ledger, master)
    if mode == MODE_DETAILS:
        return line_report(selected_ledger, master)
    return render_documents(selected_ledger, master, filing or Filing())
