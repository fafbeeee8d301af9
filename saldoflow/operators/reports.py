"""Account owner joins, control totals, and the ledger's header and line reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.functions.keys import normalize_key_columns
from saldoflow.model import Ledger, MasterData
from saldoflow.operators.conversion import format_amounts, format_dates
from saldoflow.operators.line_blocks import build_line_bitmaps, add_line_positions
from saldoflow.scaling.combine import skew_safe_join, matching
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import ACCOUNT_KEY, HEADER_ANSWERS, LEDGER_LINES, LINE_ANSWERS

StatementNumbers = DataFrame | Iterable[str] | str | None


def select_statements(ledger: Ledger, statement_numbers: StatementNumbers) -> Ledger:
    """Filter statements and lines to the given statement numbers; `None` selects all.

    Numbers are normalized, and unknown ones match nothing. A list becomes a filter that is pushed
    down to the Parquet scan. A DataFrame with a `statement_no` column may be of any size.
    """
    if statement_numbers is None:
        return ledger
    tables = (ledger.statements, ledger.lines)
    if isinstance(statement_numbers, DataFrame):
        requested_keys = statement_numbers.select(normalize_key_columns("statement_no"))
        return Ledger(
            *(matching(df, requested_keys, ["statement_no"]) for df in tables)
        )
    requested_numbers = (
        [statement_numbers] if isinstance(statement_numbers, str) else statement_numbers
    )
    is_requested = F.col("statement_no").isin(
        [number.rstrip(" ").upper() for number in requested_numbers]
    )
    return Ledger(*(df.filter(is_requested) for df in tables))


def filter_owned_statements(statements: DataFrame, master: MasterData) -> DataFrame:
    """Return the same statements as `attach_owner`, without adding the owner columns."""
    owned_accounts = master.accounts.join(master.entities, "entity_id", "left_semi")
    return skew_safe_join(statements, owned_accounts, ["account_no"], "left_semi")


def attach_owner(statements: DataFrame, master: MasterData) -> DataFrame:
    """Join each statement to the entity that owns its account, dropping unmatched statements."""
    return skew_safe_join(
        statements, master.accounts.join(master.entities, "entity_id"), ["account_no"]
    )


def attach_statement(ledger: Ledger, master: MasterData) -> DataFrame:
    """Join each line to its statement, account and owner, dropping lines missing any of them."""
    lines = ledger.lines.select(LEDGER_LINES.columns)
    return skew_safe_join(
        lines, attach_owner(ledger.statements, master), ["statement_no"]
    )


def attach_account(ledger: Ledger) -> DataFrame:
    """Add the statement's account and currency to each line, dropping lines with no statement."""
    accounts = ledger.statements.select("statement_no", *ACCOUNT_KEY)
    return skew_safe_join(ledger.lines, accounts, ["statement_no"])


def debit_totals(ledger: Ledger) -> DataFrame:
    """Sum the negative amounts of each statement. The total keeps its negative sign."""
    return _with_totals(ledger, debit_total=totals.debit_total())


def credit_totals(ledger: Ledger) -> DataFrame:
    """Sum the positive amounts of each statement."""
    return _with_totals(ledger, credit_total=totals.credit_total())


def line_counts(ledger: Ledger) -> DataFrame:
    """Count the lines of each statement, including those with a zero amount."""
    return _with_totals(ledger, line_count=totals.line_count())


def control_totals(ledger: Ledger) -> DataFrame:
    """Add `debit_total`, `credit_total` and `line_count` to each statement in a single pass."""
    return _with_totals(
        ledger,
        debit_total=totals.debit_total(),
        credit_total=totals.credit_total(),
        line_count=totals.line_count(),
    )


def net_totals(ledger: Ledger) -> DataFrame:
    """Add `line_count` and `net_amount` (the sum of all line amounts) to each statement."""
    return _with_totals(
        ledger, line_count=totals.line_count(), net_amount=totals.net_amount()
    )


def _with_totals(ledger: Ledger, **aggregates: Column) -> DataFrame:
    """Add line aggregates to each statement, defaulting to 0 for statements without lines."""
    statement_totals = ledger.lines.groupBy("statement_no").agg(*aggregates.values())
    return ledger.statements.join(statement_totals, "statement_no", "left").select(
        *ledger.statements.columns, *totals.nulls_to_zero(*aggregates)
    )


def header_report(ledger: Ledger, master: MasterData) -> DataFrame:
    """Return one row per owned statement with its control totals, formatted for filing."""
    report = control_totals(
        Ledger(filter_owned_statements(ledger.statements, master), ledger.lines)
    )
    amount_columns = [
        "opening_balance",
        "closing_balance",
        "debit_total",
        "credit_total",
    ]
    date_columns = ["created_date", "date_from", "date_to"]
    return format_dates(format_amounts(report, amount_columns), date_columns).select(
        HEADER_ANSWERS.columns
    )


def line_report(ledger: Ledger, master: MasterData) -> DataFrame:
    """Return one row per line of an owned statement, formatted for filing."""
    owned_statements = filter_owned_statements(ledger.statements, master)
    lines = skew_safe_join(
        ledger.lines, owned_statements, ["statement_no"], "left_semi"
    )
    report = format_amounts(lines, ["amount", "balance_after"])
    return format_dates(report, ["op_date"]).select(LINE_ANSWERS.columns)


def sort_and_number_report(report: DataFrame) -> DataFrame:
    """Sort a header or line report by statement and line number, and add a `row_no` column."""
    if "line_no" in report.columns:
        line_bitmaps = materialize(
            build_line_bitmaps(report, ["statement_no"]), "line-blocks"
        )
        numbered = add_line_positions(
            report, line_bitmaps, "row_no", across_statements=True
        )
    else:
        numbered = prefix_scan(report, [], ["statement_no"]).withColumnRenamed(
            "position", "row_no"
        )
    return numbered.select("row_no", *report.columns).orderBy("row_no")
