"""Reconcile stored statements against their own lines and against each other.

The ledger stores balances as reported by the bank. These checks find the discrepancies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.model import Ledger
from saldoflow.operators.line_blocks import find_line_number_jumps
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.schemas import ACCOUNT_KEY, LINE_KEY, MONEY_TOTAL


def reconcile_statement_balances(ledger: Ledger) -> DataFrame:
    """Compare each closing balance with the statement's amounts and its last running balance."""
    statement_totals = ledger.lines.groupBy("statement_no").agg(
        totals.net_amount(), F.max_by("balance_after", "line_no").alias("last_balance")
    )
    net_amount = F.zeroifnull("net_amount")
    difference = F.col("closing_balance") - F.col("opening_balance") - net_amount
    status = (
        F.when(F.isnull("last_balance"), "no_lines")
        .when(difference != 0, "total_mismatch")
        .when(F.col("last_balance") != F.col("closing_balance"), "last_line_mismatch")
        .otherwise("ok")
    )
    return ledger.statements.join(statement_totals, "statement_no", "left").select(
        "statement_no",
        net_amount.alias("net_amount"),
        difference.cast(MONEY_TOTAL).alias("difference"),
        "last_balance",
        status.alias("status"),
    )


def find_running_balance_breaks(ledger: Ledger) -> DataFrame:
    """Return lines whose balance is not the previous balance plus the amount, with cumulative `drift`."""
    lines = ledger.lines.select(*LINE_KEY, "amount", "balance_after")
    scanned = prefix_scan(
        lines,
        ["statement_no"],
        ["line_no"],
        previous=["balance_after"],
        sums=["amount"],
    )
    candidates = scanned.filter(
        "position = 1 OR balance_after != previous_balance_after + amount"
    )
    opening_balances = ledger.statements.select("statement_no", "opening_balance")
    return (
        skew_safe_join(candidates, opening_balances, ["statement_no"])
        .withColumn(
            "previous_balance", F.coalesce("previous_balance_after", "opening_balance")
        )
        .selectExpr(
            *LINE_KEY,
            "previous_balance",
            "amount",
            "balance_after",
            f"CAST(balance_after - previous_balance - amount AS {MONEY_TOTAL}) AS difference",
            f"CAST(balance_after - opening_balance - running_amount AS {MONEY_TOTAL}) AS drift",
        )
        .filter("difference != 0")
    )


def check_statement_continuity(statements: DataFrame) -> DataFrame:
    """Return statements with a date or balance discontinuity from the account's previous statement.

    `gap_days` is positive for missing days and negative for an overlap.
    """
    with_previous = prefix_scan(
        statements,
        ACCOUNT_KEY,
        ["date_from", "date_to", "statement_no"],
        previous=["statement_no", "date_to", "closing_balance"],
    )
    return with_previous.selectExpr(
        "statement_no",
        *ACCOUNT_KEY,
        "previous_statement_no",
        "datediff(date_from, previous_date_to) - 1 AS gap_days",
        f"CAST(opening_balance - previous_closing_balance AS {MONEY_TOTAL}) AS balance_jump",
    ).filter("gap_days != 0 OR balance_jump != 0")


def find_line_number_gaps(lines: DataFrame) -> DataFrame:
    """Return each contiguous range missing between 1 and a statement's highest line number."""
    return find_line_number_jumps(lines).selectExpr(
        "statement_no",
        "previous_line_no + 1 AS first_missing",
        "line_no - 1 AS last_missing",
        "line_no - previous_line_no - 1 AS missing_count",
    )
