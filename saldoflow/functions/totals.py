"""Exact monetary aggregates over an `amount` column. Debits are negative, credits positive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldoflow.schemas import MONEY_TOTAL


def debit_total() -> Column:
    """Sum the negative amounts, keeping the sign. Returns 0 for a group with no debits."""
    return F.sum(F.least("amount", F.lit(0))).alias("debit_total")


def credit_total() -> Column:
    """Sum the positive amounts. Returns 0 for a group with no credits."""
    return F.sum(F.greatest("amount", F.lit(0))).alias("credit_total")


def net_amount() -> Column:
    """Sum all amounts."""
    return F.sum("amount").alias("net_amount")


def line_count() -> Column:
    """Count lines, including those with a zero amount."""
    return F.count("*").alias("line_count")


def sum_money(column: str) -> Column:
    """Sum a column of subtotals, preserving its name and type."""
    return F.sum(column).cast(MONEY_TOTAL).alias(column)


def nulls_to_zero(*columns: str) -> list[Column]:
    """Replace null totals or counts with 0, such as for unmatched rows of an outer join."""
    return [F.zeroifnull(column).alias(column) for column in columns]
