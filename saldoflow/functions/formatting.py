"""Format amounts and dates for tax filings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldoflow.functions.keys import null_to_empty


def money_text(amount: Column) -> Column:
    """Format an amount with two decimals, a decimal point and no thousands separator.

    Rounds half away from zero. Null becomes an empty string.
    """
    return null_to_empty(F.round(amount, 2).cast("string"))


def date_text(day: Column) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return day.cast("string")


def midnight_text(day: Column) -> Column:
    """Format a date as `yyyy-MM-ddT00:00:00`."""
    return F.concat(date_text(day), F.lit("T00:00:00"))
