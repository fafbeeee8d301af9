"""Plans that run audit analytics on the stored ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldoflow.analytics import (
    account_activity,
    account_segments,
    amounts,
    counterparties,
    counterparty_suggestions,
    line_direction,
    payment_network,
    payments,
    reconciliation,
)
from saldoflow.schemas import LEDGER_LINES, LEDGER_STATEMENTS
from saldoflow.sources.dataset import Dataset, read_tables

# Models are trained on lines before this date and score lines on or after it.
TRAIN_CUTOFF_DATE = date(2023, 10, 1)


def reconcile_statement_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each closing balance with the line amounts and the last running balance."""
    return reconciliation.reconcile_statement_balances(
        Dataset(spark, data_dir).ledger()
    )


def find_running_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose running balance is inconsistent with the previous line."""
    return reconciliation.find_running_balance_breaks(Dataset(spark, data_dir).ledger())


def check_statement_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check an account's consecutive statements for gaps, overlaps and balance mismatches."""
    statements = Dataset(spark, data_dir).read(LEDGER_STATEMENTS)
    return reconciliation.check_statement_continuity(statements)


def find_line_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of line numbers missing from each statement."""
    return reconciliation.find_line_number_gaps(
        *read_tables(spark, data_dir, LEDGER_LINES)
    )


def quarterly_account_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's statements into quarterly audit figures."""
    return account_activity.build_quarterly_account_extract(
        Dataset(spark, data_dir).ledger()
    )


def daily_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's reported end-of-day balance for every calendar day."""
    return account_activity.daily_account_balances(Dataset(spark, data_dir).ledger())


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up debits and credits per currency by entity and month, with subtotals and totals."""
    dataset = Dataset(spark, data_dir)
    return account_activity.turnover_rollup(dataset.ledger(), dataset.master())


def forecast_account_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each account's monthly credits and forecast the next month."""
    return account_activity.forecast_account_credits(Dataset(spark, data_dir).ledger())


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment accounts into four peer groups by usage pattern."""
    return account_segments.segment_accounts(Dataset(spark, data_dir).ledger())


def flag_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually large transactions per account, such as misparsed decimal separators."""
    return amounts.flag_unusual_amounts(Dataset(spark, data_dir).ledger())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of transaction size per currency and direction."""
    return amounts.approx_amount_quantiles(Dataset(spark, data_dir).ledger())


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's ten largest counterparties per currency."""
    dataset = Dataset(spark, data_dir)
    return counterparties.top_counterparties(dataset.ledger(), dataset.master())


def frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties that appear on at least 0.2 percent of lines with a counterparty name."""
    return counterparties.find_frequent_counterparties(
        *read_tables(spark, data_dir, LEDGER_LINES)
    )


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct counterparties per entity and year."""
    dataset = Dataset(spark, data_dir)
    return counterparties.approx_distinct_counterparties(
        dataset.ledger(), dataset.master()
    )


def cluster_counterparty_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a counterparty name to its canonical name."""
    return counterparties.cluster_counterparty_names(
        *read_tables(spark, data_dir, LEDGER_LINES)
    )


def find_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that duplicate a payment from the same account within three days."""
    return payments.find_duplicate_payments(Dataset(spark, data_dir).ledger())


def find_recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that recur for three months or more, such as rent, and flag stopped ones."""
    return payments.find_recurring_payments(Dataset(spark, data_dir).ledger())


def match_internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each debit to a known entity with the payee's corresponding credit, if any."""
    dataset = Dataset(spark, data_dir)
    return payments.match_internal_transfers(dataset.ledger(), dataset.master())


def find_circular_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment cycles among three entities within a month."""
    dataset = Dataset(spark, data_dir)
    return payment_network.find_circular_payments(dataset.ledger(), dataset.master())


def entity_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into the connected components of the payment graph."""
    dataset = Dataset(spark, data_dir)
    return payment_network.find_entity_payment_groups(
        dataset.ledger(), dataset.master()
    )


def trace_payment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities reachable from the entity with the most payees, with minimum hop counts."""
    dataset = Dataset(spark, data_dir)
    return payment_network.trace_payment_reach(dataset.ledger(), dataset.master())


def learn_line_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent line is a debit, using only its text."""
    lines = Dataset(spark, data_dir).read(LEDGER_LINES)
    return line_direction.predict_line_direction(lines, TRAIN_CUTOFF_DATE)


def suggest_missing_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely counterparty for each line that is recent or has no counterparty name."""
    ledger = Dataset(spark, data_dir).ledger()
    return counterparty_suggestions.suggest_missing_counterparty(
        ledger, TRAIN_CUTOFF_DATE
    )
