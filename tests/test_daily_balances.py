"""Tests for daily balances on synthetic ledgers: edge cases, shuffles and skew handling."""

import re
from datetime import date
from decimal import Decimal

import pytest

from saldoflow import schemas
from saldoflow.analytics import account_activity
from saldoflow.model import Ledger
from saldoflow.scaling.scratch import materialize
from saldoflow.sources.dataset import Dataset
from tests.support import assert_same_rows, make_df, settings


def march_date(day):
    return day and date(2024, 3, day)


def get_account_shuffle_keys(balances):
    """Execute the query and return the partition keys of each shuffle by account."""
    with settings(
        balances.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        balances.collect()
    plan = (
        balances._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = re.findall(r"Exchange hashpartitioning\((account_no.*?)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_unskewed_accounts_are_shuffled_by_account_once(spark, sample_dir):
    balances = account_activity.daily_account_balances(
        Dataset(spark, sample_dir).ledger()
    )
    assert get_account_shuffle_keys(balances) == [schemas.ACCOUNT_KEY]


@pytest.mark.parametrize("account", ["'A'", "string(NULL)"])
def test_skewed_account_is_preaggregated_by_day_before_account_shuffle(spark, account):
    statement_keys = spark.range(2000).selectExpr("string(id) AS statement_no")
    period_exprs = "DATE'2024-03-01' AS date_from", "DATE'2024-03-31' AS date_to"
    line_exprs = (
        "1L AS line_no",
        "DATE'2024-03-02' AS op_date",
        "1.0 AS amount",
        "1.0 AS balance_after",
    )
    statements = statement_keys.selectExpr(
        "*", f"{account} AS account_no", "'PLN' AS currency", *period_exprs
    )
    lines = statement_keys.selectExpr("*", *line_exprs)
    # Materialize first so the query plan references columns instead of folded constants.
    ledger = Ledger(materialize(statements, "statements"), materialize(lines, "lines"))
    balances = account_activity.daily_account_balances(ledger)
    assert get_account_shuffle_keys(balances) == [
        schemas.ACCOUNT_KEY,
        [*schemas.ACCOUNT_KEY, "op_date"],
    ]
    assert [row[2:] for row in balances.collect()] == [(march_date(2), 2000, 2000, 1)]


@pytest.mark.parametrize("crowded_days", [0, 20, 1000], ids=["all", "one", "none"])
def test_edge_case_balances_are_independent_of_skew_threshold(
    spark, monkeypatch, crowded_days
):
    monkeypatch.setattr(account_activity, "CROWDED_DAYS", crowded_days)
    headers = [
        ("a", "A", 9),
        ("B", "A", 9),
        ("c", "A", 8),
        ("d", "A", None),
        (None, "A", 9),
    ]
    headers += [("twice", None, 2), ("twice", None, 2), ("empty", "E", 2)]
    entries = [
        ("a", 1, 1, 10),
        ("a", 2, 1, 11),
        ("B", 9, 1, 12),
        ("c", 9, 1, 13),
        ("d", 9, 1, 14),
    ]
    entries += [("d", 10, 3, 15), ("a", 3, None, 16), ("twice", 1, 2, 17)]
    entries += [(None, 1, 4, 18), ("unknown", 1, 4, 19)]
    one = Decimal(1)
    statements = [
        (
            statement_no,
            account,
            one,
            one,
            "PLN",
            march_date(9),
            march_date(1),
            march_date(end_day),
        )
        for statement_no, account, end_day in headers
    ]
    lines = [
        (statement_no, line_no, march_date(day), one, Decimal(balance), None, None)
        for statement_no, line_no, day, balance in entries
    ]
    tables = (schemas.LEDGER_STATEMENTS, statements), (schemas.LEDGER_LINES, lines)
    ledger = Ledger(*(make_df(spark, *table) for table in tables))
    daily_rows = [
        ("A", 1, 5, 5, 11),
        ("A", 2, 0, 0, 11),
        ("A", 3, 1, 1, 15),
        (None, 2, 2, 2, 17),
    ]
    expected = [
        (account, "PLN", march_date(day), *metrics)
        for account, day, *metrics in daily_rows
    ]
    assert_same_rows(account_activity.daily_account_balances(ledger), expected)
