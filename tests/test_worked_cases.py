"""Tests on small synthetic inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from saldoflow import schemas
from saldoflow.analytics import (
    account_activity,
    amounts,
    intake_history,
    mentions,
    payments,
)
from saldoflow.model import Ledger, MasterData
from saldoflow.operators import promotion, rules
from saldoflow.operators.validation import validate_deliveries, validate_headers
from tests import examples
from tests.examples import (
    ACCOUNT,
    ENTITY,
    make_header,
    make_line,
    received_at_for,
    staged,
)
from tests.support import assert_same_rows, make_df


def date_in_2023(month_day):
    return date.fromisoformat(f"2023-{month_day}")


def make_ledger(spark, **lines_by_account):
    """Build a ledger with one statement per account, using the account as the statement number.

    Each input row is (month_day, amount, payee), optionally followed by a balance.
    """
    header_dates = date_in_2023("12-31"), date_in_2023("01-01"), date_in_2023("12-31")
    statements = [
        (account, account, Decimal(0), Decimal(0), "PLN", *header_dates)
        for account in lines_by_account
    ]
    lines = [
        (
            account,
            line_no,
            date_in_2023(month_day),
            Decimal(amount),
            Decimal(*balance),
            payee,
            "Payment",
        )
        for account, rows in lines_by_account.items()
        for line_no, (month_day, amount, payee, *balance) in enumerate(rows, start=1)
    ]
    tables = (schemas.LEDGER_STATEMENTS, statements), (schemas.LEDGER_LINES, lines)
    return Ledger(*(make_df(spark, *table) for table in tables))


@pytest.fixture
def delivery(spark):
    """Return a staged delivery received on 12 April 2024."""
    headers = [
        ("a", "2024-03-01", ACCOUNT, "pln", "2024-02-01", "2024-02-01", "0", "0"),
        ("A ", "2024-03-01", ACCOUNT, "PLN", "2024-02-02", "1.2.2024", "0", "0"),
        ("B", "2024-01-31", ACCOUNT, "usd", "2024-02-01", "2024-02-29", "0", "0"),
        ("C", "2024-02-01", ACCOUNT, "USD", "2024-02-01", "2024-04-11", "0", "0"),
        ("D", "20240412", ACCOUNT, None, "never", "2024-02-29", "0", "0"),
    ]
    return staged(spark, {1: (headers, [])})


def test_duplicate_statement_check_ignores_case_and_padding(delivery):
    assert_same_rows(rules.check_unique_statement(delivery.headers), [(1, "A", 2)])


def test_period_check_allows_single_day_and_rejects_reversed_dates(delivery):
    assert_same_rows(
        rules.check_period_order(delivery.headers), [(1, "A", "2024-02-02", "1.2.2024")]
    )


def test_created_date_must_be_on_or_after_period_start(delivery):
    expected = [(1, "B", "2024-01-31", "2024-02-01")]
    assert_same_rows(rules.check_created_date(delivery.headers), expected)


def test_future_date_check_allows_previous_day_and_rejects_received_date(delivery):
    expected = [(1, "D", "20240412", "never", "2024-02-29", date(2024, 4, 12))]
    assert_same_rows(
        rules.check_no_future_dates(delivery.headers, delivery.deliveries), expected
    )


def test_each_unknown_currency_is_reported_once(spark, delivery):
    unknown_currencies = rules.check_currency(
        delivery.headers, examples.master(spark).currencies
    )
    assert_same_rows(unknown_currencies, [(1, "USD", 2), (1, "", 1)])


def test_every_header_rule_reports_violation_details_and_counts(spark, delivery):
    deliveries = staged(spark, {1: ([], []), 2: ([], [])}).deliveries
    future_date_detail = (
        'created_date "20240412", date_from "never", date_to "2024-02-29"'
    )
    expected = [
        (2, 1, "", 'delivery_id "2"', 1),
        (1, 2, "A", 'statement_no "A", header_count "2"', 1),
        (1, 3, "A", 'statement_no "A", date_from "2024-02-02", date_to "1.2.2024"', 1),
        (
            1,
            4,
            "B",
            'statement_no "B", created_date "2024-01-31", date_from "2024-02-01"',
            1,
        ),
        (1, 5, "D", f'statement_no "D", {future_date_detail}', 1),
        (1, 6, "USD", 'currency "USD"', 1),
        (1, 6, "", 'currency ""', 1),
        (1, 7, ACCOUNT, f'account_no "{ACCOUNT}"', 1),
    ]
    master = examples.master(spark, accounts=["PL00"])
    assert_same_rows(validate_headers(deliveries, delivery.headers, master), expected)


def test_internal_transfer_matches_credit_within_two_days_after_debit(spark):
    names = {"0001": "Alfa", "0002": "Beta"}
    entities = [
        (entity_id, name, *list(ENTITY.values())[2:])
        for entity_id, name in names.items()
    ]
    accounts = make_df(spark, schemas.ACCOUNTS, [("A", "0001"), ("B", "0002")])
    master = MasterData(make_df(spark, schemas.ENTITIES, entities), accounts, None)
    ledger = make_ledger(
        spark,
        A=[("03-10", -50, " BETA"), ("03-20", -70, "Beta"), ("03-10", -50, "Gamma")],
        B=[
            (month_day, 50, "alfa")
            for month_day in ("03-09", "03-12", "03-11", "03-13")
        ],
    )
    expected = [
        ("A", 1, "0001", "0002", -50, 2, "B", 3, 1),
        ("A", 2, "0001", "0002", -70, 0, None, None, None),
    ]
    assert_same_rows(payments.match_internal_transfers(ledger, master), expected)


def test_flags_amounts_beyond_fifty_median_absolute_deviations(spark):
    # These 21 absolute amounts have a median of 11 and a MAD of 5, so the threshold is 261.
    ledger = make_ledger(
        spark,
        A=[("03-01", -abs_amount, None) for abs_amount in [*range(1, 20), 261, 262]],
    )
    assert_same_rows(
        amounts.flag_unusual_amounts(ledger), [("A", 21, "A", -262, 11, 5)]
    )


def test_quantiles_preserve_precision_of_thirteen_digit_amounts(spark):
    amounts_by_rank = {
        rank: 9 * 10**12 + Decimal(rank) / 10_000 for rank in range(1, 101)
    }
    ledger = make_ledger(
        spark, A=[("03-01", amount, None) for amount in amounts_by_rank.values()]
    )
    expected = [
        ("PLN", "credit", rank, 100, amounts_by_rank[rank]) for rank in (50, 90, 99)
    ]
    assert_same_rows(amounts.approx_amount_quantiles(ledger), expected)


def test_daily_closing_balance_is_forward_filled(spark):
    ledger = make_ledger(
        spark, A=[("02-27", 5, None, 5), ("02-27", -2, None, 3), ("03-01", 4, None, 7)]
    )
    days = [("02-27", 2, 3, 3), ("02-28", 0, 0, 3), ("03-01", 1, 4, 7)]
    expected = [
        ("A", "PLN", date_in_2023(month_day), *metrics) for month_day, *metrics in days
    ]
    assert_same_rows(account_activity.daily_account_balances(ledger), expected)


def test_missed_month_ends_recurring_payment_series(spark):
    rent = [(f"{month:02}-28", -9, "Dom ") for month in (1, 2, 3, 5, 6, 8, 9, 10)]
    ledger = make_ledger(
        spark, A=[*rent, ("02-01", -9, "DOM"), ("04-01", -8, "Dom"), ("11-30", 1, None)]
    )
    series = [
        (date_in_2023("01-01"), date_in_2023("03-01"), 3, 4, -36, True),
        (date_in_2023("08-01"), date_in_2023("10-01"), 3, 3, -27, False),
    ]
    expected = [("A", "PLN", "dom", -9, *metrics) for metrics in series]
    assert_same_rows(payments.find_recurring_payments(ledger), expected)


def diff_against_ledger(spark, deliveries, ledger):
    checked_statements = promotion.check_statements(
        deliveries, validate_deliveries(deliveries, examples.master(spark))
    )
    return promotion.diff_resent_statements(
        checked_statements, deliveries.lines, ledger
    )


def make_stored_statement(spark, line_count):
    """Build a ledger containing statement A, with lines matching `examples.make_line` defaults."""
    lines = spark.range(1, line_count + 1).selectExpr(
        "'A' AS statement_no",
        "id AS line_no",
        "date '2024-02-10' AS op_date",
        *(
            f"CAST({value} AS {schemas.MONEY}) AS {name}"
            for name, value in (("amount", 10), ("balance_after", 0))
        ),
        "'Payee' AS counterparty",
        "'Payment' AS description",
    )
    return Ledger(make_ledger(spark, A=[]).statements, lines)


def test_resent_statement_diff_reports_changed_removed_and_added_lines(spark):
    resent_lines = [
        make_line("A", 1, amount="10,00"),
        make_line("A", 2, amount="11"),
        make_line("A", 4),
    ]
    changes = diff_against_ledger(
        spark,
        staged(spark, {1: ([make_header("a")], resent_lines)}),
        make_stored_statement(spark, 3),
    )
    expected = [
        (2, "changed", 10, 11),
        (3, "removed", 10, None),
        (4, "added", None, 10),
    ]
    assert_same_rows(changes, [(1, "A", *change) for change in expected])


def test_large_statement_is_diffed_against_every_resend(spark):
    deliveries = staged(
        spark, {n: ([make_header("A")], [make_line("A", n)]) for n in range(1, 31)}
    )
    changes = diff_against_ledger(
        spark, deliveries, make_stored_statement(spark, 30_000)
    )
    counts = changes.groupBy("delivery_id", "change").count()
    assert_same_rows(counts, [(n, "removed", 29_999) for n in range(1, 31)])


def test_rejected_statement_is_resolved_only_by_later_acceptance(spark):
    def make_valid_delivery(statement_no):
        return [make_header(statement_no)], [make_line(statement_no)]

    headers_only = [make_header("A"), make_header("B")], []
    deliveries = staged(
        spark,
        {
            1: make_valid_delivery("B"),
            2: headers_only,
            3: make_valid_delivery("a"),
            4: make_valid_delivery("A"),
        },
    )
    validation_results = validate_deliveries(deliveries, examples.master(spark))
    expected = [
        ("A", 3, 1, received_at_for(2), 8, 3, received_at_for(3)),
        ("B", 2, 1, received_at_for(2), 8, None, None),
    ]
    assert_same_rows(
        intake_history.track_resubmissions(deliveries.headers, validation_results),
        expected,
    )


def test_extracts_mentions_and_ignores_near_matches(spark):
    account_digits = ACCOUNT[2:]
    spaced_account = "61 1090 1014 0000 0712 1981 2874"
    mentions_by_text = {
        "FV/12/2024 za 03/2024 i k77; NA RZECZ  Żółw S.A. ;kartĄ ": {
            "document": ["FV/12/2024", "K77"],
            "period": ["2024-03-01"],
            "name": ["Żółw S.A.", ""],
        },
        f"pl{account_digits}, {spaced_account} nip: PL123-456-78-90": {
            "account": [ACCOUNT, ACCOUNT],
            "tax_id": ["1234567890"],
        },
        f"{account_digits}0 x{account_digits} NIP 12345678901 13/2024 01/02/2024 01/2024a OK7 Jodla x": {},
        None: {},
    }
    rows = [
        (1, "a ", str(line_no), text) for line_no, text in enumerate(mentions_by_text)
    ]
    expected = [
        (1, "A", str(line_no), kind, mention_no, value)
        for line_no, values_by_kind in enumerate(mentions_by_text.values())
        for kind, values in values_by_kind.items()
        for mention_no, value in enumerate(values, start=1)
    ]
    assert_same_rows(
        mentions.extract_mentions(make_df(spark, schemas.RAW_DESCRIPTIONS, rows)),
        expected,
    )
