"""Tests for recipient detail extraction. All names, account numbers and tax IDs are fictitious."""

import pytest

from saldoflow.analytics.recipients import derive_recipient_details
from saldoflow.plans import validation
from saldoflow.schemas import RAW_LINES
from tests.support import connect_duckdb, make_df, uses_plan

CASES = {
    "Transakcja kartą Żuk Bór & Syn \x01": {
        "payment_kind": "card_payment",
        "recipient_name": "Żuk Bór & Syn",
    },
    "Zapłata za towar wg 91268 dla Łoś i Wspólnicy\nciąg dalszy": {
        "payment_kind": "purchase",
        "recipient_name": "Łoś i Wspólnicy",
        "order_no": "91268",
    },
    "Wpłata od XYZ Sp. z o.o.": {
        "payment_kind": "incoming_payment",
        "recipient_name": "XYZ Sp. z o.o.",
        "legal_form": "sp. z o.o.",
    },
    "PRZELEW na rzecz Sowa S.A. NIP 123-456-78-90 PL00 1111 2222 3333 4444 5555 6666": {
        "payment_kind": "transfer",
        "recipient_name": "Sowa S.A.",
        "legal_form": "s.a.",
        "recipient_tax_id": "1234567890",
        "recipient_account": "PL00111122223333444455556666",
    },
    "Należność za FS/94186/01/2024 umowa K5339 📦": {
        "payment_kind": "sales_invoice",
        "invoice_no": "FS/94186/01/2024",
        "agreement_no": "K5339",
    },
    "Czynsz za lokal 01/2024\xa0netto": {
        "payment_kind": "rent",
        "billing_period": "2024-01",
    },
    "Odsetki od salda za 12/2023": {
        "payment_kind": "interest",
        "billing_period": "2023-12",
    },
    "Energia, licznik 26177": {"payment_kind": "utilities", "meter_no": "26177"},
    "x " * 3000 + "umowa nr 7/A": {"payment_kind": "other", "agreement_no": "7/A"},
    "": {"payment_kind": "other"},
}


def derive_details_from_texts(spark, texts):
    lines = [
        (1, "a", "1", "", "", "", counterparty, description)
        for counterparty, description in texts
    ]
    return derive_recipient_details(make_df(spark, RAW_LINES, lines))


def test_extracts_details_from_descriptions(spark):
    details_df = derive_details_from_texts(
        spark, [(None, description) for description in CASES]
    )
    actual = {}
    for row in details_df.drop(
        "delivery_id", "statement_no", "line_no", "name_source"
    ).collect():
        values = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        actual[values.pop("description")] = values
    assert actual == CASES


@pytest.mark.parametrize(
    ("counterparty", "description", "expected"),
    [
        ("Other", "Transakcja kartą Sowa", ("Sowa", "description")),
        (" Sowa  s.c. ", "Zwrot nadpłaty 1", ("Sowa s.c.", "counterparty")),
        ("  ", None, (None, None)),
    ],
)
def test_recipient_name_falls_back_to_counterparty(
    spark, counterparty, description, expected
):
    row = derive_details_from_texts(spark, [(counterparty, description)]).first()
    assert (row.recipient_name, row.name_source) == expected


@uses_plan(validation.derive_recipient_details)
def test_returns_one_row_per_line(result, data_dir):
    assert len(result.collect()) == len(connect_duckdb(data_dir).view("raw_lines"))
