"""Test data for a fictional company with one account, and builders for its statement rows."""

from datetime import datetime

from saldoflow import schemas
from saldoflow.model import MasterData, StagedData
from tests.support import make_file_content, make_df

ACCOUNT = "PL61109010140000071219812874"
ENTITY = {
    "entity_id": "0001",
    "entity_name": "firma XXX",
    "tax_office": "026",
    "tax_id": "1234567890",
    "registry_id": "012345678",
    "country": "Polska",
    "province": "Mazowieckie",
    "county": "warszawski",
    "municipality": "Warszawa",
    "street": "Marszalkowska",
    "house_no": "100",
    "unit_no": "12A",
    "city": "Warszawa",
    "postcode": "00-001",
    "post_office": "Warszawa",
}


def master(spark, accounts=(ACCOUNT,), **entity_overrides):
    return MasterData(
        make_df(
            spark, schemas.ENTITIES, [tuple({**ENTITY, **entity_overrides}.values())]
        ),
        make_df(spark, schemas.ACCOUNTS, [(account, "0001") for account in accounts]),
        make_df(spark, schemas.CURRENCIES, [("Złoty", "PLN", "zł")]),
    )


def make_header(statement_no, account=ACCOUNT, closing="0"):
    """Return a valid raw header row for February 2024."""
    return (
        statement_no,
        "2024-03-01",
        account,
        "PLN",
        "2024-02-01",
        "2024-02-29",
        "0",
        closing,
    )


def make_line(
    statement_no, line_no=1, amount="10", op_date="2024-02-10", counterparty="Payee"
):
    return (statement_no, str(line_no), op_date, amount, "0", counterparty, "Payment")


def received_at_for(delivery_id):
    """Return an arrival timestamp that increases with the delivery id."""
    return datetime(2024, 4, 12, 8, delivery_id)


def staged(spark, deliveries):
    """Build `StagedData` from a mapping of delivery id to (header rows, line rows)."""

    def flatten_rows(file_index):
        return [
            (delivery_id, *row)
            for delivery_id, files in deliveries.items()
            for row in files[file_index]
        ]

    return StagedData(
        make_df(
            spark,
            schemas.DELIVERIES,
            [
                (delivery_id, received_at_for(delivery_id), "u", "h")
                for delivery_id in deliveries
            ],
        ),
        make_df(spark, schemas.RAW_HEADERS, flatten_rows(0)),
        make_df(spark, schemas.RAW_LINES, flatten_rows(1)),
    )


def make_inbox(spark, deliveries):
    """Build inbox files from the same input as `staged`. A file whose rows are `None` is omitted."""
    files = [
        (
            delivery_id,
            layout.kind,
            received_at_for(delivery_id),
            "u",
            "h",
            make_file_content(layout, rows),
        )
        for delivery_id, rows_per_file in deliveries.items()
        for layout, rows in zip(schemas.FILE_LAYOUTS, rows_per_file)
        if rows is not None
    ]
    return make_df(spark, schemas.INBOX_FILES, files)
