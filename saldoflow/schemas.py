"""Explicit schemas for the delivered files and all tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(29,4)"


@dataclass(frozen=True)
class Table:
    """A table name and an ordered mapping of its columns to Spark SQL types."""

    name: str
    types: Mapping[str, str] = field(compare=False)

    @classmethod
    def of(cls, name: str, /, **types: str) -> Table:
        return cls(name, types)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


class FileField(NamedTuple):
    """A field of a delivered file: its source title, target column and width in characters."""

    title: str
    column: str
    width: int


@dataclass(frozen=True)
class FileLayout:
    """The ordered fields of one kind of delivered file."""

    kind: str
    fields: tuple[FileField, ...]

    @property
    def title_row(self) -> str:
        return "\t".join(file_field.title for file_field in self.fields)

    @property
    def staging_table(self) -> Table:
        """The file's staging table. All file fields are strings so invalid values still load."""
        string_columns = {file_field.column: "string" for file_field in self.fields}
        return Table.of(f"raw_{self.kind}", delivery_id="bigint", **string_columns)


# Field titles and widths of the two files that a bank sends.
HEADER_FILE = FileLayout(
    "headers",
    (
        FileField("numer", "statement_no", 20),
        FileField("data_utw", "created_date", 10),
        FileField("numer_rach", "account_no", 28),
        FileField("waluta_rach", "currency", 3),
        FileField("data_od", "date_from", 10),
        FileField("data_do", "date_to", 10),
        FileField("saldo_poc", "opening_balance", 20),
        FileField("saldo_kon", "closing_balance", 20),
    ),
)
LINE_FILE = FileLayout(
    "lines",
    (
        FileField("numer", "statement_no", 20),
        FileField("lp", "line_no", 20),
        FileField("data", "op_date", 10),
        FileField("kwota", "amount", 20),
        FileField("saldo_po", "balance_after", 20),
        FileField("nazwa_kontrahenta", "counterparty", 256),
        FileField("opis", "description", 256),
    ),
)
FILE_LAYOUTS = (HEADER_FILE, LINE_FILE)
FILE_KINDS = [layout.kind for layout in FILE_LAYOUTS]

FILE_KEY = ["delivery_id", "file_kind"]
RECEIPT_KEY = [*FILE_KEY, "lot"]
STAGED_STATEMENT_KEY = ["delivery_id", "statement_no"]
LINE_KEY = ["statement_no", "line_no"]
ACCOUNT_KEY = ["account_no", "currency"]

# Master data. All entity and account columns are required; widths are in characters.
_ENTITY_COLUMN_WIDTHS = {
    "entity_id": 4,
    "entity_name": 240,
    "tax_office": 3,
    "tax_id": 10,
    "registry_id": 9,
    "country": 40,
    "province": 40,
    "county": 40,
    "municipality": 40,
    "street": 40,
    "house_no": 10,
    "unit_no": 40,
    "city": 40,
    "postcode": 6,
    "post_office": 40,
}
MASTER_COLUMN_WIDTHS = {**_ENTITY_COLUMN_WIDTHS, "account_no": 28}
ENTITIES = Table("entities", dict.fromkeys(_ENTITY_COLUMN_WIDTHS, "string"))
ACCOUNTS = Table.of("accounts", account_no="string", entity_id="string")
MASTER_KEYS = {ENTITIES: "entity_id", ACCOUNTS: "account_no"}
CURRENCIES = Table.of(
    "currencies", currency_name="string", code="string", symbol="string"
)

# File ingestion.
_ARRIVAL_COLUMN_TYPES = dict(
    delivery_id="bigint",
    file_kind="string",
    arrived_at="timestamp_ntz",
    user_name="string",
    host_name="string",
)
INBOX_FILES = Table.of("inbox_files", **_ARRIVAL_COLUMN_TYPES, file_bytes="binary")
RECEIPTS = Table.of(
    "receipts", **_ARRIVAL_COLUMN_TYPES, lot="string", file_size="bigint"
)
CONSUMED_FILES = Table.of(
    "consumed_files", delivery_id="bigint", file_kind="string", lot="string"
)
MALFORMED_ROWS = Table.of(
    "malformed_rows",
    delivery_id="bigint",
    file_kind="string",
    lot="string",
    reason="string",
    column_name="string",
    raw_row="string",
)

# Staging.
DELIVERIES = Table.of(
    "deliveries",
    delivery_id="bigint",
    received_at="timestamp_ntz",
    user_name="string",
    host_name="string",
)
RAW_HEADERS = HEADER_FILE.staging_table
RAW_LINES = LINE_FILE.staging_table
RAW_DESCRIPTIONS = Table.of(
    "raw_descriptions",
    delivery_id="bigint",
    statement_no="string",
    line_no="string",
    description="string",
)
DELIVERY_VERDICTS = Table.of(
    "delivery_verdicts", delivery_id="bigint", run_no="int", failed_rule="int"
)

# The ledger as imported from upstream systems, and as stored here with each row's source
# delivery. Imported rows have nulls in the added columns.
LEDGER_STATEMENTS = Table.of(
    "ledger_statements",
    statement_no="string",
    account_no="string",
    opening_balance=MONEY,
    closing_balance=MONEY,
    currency="string",
    created_date="date",
    date_from="date",
    date_to="date",
)
LEDGER_LINES = Table.of(
    "ledger_lines",
    statement_no="string",
    line_no="bigint",
    op_date="date",
    amount=MONEY,
    balance_after=MONEY,
    counterparty="string",
    description="string",
)
STORED_STATEMENTS = Table.of(
    "statements",
    **LEDGER_STATEMENTS.types,
    delivery_id="bigint",
    received_at="timestamp_ntz",
    filing_purpose="int",
)
STORED_LINES = Table.of("lines", **LEDGER_LINES.types, delivery_id="bigint")
RETIRED_VERSIONS = Table.of(
    "retired_versions", statement_no="string", delivery_id="bigint"
)
STATEMENT_OUTCOMES = Table.of(
    "statement_outcomes",
    delivery_id="bigint",
    statement_no="string",
    outcome="string",
    line_count="bigint",
    net_amount=MONEY_TOTAL,
)

# The error log, also in imported and stored forms. `attempt` distinguishes the failures of a
# delivery that was resent or retried.
ERROR_EVENTS = Table.of(
    "error_events",
    event_id="bigint",
    message="string",
    logged_at="timestamp_ntz",
    user_name="string",
    host_name="string",
)
ERROR_DETAILS = Table.of("error_details", event_id="bigint", detail="string")
LOG_EVENTS = Table.of(
    "log_events",
    **ERROR_EVENTS.types,
    delivery_id="bigint",
    rule_no="int",
    stage="string",
    attempt="string",
)
LOG_DETAILS = Table.of("log_details", **ERROR_DETAILS.types, subject="string")

# Reports and documents.
REPORT_REQUESTS = Table.of(
    "report_requests",
    request_id="bigint",
    statement_no="string",
    return_mode="string",
    requested_at="timestamp_ntz",
)
HEADER_ANSWERS = Table.of(
    "header_answers",
    **dict.fromkeys(
        [*LEDGER_STATEMENTS.columns, "debit_total", "credit_total"], "string"
    ),
    line_count="bigint",
)
LINE_ANSWERS = Table(
    "line_answers",
    {**dict.fromkeys(LEDGER_LINES.columns, "string"), "line_no": "bigint"},
)
_PIECE_COLUMN_TYPES = dict(piece_no="bigint", section="string", line_no="bigint")
DOCUMENTS = Table.of(
    "documents",
    statement_no="string",
    **_PIECE_COLUMN_TYPES,
    leaf_text="string",
    xml="string",
)
DOCUMENT_ANSWERS = Table.of(
    "document_answers", statement_no="string", **_PIECE_COLUMN_TYPES, xml="string"
)
CORRECTIONS = Table("corrections", {**RETIRED_VERSIONS.types, **DOCUMENTS.types})
FILED_VERSIONS = Table("filed_versions", RETIRED_VERSIONS.types)

# Non-ledger tables that grow with every batch.
JOURNAL_TABLES = (
    CONSUMED_FILES,
    MALFORMED_ROWS,
    STATEMENT_OUTCOMES,
    LOG_EVENTS,
    LOG_DETAILS,
    FILED_VERSIONS,
    DELIVERY_VERDICTS,
    CORRECTIONS,
)
