"""Streaming queries over statements and statement lines.

No watermark is set, because late rows must always be counted. Aggregations are partially computed
before the shuffle and keep one small state row per key, regardless of how many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldoflow.functions import totals
from saldoflow.functions.keys import normalize_key_columns
from saldoflow.functions.parsing import parse_amount
from saldoflow.model import MasterData
from saldoflow.operators.rules import enrich_headers
from saldoflow.operators.validation import HEADER_ROW_RULES
from saldoflow.scaling.combine import union_all
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import (
    ACCOUNT_KEY,
    MONEY,
    MONEY_TOTAL,
    RAW_HEADERS,
    STAGED_STATEMENT_KEY,
    Table,
)
from saldoflow.sources.warehouse import WriteBatch, Warehouse
from saldoflow.streaming.sink import KeyedTable, start_stream

RUNNING_TOTALS = KeyedTable(
    Table.of(
        "running_totals",
        delivery_id="bigint",
        statement_no="string",
        line_count="bigint",
        unreadable_amounts="bigint",
        debit_total=MONEY_TOTAL,
        credit_total=MONEY_TOTAL,
    ),
    STAGED_STATEMENT_KEY,
)
LATEST_BALANCES = KeyedTable(
    Table.of(
        "latest_balances",
        account_no="string",
        currency="string",
        statement_no="string",
        date_to="date",
        closing_balance=MONEY,
        statement_count="bigint",
    ),
    ACCOUNT_KEY,
)
PASSED_HEADERS = Table.of("passed_headers", **RAW_HEADERS.types, entity_id="string")
QUARANTINED_HEADERS = Table.of(
    "quarantined_headers", **PASSED_HEADERS.types, failed_rule="int"
)


def stream_control_totals(
    raw_lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate staged lines per statement and upsert the totals into `RUNNING_TOTALS`."""
    amount = parse_amount(F.col("amount")).alias("amount")
    totals_df = (
        raw_lines.select("delivery_id", *normalize_key_columns("statement_no"), amount)
        .groupBy(STAGED_STATEMENT_KEY)
        .agg(
            totals.line_count(),
            F.count_if(F.isnull("amount")).alias("unreadable_amounts"),
            totals.debit_total(),
            totals.credit_total(),
        )
    )
    return start_stream(
        "control-totals", totals_df, warehouse, RUNNING_TOTALS.upsert, every
    )


def stream_latest_balances(
    statements: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each account's latest closing balance into `LATEST_BALANCES`."""
    latest_statement = F.max(
        F.struct("date_to", "created_date", "statement_no", "closing_balance")
    )
    balances_df = (
        statements.groupBy(ACCOUNT_KEY)
        .agg(latest_statement.alias("newest"), F.count("*").alias("statement_count"))
        .select(*ACCOUNT_KEY, "newest.*", "statement_count")
    )
    return start_stream(
        "latest-balances", balances_df, warehouse, LATEST_BALANCES.upsert, every
    )


def stream_header_checks(
    raw_headers: DataFrame,
    warehouse: Warehouse,
    deliveries: DataFrame,
    master: MasterData,
    every: str | None = None,
) -> StreamingQuery:
    """Validate incoming headers against rules 3 to 7 and store each as passed or quarantined."""
    rule_violations = [
        F.when(F.expr(rule.broken), rule.number) for rule in HEADER_ROW_RULES
    ]
    failed_rule = F.coalesce(*rule_violations)

    def route_headers(batch: WriteBatch, headers_df: DataFrame) -> None:
        enriched_df = enrich_headers(headers_df, deliveries, master)
        checked_df = materialize(
            enriched_df.withColumn("failed_rule", failed_rule), "checked-headers"
        )
        batch.append_all(
            {
                PASSED_HEADERS: checked_df.filter("failed_rule IS NULL"),
                QUARANTINED_HEADERS: checked_df.filter("failed_rule IS NOT NULL"),
            }
        )

    return start_stream("header-checks", raw_headers, warehouse, route_headers, every)


def read_routed_headers(warehouse: Warehouse) -> DataFrame:
    """Return all headers stored by `stream_header_checks`, labeled with their `route`."""
    header_dfs = warehouse.read_together(PASSED_HEADERS, QUARANTINED_HEADERS)
    routes = ("passed", "quarantine")
    return union_all(
        df.withColumn("route", F.lit(route)) for df, route in zip(header_dfs, routes)
    )
