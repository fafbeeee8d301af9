"""Detect duplicate and recurring payments, and reconcile transfers between entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.analytics.counterparties import with_name_key
from saldoflow.functions.keys import has_name, name_key
from saldoflow.model import Ledger, MasterData
from saldoflow.operators.reports import attach_account, attach_owner
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import ACCOUNT_KEY, LEDGER_LINES, LINE_KEY, MONEY_TOTAL

_DATE_ORDER = ["op_date", *LINE_KEY]


def find_duplicate_payments(ledger: Ledger, within_days: int = 3) -> DataFrame:
    """Find debits with the same account, amount, payee and description as a recent debit."""
    duplicate_key = [*ACCOUNT_KEY, "amount", "name_key", "description"]
    debits = with_name_key(attach_account(ledger).filter("amount < 0")).select(
        *duplicate_key, *_DATE_ORDER
    )
    return (
        prefix_scan(
            materialize(debits, "debits"),
            duplicate_key,
            _DATE_ORDER,
            previous=_DATE_ORDER,
        )
        .selectExpr(
            *LINE_KEY,
            "account_no",
            "amount",
            "previous_statement_no",
            "previous_line_no",
            "datediff(op_date, previous_op_date) AS days_apart",
        )
        .filter(F.col("days_apart") <= within_days)
    )


def find_recurring_payments(ledger: Ledger, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which an account paid the same payee the same amount.

    A run is `lapsed` if the account has activity in or after the second month following its end.
    Lines are pre-aggregated by month, so each window partition has at most one row per month.
    """
    payment_key = [*ACCOUNT_KEY, "name_key", "amount"]
    lines = attach_account(ledger).withColumn("month", F.trunc("op_date", "month"))
    monthly = (
        with_name_key(lines.filter("amount < 0")).groupBy(*payment_key, "month").count()
    )
    row_num = F.row_number().over(Window.partitionBy(payment_key).orderBy("month"))
    series = (
        monthly.withColumn("series", F.add_months("month", -row_num))
        .groupBy(*payment_key, "series")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("count").alias("line_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("series")
    )

    last_op_dates = ledger.lines.groupBy("statement_no").agg(
        F.max("op_date").alias("op_date")
    )
    by_account = attach_account(Ledger(ledger.statements, last_op_dates)).groupBy(
        ACCOUNT_KEY
    )
    return skew_safe_join(
        series, by_account.agg(F.max("op_date").alias("last_used")), ACCOUNT_KEY
    ).selectExpr(
        *series.columns,
        f"CAST(amount * line_count AS {MONEY_TOTAL}) AS total_paid",
        "last_used >= add_months(last_month, 2) AS lapsed",
    )


def find_inter_entity_lines(ledger: Ledger, master: MasterData) -> DataFrame:
    """Return lines with a known account owner whose counterparty matches an entity name.

    `named_id` is the matched entity, or null if the name is ambiguous. Names are matched first, so
    only the small set of matching lines is joined to statements.
    """
    entity_names = (
        master.entities.filter(has_name("entity_name"))
        .groupBy(name_key("entity_name").alias("name_key"))
        .agg(F.when(F.count("*") == 1, F.min("entity_id")).alias("named_id"))
    )
    lines = with_name_key(ledger.lines.select(LEDGER_LINES.columns))
    matched_lines = skew_safe_join(lines, entity_names, ["name_key"])
    return skew_safe_join(
        matched_lines, attach_owner(ledger.statements, master), ["statement_no"]
    )


def match_internal_transfers(
    ledger: Ledger, master: MasterData, within_days: int = 2
) -> DataFrame:
    """For each debit to a known entity, count the payee's matching credits and return the earliest.

    Credits are pre-aggregated for each possible send date to avoid a many-to-many join with debits.
    Credits on the debit's own account are excluded, so keeping the earliest credit from each of the
    first two accounts is enough to provide a fallback.
    """
    transfer_key = ["payer_name", "payee_id", "currency", "amount", "sent_on"]
    lines = materialize(
        find_inter_entity_lines(ledger, master).select(
            *_DATE_ORDER,
            *ACCOUNT_KEY,
            "amount",
            "entity_id",
            "entity_name",
            "name_key",
            "named_id",
        ),
        "entity-lines",
    )
    debits = lines.filter("amount < 0 AND named_id IS NOT NULL").withColumns(
        {
            "payer_name": name_key("entity_name"),
            "payee_id": F.col("named_id"),
            "sent_on": F.col("op_date"),
        }
    )
    credits_by_account = (
        lines.filter("amount > 0")
        .selectExpr(
            "name_key AS payer_name",
            "entity_id AS payee_id",
            "-amount AS amount",
            f"explode(sequence(date_sub(op_date, {within_days}), op_date)) AS sent_on",
            *ACCOUNT_KEY,
            *_DATE_ORDER,
        )
        .groupBy(*transfer_key, "account_no")
        .agg(
            F.count("*").alias("credits"),
            F.min(F.struct(*_DATE_ORDER, "account_no")).alias("first"),
        )
    )
    earliest_credits = (
        credits_by_account.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(transfer_key).orderBy("first")),
        )
        .filter("rank <= 2")
        .groupBy(transfer_key)
        .agg(F.min("first").alias("leader"), F.max("first").alias("runner_up"))
    )
    credit_counts = credits_by_account.groupBy(transfer_key).agg(
        F.sum("credits").alias("all_credits")
    )

    candidates = skew_safe_join(
        debits, credit_counts.join(earliest_credits, transfer_key), transfer_key, "left"
    )
    first_credit_expr = """CASE WHEN leader.account_no != account_no THEN leader
                              WHEN runner_up.account_no != account_no THEN runner_up END"""
    return (
        skew_safe_join(
            candidates, credits_by_account, [*transfer_key, "account_no"], "left"
        )
        .withColumn("credit", F.expr(first_credit_expr))
        .selectExpr(
            *LINE_KEY,
            "entity_id AS payer_id",
            "payee_id",
            "amount",
            "coalesce(all_credits, 0) - coalesce(credits, 0) AS candidate_count",
            "credit.statement_no AS credit_statement_no",
            "credit.line_no AS credit_line_no",
            "datediff(credit.op_date, sent_on) AS days_later",
        )
    )
