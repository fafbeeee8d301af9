"""Account activity metrics over time.

Lines are pre-aggregated per statement before the join to statements, so even the largest statement
contributes only a few rows to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.model import Ledger, MasterData
from saldoflow.operators.reports import attach_owner, control_totals
from saldoflow.schemas import ACCOUNT_KEY

MIN_TREND_MONTHS = 3
ZERO_TOLERANCE = 1e-6

# Skew threshold: an account's statement periods only total over 100 years if many of them overlap.
CROWDED_DAYS = 36_525
# Caps the broadcast size. Any account past this limit holds less than 1/10,000 of all days.
MAX_SKEWED_ACCOUNTS = 10_000


def build_quarterly_account_extract(ledger: Ledger) -> DataFrame:
    """Aggregate audit totals by account, currency and the quarter of the statement end date."""
    statement_order = F.struct("date_to", "statement_no")
    return (
        control_totals(ledger)
        .groupBy(*ACCOUNT_KEY, F.trunc("date_to", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("statement_count"),
            F.min("date_from").alias("date_from"),
            F.max("date_to").alias("date_to"),
            F.min_by("opening_balance", statement_order).alias("opening_balance"),
            F.max_by("closing_balance", statement_order).alias("closing_balance"),
            F.sum("line_count").alias("line_count"),
            totals.sum_money("debit_total"),
            totals.sum_money("credit_total"),
        )
    )


def daily_account_balances(ledger: Ledger) -> DataFrame:
    """Return each account's reported end-of-day balance, forward-filling days with no lines."""
    statement_days = ledger.lines.groupBy("statement_no", "op_date").agg(
        totals.line_count(),
        totals.net_amount(),
        F.max_by("balance_after", "line_no").alias("balance"),
    )
    non_skewed, skewed = (
        statement_days.join(statements, "statement_no").select(
            *ACCOUNT_KEY,
            "op_date",
            "line_count",
            "net_amount",
            "balance",
            F.struct("date_to", "statement_no").alias("statement"),
        )
        for statements in _split_skewed_accounts(ledger.statements)
    )
    # Non-skewed accounts already have about one row per day, so the aggregation and window share
    # one shuffle. A skewed account would overload its task, so pre-aggregate it across many tasks.
    daily_rows = non_skewed.unionByName(_aggregate_daily_totals(skewed))
    active_days = _aggregate_daily_totals(daily_rows.repartition(*ACCOUNT_KEY))
    # With one row per day, each window partition is bounded by the account's date range.
    next_active_day = F.lead("op_date").over(
        Window.partitionBy(ACCOUNT_KEY).orderBy("op_date")
    )
    return (
        active_days.withColumn(
            "holds_until", F.coalesce(F.date_sub(next_active_day, 1), "op_date")
        )
        .withColumn("balance_date", F.explode(F.sequence("op_date", "holds_until")))
        .selectExpr(
            *ACCOUNT_KEY,
            "balance_date",
            "if(balance_date = op_date, line_count, 0) AS line_count",
            "if(balance_date = op_date, net_amount, 0) AS net_amount",
            "balance",
        )
    )


def _split_skewed_accounts(statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split statements into (non-skewed, skewed), where skewed accounts have many period overlaps.

    The split only affects how work is distributed, never the result.
    """
    account_hash = F.xxhash64(*ACCOUNT_KEY)
    period_days = F.greatest(F.datediff("date_to", "date_from") + 1, F.lit(1))
    skewed_keys = F.broadcast(
        statements.groupBy(account_hash.alias("account_hash"))
        .agg(F.sum(period_days).alias("days"))
        .filter(F.col("days") > CROWDED_DAYS)
        .orderBy(F.desc("days"), "account_hash")
        .limit(MAX_SKEWED_ACCOUNTS)
    )
    join_cond = account_hash == F.col("account_hash")
    return statements.join(skewed_keys, join_cond, "anti"), statements.join(
        skewed_keys, join_cond, "semi"
    )


def _aggregate_daily_totals(daily_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per account and day, taking the balance from the latest `statement`."""
    return daily_rows.groupBy(*ACCOUNT_KEY, "op_date").agg(
        F.sum("line_count").alias("line_count"),
        totals.sum_money("net_amount"),
        F.max_by("balance", "statement").alias("balance"),
        F.max("statement").alias("statement"),
    )


def turnover_rollup(ledger: Ledger, master: MasterData) -> DataFrame:
    """Sum debits and credits per currency by entity and month; `*` marks subtotals and totals."""
    statement_months = ledger.lines.groupBy("statement_no", _month()).agg(
        totals.line_count(), totals.debit_total(), totals.credit_total()
    )
    sum_exprs = [totals.sum_money("debit_total"), totals.sum_money("credit_total")]
    account_months = (
        statement_months.join(attach_owner(ledger.statements, master), "statement_no")
        .groupBy(*ACCOUNT_KEY, "entity_id", "month")
        .agg(F.sum("line_count").alias("line_count"), *sum_exprs)
        .withColumn("op_month", F.date_format("month", "yyyy-MM"))
    )
    grouping_sets = {
        "entity_month": ["entity_id", "op_month"],
        "entity": ["entity_id"],
        "month": ["op_month"],
        "total": [],
    }
    return (
        account_months.groupingSets(
            [["currency", *cols] for cols in grouping_sets.values()],
            "currency",
            "entity_id",
            "op_month",
        )
        .agg(
            F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("account_no").alias("account_count"),
            *sum_exprs,
        )
        .fillna("*", ["entity_id", "op_month"])
        .selectExpr("currency", "level", "* EXCEPT (currency, level)")
    )


def forecast_account_credits(ledger: Ledger) -> DataFrame:
    """Forecast each account's credits one month ahead using a least-squares linear trend.

    Months with no credits add nothing to either sum, and consecutive months have a closed-form
    mean and variance. The fit therefore needs no gap filling and is exact until the final division.
    """
    statement_months = ledger.lines.groupBy("statement_no", _month()).agg(
        totals.credit_total()
    )
    month_index = (F.year("month") * 12 + F.month("month")).cast("decimal(6,0)")
    trend_stats = (
        statement_months.join(ledger.statements, "statement_no")
        .groupBy(ACCOUNT_KEY)
        .agg(
            (F.max(month_index) - F.min(month_index) + 1)
            .cast("int")
            .alias("month_count"),
            (F.max(month_index) + F.min(month_index)).alias("twice_mean_month"),
            F.max("month").alias("last_month"),
            totals.sum_money("credit_total"),
            F.sum(month_index * F.col("credit_total"))
            .cast("decimal(34,4)")
            .alias("weighted_total"),
        )
        .filter(F.col("month_count") >= MIN_TREND_MONTHS)
    )
    n_months = F.col("month_count").cast("double")
    total = F.col("credit_total")
    twice_co_moment = 2 * F.col("weighted_total") - F.col("twice_mean_month") * total
    slope = 6 * twice_co_moment.cast("double") / (n_months**3 - n_months)
    forecast_numerator = total * (F.col("month_count") - 1) + 3 * twice_co_moment
    return trend_stats.select(
        *ACCOUNT_KEY,
        "month_count",
        _zero_if_negligible(slope).alias("slope"),
        F.add_months("last_month", 1).alias("forecast_month"),
        _zero_if_negligible(forecast_numerator / (n_months**2 - n_months)).alias(
            "forecast"
        ),
    )


def _month() -> Column:
    return F.trunc("op_date", "month").alias("month")


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
