"""Reports on intake errors and the resubmission of rejected statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.check_digits import account_status
from saldoflow.functions.keys import normalize_key_columns
from saldoflow.functions.totals import nulls_to_zero
from saldoflow.scaling.combine import skew_safe_join


def summarize_error_log(events: DataFrame, details: DataFrame) -> DataFrame:
    """Count events, hosts and details per month and message, and find the most frequent detail."""
    group_cols = ["log_month", "message"]
    events = events.withColumn(
        "log_month", F.trunc(F.col("logged_at").cast("date"), "month")
    )
    event_stats = events.groupBy(group_cols).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("host_name").alias("host_count"),
        F.max("logged_at").alias("last_logged_at"),
    )
    detail_stats = (
        skew_safe_join(details.select("event_id", "detail"), events, ["event_id"])
        .groupBy(*group_cols, "detail")
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("detail_count"),
            F.count("*").alias("distinct_details"),
            F.min_by("detail", F.struct(-F.col("count"), "detail")).alias("top_detail"),
        )
    )
    return event_stats.join(detail_stats, group_cols, "left").select(
        *group_cols,
        "event_count",
        "host_count",
        *nulls_to_zero("detail_count", "distinct_details"),
        "top_detail",
        "last_logged_at",
    )


def track_resubmissions(headers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return attempt counts and the first later acceptance for each rejected statement number."""
    statement_keys = headers.select(
        "delivery_id", *normalize_key_columns("statement_no")
    ).distinct()
    attempts = skew_safe_join(statement_keys, verdicts, ["delivery_id"]).select(
        "statement_no",
        F.isnotnull("failed_rule").alias("is_rejected"),
        F.struct("received_at", "delivery_id", "failed_rule").alias("attempt"),
    )
    rejected = (
        attempts.groupBy("statement_no")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("is_rejected").alias("rejected_attempts"),
            F.expr("min(attempt) FILTER (WHERE is_rejected) AS first_rejected"),
        )
        .filter("rejected_attempts > 0")
    )
    return (
        skew_safe_join(attempts, rejected, ["statement_no"])
        .groupBy(rejected.columns)
        .agg(
            F.expr(
                "min(attempt) FILTER (WHERE NOT is_rejected AND attempt > first_rejected)"
            ).alias("accepted")
        )
        .selectExpr(
            "statement_no",
            "attempts",
            "rejected_attempts",
            "first_rejected.received_at AS first_rejected_at",
            "first_rejected.failed_rule AS first_failed_rule",
            "accepted.delivery_id AS accepted_delivery_id",
            "accepted.received_at AS accepted_at",
        )
    )


def validate_account_check_digits(accounts: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate the check digits of every registered or delivered account number.

    This distinguishes mistyped numbers from valid ones that are not registered.
    """
    registered = accounts.select("account_no", F.lit(True).alias("registered"))
    delivered = headers.select(
        *normalize_key_columns("account_no"), F.lit(False).alias("registered")
    )
    return (
        registered.unionByName(delivered)
        .groupBy("account_no")
        .agg(
            account_status(F.col("account_no")).alias("status"),
            F.bool_or("registered").alias("registered"),
            F.count_if(~F.col("registered")).alias("header_count"),
        )
    )
