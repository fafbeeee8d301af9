"""Outlier detection and quantiles for transaction amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.model import Ledger
from saldoflow.operators.reports import attach_account
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import ACCOUNT_KEY, LINE_KEY, MONEY


def flag_unusual_amounts(
    ledger: Ledger, mad_threshold: int = 50, min_lines: int = 20
) -> DataFrame:
    """Return lines far above the median absolute amount for their account, currency and sign.

    Distance is measured in median absolute deviations (MAD), which is robust to outliers.
    Both the median and the MAD are exact.
    """
    group_cols = [*ACCOUNT_KEY, "is_debit"]
    nonzero_lines = (
        attach_account(ledger)
        .filter("amount != 0")
        .withColumns({"is_debit": F.col("amount") < 0, "size": F.abs("amount")})
    )
    histogram = materialize(
        nonzero_lines.groupBy(*group_cols, "size").agg(totals.line_count()), "sizes"
    )
    medians = materialize(
        _compute_lower_medians(histogram, group_cols, ["size"], min_lines), "medians"
    )
    deviations = skew_safe_join(histogram, medians, group_cols).withColumn(
        "deviation", F.abs(F.col("size") - F.col("median_size")).cast(MONEY)
    )
    mad_stats = _compute_lower_medians(
        deviations, [*group_cols, "median_size"], ["deviation", "size"], min_lines
    )
    return (
        skew_safe_join(nonzero_lines, materialize(mad_stats, "yardsticks"), group_cols)
        .filter(
            F.col("size") - F.col("median_size")
            > mad_threshold * F.col("median_deviation")
        )
        .select(*LINE_KEY, "account_no", "amount", "median_size", "median_deviation")
    )


def _compute_lower_medians(
    histogram: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    min_lines: int,
) -> DataFrame:
    """Compute the lower median of `order_cols[0]` per group by rank.

    Avoids Spark's built-in exact median, which holds an entire group in a single buffer.
    """
    median_rank = "(total_line_count + 1) DIV 2"
    return (
        prefix_scan(histogram, group_cols, order_cols, sums=["line_count"])
        .filter(F.col("total_line_count") >= min_lines)
        .filter(
            f"running_line_count - line_count < {median_rank} AND {median_rank} <= running_line_count"
        )
        .select(*group_cols, F.col(order_cols[0]).alias(f"median_{order_cols[0]}"))
    )


def approx_amount_quantiles(
    ledger: Ledger, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles of the absolute amount per currency and direction.

    Ranks come from a histogram of the decimal amounts, because Spark's quantile sketch uses
    doubles, which lose precision on large amounts.
    """
    group_cols = ["currency", "direction"]
    histogram = (
        attach_account(ledger)
        .filter("amount != 0")
        .withColumn("direction", F.expr("if(amount < 0, 'debit', 'credit')"))
        .groupBy(*group_cols, F.abs("amount").alias("size"))
        .agg(F.count("*").alias("lines"))
    )
    rank = "greatest((total_lines * percentile + 99) DIV 100, 1)"
    return (
        prefix_scan(
            materialize(histogram, "sizes"), group_cols, ["size"], sums=["lines"]
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(f"{rank} BETWEEN running_lines - lines + 1 AND running_lines")
        .selectExpr(
            *group_cols,
            "percentile",
            "total_lines AS line_count",
            "size AS amount_estimate",
        )
    )
