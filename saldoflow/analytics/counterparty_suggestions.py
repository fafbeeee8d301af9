"""Suggest counterparties for ledger lines using a model trained on historical lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.keys import has_name, name_key
from saldoflow.model import Ledger
from saldoflow.operators.reports import attach_account
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.schemas import LINE_KEY


def suggest_missing_counterparty(ledger: Ledger, train_before: date) -> DataFrame:
    """Train on lines with a counterparty before `train_before` and suggest one for all other lines.

    Each feature predicts the name it co-occurred with most often. The suggestion comes from the
    line's highest-precision feature, smoothed by adding 1 to the denominator to down-weight rare
    features. `actual_key` is the line's true label, for evaluation only; it does not affect any
    suggestion.
    """
    lines = attach_account(ledger).withColumn("actual_key", name_key("counterparty"))
    is_training = (
        has_name("counterparty") & (F.col("op_date") < train_before)
    ).eqNullSafe(True)
    feature_predictions = (
        _explode_features(lines.filter(is_training))
        .groupBy("clue", "actual_key")
        .count()
        .groupBy("clue")
        .agg(
            F.min_by("actual_key", F.struct(-F.col("count"), "actual_key")).alias(
                "name"
            ),
            (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
        )
    )
    return (
        skew_safe_join(
            _explode_features(lines.filter(~is_training)),
            feature_predictions,
            ["clue"],
            "left",
        )
        .groupBy(*LINE_KEY, "actual_key")
        .agg(F.max(F.struct("reliability", "name"))["name"].alias("suggested_key"))
    )


def _explode_features(lines: DataFrame) -> DataFrame:
    """Return one row per line and hashed feature (`clue`) for predicting the counterparty.

    The features are the description with numbers masked, with and without the account; the account,
    with and without the amount; and the account paired with each token that contains a digit, such
    as an agreement number.
    """
    codes_expr = r"regexp_extract_all(description, '(?<!\\S)[^\\s\\d]*+\\d\\S*', 0)"
    features_expr = f"""concat(
        array(
            xxhash64('wording', wording),
            xxhash64('wording', wording, account_no, amount < 0),
            xxhash64('account', account_no, amount < 0),
            xxhash64('amount', account_no, amount)
        ),
        transform({codes_expr}, code -> xxhash64('code', account_no, code))
    )"""
    masked_lines = lines.withColumn(
        "wording", F.regexp_replace("description", r"\d+", "#")
    )
    return masked_lines.selectExpr(
        *LINE_KEY, "actual_key", f"explode({features_expr}) AS clue"
    )
