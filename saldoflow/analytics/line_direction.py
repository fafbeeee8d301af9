"""Classify lines as debit or credit from their text, to flag amounts with a suspect sign."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.keys import name_key, null_to_empty
from saldoflow.schemas import LINE_KEY

_NUM_FEATURES = 2**18
_SMOOTHING = 0.01


def predict_line_direction(lines: DataFrame, train_before: date) -> DataFrame:
    """Train on nonzero lines before `train_before` and score those on or after that date.

    The model is naive Bayes over description tokens and the counterparty name. Feature hashing
    keeps the model size fixed, so training takes a single pass and scoring needs no shuffle.
    """
    tokens = F.regexp_extract_all(
        F.lower(null_to_empty("description")), F.lit(r"\p{L}[\p{L}\d]*"), 0
    )
    counterparty_token = F.concat(
        F.lit("counterparty:"), null_to_empty(name_key("counterparty"))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = hashing_tf.transform(
        lines.filter("amount != 0").select(
            *LINE_KEY,
            "op_date",
            (F.col("amount") < 0).cast("double").alias("label"),
            F.array_append(tokens, counterparty_token).alias("terms"),
        )
    )
    is_training = F.col("op_date") < train_before
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)

    debit_share = training.agg(F.avg("label")).first()[0]
    if debit_share in (None, 0, 1):
        scored = holdout
        probability = F.lit(0.5 if debit_share is None else debit_share)
    else:
        scored = NaiveBayes(smoothing=_SMOOTHING).fit(training).transform(holdout)
        probability = vector_to_array("probability")[1]
    return scored.withColumn("debit_probability", probability).selectExpr(
        *LINE_KEY,
        "label = 1 AS is_debit",
        "debit_probability",
        "debit_probability >= 0.5 AS predicted_debit",
    )
