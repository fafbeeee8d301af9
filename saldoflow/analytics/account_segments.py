"""Cluster accounts into segments with similar usage patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.model import Ledger
from saldoflow.scaling.scratch import materialize

FEATURES = ("log_lines", "debit_share", "mean_log_size")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def account_features(ledger: Ledger) -> DataFrame:
    """Compute each account's log line count, debit share and mean log size from nonzero lines."""
    per_statement = (
        ledger.lines.filter("amount != 0")
        .groupBy("statement_no")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("amount") < 0).alias("debits"),
            F.sum(F.log1p(F.abs("amount"))).alias("log_sizes"),
        )
    )
    return (
        per_statement.join(ledger.statements, "statement_no")
        .groupBy("account_no")
        .agg(
            F.ln(F.sum("lines")).alias("log_lines"),
            (F.sum("debits") / F.sum("lines")).alias("debit_share"),
            (F.sum("log_sizes") / F.sum("lines")).alias("mean_log_size"),
        )
    )


def segment_accounts(ledger: Ledger, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Add a `segment` column to `account_features` using k-means on standardised features."""
    accounts = materialize(account_features(ledger), "account-features")
    stddevs = accounts.agg(*map(F.stddev_pop, FEATURES)).first()
    scaled_features = [
        F.col(feature) / stddev
        for feature, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return accounts.withColumn("segment", F.lit(0))

    points = accounts.withColumn("features", array_to_vector(F.array(*scaled_features)))
    # Deduplicate feature vectors into weighted points so the initial centroids are distinct.
    weighted_points = points.groupBy("features").agg(F.count("*").alias("weight"))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
        initSteps=3,
        weightCol="weight",
        predictionCol="segment",
    )
    return k_means.fit(weighted_points).transform(points).drop("features")
