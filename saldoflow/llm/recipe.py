"""Production operator settings shared by the plans and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from saldoflow.llm import exact_dedup, mixing, quality, simhash
from saldoflow.llm.tables import in_fold

SOURCE_WEIGHTS = (5, 2, 1)
THRESHOLD = 0.5


def is_quality_holdout() -> Column:
    """Return true for the third of documents whose quality labels are held out for evaluation."""
    return in_fold(3, 1)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityClassifier:
    """Train the quality classifier on the `quality` labels outside the holdout set."""
    train_labels = labels.filter(~is_quality_holdout()).selectExpr(
        "doc_id", "quality AS label"
    )
    return quality.train_quality_classifier(docs, train_labels)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case and keeping the newest copy (highest id)."""
    return exact_dedup.find_exact_duplicates(docs, fold_case=True, keep_largest=True)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Find near duplicates using four-word shingles and a maximum Hamming distance of four."""
    return simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with a budget of 1.5 times the corpus word count and at most two epochs."""
    word_counts = mixing.compute_word_counts(docs)
    weights = mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    return mixing.plan_mix(word_counts, weights, budget_share=1.5, max_epochs=2)
