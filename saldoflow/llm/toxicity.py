"""A toxicity classifier trained with weak supervision (based on Ratner et al., 2016).

1. Lexicons are mined from the labelled examples, in any language, to extend the given labeling
   functions (LFs).
2. Every LF is applied to every document, and Spark counts the vote patterns.
3. A generative label model estimates the LFs' accuracies and correlations from those counts.
4. Its posteriors label a sample of the corpus, on which a sparse logistic regression is trained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import map_texts, sanitize_utf8
from saldoflow.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from saldoflow.llm.terms import (
    SparseCounts,
    TokenizedTexts,
    select_discriminative_terms,
)
from saldoflow.llm.toxicity_voters import (
    ENGLISH_LABELING_FUNCTIONS,
    VoteMatrix,
    LabelingFunction,
    get_lexicon_terms,
    mine_labeling_functions,
)
from saldoflow.llm.training import Adam, sample_texts, sigmoid, with_labels
from saldoflow.scaling.scratch import materialize

# Caps the vote patterns collected to the driver at 2 ** 20 per label value.
MAX_LABELING_FUNCTIONS = 20
_SHORT_TEXT_WORDS = 200
# Regression settings: training steps, L1 penalty, and the weight of a partially masked example.
_STEPS = 600
_SPARSITY = 0.5
_HALF_VIEW_WEIGHT = 0.5


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts LF votes and log-scaled term counts, LF hit counts and text length."""

    terms: Sequence[str]
    voters: Sequence[LabelingFunction]

    def __len__(self) -> int:
        return len(self.terms) + 2 * len(self.voters) + 1

    def of(self, texts: pa.Array) -> SparseCounts:
        tokenized = TokenizedTexts(texts)
        vote_matrix = VoteMatrix(tokenized, self.voters, self.terms)
        # Negate the length: weights are non-negative, and longer texts dilute the evidence.
        length_feature = -np.log1p(tokenized.per_text / _SHORT_TEXT_WORDS)
        dense = np.column_stack(
            [vote_matrix.votes, np.log1p(vote_matrix.hits), length_feature]
        )
        sparse, (rows, columns) = vote_matrix.term_counts, np.nonzero(dense)
        return SparseCounts(
            np.concatenate([sparse.rows, rows]),
            np.concatenate([sparse.columns, columns + len(self.terms)]),
            np.concatenate([np.log1p(sparse.values), dense[rows, columns]]),
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over `features`. `label_model` holds the learned LF statistics."""

    features: FeatureExtractor
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is toxic. Null is scored as empty."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _sparse_dot(self.features.of(texts), self.weights, len(texts)) + self.bias
        )


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction] = ENGLISH_LABELING_FUNCTIONS,
    max_examples: int = 8000,
    max_terms: int = 2000,
) -> ToxicityClassifier:
    """Train on the `text` of all `docs`, using any known `labels` (`doc_id`, `label`; 1 is toxic).

    The label model is fitted on every document. Lexicon mining and the regression each use at
    most `max_examples` full documents, represented as counts of at most `max_terms` terms.

    If `labels` is empty, the labeling functions in `lfs` are the only supervision. Null labels,
    rows with a null id and other columns are ignored. A duplicate id takes its highest label. If
    there are no toxic documents, every text scores below 0.5.
    """
    if not 0 < len(lfs) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be between 1 and {MAX_LABELING_FUNCTIONS} voters")
    labels = labels.select("doc_id", (F.col("label") == 1).cast("int").alias("label"))

    examples = _drop_near_duplicates(sample_texts(docs, labels, max_examples))
    seed_terms = get_lexicon_terms(lfs)
    terms = list(
        dict.fromkeys([*seed_terms, *select_discriminative_terms(examples, max_terms)])
    )
    counts, targets = _collect_features(
        examples, lambda texts: TokenizedTexts(texts).count(terms)
    )
    lfs = [
        *lfs,
        *mine_labeling_functions(terms, len(seed_terms), counts, targets == 1),
    ][:MAX_LABELING_FUNCTIONS]

    label_model, posteriors = _generate_weak_labels(docs, labels, lfs)
    sample = sample_texts(
        docs, posteriors.withColumn("label", F.col("label") >= 0.5), max_examples
    )
    examples = _drop_near_duplicates(with_labels(sample.drop("label"), posteriors))
    extractor = FeatureExtractor(select_discriminative_terms(examples, max_terms), lfs)
    weights, bias = _fit_regression(
        extractor, *_collect_features(examples, extractor.of)
    )
    return ToxicityClassifier(extractor, weights, bias, label_model)


def _generate_weak_labels(
    docs: DataFrame, labels: DataFrame, lfs: Sequence[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each document's known label, or else its posterior."""
    bit_positions = np.arange(len(lfs))

    def compute_packed_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            VoteMatrix(TokenizedTexts(texts), lfs).votes @ (1 << bit_positions)
        )

    def unpack_votes(patterns: pa.Array) -> np.ndarray:
        return (patterns.to_numpy()[:, None] >> bit_positions & 1).astype(np.int8)

    votes = docs.select(
        "doc_id", map_texts(compute_packed_votes, F.col("text"), "long").alias("votes")
    )
    votes = materialize(with_labels(votes, labels), "votes")
    patterns = votes.groupBy("votes", "label").count().fillna(UNKNOWN).toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    model = fit_label_model(
        unpack_votes(patterns["votes"]),
        patterns["count"].to_numpy(),
        patterns["label"].to_numpy(),
    )

    def compute_posterior(patterns: pa.Array) -> pa.Array:
        return pa.array(model.posterior(unpack_votes(patterns)))

    label = F.coalesce("label", F.arrow_udf(compute_posterior, "double")("votes"))
    return model, materialize(
        votes.select("doc_id", label.alias("label")), "posteriors"
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop most near duplicates, whose repeated words would otherwise look discriminative.

    Duplicates are detected within each class by a single MinHash over three-word shingles.
    """
    minhash_expr = (
        "array_min(transform(words, (word, at) -> xxhash64(slice(words, at + 1, 3))))"
    )
    sanitized = sample.withColumn("text", sanitize_utf8(F.col("text")))
    tokenized = sanitized.withColumn("words", F.split(F.lower("text"), r"\s+"))
    deduplicated = tokenized.groupBy(F.expr(minhash_expr), F.col("label") >= 0.5).agg(
        F.min(F.struct("doc_id", "label", "text")).alias("first")
    )
    return materialize(deduplicated.select("first.*"), "examples")


def _collect_features(
    examples: DataFrame, featurize: Callable[[pa.Array], SparseCounts]
) -> tuple[SparseCounts, np.ndarray]:
    """Apply `featurize` to each example's text and collect features and labels, ordered by id."""

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        counts = featurize(texts)
        order = np.argsort(counts.rows, kind="stable")
        offsets = np.searchsorted(counts.rows[order], np.arange(len(texts) + 1))
        fields = [
            counts.columns[order].astype(np.int32),
            counts.values[order].astype(np.float32),
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["at", "value"])
        )

    features = map_texts(
        extract_feature_lists, F.col("text"), "array<struct<at: int, value: float>>"
    )
    table = (
        examples.select("doc_id", "label", features.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = table["cells"].combine_chunks()
    coo_arrays = (
        feature_lists.value_parent_indices(),
        *feature_lists.flatten().flatten(),
    )
    return (
        SparseCounts(*(array.to_numpy() for array in coo_arrays)),
        table["label"].to_numpy(),
    )


def _fit_regression(
    extractor: FeatureExtractor, counts: SparseCounts, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with sparse, non-negative weights.

    These constraints keep harmless words from either raising the score or offsetting toxic ones.

    The targets are derived from the LFs, whose votes alone could explain them. Each example is
    therefore also included with only its term features, so the model learns words that no LF
    covers, and with only its vote features.
    """
    is_term = counts.columns < len(extractor.terms)
    is_vote = ~is_term & (counts.columns < len(extractor) - 1)
    masked_views = (
        replace(counts, values=counts.values * ~mask) for mask in (is_term, is_vote)
    )
    views = [
        (counts, 1),
        *((masked_view, _HALF_VIEW_WEIGHT) for masked_view in masked_views),
    ]
    weights = np.zeros(len(extractor))
    bias = np.full(1, -3.0)
    optimizer = Adam([weights, bias], rate=0.1, steps=_STEPS)
    for _ in range(_STEPS):
        # Count one empty text as non-toxic, so an all-toxic sample cannot make everything toxic.
        grad_weights = np.full(len(weights), _SPARSITY)
        grad_bias = sigmoid(bias)
        for view, view_weight in views:
            error = view_weight * (
                sigmoid(_sparse_dot(view, weights, len(targets)) + bias) - targets
            )
            grad_weights += np.bincount(
                view.columns, view.values * error[view.rows], len(weights)
            )
            grad_bias += error.sum()
        optimizer.descend([grad_weights, grad_bias])
        weights.clip(min=0, out=weights)
    return weights, float(bias[0])


def _sparse_dot(
    features: SparseCounts, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.bincount(
        features.rows, features.values * weights[features.columns], num_texts
    )
