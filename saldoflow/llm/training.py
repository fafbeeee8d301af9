"""Bounded, deterministic training samples, and numerical helpers shared by the small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.tables import hash_to_uniform
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.scratch import materialize

MAX_CLASSES = 1000


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the highest `label` for each `doc_id`. Unlabelled documents get null."""
    max_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return skew_safe_join(docs, max_labels, ["doc_id"], "left")


def sample_texts(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return `doc_id`, `label` and `text` for a stratified sample of labelled documents.

    The sample has at most `max_examples` rows, with an equal quota per class. Documents are
    sampled by a hash of their id, so the result does not depend on partitioning, and only sampled
    texts are shuffled. Rows with a null id or label are excluded, and each id appears at most once.
    """
    labelled = with_labels(docs.select("doc_id").distinct(), labels).dropna()
    labelled = materialize(labelled, "labelled")
    class_counts = labelled.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels name more than {MAX_CLASSES} classes")

    # A uniform hash multiplied by the class size approximates the row's rank within its class.
    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col("label")
    ]
    rank = hash_to_uniform("doc_id") * (class_size if class_counts else 0)
    class_quota = max_examples / max(len(class_counts), 1)
    sampled = (
        labelled.filter(rank <= class_quota).orderBy(rank, "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """In-place Adam (Kingma and Ba, 2015) with linear learning rate decay to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
