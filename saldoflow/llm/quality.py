"""Document quality classifier based on a byte-level convolutional network.

Each document is split into overlapping chunks. Convolution outputs are max-pooled within each
chunk, a hidden layer embeds the chunk, and the mean chunk embedding is mapped to one probability.
Mean pooling keeps a single outlier line from dominating the score of a long, high-quality text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from saldoflow.llm.batches import map_texts
from saldoflow.llm.convolution import ByteConvolution, SlidingWindow, mean_per_text
from saldoflow.llm.training import Adam, sample_texts, sigmoid

CHUNKS = SlidingWindow(length=96, stride=80)
_WIDTHS, _FILTERS, _HIDDEN = (1, 3), 32, 32
_TEXTS_PER_STEP, _CHUNKS_PER_STEP = 32, 4


class QualityClassifier:
    """Binary text quality classifier. An untrained model scores every text 0.5."""

    def __init__(self, seed: int = 0) -> None:
        self._random = rng = np.random.default_rng(seed)
        self.filters = ByteConvolution(_WIDTHS, _FILTERS, rng)
        self.hidden = rng.normal(
            0, self.filters.size**-0.5, (self.filters.size, _HIDDEN)
        )
        self.hidden_bias = np.zeros(_HIDDEN)
        self.output = np.zeros(_HIDDEN)
        self.bias = np.zeros(1)

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is high quality. Null is scored as empty."""
        return map_texts(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, chunk_counts = CHUNKS.cut(texts)
        embeddings = self._describe(self.filters.pool(chunks))
        return sigmoid(
            mean_per_text(embeddings, chunk_counts) @ self.output + self.bias
        )

    def fit(self, chunks: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train on chunks of shape (text, chunk, byte) with class-balanced sampling."""
        weights = 1 / np.bincount(labels, minlength=2)[labels]
        optimizer = Adam(self.parameters(), rate=0.02, steps=steps)
        for _ in range(steps):
            text_idx = self._random.choice(
                len(labels), _TEXTS_PER_STEP, p=weights / weights.sum()
            )
            chunk_idx = self._random.integers(
                chunks.shape[1], size=(len(text_idx), _CHUNKS_PER_STEP)
            )
            optimizer.descend(
                self.gradients(chunks[text_idx[:, None], chunk_idx], labels[text_idx])
            )

    def parameters(self) -> list[np.ndarray]:
        return [
            *self.filters.kernels,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.bias,
        ]

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        num_texts, chunks_per_text, _ = chunks.shape
        windows = chunks.reshape(num_texts * chunks_per_text, -1)
        pooled, peaks = self.filters.pool_with_peaks(windows)
        embeddings = self._describe(pooled)
        text_embeddings = embeddings.reshape(num_texts, chunks_per_text, -1).mean(
            axis=1
        )

        error = (
            sigmoid(text_embeddings @ self.output + self.bias) - labels
        ) / num_texts
        grad_hidden = np.outer(
            error.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (embeddings > 0)
        return [
            *self.filters.gradients(windows, peaks, grad_hidden @ self.hidden.T),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            text_embeddings.T @ error,
            error.sum(keepdims=True),
        ]

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    chunks_per_text: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> QualityClassifier:
    """Train on the `text` of `docs` to predict `labels` (`doc_id`, `label`; 1 is high quality).

    Training uses `chunks_per_text` chunks, spread over the full text, from at most `max_examples`
    documents: 12 MB by default, regardless of corpus size. Null labels, rows with a null id and
    other columns are ignored. A duplicate id counts once, with its highest label. If no document
    is labelled, the model is returned untrained.
    """
    chunks, sample_labels = CHUNKS.collect(
        sample_texts(docs, labels, max_examples), chunks_per_text
    )
    model = QualityClassifier(seed)
    if sample_labels:
        model.fit(chunks, (np.array(sample_labels) == 1).astype(int), steps)
    return model
