"""Language identification using a convolutional network over byte windows.

Filters of several widths are max-pooled within each window, and a softmax converts the pooled
features to probabilities. Each text is assigned the language with the highest mean probability over
its windows, which limits the influence of quotations in other languages.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import map_texts
from saldoflow.llm.convolution import ByteConvolution, SlidingWindow, mean_per_text
from saldoflow.llm.training import Adam, sample_texts, softmax

UNDETERMINED = "und"
WINDOWS = SlidingWindow(length=64, stride=60)
_WIDTHS = (2, 3, 5)
_FILTERS = 16
_WINDOWS_PER_STEP = 128
_LETTER_PATTERN = r"\p{L}"


class LanguageClassifier:
    """Classifies text as one of `languages`. If there are none, every text is undetermined."""

    def __init__(
        self, languages: Sequence[str], num_filters: int = _FILTERS, seed: int = 0
    ) -> None:
        self._random = rng = np.random.default_rng(seed)
        self.languages = list(languages)
        self.filters = ByteConvolution(_WIDTHS, num_filters, rng)
        self.output = rng.normal(0, 0.1, (self.filters.size, len(languages)))
        self.bias = np.zeros(len(languages))

    def identify(self, text: Column) -> Column:
        """Return a struct column with each full text's `language` and its probability, `score`.

        Text that is null or contains no letters gets `und` with score 0. Classification is
        case-insensitive, and ties go to the first language listed.
        """
        return map_texts(self.predict, text, "struct<language: string, score: double>")

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_indices):
            windows, window_counts = WINDOWS.cut(
                pc.utf8_lower(texts.take(valid_indices))
            )
            probs = mean_per_text(
                self._probabilities(self.filters.pool(windows)), window_counts
            )
            label_ids[valid_indices], scores[valid_indices] = probs.argmax(
                axis=1
            ), probs.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    def fit(self, windows: np.ndarray, label_ids: np.ndarray, steps: int) -> None:
        """Train on windows of shape (text, window, byte) using class-balanced sampling."""
        weights = 1 / np.bincount(label_ids)[label_ids]
        optimizer = Adam(self.parameters(), rate=0.03, steps=steps)
        for _ in range(steps):
            text_indices = self._random.choice(
                len(label_ids), _WINDOWS_PER_STEP, p=weights / weights.sum()
            )
            window_indices = self._random.integers(
                windows.shape[1], size=len(text_indices)
            )
            optimizer.descend(
                self.gradients(
                    windows[text_indices, window_indices], label_ids[text_indices]
                )
            )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters.kernels, self.output, self.bias]

    def gradients(self, windows: np.ndarray, label_ids: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `parameters`."""
        pooled, peaks = self.filters.pool_with_peaks(windows)
        logit_grads = self._probabilities(pooled)
        logit_grads[np.arange(len(windows)), label_ids] -= 1
        logit_grads /= len(windows)
        filter_grads = self.filters.gradients(
            windows, peaks, logit_grads @ self.output.T
        )
        return [*filter_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(pooled @ self.output + self.bias)


def train_language_classifier(
    docs_df: DataFrame,
    max_examples: int = 12000,
    windows_per_text: int = 12,
    num_filters: int = _FILTERS,
    steps: int = 800,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier to predict `lang` from `text`, with `num_filters` filters of each width.

    Training uses `windows_per_text` windows, spread over the full text, from at most `max_examples`
    documents: 9 MB by default, regardless of corpus size. Rows with no ID, no language or no
    letters are ignored, as are other columns. Duplicate IDs are counted once.
    """
    labels_df = docs_df.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample_df = sample_texts(docs_df, labels_df, max_examples).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    windows, labels = WINDOWS.collect(
        sample_df.withColumn("text", F.lower("text")), windows_per_text
    )
    languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    classifier = LanguageClassifier(languages, num_filters, seed)
    if labels:
        classifier.fit(windows, label_ids, steps)
    return classifier
