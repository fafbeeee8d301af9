"""Tokenization into terms (words and stems), and selection of discriminative terms.

A stem is a prefix of a longer word, which matches inflected forms. Whole words carry a trailing
space to distinguish them from stems with the same letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import (
    sizes_to_offsets,
    expand_counts,
    texts_to_buffers,
    iter_text_chunks,
    buffers_to_texts,
)

_STEM_LENGTHS = range(3, 9)
_WORD_BYTE_TABLE = np.uint8(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)]
)
_NON_WORD_PATTERN = r"[^\pL\pM\pN ]"
# A discriminative term must be at least this many times as frequent in its class as outside it.
_MIN_LIFT = 4


@dataclass(frozen=True)
class SparseCounts:
    """A sparse matrix in COO format: `rows` index texts and `columns` index features."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray) -> SparseCounts:
        """Build a matrix by counting the occurrences of each (row, column) pair."""
        packed_keys, values = np.unique(
            rows.astype(np.int64) << 32 | columns, return_counts=True
        )
        return cls(packed_keys >> 32, packed_keys & 0xFFFFFFFF, values)


class TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words."""

    def __init__(self, texts: pa.Array) -> None:
        self.lowered = pc.utf8_lower(texts)
        data, offsets = texts_to_buffers(self.lowered)
        # Handle ASCII with a lookup table, so the slower regex has little left to replace.
        cleaned = buffers_to_texts(_WORD_BYTE_TABLE[data], offsets).cast(pa.string())
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(cleaned, _NON_WORD_PATTERN, " ")
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        self._distinct = words.dictionary
        self._word = words.indices.to_numpy()
        self._text = tokens.value_parent_indices().filter(is_word).to_numpy()
        self.per_text = np.bincount(self._text, minlength=len(texts))

    def terms(self) -> pa.Array:
        """Return the distinct terms in the batch."""
        return pa.concat_arrays(list(self._terms_by_kind())).unique().drop_null()

    def count(self, terms: Sequence[str] | pa.Array) -> SparseCounts:
        """Count the occurrences of each term in each text. `terms` must be distinct."""
        term_idx = pc.index_in(
            pa.chunked_array(self._terms_by_kind()), pa.array(terms, pa.string())
        )
        word_terms = (
            term_idx.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1).T
        )
        match_counts = (word_terms >= 0).sum(axis=1)
        token_idx, match_idx = expand_counts(match_counts[self._word])
        columns = word_terms[word_terms >= 0][
            sizes_to_offsets(match_counts)[self._word[token_idx]] + match_idx
        ]
        return SparseCounts.of(self._text[token_idx], columns)

    def _terms_by_kind(self) -> Iterator[pa.Array]:
        yield pc.binary_join_element_wise(self._distinct, "", " ")
        lengths = pc.utf8_length(self._distinct)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._distinct, 0, length)
            yield pc.if_else(pc.greater(lengths, length), stems, None)


def select_discriminative_terms(sample: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` terms of `text` associated with a high `label` (0 to 1), best first.

    Terms are ranked by the log-likelihood ratio of the texts that contain them. Ties go to the
    longest term, since it is the least likely to match other words.
    """
    num_texts, label_sum = sample.agg(F.count("*"), F.sum("label")).first()
    if not num_texts or not 0 < label_sum < num_texts:
        return []
    prior = label_sum / num_texts
    positives = F.col("inside")
    negatives = F.col("outside")
    doc_freq = positives + negatives
    log_likelihood_ratio = positives * F.log(positives / doc_freq / prior) + F.coalesce(
        negatives * F.log(negatives / doc_freq / (1 - prior)), F.lit(0)
    )
    top_terms = (
        sample.select("text", "label")
        .mapInArrow(_count_terms, "term string, inside double, outside double")
        .groupBy("term")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("inside", "outside")))
        .filter(
            (positives > 1.5)
            & (positives / prior >= _MIN_LIFT * negatives / (1 - prior))
        )
        .orderBy(F.desc(log_likelihood_ratio), F.desc(F.length("term")), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms.collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            tokenized = TokenizedTexts(batch["text"][chunk])
            terms = tokenized.terms()
            counts = tokenized.count(terms)
            labels = batch["label"][chunk].to_numpy().astype(float)[counts.rows]
            positives, negatives = (
                pa.array(np.bincount(counts.columns, weights, len(terms)), pa.float64())
                for weights in (labels, 1 - labels)
            )
            yield pa.record_batch(
                {"term": terms, "inside": positives, "outside": negatives}
            )
