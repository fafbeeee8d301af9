"""Vectorized character normalization, such as NFKC, using a SentencePiece model's compiled table.

The table is a double-array trie over UTF-8 bytes, followed by the replacement strings. The trie is
traversed from all byte positions in parallel, and the leftmost-longest matches are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saldoflow.llm.batches import sizes_to_offsets, texts_to_buffers, buffers_to_texts

# Bit fields of a trie unit in the SentencePiece model format.
_LABEL = 0x800000FF
_HAS_LEAF = 0x100
_WIDE_OFFSET = 0x200
_VALUE = 0x7FFFFFFF
_OFFSET_SHIFT = 10
_PLACES_PER_STEP = 1 << 20


class CharacterMap:
    """Replaces characters and character sequences according to a model's compiled `table`."""

    def __init__(self, table: bytes) -> None:
        trie_end = 4 + int.from_bytes(table[:4], "little")
        self._units = np.frombuffer(table[4:trie_end], "<u4")
        offsets = (self._units >> _OFFSET_SHIFT) * np.where(
            self._units & _WIDE_OFFSET, 256, 1
        )
        self._children = np.arange(len(offsets)) ^ offsets
        replacements = table[trie_end:].split(b"\0")
        self._replacements = pa.array(replacements, pa.large_string())
        self._replacement_starts = sizes_to_offsets(
            [len(text) + 1 for text in replacements]
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalize each text. The input must not contain nulls."""
        data, text_starts = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_starts] = True
        chunk_starts = range(0, len(data) + 1, _PLACES_PER_STEP)
        matches = np.hstack(
            [self._longest_matches(data, is_boundary, start) for start in chunk_starts]
        )
        starts, ends, values = matches[:, _select_leftmost_matches(*matches[:2])]

        is_boundary[starts] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        replacements = self._replacements.take(
            np.searchsorted(self._replacement_starts, values)
        )
        is_match = pa.array(np.isin(boundaries[:-1], starts))
        segments = pc.replace_with_mask(
            buffers_to_texts(data, boundaries), is_match, replacements
        )
        data, segment_starts = texts_to_buffers(segments)
        return buffers_to_texts(
            data, segment_starts[np.searchsorted(boundaries, text_starts)]
        )

    def _longest_matches(
        self, data: np.ndarray, is_boundary: np.ndarray, chunk_start: int
    ) -> np.ndarray:
        """Return the start, end and value of the longest match at each position in a chunk.

        Matches never cross a text boundary.
        """
        positions = np.arange(
            chunk_start, min(chunk_start + _PLACES_PER_STEP, len(data))
        )
        ends, values = np.zeros((2, len(positions)), np.int64)
        active = positions - chunk_start
        cursor = positions
        children = self._children[0]
        while len(active):
            node = children ^ data[cursor]
            has_edge = self._units[node] & _LABEL == data[cursor]
            active = active[has_edge]
            cursor = cursor[has_edge] + 1
            node = node[has_edge]
            children = self._children[node]
            is_key = self._units[node] & _HAS_LEAF > 0
            ends[active[is_key]] = cursor[is_key]
            values[active[is_key]] = self._units[children[is_key]] & _VALUE
            can_extend = ~is_boundary[cursor]
            active = active[can_extend]
            cursor = cursor[can_extend]
            children = children[can_extend]
        return np.stack([positions, ends, values])[:, ends > 0]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a greedy left-to-right scan."""
    is_selected = np.ones(len(starts), bool)
    last_end = 0
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        last_end = ends[i - 1] if is_selected[i - 1] else last_end
        is_selected[i] = starts[i] >= last_end
    return is_selected
