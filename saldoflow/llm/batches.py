"""Helpers for processing texts as Arrow and NumPy arrays, in chunks that bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20


def sanitize_utf8(text: Column) -> Column:
    """Return valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def map_texts(
    work: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying `work` to about `chunk_bytes` of whole texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [work(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )
        # Python workers are reused across tasks and would otherwise retain Arrow's freed buffers.
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply, result_type)(sanitize_utf8(text))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each covering at most `chunk_bytes` plus one text."""
    return iter_chunks_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def iter_chunks_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit` plus one item."""
    return iter_group_slices(sizes_to_offsets(sizes)[:-1] // limit)


def iter_group_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values. An empty array yields one empty slice."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(counts)[group_idx]


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of `texts_to_buffers`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
