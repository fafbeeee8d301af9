"""Fixed-length byte windows and a max-pooled convolution over them, with forward and backward passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import (
    map_texts,
    sizes_to_offsets,
    expand_counts,
    texts_to_buffers,
)

# This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Number of positions convolved at a time, chosen to keep the activations in the CPU cache.
_POSITIONS_PER_STEP = 4096


@dataclass(frozen=True)
class SlidingWindow:
    """Covers a text with windows of `length` bytes, one every `stride` bytes.

    The last window is aligned to the end of the text. Texts shorter than a window are padded, so
    even an empty text produces one window.
    """

    length: int
    stride: int

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of bytes per window, and the number of windows in each text."""
        data, offsets = texts_to_buffers(texts)
        sizes = np.diff(offsets)
        last_start = np.maximum(sizes - self.length, 0)
        counts = -(-last_start // self.stride) + 1
        text_idx, window_idx = expand_counts(counts)
        starts = offsets[text_idx] + np.minimum(
            window_idx * self.stride, last_start[text_idx]
        )
        windows = sliding_window_view(np.pad(data, (0, self.length)), self.length)[
            starts
        ]
        padded_idx = np.flatnonzero(sizes[text_idx] < self.length)
        valid_mask = np.arange(self.length) < sizes[text_idx[padded_idx], None]
        windows[padded_idx] = np.where(valid_mask, windows[padded_idx], PADDING)
        return windows, counts

    def collect(self, sample: DataFrame, num_windows: int) -> tuple[np.ndarray, list]:
        """Collect `num_windows` evenly spaced windows per `text`, and each `label`, from a bounded sample."""

        def sample_windows(texts: pa.Array) -> pa.Array:
            windows, counts = self.cut(texts)
            fractions = (np.arange(num_windows) + 0.5) / num_windows
            sampled = windows[
                sizes_to_offsets(counts)[:-1, None]
                + (counts[:, None] * fractions).astype(int)
            ]
            return pa.array(
                [text_windows.tobytes() for text_windows in sampled], pa.binary()
            )

        windows_col = map_texts(sample_windows, F.col("text"), "binary").alias(
            "windows"
        )
        rows = sorted(sample.select("doc_id", "label", windows_col).collect())
        windows = np.frombuffer(b"".join(row.windows for row in rows), np.uint8)
        return windows.reshape(len(rows), num_windows, self.length), [
            row.label for row in rows
        ]


def mean_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Average each text's rows. `counts` gives the rows per text, which must be at least one."""
    return (
        np.add.reduceat(values, sizes_to_offsets(counts)[:-1], dtype=np.float64)
        / counts[:, None]
    )


class ByteConvolution:
    """1D convolution over one-hot bytes with several kernel widths, max-pooled over each window.

    With one-hot input each filter tap is a table lookup, so no multiplication is needed. `kernels`
    holds an array of shape (width, 256, num_filters) for each width.
    """

    def __init__(
        self, widths: Sequence[int], num_filters: int, rng: np.random.Generator
    ) -> None:
        self.kernels = [
            rng.normal(0, 0.1 / width**0.5, (width, 256, num_filters)).astype(
                np.float32
            )
            for width in widths
        ]
        self.size = len(widths) * num_filters

    def pool(self, windows: np.ndarray) -> np.ndarray:
        """Return the maximum activation of each filter in each window."""
        pooled = np.empty((len(windows), self.size), np.float32)
        batch_size = max(1, _POSITIONS_PER_STEP // windows.shape[1])
        for start in range(0, len(windows), batch_size):
            feature_maps = self._convolve(windows[start : start + batch_size])
            pooled[start : start + batch_size] = np.hstack(
                [activation.max(axis=0) for activation in feature_maps]
            )
        return pooled

    def pool_with_peaks(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Like `pool`, but for a training batch: also return the argmax positions in each window."""
        feature_maps = self._convolve(windows)
        pooled = np.hstack([activation.max(axis=0) for activation in feature_maps])
        return pooled, [activation.argmax(axis=0) for activation in feature_maps]

    def gradients(
        self, windows: np.ndarray, argmaxes: list[np.ndarray], grad_pooled: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each kernel's gradient. Only the bytes that produced a maximum contribute."""
        window_idx = np.arange(len(windows))[:, None]
        kernel_grads = []
        for kernel, argmax, grad_output in zip(
            self.kernels, argmaxes, np.hsplit(grad_pooled, len(argmaxes))
        ):
            width, _, num_filters = kernel.shape
            tap = np.arange(width)[:, None, None]
            flat_idx = (
                tap * 256 + windows[window_idx, argmax + tap]
            ) * num_filters + np.arange(num_filters)
            flat_grad = np.bincount(
                flat_idx.ravel(), np.tile(grad_output.ravel(), width), kernel.size
            )
            kernel_grads.append(flat_grad.reshape(kernel.shape).astype(kernel.dtype))
        return kernel_grads

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return a feature map of shape (position, window, filter) for each kernel width."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            num_positions = len(bytes_by_position) - len(kernel) + 1
            activation = kernel[0].take(bytes_by_position[:num_positions], axis=0)
            for tap in range(1, len(kernel)):
                activation += kernel[tap].take(
                    bytes_by_position[tap : tap + num_positions], axis=0
                )
            feature_maps.append(activation)
        return feature_maps
