"""Randomly rotated and shifted Hilbert curves over projections of a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 62


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaved level by level, the bits form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


@dataclass(frozen=True)
class ShiftedCurves:
    """A projection and a shift per curve. Projections map most vectors into a cube of side 0.5."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve, as an array of shape (vector, curve)."""
        bits = min(_KEY_BITS // self.shifts.shape[1], 31)
        points = (
            np.nan_to_num((vectors - self.centre) @ self.projections)
            + self.shifts[:, None]
        )
        cells = np.clip(points, 0, 1 - 2.0**-bits) * 2**bits
        return np.column_stack(
            [hilbert_index(curve_cells, bits) for curve_cells in cells]
        )


def fit_curves(
    sample: np.ndarray, curves: int, num_axes: int, seed: int
) -> ShiftedCurves:
    """Fit curves on random orthonormal axes biased towards the sample's high-variance directions."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    centred = sample - centre
    # Normalize each vector so that a few large outliers cannot dominate the axes.
    directions = centred / np.maximum(
        np.abs(centred).max(axis=1, keepdims=True), 1e-300
    )
    random_matrices = rng.normal(
        size=(curves, len(centre), min(num_axes, len(centre), _KEY_BITS))
    )
    bases = np.linalg.qr(directions.T @ (directions @ random_matrices)).Q
    extent = np.quantile(np.abs(centred @ bases), 0.995) or 1.0
    shifts = rng.uniform(0.25, 0.75, (curves, bases.shape[2]))
    return ShiftedCurves(centre, bases / (4 * extent), shifts)
