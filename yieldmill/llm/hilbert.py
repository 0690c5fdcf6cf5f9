"""Shifted Hilbert curves over random projections of unit vectors (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_AXES = 12
_BITS_PER_AXIS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. The first axis of `cells` holds the coordinates.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint32((1 << bit) - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axis ^= swap_mask
            axes[0] ^= invert_mask | swap_mask
    index = np.zeros(axes.shape[1:], np.int64)
    parity = 0
    for bit in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            index = index << 1 | parity
    return index


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve orthogonal directions, the data's mean and standard deviation along them, and a grid shift."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        directions = np.linalg.qr(
            rng.normal(size=(n_curves, n_dims, min(_N_AXES, n_dims)))
        ).Q.transpose(2, 0, 1)
        projected = directions @ sample.T
        std_devs = np.maximum(projected.std(axis=2, keepdims=True), 1e-6)
        return cls(
            directions,
            projected.mean(axis=2, keepdims=True),
            std_devs,
            rng.uniform(0, 0.25, std_devs.shape),
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve."""
        # The logistic function makes near-normal coordinates roughly uniform and keeps outliers within the grid.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * (self.directions @ unit_vectors.T - self.centres) / self.spreads
        )
        return hilbert_index(
            (quantiles + self.shifts) / 1.25 * (1 << _BITS_PER_AXIS), _BITS_PER_AXIS
        ).T
