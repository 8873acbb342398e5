"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch with one-byte registers.

Each element generates ascending points with exponentially distributed spacings and assigns each to a random register.
A register stores the truncated logarithm of its minimum point. The register collision probability of two sets is at
least their Jaccard similarity, and the sketch of their union is the element-wise maximum of their sketches.
"""

from __future__ import annotations

import math

import numpy as np

from clickweave.llm.hashing import GOLDEN_RATIO_64, mix64

# With this logarithm base and per-register point rate, 256 values cover cardinalities up to 10^8.
BASE = 1.1
_RATE = 10.0
_MAX_REGISTER_VALUE = 255
_SEARCH_STEPS = 24


def sketch(hashes: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes. An empty set gives all zeros."""
    minima = np.full(num_registers, np.inf)
    states = hashes
    last_points = np.zeros(len(hashes))
    # This many points per element are usually enough to hit every register.
    points_per_round = math.ceil(
        num_registers * (math.log(num_registers) + 1) / max(len(hashes), 1)
    )
    strides = (
        np.arange(1, points_per_round + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    while len(states):
        random_bits = mix64(states + strides)
        spacings = np.log(((random_bits >> np.uint64(24)) + 0.5) / 2.0**40) / (
            -_RATE * num_registers
        )
        spacings[0] += last_points
        points = spacings.cumsum(axis=0)
        register_indices = (
            (random_bits & np.uint64(0xFFFFFF)).view(np.int64) * num_registers
        ) >> 24
        np.minimum.at(minima, register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max()
        states = states[is_active] + strides[-1]
        last_points = points[-1][is_active]
    return (
        np.floor(1 - np.log(minima) / math.log(BASE))
        .clip(0, _MAX_REGISTER_VALUE)
        .astype(np.uint8)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Jaccard similarity estimator for pairs of sketches, one pair per row. The sets must be non-empty."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> None:
        self._higher = (left > right).sum(axis=1)
        self._lower = (left < right).sum(axis=1)
        self._equal = left.shape[1] - self._higher - self._lower
        self._share = left_size / (left_size + right_size)
        self._ceiling = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the higher, lower and equal register counts at a given Jaccard similarity."""
        p_high = _higher_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_low = _higher_register_probability(1 - self._share - self._share * similarity)
        return (
            self._higher * np.log(p_high)
            + self._lower * np.log(p_low)
            + self._equal * np.log(1 - p_high - p_low)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        midpoint = step = self._ceiling / 2
        for _ in range(_SEARCH_STEPS):
            step = step / 2
            is_increasing = self.log_likelihood(
                midpoint + step / 64
            ) > self.log_likelihood(midpoint - step / 64)
            midpoint = np.where(is_increasing, midpoint + step, midpoint - step)
        return midpoint

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Test whether the similarity could be at least ``threshold``, with false negative rate ``miss_rate``."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.minimum(threshold, self._ceiling)
        )
        return (self._ceiling >= threshold) & (
            (estimate >= threshold) | (log_ratio <= -math.log(miss_rate))
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given the fraction of the union exclusive to it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
    ) / math.log(BASE)
