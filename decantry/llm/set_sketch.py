"""SetSketch (Ertl, VLDB 2021): represents a set as registers of truncated logarithms of minima.

Each element draws an exponential value per register, and each register stores its quantized minimum.
The register-wise maximum of two sketches is the sketch of the union. Registers collide with a
probability close to the Jaccard similarity, so they support LSH banding like MinHash values at a
quarter of the size.
"""

from __future__ import annotations

import numpy as np

from decantry.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_parent_indices

NUM_REGISTERS = 128
# The paper's parameters for two-byte registers: the logarithm base and the exponential rate.
BASE, RATE = 1.001, 20.0

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
# A pair at the threshold reaches this log-likelihood ratio with a probability of about 1e-7.
_DECISIVE_LOG_RATIO = 14.0


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element's values are generated in ascending order as Poisson process arrivals, each assigned
    to a random register. Sampling stops once a value cannot lower any minimum, usually after one or
    two draws.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_indices = offsets_to_parent_indices(offsets)
    last_arrival = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(draws[:, None] * GOLDEN_GAMMA + elements)
        gaps = np.log(((bits >> 11).view(np.int64) + 1) * 2.0**-53) / -(
            RATE * NUM_REGISTERS
        )
        arrivals = last_arrival + (gaps.cumsum(axis=0) if len(draws) > 1 else gaps)
        flat_indices = set_indices * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_arrival = arrivals[-1][active]
        num_draws += len(draws)
    registers = np.floor(1 - np.log(minima.clip(min=1e-300)) / np.log(BASE))
    return registers.clip(0, _MAX_REGISTER_VALUE).astype(np.uint16)


class JointEstimate:
    """Estimates the Jaccard similarity of set pairs from their sketches and known cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = np.count_nonzero(left > right, axis=1)
        self._less = np.count_nonzero(left < right, axis=1)
        self._share = left_sizes / (left_sizes + right_sizes)

    def log_likelihood(self, jaccard: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``jaccard`` given the greater, less and equal register counts."""
        left_share = self._share
        right_share = 1 - self._share
        p_greater, p_less = (
            -np.log1p(-exclusive_share.clip(min=0) * (BASE - 1) / BASE) / np.log(BASE)
            for exclusive_share in (
                left_share - right_share * jaccard,
                right_share - left_share * jaccard,
            )
        )
        counts = self._greater, self._less, NUM_REGISTERS - self._greater - self._less
        probabilities = p_greater, p_less, 1 - p_greater - p_less
        return sum(
            n * np.log(p.clip(min=1e-300)) for n, p in zip(counts, probabilities)
        )

    def jaccard(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate, using the closed form for a base near 1."""
        left_share = self._share
        right_share = 1 - self._share
        left_term = left_share**2 * (NUM_REGISTERS - self._greater)
        right_term = right_share**2 * (NUM_REGISTERS - self._less)
        root = np.sqrt(
            (left_term - right_term) ** 2
            + 4 * self._greater * self._less * (left_share * right_share) ** 2
        )
        return (left_term + right_term - root) / (
            2 * NUM_REGISTERS * left_share * right_share
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of pairs that pass the size filter and likelihood-ratio test at ``threshold``."""
        estimate = self.jaccard()
        min_share = np.minimum(self._share, 1 - self._share)
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        passes_size_filter = min_share / (1 - min_share) >= threshold - 1e-9
        return passes_size_filter & (
            (estimate >= threshold) | (log_ratio < _DECISIVE_LOG_RATIO)
        )
