"""A run-length Burrows-Wheeler transform (BWT) index with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2020). Repetitive text has few runs, and values
inside a run can be derived from the boundary samples: when two adjacent suffixes are preceded by
the same byte, they continue a match that started one position earlier.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from decantry.llm.arrays import run_starts


@dataclass(frozen=True)
class RunLengthIndex:
    """An index over concatenated passages, each followed by a unique terminator.

    Run ``j`` of the BWT consists of ``lengths[j]`` copies of the symbol ``heads[j]``: a byte, or a
    terminator if 256 or above. Its first and last suffixes start at ``firsts[j]`` and ``lasts[j]``.
    ``overlaps[j]`` is the length of the longest common prefix (LCP) of its last suffix and the
    first suffix of the next run.
    """

    heads: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    overlaps: np.ndarray
    passage_starts: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Index one or more passages, given their concatenated symbols and boundary offsets.

        Symbols wider than a byte are replaced by their ranks, with terminators numbered after them.
        """
        passage_indices = np.arange(len(offsets) - 1)
        alphabet = range(256)
        if data.itemsize > 1:
            alphabet, data = np.unique(data, return_inverse=True)
        symbols = np.insert(
            data.astype(np.int32), offsets[1:], len(alphabet) + passage_indices
        )
        suffix_array, ranks_by_level = _sort_suffixes(symbols)
        bwt = symbols[suffix_array - 1]
        starts = run_starts(bwt)
        lengths = np.diff(starts, append=len(symbols))
        firsts = suffix_array[starts]
        lasts = suffix_array[starts + lengths - 1]
        lcp = _common_prefix_lengths(ranks_by_level, lasts[:-1], firsts[1:])
        return cls(
            bwt[starts], lengths, firsts, lasts, lcp, offsets[:-1] + passage_indices
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        A single pass in text order tracks the current match end, which only changes at a sample.
        """
        positions = np.arange(self.lengths.sum())
        match_ends = positions.copy()
        for samples in (self.lasts[:-1], self.firsts[1:]):
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + self.overlaps
            )
        return np.maximum.accumulate(match_ends) - positions

    def long_matches(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start and end of spans covered by ``length``-symbol matches."""
        is_long = self.matching_statistics() >= length
        boundaries = np.flatnonzero(np.diff(is_long, prepend=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] - 1 + length
        passage_indices = np.searchsorted(self.passage_starts, starts, "right") - 1
        offsets = self.passage_starts[passage_indices]
        return passage_indices, starts - offsets, ends - offsets


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Use prefix doubling to compute the suffix array and the prefix ranks at lengths 1, 2, 4, etc."""
    ranks_by_level = [symbols]
    while True:
        prefix_length = 1 << len(ranks_by_level) - 1
        keys = ranks_by_level[-1].astype(np.int64) << 32
        keys[:-prefix_length] |= ranks_by_level[-1][prefix_length:]
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return suffix_array, ranks_by_level
        ranks_by_level.append(np.zeros(len(symbols), np.int32))
        ranks_by_level[-1][suffix_array[1:]] = np.cumsum(is_new_key, dtype=np.int32)


def _common_prefix_lengths(
    ranks_by_level: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lcp = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[left + lcp] == ranks[right + lcp]).astype(np.int64) << level
    return lcp
