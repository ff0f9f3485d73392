"""Good-Turing discounts, backoff weights, and the compact model metadata that every task needs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from decantry.llm.katz.parcels import Columns, hash_rows

# Counts above this threshold are not discounted, as Katz recommends.
MAX_DISCOUNTED_COUNT = 5
# Word id that pads the start of each text. It is used only as context and is never predicted.
START_TOKEN_ID = 0

_CHUNKS_PER_SHARD = 8


def good_turing_discounts(count_of_counts: list[int]) -> list[float]:
    """Return the discount factor for each count from 0 to 6.

    ``count_of_counts[r]`` is the number of n-grams that occur r times. A factor defaults to 1 when
    the corpus is too small or too repetitive to give a value between 0 and 1.
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    factors = [1.0] * (cutoff + 1)
    if count_of_counts[1] > cutoff * count_of_counts[cutoff]:
        correction = cutoff * count_of_counts[cutoff] / count_of_counts[1]
        for count in filter(count_of_counts.__getitem__, range(1, cutoff)):
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            factor = (turing_ratio - correction) / (1 - correction)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


def normalise(
    total_counts: np.ndarray, leftover_counts: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count divisor and backoff weight for each context.

    ``total_counts`` is the sum of the context's n-gram counts, ``leftover_counts`` is the amount
    removed by discounting, and ``lower_order_mass`` is the n-grams' total probability at the next
    lower order. If nothing was discounted, a pseudocount of 1 is shared among the unseen words so
    that no text has zero probability.
    """
    pseudocount = leftover_counts == 0
    return total_counts + pseudocount, (leftover_counts + pseudocount) / (
        total_counts + pseudocount
    ) / np.maximum(1 - lower_order_mass, 1e-15)


@dataclass(frozen=True)
class ModelMetadata:
    """Unigram counts, discount factors and shard layout of a model.

    Word ids start at 1 in descending count order, so the counts are run-length encoded: run ``i``
    covers ``step_words[i]`` ids with count ``step_counts[i]``. N tokens give fewer than sqrt(2N)
    runs. The id after the last word is reserved for out-of-vocabulary words.
    """

    texts: int
    step_counts: list[int]
    step_words: list[int]
    shard_tokens: int
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def tokens(self) -> int:
        return int(np.dot(self.step_counts, self.step_words))

    @property
    def unknown(self) -> int:
        return sum(self.step_words) + 1

    @property
    def shards(self) -> int:
        return self.tokens // self.shard_tokens + 1

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        run_indices = np.searchsorted(
            np.cumsum([START_TOKEN_ID, *self.step_words]), word_ids
        )
        return np.array([self.texts, *self.step_counts, 0])[run_indices]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def unigram_probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        """Return discounted relative frequencies. The unknown-word class gets the leftover mass."""
        run_counts = np.array(self.step_counts, np.int64)
        leftover_count = np.dot(
            run_counts - self.discounted(1, run_counts), self.step_words
        )
        divisor, unknown_prob = normalise(
            np.int64(self.tokens), leftover_count, np.float64(0)
        )
        counts = self.counts_of(word_ids)
        return np.where(counts > 0, self.discounted(1, counts) / divisor, unknown_prob)

    def pieces_of(self, contexts: Columns) -> np.ndarray:
        """Return the number of shards per context, more than one if all its words are frequent."""
        count_upper_bounds = self.counts_of(np.maximum.reduce(contexts))
        return np.minimum(
            count_upper_bounds * _CHUNKS_PER_SHARD // self.shard_tokens + 1, self.shards
        )

    def shards_of(self, grams: Columns) -> np.ndarray:
        *contexts, words = grams
        context_hashes = (hash_rows(contexts) >> 2).view(np.int64)
        return (context_hashes + words % self.pieces_of(contexts)) % self.shards
