"""Prefilter a large table to avoid shuffling all of it when the other side of a join is small.

The other side is counted first to decide whether it can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.operators.aggregates import aggregate_having, summarize
from decantry.operators.skew import require_same_key_types
from decantry.session import checkpoint_rows

# Maximum number of keys to broadcast.
BROADCAST_KEYS_SETTING = "spark.decantry.broadcastKeys"
MAX_BROADCAST_KEYS = 2_000_000

_HASH, _WORD, _BITS = "_hash", "_word", "_bits"
# A broadcast row takes about 64 bytes of memory, so keys are broadcast as a Bloom filter with at
# most this many rows, each holding one 64-bit word.
_BLOOM_FILTER_WORDS = 250_000
_BITS_PER_KEY = 4


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before a join with ``keys_df``, without shuffling it.

    If the keys can be broadcast, a Bloom filter drops non-matching rows during the scan, apart
    from a few false positives. Otherwise ``df`` is returned unchanged and the join filters it.
    """
    require_same_key_types(df, keys_df, on)
    return _apply_bloom_filter(
        df, on, keys_df.select(F.xxhash64(*on).alias(_HASH)).distinct()
    )


def prefilter_shared_keys(df: DataFrame, on: Sequence[str], row_id: str) -> DataFrame:
    """Like ``prefilter_by_keys``, but for keys shared by rows with different ``row_id`` values."""
    shared_hashes_df = aggregate_having(
        df,
        [F.xxhash64(*on).alias(_HASH)],
        "low < high",
        low=F.min(row_id),
        high=F.max(row_id),
    )
    return _apply_bloom_filter(df, on, checkpoint_rows(shared_hashes_df.select(_HASH)))


def can_broadcast(keys_df: DataFrame, weight: int = 1) -> bool:
    """Return whether a table with a few numeric columns is within the broadcast threshold.

    For wider tables, each row counts as ``weight`` keys.
    """
    max_keys = int(
        keys_df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(MAX_BROADCAST_KEYS))
    )
    return keys_df.count() * weight <= max_keys


def _apply_bloom_filter(
    df: DataFrame, on: Sequence[str], hashes_df: DataFrame
) -> DataFrame:
    if not can_broadcast(hashes_df):
        return df
    word_index, bitmask = _bloom_filter_entry(F.col(_HASH))
    bloom_filter_df = summarize(
        hashes_df, [word_index.alias(_WORD)], **{_BITS: F.bit_or(bitmask)}
    )
    word_index, bitmask = _bloom_filter_entry(F.xxhash64(*on))
    might_contain = (word_index == F.col(_WORD)) & (
        F.bitwise_not(_BITS).bitwiseAND(bitmask) == 0
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def _bloom_filter_entry(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key hash."""
    offsets = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    masks = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
    )
    return F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
