"""Rank rows by an integer key without sorting or shuffling the rows.

Keys are packed into bitmaps, one per contiguous range of values. A key's rank is the number of
keys in earlier ranges plus the number of set bits up to and including its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.operators.aggregates import row_count, summarize
from decantry.operators.narrowing import can_broadcast
from decantry.operators.ranking import running_total
from decantry.session import checkpoint_rows

_RANGE = "_range"
_SIZE = "_size"
_BEFORE = "_before"
_ALL = "_all"
_RANGE_BITS, _WORD_BITS = 8, 6
_WORD_COLUMNS = [f"_word_{i}" for i in range(1 << (_RANGE_BITS - _WORD_BITS))]


@dataclass(frozen=True)
class PackedKeys:
    """A bitmap-encoded key set that is small enough to broadcast."""

    ranges: DataFrame

    def number(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Append the 1-based rank of each row's key in the set, or null if the key is absent."""
        word_index, bit_offset = _word_and_bit(key_col)
        preceding_count = F.col(_BEFORE)
        rank = F.when(F.lit(False), 0)
        for i, word_col in enumerate(_WORD_COLUMNS):
            # The shift discards higher keys and moves this key's bit into the sign bit.
            shifted_word = F.call_function(
                "shiftleft", F.col(word_col), 63 - bit_offset
            )
            rank = rank.when(
                (word_index == i) & (shifted_word < 0),
                preceding_count + F.bit_count(shifted_word),
            )
            preceding_count += F.bit_count(word_col)
        in_range = F.shiftright(key_col, _RANGE_BITS) == F.col(_RANGE)
        joined_df = df.join(F.broadcast(self.ranges), in_range, "left")
        return joined_df.select(*df.columns, rank.alias(output_col))


def pack_keys(keys_df: DataFrame) -> PackedKeys | None:
    """Pack a single-column DataFrame of integer keys into bitmaps.

    Returns None if a key is null or duplicated, or if the keys span too many ranges to broadcast.
    """
    (key_col,) = keys_df.columns
    word_index, bit_offset = _word_and_bit(key_col)
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    word_aggs = {
        word_col: F.bit_or(F.when(word_index == i, bitmask).otherwise(0))
        for i, word_col in enumerate(_WORD_COLUMNS)
    }
    range_id = F.shiftright(key_col, _RANGE_BITS).alias(_RANGE)
    ranges_df = summarize(keys_df, [range_id], **word_aggs, **{_SIZE: row_count()})
    if not can_broadcast(ranges_df, weight=len(_WORD_COLUMNS)):
        return None
    ranges_df = checkpoint_rows(ranges_df)
    has_duplicates = F.col(_SIZE) != sum(map(F.bit_count, _WORD_COLUMNS))
    if not ranges_df.filter(F.isnull(_RANGE) | has_duplicates).isEmpty():
        return None
    cumulative_df = running_total(
        ranges_df.withColumn(_ALL, F.lit(0)), [_ALL], [_RANGE], _SIZE, _BEFORE
    )
    preceding_count = (F.col(_BEFORE) - F.col(_SIZE)).alias(_BEFORE)
    return PackedKeys(
        checkpoint_rows(cumulative_df.select(_RANGE, preceding_count, *_WORD_COLUMNS))
    )


def _word_and_bit(key_col: str) -> tuple[Column, Column]:
    word_index = F.shiftright(key_col, _WORD_BITS).bitwiseAND(len(_WORD_COLUMNS) - 1)
    return word_index, F.col(key_col).bitwiseAND(63).cast("int")
