"""Word tokenization: split on ASCII whitespace and lowercase ASCII letters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName
from decantry.llm.arrays import bytes_of, hash_spans

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def count_words(text: ColumnOrName) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_REGEX)).cast("long")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word in order, and each text's offsets into the hashes."""
    data, offsets = bytes_of(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    space_mask = is_space(data)
    boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    hashes = hash_spans(data, starts, boundaries[1::2] - starts)
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
