"""Pack columns of small integers so that many n-grams share one table or shuffle row.

Storing one row per n-gram would take several times the size of the text. Instead, values are
encoded as varints (LEB128), and the sorted first column is delta-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from decantry.llm.arrays import (
    binary_array,
    bytes_of,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_starts,
)

Columns = Sequence[np.ndarray]


def pack_numbers(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative integers as one binary value, or one per ``offsets`` range."""
    max_value = int(values.max(initial=0))
    remaining = values.astype(np.min_scalar_type(max_value))
    encoded = np.empty((len(values), max(-(-max_value.bit_length() // 7), 1)), np.uint8)
    is_used = np.empty(encoded.shape, bool)
    widths = np.ones(len(values), np.uint8)
    has_more = True
    for byte_idx in range(encoded.shape[1]):
        is_used[:, byte_idx], has_more = has_more, remaining > 0x7F
        encoded[:, byte_idx] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        widths += has_more
        remaining >>= 7
    data = encoded.ravel()[np.flatnonzero(is_used)]
    byte_offsets = (
        np.array([0, len(data)])
        if offsets is None
        else counts_to_offsets(widths)[offsets]
    )
    return binary_array(data, byte_offsets)


def unpack_numbers(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat array, with offsets delimiting each input element's values."""
    data, byte_offsets = bytes_of(packed)
    last_byte_idx = np.flatnonzero(data < 0x80)
    values = data[last_byte_idx].astype(np.int64)
    pending = np.flatnonzero(data[last_byte_idx - 1] > 0x7F)
    lookback = 1
    while len(pending):
        byte_idx = last_byte_idx[pending] - lookback
        values[pending] = values[pending] << 7 | data[byte_idx] & 0x7F
        pending = pending[np.flatnonzero(data[byte_idx - 1] > 0x7F)]
        lookback = lookback + 1
    return values, np.searchsorted(last_byte_idx, byte_offsets)


def pack(columns: Columns, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack rows into chunks, each a list with one binary value per column.

    The first column must be sorted in ascending order within each chunk.
    """
    offsets = np.array([0, len(columns[0])]) if offsets is None else offsets
    deltas = np.diff(columns[0], prepend=0)
    chunk_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[chunk_starts] = columns[0][chunk_starts]
    packed = pa.concat_arrays(
        [pack_numbers(column, offsets) for column in (deltas, *columns[1:])]
    )
    chunk_order = np.arange(len(packed)).reshape(len(columns), -1).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(offsets), dtype=np.int32) * len(columns), packed.take(chunk_order)
    )


def unpack(packed: pa.Array, num_columns: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode packed chunks and return the concatenated columns and the chunk offsets."""
    encoded = packed.flatten()
    decoded = [
        unpack_numbers(encoded.take(np.arange(i, len(encoded), num_columns)))
        for i in range(num_columns)
    ]
    deltas, offsets = decoded[0]
    prefix_sums = counts_to_offsets(deltas)
    first_column = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return [first_column, *(values for values, _ in decoded[1:])], offsets


def shard_sort_order(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by shard, as used by ``partition_by_shard``."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def partition_by_shard(
    columns: Columns, shards: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Partition sorted rows and return the non-empty shard IDs with a packed chunk for each."""
    order = shard_sort_order(shards)
    shards = shards[order]
    starts = run_starts(shards)
    return shards[starts], pack(
        [column[order] for column in columns], np.r_[starts, len(order)]
    )


def distinct_rows(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map input rows to them."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = offsets_to_parent_indices(np.r_[starts, len(keys)])
    distinct_idx = order[starts]
    return [column[distinct_idx] for column in columns], inverse


def hash_rows(columns: Columns) -> np.ndarray:
    hashes = mix64(columns[0].view(np.uint64) + 1)
    for column in columns[1:]:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def pack_floats(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        np.ascontiguousarray(values, np.float64).view(np.uint8), 8 * offsets
    )


def unpack_floats(packed: pa.Array) -> np.ndarray:
    return bytes_of(packed)[0].view(np.float64)
