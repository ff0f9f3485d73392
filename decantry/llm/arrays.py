"""Array primitives for work inside tasks, on many texts laid end to end."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_SHORT_SPAN_BYTES = 32


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that part them. Null counts as empty."""
    values = texts.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``. The bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every item, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any column differs from the row before, and the first place."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """The slices within which no column changes."""
    cuts = [*run_starts(*columns).tolist(), len(columns[0])]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each hold about ``limit`` in size, or one larger item."""
    return iter_run_slices(counts_to_offsets(sizes + 1)[:-1] // limit)


def value_lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each text or the items of each list; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose item ``i`` is the bytes ``i`` to ``i + 7`` as one number, zero past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the constants of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. Short spans are hashed together, eight bytes a step."""
    words = sliding_uint64_view(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(hashes ^ (words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
    going = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
    for done in range(8, _SHORT_SPAN_BYTES, 8):
        rest = lengths[going] - done
        word = words[starts[going] + done] & LOW_BYTE_MASKS[np.minimum(rest, 8)]
        hashes[going] = mix64(hashes[going] ^ word)
        going = going[rest > 8]
    long = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
    view = memoryview(data)
    spans = zip(starts[long].tolist(), lengths[long].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(view[start : start + length])
        for start, length in spans
    )
    hashes[long] = np.fromiter(digests, np.uint64, len(long))
    return hashes
