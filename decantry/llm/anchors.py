"""Segment texts so that identical windows of symbols fall in segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring whose leading
bytes have the lowest hash. It depends only on the window's content, and adjacent windows usually
share it, so each text produces few segments.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from decantry.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    bytes_of,
    sliding_uint64_view,
    hash_spans,
    list_array,
    run_starts,
)

SEGMENTS_TYPE = "array<struct<anchor long, start int, end int, sightings int>>"

# Returns the concatenated symbols of all texts as unsigned integers, plus per-text offsets.
SymbolReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)


def segments_of(
    texts: pa.Array, window: int, anchor: int, symbols_of: SymbolReader = bytes_of
) -> pa.Array:
    """Split each text into segments so that every window belongs to exactly one segment.

    ``sightings`` is greater than 1 when periodic text repeats the same anchor consecutively.
    Lengths and positions are measured in symbols.
    """
    data, offsets = symbols_of(texts)
    change_points, positions = _minimizers(data, window, anchor)
    starts = np.union1d(change_points, offsets[:-1][np.diff(offsets) >= window])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    positions = positions[np.searchsorted(change_points, starts, "right") - 1]
    lengths = np.full(len(positions), anchor * data.itemsize)
    hashes = hash_spans(data.view(np.uint8), positions * data.itemsize, lengths).view(
        np.int64
    )

    first_idx = run_starts(text_idx, hashes, (starts - offsets[text_idx]) // window)
    anchor_counts = np.diff(first_idx, append=len(starts))
    starts = starts[first_idx]
    text_idx = text_idx[first_idx]
    ends = np.minimum(
        np.append(starts, len(data))[1:] - 1 + window, offsets[text_idx + 1]
    )
    int_fields = starts - offsets[text_idx], ends - offsets[text_idx], anchor_counts
    segments = pa.StructArray.from_arrays(
        [hashes[first_idx], *(values.astype(np.int32) for values in int_fields)],
        ["anchor", "start", "end", "sightings"],
    )
    return list_array(segments, np.searchsorted(text_idx, np.arange(len(offsets))))


def _minimizers(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the minimizer changes, and its new position at each."""
    prefixes = sliding_uint64_view(data.view(np.uint8))[:: data.itemsize]
    anchor_mask = LOW_BYTE_MASKS[min(anchor * data.itemsize, 8)]
    num_candidates = window - anchor + 1
    num_windows = len(data) - window + 1
    change_points = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    for start in range(0, num_windows, _BLOCK_SIZE):
        keys = (
            prefixes[start : min(start + _BLOCK_SIZE, num_windows) + num_candidates - 1]
            & anchor_mask
        )
        keys *= GOLDEN_GAMMA
        keys &= ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        change_idx = run_starts(keys)
        change_points.append(start + change_idx)
        positions.append(start + (keys[change_idx] & _POSITION_MASK).view(np.int64))
    change_points = np.concatenate(change_points)
    positions = np.concatenate(positions)
    change_idx = run_starts(positions)
    return change_points[change_idx], positions[change_idx]
