"""Apply vectorized Arrow functions to Spark rows, in size-bounded chunks or group by group."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.llm.arrays import value_lengths, slice_by_size

# Small enough for a chunk's temporary arrays to fit in the CPU cache.
CHUNK_SIZE = 1 << 18

_OUTPUT_BATCH_BYTES = 1 << 18


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of strings or lists."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_size(value_lengths(values), CHUNK_SIZE):
                yield func(values[chunk])

    return F.arrow_udf(apply, return_type)


def pieces_of(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_size`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk in slice_by_size(value_lengths(batch["text"]), chunk_size):
            yield batch[chunk]


def with_struct_fields(
    df: DataFrame, struct: Column, keep: Column | str = "*"
) -> DataFrame:
    """Select ``keep`` and add the struct's fields as columns, overwriting any with the same name."""
    temp_col = f"fields_{uuid.uuid4().int}"
    df = df.select(keep, struct.alias(temp_col))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to each group, passed as an iterator of batches sorted by ``order_by``.

    Unlike ``applyInArrow``, this transfers many small groups per batch and supports a secondary sort.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for group_batches in iter_groups(batches, keys):
            for result in func(group_batches):
                buffer.append(result)
                buffered_bytes += result.get_total_buffer_size() + 1024
                if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                    yield whole(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield whole(buffer)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(apply, schema)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator]:
    """Yield an iterator of batches for each group. The input must be sorted by ``keys``."""
    for _, group in groupby(
        _split_at_keys(batches, keys), lambda keyed_batch: keyed_batch[0]
    ):
        yield (batch for _, batch in group)


def whole(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate a group's batches into one. The group must fit in memory."""
    batches = list(batches)
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def _split_at_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    for batch in filter(len, batches):
        key_columns = [batch[key] for key in keys]
        same_key = np.ones(len(batch) - 1, bool)
        for column in key_columns:
            both_null = pc.and_(column[1:].is_null(), column[:-1].is_null())
            same_key &= np.asarray(
                pc.coalesce(pc.equal(column[1:], column[:-1]), both_null)
            )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(~same_key) + 1).tolist(), len(batch)]
        ):
            yield [column[start].as_py() for column in key_columns], batch[start:stop]
