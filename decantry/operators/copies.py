"""Deduplicate records that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from decantry.operators.ranking import deduplicate


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with equal keys are identical. Supports streaming.

    Each task deduplicates locally before the shuffle. For batch input, a window group limit does
    this, and moves whole rows faster than ``dropDuplicates``, which aggregates each column. Spark
    has no streaming equivalent, so streams are first deduplicated within each Arrow batch.
    """
    keys = list(keys)
    if not df.isStreaming:
        return deduplicate(df, keys, order_by=keys)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
