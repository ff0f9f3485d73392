"""Skew-safe sorting, ranking and running totals that never process a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName
from decantry.functions.text import default_if_null
from decantry.operators.skew import HotKeys, detect_hot_keys, max_salt_buckets
from decantry.session import checkpoint_rows

_SLICE = "_slice"
_PLACE = "_place"
_GROUP = "_group"
_CARRIED = "_carried"
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_POSITION_BITS = 33


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows and sort within each partition. Strings compare by code point."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def top_k_rows(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order_by``, with a 1-based rank in ``output_col``.

    Negate a numeric column to sort it descending. Each task emits only its local top ``k`` rows.
    """
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_df = df.orderBy(*order_by).limit(k).agg(F.collect_list(entry).alias("entries"))
    ranked_df = top_df.select(F.posexplode(F.sort_array("entries")))
    return ranked_df.selectExpr("col.row.*", f"pos + 1 AS `{output_col}`")


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive IDs in global sort order, independent of the input partitioning.

    The range-partitioned rows are checkpointed because Spark resamples range boundaries on every
    evaluation. Each partition's IDs are then offset by the row count of the preceding partitions.
    """
    indexed_df = checkpoint_rows(
        sort_rows(df, order_by).withColumn(_PLACE, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(_PLACE, _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    first_ids = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offsets = ", ".join(
        f"{first - (i << _POSITION_BITS)}L" for i, first in enumerate(first_ids)
    )
    surrogate_key = F.col(_PLACE) + F.get(F.expr(f"array({offsets})"), partition_id)
    return indexed_df.withColumn(output_col, surrogate_key).drop(_PLACE)


def number_by_key(df: DataFrame, keys_df: DataFrame, output_col: str) -> DataFrame:
    """Assign an ID to each distinct value of single-column ``keys_df`` and join the IDs to ``df``.

    Only the keys are sorted, so wide rows are shuffled once, or not at all if already partitioned
    by that key. Rows whose non-null key is missing from ``keys_df`` get a null ID.
    """
    (key,) = keys_df.columns
    ids_df = assign_surrogate_keys(keys_df.distinct(), [key], output_col)
    # Null keys never match in the join, but they sort first, so their ID is 1.
    null_key_id = F.when(F.isnull(key), F.lit(1).cast("bigint"))
    return (
        df.drop(output_col)
        .join(ids_df, key, "left")
        .withColumn(output_col, F.coalesce(output_col, null_key_id))
    )


def number_within_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    row_id: Sequence[str] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add an exact bigint row number within each group. Tied rows get distinct numbers."""
    hot_keys = detect_hot_keys(df, keys, row_id)
    ranked_df = _accumulate(
        df, keys, order_by, output_col, F.row_number(), F.count(F.lit(1)), hot_keys
    )
    return ranked_df.withColumn(
        output_col, F.expr(f"(bigint(`{output_col}`) - 1) * {step} + {start}")
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within each group, treating null as 0."""
    total = F.sum(default_if_null(value, 0))
    if hot_keys is None:
        hot_keys = detect_hot_keys(df, keys)
    return _accumulate(df, keys, order_by, output_col, total, total, hot_keys)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``output_col``.

    For small ``k``, Spark's window group limit keeps only ``k`` rows per group in each input task
    before the shuffle, so even a hot key contributes just a few rows per task.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked_df = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked_df = number_within_group(df, keys, order_by, output_col)
    return ranked_df.filter(f"`{output_col}` <= {k}").withColumn(
        output_col, F.expr(f"int(`{output_col}`)")
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row for each key. Values from different rows are never merged."""
    return top_k_per_group(df, keys, order_by, 1, _PLACE).drop(_PLACE)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    window_expr: Column,
    slice_total: Column,
    hot_keys: HotKeys,
) -> DataFrame:
    """Evaluate the additive ``window_expr``, splitting hot keys into range-partitioned slices.

    Each slice is a separate window partition, offset by the ``slice_total`` of preceding slices.
    """

    def accumulate_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return window_expr.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not hot_keys:
        return df.withColumn(output_col, accumulate_over(*keys))
    is_hot = hot_keys.is_hot()
    num_slices = min(
        sum(hot_keys.pieces_by_hash.values()), max_salt_buckets(df.sparkSession)
    )

    # The checkpointed ID breaks ties, so range boundaries can fall even between exact duplicates.
    hot_df = checkpoint_rows(
        df.filter(is_hot).withColumn(_PLACE, F.monotonically_increasing_id())
    )
    partitioned_df = hot_df.repartitionByRange(num_slices, *keys, *order_by, _PLACE)
    sliced_df = checkpoint_rows(
        partitioned_df.withColumn(_SLICE, F.spark_partition_id()).drop(_PLACE)
    )

    # The offsets are safe to broadcast: at most one row per hot key plus one per partition.
    preceding = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(F.struct(*keys).alias(_GROUP), _SLICE)
        .agg(slice_total.alias(_CARRIED))
        .withColumn(_CARRIED, F.sum(_CARRIED).over(preceding))
    )
    return (
        df.filter(~is_hot)
        .withColumn(_SLICE, F.lit(-1))
        .unionByName(sliced_df)
        .withColumn(output_col, accumulate_over(*keys, _SLICE))
        .withColumn(_GROUP, F.struct(*keys))
        .join(F.broadcast(offsets_df), [_GROUP, _SLICE], "left")
        .withColumn(output_col, F.col(output_col) + default_if_null(_CARRIED, 0))
        .drop(_GROUP, _SLICE, _CARRIED)
    )
