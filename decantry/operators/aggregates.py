"""Exact counts and totals. All use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName
from decantry.functions.text import default_if_null
from decantry.operators.reshape import nest_children


def row_count() -> Column:
    return F.count(F.lit(1))


def sum_or_zero(column: ColumnOrName) -> Column:
    return default_if_null(F.sum(column), 0)


def summarize(
    df: DataFrame, keys: Sequence[ColumnOrName], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return exactly one row."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def aggregate_having(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    having: Column | str,
    /,
    **measures: Column,
) -> DataFrame:
    """Aggregate by ``keys`` and return the groups that satisfy the ``having`` condition."""
    return summarize(df, keys, **measures).filter(having)


def count_rows(df: DataFrame, /, **conditions: Column) -> DataFrame:
    """Return one row with the total ``row_count`` and a count for each named condition."""
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    return summarize(df, [], row_count=row_count(), **counts)


def value_counts(
    df: DataFrame, columns: Sequence[ColumnOrName], output_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct combination of values, including nulls."""
    return summarize(df, columns, **{output_col: row_count()})


def duplicate_stats(group_size: ColumnOrName) -> dict[str, Column]:
    """Return group-size aggregates that measure the effect of deduplicating to one row per group."""
    return {
        "groups": F.count(group_size),
        "duplicates_removed": sum_or_zero(group_size) - F.count(group_size),
        "largest_group": default_if_null(F.max(group_size), 0),
    }


def capacity_stats(group_size: str, capacity: int) -> dict[str, Column]:
    """Return group-size aggregates that measure the effect of capping groups at ``capacity`` rows."""
    size = F.col(group_size)
    return {
        "kept": sum_or_zero(F.when(size > capacity, capacity).otherwise(size)),
        "surplus": sum_or_zero(F.when(size > capacity, size - capacity)),
        "groups_over": F.count_if(size > capacity),
    }


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    text: ColumnOrName,
    separator: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``row_count`` and the texts concatenated in order for each key, skipping null texts."""
    nested_df = nest_children(df, keys, order_by, text, output_col)
    return nested_df.select(
        *keys,
        F.size(output_col).alias("row_count"),
        F.array_join(output_col, separator).alias(output_col),
    )
