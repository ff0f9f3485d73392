"""Project and reshape columns to match a target schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName, as_column


def map_columns(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select only the columns named in ``mapping``, each from a source column or expression."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def add_constants(df: DataFrame, **constants: object) -> DataFrame:
    """Prepend literal columns, typically to tag rows with their source."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in constants.items()), "*"
    )


def convert_columns(
    df: DataFrame, columns: Iterable[str], converter: Callable[[str], Column]
) -> DataFrame:
    """Apply ``converter`` to each of ``columns``, leaving the other columns unchanged."""
    return df.withColumns({name: converter(name) for name in columns})


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Spark inlines a projected expression into every filter that references it, but does not inline
    the output of a generator such as ``explode``.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def record(**fields: object) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs that share a schema into rows, for use in ``select``."""
    return F.inline(F.array(*records))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
