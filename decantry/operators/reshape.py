"""Convert between nested records and flat tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decantry.functions import ColumnOrName, as_column
from decantry.operators.routing import split_rows
from decantry.spec import Field

PARENT_KEY = "parent_key"
OCCURRENCE_INDEX = "occurrence_index"


def flatten_groups(df: DataFrame) -> DataFrame:
    """Recursively flatten structs (non-repeating groups) into top-level columns."""

    def iter_leaf_paths(schema: StructType, prefix: str) -> Iterator[str]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, f"{prefix}`{field.name}`.")
            else:
                yield f"{prefix}`{field.name}`"

    flat_df = df.select(*iter_leaf_paths(df.schema, ""))
    if len(set(flat_df.columns)) < len(flat_df.columns):
        raise ValueError(
            f"lifting the groups would repeat a column name: {flat_df.columns}"
        )
    return flat_df


def flatten_multi_value(
    df: DataFrame, key: str, items: str, name: str, carry: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Explode the ``items`` array into child rows with the parent key and a 1-based index.

    Null elements are kept; null and empty arrays produce no rows. ``carry`` adds parent columns.
    """
    child_df = df.select(
        F.col(key).alias(PARENT_KEY),
        *carry,
        F.posexplode(items).alias(OCCURRENCE_INDEX, name),
    )
    other_cols = [
        column
        for column in child_df.columns
        if column not in (PARENT_KEY, OCCURRENCE_INDEX)
    ]
    index = (F.col(OCCURRENCE_INDEX) + 1).alias(OCCURRENCE_INDEX)
    return child_df.select(PARENT_KEY, index, *other_cols)


def flatten_periodic_group(
    df: DataFrame, key: str, items: str, carry: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Explode an array of structs like ``flatten_multi_value``, with one column per field."""
    return flatten_groups(flatten_multi_value(df, key, items, "_item", carry))


def cap_occurrences(child_df: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split child rows into the first ``limit`` occurrences per parent and the overflow."""
    return split_rows(child_df, F.col(OCCURRENCE_INDEX) <= limit)


def nest_children(
    child_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item: ColumnOrName,
    name: str,
) -> DataFrame:
    """Collect child values into one ordered array per parent, preserving nulls.

    Each array must fit in a single row, so first filter out children that no parent will use.
    """
    entries = F.collect_list(F.struct(*order_by, as_column(item).alias("_item")))
    return child_df.groupBy(*keys).agg(F.sort_array(entries)["_item"].alias(name))


def add_missing_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add missing fields as typed null columns, leaving existing columns unchanged."""
    existing = {name.lower() for name in df.columns}
    missing = [field for field in fields if field.name.lower() not in existing]
    return df.select(
        "*", *(F.lit(None).cast(field.type).alias(field.name) for field in missing)
    )
