"""Lookups and key resolution. Lookups never add or drop rows, and null keys never match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from decantry.functions.text import format_message
from decantry.operators.constraints import check_unique, require_no_violations
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.skew import HotKeys, salted_join

# Lookup tables with at most this many rows are inlined in the query plan instead of joined.
MAX_INLINE_ROWS = 128

_MATCH_COLUMN = "_match"


def collect_if_small(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> list[Row] | None:
    """Collect ``df`` if it has at most ``limit`` rows; otherwise return None."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    values: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append the ``values`` columns from a lookup table, using ``defaults`` for unmatched rows.

    Duplicate lookup keys resolve to the lowest values. A small table is inlined to avoid a
    shuffle; a larger one is joined, with hot keys salted.
    """
    entries_df = lookup_df.dropna(subset=list(on)).select(
        F.struct(*on).alias("key"), F.struct(*values).alias(_MATCH_COLUMN)
    )
    inline_rows = collect_if_small(entries_df.orderBy(F.desc(_MATCH_COLUMN)))
    if inline_rows is None:
        deduplicated_df = (
            entries_df.groupBy("key")
            .agg(F.min(_MATCH_COLUMN).alias(_MATCH_COLUMN))
            .select("key.*", _MATCH_COLUMN)
        )
        enriched_df = salted_join(df, deduplicated_df, on, "left").select(
            *df.columns, _MATCH_COLUMN
        )
    else:
        enriched_df = df.withColumn(
            _MATCH_COLUMN, _lookup_inline(entries_df, dict(inline_rows), F.struct(*on))
        )
    match = F.col(_MATCH_COLUMN)
    value_exprs = {
        name: F.when(match.isNotNull(), match[name]).otherwise(
            (defaults or {}).get(name)
        )
        for name in values
    }
    return enriched_df.withColumns(value_exprs).drop(_MATCH_COLUMN)


def _lookup_inline(
    entries_df: DataFrame, values_by_key: Mapping[Row, Row], key: Column
) -> Column:
    key_type, value_type = (column_type for _, column_type in entries_df.dtypes)
    if not values_by_key:
        return F.lit(None).cast(value_type)
    structs = [
        F.struct(*map(F.lit, row)) for entry in values_by_key.items() for row in entry
    ]
    return F.try_element_at(
        F.create_map(*structs).cast(f"map<{key_type}, {value_type}>"), key
    )


def decode(
    df: DataFrame,
    codes_df: DataFrame,
    domain: str,
    code_col: str,
    into: str,
    default: str = "Unknown",
) -> DataFrame:
    """Look up the description of ``code_col`` in a ``(domain, code, description)`` table."""
    domain_codes_df = codes_df.filter(F.col("domain") == domain).select(
        "code", "description"
    )
    return lookup(
        df, domain_codes_df.toDF(code_col, into), [code_col], [into], {into: default}
    )


def resolve_parent_key(
    child_df: DataFrame,
    parent_df: DataFrame,
    on: Sequence[str],
    surrogate_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Append the parent's surrogate key to each child row. An orphan row fails the job."""
    resolved_df = salted_join(
        child_df, parent_df.select(*on, surrogate_col), on, "left", hot=hot_keys
    )
    message = format_message(f"no {surrogate_col} for {{}}", F.to_json(F.struct(*on)))
    return resolved_df.withColumn(
        surrogate_col, F.coalesce(surrogate_col, F.raise_error(message))
    )


def resolve_reference(
    df: DataFrame,
    aliases_df: DataFrame,
    on: Sequence[str],
    values: Sequence[str],
    row_id: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
    unambiguous: bool = False,
) -> DataFrame:
    """Resolve each alias to an entity and append its ``values``, or nulls if there is no match.

    An ambiguous alias resolves to the lowest entity, or fails the job if ``unambiguous`` is set.
    """
    candidates_df = aliases_df.dropna(subset=list(on)).select(
        *on, F.struct(*values).alias(_MATCH_COLUMN)
    )
    if unambiguous:
        require_no_violations(
            check_unique(candidates_df.distinct(), on), "aliases with several holders"
        )
    entities_df = (
        candidates_df.groupBy(*on)
        .agg(F.min(_MATCH_COLUMN).alias(_MATCH_COLUMN))
        .select(*on, f"{_MATCH_COLUMN}.*")
    )
    return salted_join(df, entities_df, on, "left", row_id, hot_keys)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, excluding those that contain a null."""
    return df.select(*keys).dropna().distinct()


def matching_rows(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return rows whose join key exists in ``other_df`` (left semi join)."""
    return salted_join(df, distinct_keys(other_df, on), on, "left_semi", hot=hot_keys)


def orphan_rows(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return rows whose join key is null or missing from ``other_df`` (left anti join)."""
    return salted_join(df, distinct_keys(other_df, on), on, "left_anti", hot=hot_keys)


def join_to_parents(
    child_df: DataFrame,
    parent_df: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Inner join child rows to their parents, dropping orphans."""
    return salted_join(child_df, parent_df, on, "inner", row_id)


def fetch_by_key(
    df: DataFrame, keys: Sequence[str], requested_df: DataFrame
) -> DataFrame:
    """Return one row per requested key, with a ``found`` flag and its values (null if not found).

    Rows with equal keys must be exact duplicates.
    """
    records_df = drop_exact_duplicates(
        prefilter_by_keys(df, requested_df, keys), keys
    ).withColumn("found", F.lit(True))
    joined_df = distinct_keys(requested_df, keys).join(records_df, list(keys), "left")
    value_cols = [name for name in df.columns if name not in keys]
    return joined_df.select(*keys, F.isnotnull("found").alias("found"), *value_cols)
