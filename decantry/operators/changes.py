"""Merge, diff and checksum keyed tables. Every input has one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.operators.aggregates import aggregate_having, row_count, summarize
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.projection import explode_records, record, union_by_name
from decantry.operators.ranking import assign_surrogate_keys
from decantry.operators.routing import split_rows
from decantry.session import checkpoint_rows


def join_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Full outer join two snapshots into ``old`` and ``new`` structs, null on the missing side."""
    old_df = before_df.select(*keys, F.struct(*columns).alias("old"))
    new_df = after_df.select(*keys, F.struct(*columns).alias("new"))
    return old_df.join(new_df, list(keys), "full")


def apply_corrections(
    df: DataFrame, corrections_df: DataFrame, keys: Sequence[str], is_delete: Column
) -> DataFrame:
    """Upsert or delete whole records by key, recording each outcome in ``origin``.

    ``origin`` is KEPT, UPDATED, ADDED or DELETED. Deleted records are returned so that they can
    be counted.
    """
    value_cols = [name for name in df.columns if name not in keys]
    old_df = df.select(*keys, F.struct(*value_cols).alias("old"))
    new_df = corrections_df.select(
        *keys, F.struct(*value_cols).alias("new"), is_delete.alias("deletes")
    )
    origin = F.expr(
        "CASE WHEN new IS NULL THEN 'KEPT' WHEN deletes THEN 'DELETED'"
        " WHEN old IS NULL THEN 'ADDED' ELSE 'UPDATED' END"
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .filter("old IS NOT NULL OR deletes IS NOT TRUE")
        .select(*keys, F.coalesce("new", "old").alias("latest"), origin.alias("origin"))
        .select(*keys, "latest.*", "origin")
    )


def differing_fields(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per field that differs between ``old`` and ``new``, using null-safe equality.

    The two structs are replaced by the string columns ``column_name``, ``old_value`` and
    ``new_value``.
    """
    changed_df = joined_df.filter("NOT (old <=> new)")
    compared_df = changed_df.select("*", explode_records(map(_compare_field, columns)))
    return compared_df.filter("differs").drop("old", "new", "differs")


def diff_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per CHANGED field, and one with column ``*`` per ADDED or REMOVED record."""
    null_string = F.lit(None).cast("string")
    record_diff = record(
        column_name="*", old_value=null_string, new_value=null_string, differs=True
    )
    field_diffs = F.array(*map(_compare_field, columns))
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
    )
    diffs = F.when(change_type == "CHANGED", field_diffs).otherwise(
        F.array(record_diff)
    )
    return (
        join_snapshots(before_df, after_df, keys, columns)
        .filter("NOT (old <=> new)")
        .select(*keys, change_type.alias("change_type"), F.inline(diffs))
        .filter("differs")
        .select(*keys, "column_name", "change_type", "old_value", "new_value")
    )


def prefilter_changed_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Drop most unchanged records from both snapshots so that wide rows are cheap to compare.

    Only keys and 64-bit row hashes are shuffled. A key is kept in both snapshots or in neither.
    """
    row_hash = F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), name))
    )
    hashes_df = union_by_name(
        df.select(*keys, row_hash.alias("_print")) for df in (before_df, after_df)
    )
    changed_keys_df = aggregate_having(
        hashes_df,
        keys,
        "_rows != 2 OR _unlike != 0",
        _rows=row_count(),
        _unlike=F.bit_xor("_print"),
    )
    changed_keys_df = checkpoint_rows(changed_keys_df.select(*keys))
    return prefilter_by_keys(before_df, changed_keys_df, keys), prefilter_by_keys(
        after_df, changed_keys_df, keys
    )


def _compare_field(name: str) -> Column:
    return record(
        column_name=name,
        old_value=F.expr(f"string(old.`{name}`)"),
        new_value=F.expr(f"string(new.`{name}`)"),
        differs=F.expr(f"NOT (old.`{name}` <=> new.`{name}`)"),
    )


def plan_merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    surrogate_col: str,
    next_key: int,
) -> DataFrame:
    """Plan a merge that syncs the target with the source, preserving existing surrogate keys.

    Returns one row per natural key, with ``merge_action`` (INSERT, UPDATE, DELETE or KEEP), the
    source values and the surrogate key. Inserts get new surrogate keys starting at ``next_key``.
    """
    value_cols = [
        name for name in target_df.columns if name != surrogate_col and name not in keys
    ]
    old_df = target_df.select(*keys, surrogate_col, F.struct(*value_cols).alias("old"))
    new_df = source_df.select(*keys, F.struct(*value_cols).alias("new"))
    action = F.expr(
        "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE'"
        " WHEN old <=> new THEN 'KEEP' ELSE 'UPDATE' END"
    )
    joined_df = old_df.join(new_df, list(keys), "full")
    plan_df = checkpoint_rows(
        joined_df.select(*keys, action.alias("merge_action"), "new.*", surrogate_col)
    )
    inserts_df, existing_df = split_rows(plan_df, F.col("merge_action") == "INSERT")
    return existing_df.unionByName(
        assign_surrogate_keys(inserts_df, keys, surrogate_col, start=next_key)
    )


def reuse_or_assign_surrogate_keys(
    df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    surrogate_col: str,
    next_key: int,
) -> DataFrame:
    """Look up each row's surrogate key in the target by natural key, or assign a new one."""
    joined_df = checkpoint_rows(
        df.join(target_df.select(*keys, surrogate_col), list(keys), "left")
    )
    new_df, existing_df = split_rows(joined_df, F.isnull(surrogate_col))
    return existing_df.unionByName(
        assign_surrogate_keys(new_df, keys, surrogate_col, start=next_key)
    )


def next_surrogate_key(dfs: Sequence[DataFrame], surrogate_col: str) -> int:
    """Return the maximum surrogate key across ``dfs`` plus one, or 1 if there are no keys."""
    used_keys_df = union_by_name(df.select(surrogate_col) for df in dfs)
    return (used_keys_df.agg(F.max(surrogate_col)).first()[0] or 0) + 1


def checksum_groups(df: DataFrame, group_by: Sequence[Column]) -> DataFrame:
    """Compute each group's ``row_count`` and a row-order-independent ``checksum`` of all columns.

    The checksum combines two sums of 64-bit row hashes. ``xxhash64`` skips nulls, so each column
    also contributes a null flag to detect a value shifting into an adjacent null column.
    """
    hash_inputs = [part for name in df.columns for part in (F.isnull(name), name)]
    hash_sums = [
        F.sum(F.xxhash64(*ordering).cast("decimal(28,0)")).cast("string")
        for ordering in (hash_inputs, hash_inputs[::-1])
    ]
    return summarize(
        df,
        group_by,
        row_count=row_count(),
        checksum=F.md5(F.concat_ws(":", *hash_sums)),
    )
