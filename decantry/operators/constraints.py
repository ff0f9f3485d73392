"""Database-style constraint checks for storage that does not enforce constraints.

The ``check_`` functions return violations, and ``require_no_violations`` raises if there are any.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.errors import DataQualityError
from decantry.functions.text import default_if_null, has_min_length
from decantry.operators.aggregates import (
    aggregate_having,
    duplicate_stats,
    row_count,
    sum_or_zero,
    summarize,
    value_counts,
)
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.projection import explode_records, record
from decantry.session import checkpoint_rows
from decantry.spec import Field, TableSpec

_MAX_VIOLATION_EXAMPLES = 3


def require_no_violations(violations_df: DataFrame, description: str) -> None:
    """Raise ``DataQualityError`` with a count and a few examples if there are any violations."""
    if examples := violations_df.take(_MAX_VIOLATION_EXAMPLES):
        examples_text = "; ".join(str(row.asDict()) for row in examples)
        raise DataQualityError(
            f"{description}: {violations_df.count()} found, such as {examples_text}"
        )


def check_condition(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows where ``condition`` is false. As in a SQL CHECK constraint, null passes."""
    return df.filter(~condition)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, naming the column in ``column_name``."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return df.withColumn("column_name", F.explode(null_columns)).dropna(
        subset=["column_name"]
    )


def count_condition_results(
    df: DataFrame, conditions: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    """Count the true, false and null results of each named condition in a single pass.

    Duplicate rows with equal ``keys`` count once; only keys and results are shuffled to
    deduplicate them. ``first_key`` is the minimum of the first key column among failing rows.
    """
    result_cols = {name: f"_holds_{i}" for i, name in enumerate(conditions)}
    results_df = df.select(
        *keys, *(conditions[name].alias(result_cols[name]) for name in conditions)
    )
    condition_stats = [
        record(
            condition_name=name,
            true_rows=F.count_if(result_col),
            false_rows=F.expr(f"count_if(NOT {result_col})"),
            unknown_rows=F.expr(f"count_if({result_col} IS NULL)"),
            first_key=F.expr(f"min(`{keys[0]}`) FILTER (WHERE NOT {result_col})"),
        )
        for name, result_col in result_cols.items()
    ]
    return summarize(
        results_df.distinct(), [], tallies=F.array(*condition_stats)
    ).select(F.inline("tallies"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    non_null_df = df.dropna(subset=list(keys))
    return aggregate_having(non_null_df, keys, "row_count > 1", row_count=row_count())


def report_duplicate_keys(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Report the duplicate values of each named string key.

    ``distinct_rows`` is 1 for exact duplicates and higher for conflicting records. Keys are
    counted first, so full rows are only compared for duplicate keys.
    """
    join_keys = ["key_name", "key_value"]
    key_values_df = df.select(
        explode_records(
            record(key_name=name, key_value=value) for name, value in keys.items()
        ),
        F.struct(*df.columns).alias("row"),
    ).dropna(subset=join_keys)
    duplicates_df = checkpoint_rows(check_unique(key_values_df, join_keys))
    counts_df = value_counts(
        prefilter_by_keys(key_values_df, duplicates_df, join_keys).distinct(),
        join_keys,
        "distinct_rows",
    )
    return duplicates_df.join(counts_df, join_keys)


def check_foreign_key(
    child_df: DataFrame, child_col: str, parent_df: DataFrame, parent_col: str
) -> DataFrame:
    """Return each orphaned non-null foreign key as a string, with its ``child_rows`` count."""
    child_keys_df = value_counts(
        child_df.select(child_col).toDF("value").dropna(), ["value"], "child_rows"
    )
    parent_keys_df = parent_df.select(parent_col).toDF("value").distinct()
    orphans_df = child_keys_df.join(parent_keys_df, "value", "left_anti")
    return orphans_df.selectExpr("string(value) AS missing_value", "child_rows")


def check_widths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key and field whose value exceeds the declared width.

    Strings are measured in UTF-8 bytes, as in most databases, and integers in digits.
    """
    sized_fields = [field for field in spec.fields if field.width is not None]
    text_exprs = [*map(_measured_text, sized_fields)]
    measurements = [
        record(
            column_name=field.name,
            max_width=field.width,
            char_count=F.length(text),
            byte_count=F.octet_length(text),
        )
        for field, text in zip(sized_fields, text_exprs)
    ]
    exceeds_width = [
        F.octet_length(text) > field.width
        for field, text in zip(sized_fields, text_exprs)
    ]
    violations_df = df.filter(F.array_contains(F.array(*exceeds_width), True))
    return violations_df.select(*spec.key, explode_records(measurements)).filter(
        "byte_count > max_width"
    )


def measure_widths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile each field that has a declared width.

    Reports the maximum observed width, the number of oversized values, and a width that fits all.
    """
    width_stats = []
    for field in (field for field in spec.fields if field.width is not None):
        width = F.octet_length(_measured_text(field))
        max_width = default_if_null(F.max(width), 0)
        width_stats.append(
            record(
                column_name=field.name,
                declared_width=field.width,
                measured_width=max_width,
                too_wide=F.count_if(width > field.width),
                chosen_width=F.greatest(max_width, F.lit(field.width)),
            )
        )
    return summarize(df, [], measures=F.array(*width_stats)).select(
        F.inline("measures")
    )


def _measured_text(field: Field) -> Column:
    quoted_name = f"`{field.name}`"
    return F.expr(
        quoted_name
        if field.type == "string"
        else f"replace(string({quoted_name}), '-', '')"
    )


def check_cardinality(
    parent_df: DataFrame, child_df: DataFrame, on: Sequence[str], fewest: int, most: int
) -> DataFrame:
    """Return parent keys whose ``child_rows`` count is outside ``[fewest, most]``."""
    counts_df = parent_df.select(*on).join(
        value_counts(child_df, on, "child_rows"), list(on), "left"
    )
    counts_df = counts_df.withColumn("child_rows", default_if_null("child_rows", 0))
    return check_condition(counts_df, F.col("child_rows").between(fewest, most))


def check_key_length(
    df: DataFrame, column: str, length: int, key_col: str
) -> DataFrame:
    """Return a one-row summary of whether a ``length``-character prefix is a safe grouping key.

    Reports the ``short_rows`` count, their minimum key as ``first_key``, and duplicate statistics
    for the prefixes of the remaining rows.
    """
    prefix = F.when(
        has_min_length(column, length), F.substring(column, 1, length)
    ).alias("group")
    group_sizes_df = summarize(df, [prefix], size=row_count(), first_key=F.min(key_col))
    is_short = F.isnull("group")
    group_size = F.col("size")
    return summarize(
        group_sizes_df,
        [],
        row_count=sum_or_zero(group_size),
        short_rows=sum_or_zero(F.when(is_short, group_size)),
        first_key=F.min(F.when(is_short, F.col("first_key"))),
        **duplicate_stats(F.when(~is_short, group_size)),
    )


def check_sequence(df: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Return keys whose distinct indexes are not exactly 1 to n, with the first missing index.

    Each row emits its index and the expected next index; a gap is an expected index that never
    occurs. This takes two aggregations and avoids sorting or collecting any group.
    """
    position = F.col(index_col).cast("bigint")
    markers = [
        record(place=position, filled=True),
        record(place=position + 1, filled=False),
    ]
    markers_df = df.select(key_col, explode_records(markers))
    positions_df = summarize(markers_df, [key_col, "place"], filled=F.max("filled"))
    return aggregate_having(
        positions_df,
        [key_col],
        "lowest_index != 1 OR highest_index != row_count",
        row_count=F.count_if("filled"),
        lowest_index=F.expr("int(min(place) FILTER (WHERE filled))"),
        highest_index=F.expr("int(max(place) FILTER (WHERE filled))"),
        first_missing=F.expr(
            "int(if(any(filled AND place = 1),"
            " min(place) FILTER (WHERE NOT filled AND place > 1), 1))"
        ),
    )
