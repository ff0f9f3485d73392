"""Approximate statistics and sampling with known error bounds, for pre-migration data profiling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.operators.aggregates import row_count, summarize, value_counts
from decantry.operators.projection import record
from decantry.operators.ranking import top_k_per_group
from decantry.operators.skew import max_salt_buckets

# 2^14 registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The rank error of a quantile is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
# This many counters per reportable value keeps the count error below 10% of the threshold.
_COUNTERS_PER_VALUE = 30


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values."""
    return F.hll_sketch_agg(value, _REGISTER_BITS)


def profile_text(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute row and null counts, max length and approximate cardinality per column in one pass."""
    profiles = [
        record(
            column_name=name,
            value_count=row_count(),
            missing_count=F.count_if(F.isnull(name)),
            max_length=F.max(F.length(name)),
            approx_distinct=F.hll_sketch_estimate(distinct_sketch(name)),
        )
        for name in columns
    ]
    profile_df = summarize(
        df.withColumns(dict(columns)), [], profiles=F.array(*profiles)
    )
    return profile_df.select(F.inline("profiles"))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Return the approximate quantile and exact ``value_count`` per group and ``quantile_pct``."""
    percentiles = list(percentiles)
    fractions = [percentile / 100 for percentile in percentiles]
    grouped_df = summarize(
        df.dropna(subset=[value_col]),
        keys,
        value_count=row_count(),
        estimates=F.percentile_approx(value_col, fractions, _QUANTILE_ACCURACY),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(percentiles), "estimates"))
    quantiles_df = grouped_df.select(
        "*", by_percentile.alias("quantile_pct", output_col)
    )
    return quantiles_df.select(*keys, "quantile_pct", "value_count", output_col)


def frequent_values(
    df: DataFrame, keys: Mapping[str, Column], share: float
) -> DataFrame:
    """Find each key's non-null values that occur in roughly ``share`` of rows or more, in one pass.

    Values at or above ``share`` are always reported, and values below half of it never are. Memory
    use and shuffle size are bounded by the frequent-items sketch, regardless of cardinality.
    """
    cutoff = 0.75 * share
    max_items = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_VALUE / share)
    sketches = [
        record(
            key_name=name,
            table_rows=row_count(),
            top=F.call_function(
                "approx_top_k", value, F.lit(max_items), F.lit(num_counters)
            ),
        )
        for name, value in keys.items()
    ]
    return (
        summarize(df, [], sketches=F.array(*sketches))
        .select(F.inline("sketches"))
        .select(
            "key_name", "table_rows", F.inline("top").alias("key_value", "approx_rows")
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= F.col("table_rows") * cutoff)
        )
        .select("key_name", "key_value", "table_rows", "approx_rows")
    )


def hash_to_unit_interval(value: Column | str) -> Column:
    """Hash a value to a deterministic number in [0, 1), uniform over distinct values."""
    return F.shiftrightunsigned(F.xxhash64(value), 11) / float(1 << 53)


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows from each stratum, adding ``draw_no`` and ``stratum_size``.

    Rows are ranked by a seeded hash of the unique ``key_col``, so input order does not matter.
    Top-k runs in two stages to avoid shuffling all of a stratum's candidates to a single task.
    """
    sort_hash = F.xxhash64(F.lit(seed), key_col)
    salt = F.spark_partition_id() % math.isqrt(max_salt_buckets(df.sparkSession))
    salted_df = df.withColumn("_heat", salt)
    candidates_df = top_k_per_group(
        salted_df, [stratum_col, "_heat"], [sort_hash, key_col], size, "draw_no"
    )
    sample_df = top_k_per_group(
        candidates_df.drop("_heat"),
        [stratum_col],
        [sort_hash, key_col],
        size,
        "draw_no",
    )
    sizes_df = value_counts(df, [stratum_col]).toDF("_stratum", "stratum_size")
    return sample_df.join(sizes_df, F.equal_null(stratum_col, "_stratum")).drop(
        "_stratum"
    )
