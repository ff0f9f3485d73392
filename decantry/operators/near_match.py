"""Exact search for strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.operators.aggregates import row_count, summarize
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.projection import explode_records, record

_WHOLE, _SHORTENED = 0, -1


def nearest_within_one_edit(
    query_df: DataFrame, reference_df: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Match each query string to equal reference rows, falling back to those one edit away.

    Returns ``text_col``, the minimum ``distance``, the number of reference rows at that distance
    as ``candidates``, and the lowest ``label_col`` among them. Unmatched strings are omitted.

    Reference strings are counted by signature: the full string, a deletion at a specific position,
    and a deletion at any position. Each match shares exactly one signature with the query string,
    so the counts can be summed and many similar strings cost no more than one.
    """
    position = F.col("place")
    is_original = F.col("place") == _WHOLE
    # Deleting any character in a run of repeats gives the same variant, so count only the first.
    is_distinct_variant = F.expr(
        f"place = 1 OR place > 1 AND substr(`{text_col}`, place, 1) != substr(`{text_col}`, place - 1, 1)"
    )

    index_slots = [
        record(slot=position),
        record(slot=F.when(is_distinct_variant, _SHORTENED)),
    ]
    probes_df = _generate_deletion_variants(
        query_df.select(text_col).distinct(), text_col
    )
    candidates_df = prefilter_by_keys(
        _generate_deletion_variants(reference_df, text_col), probes_df, ["rest"]
    )
    signatures_df = candidates_df.select(
        label_col, "rest", explode_records(index_slots)
    )
    index_df = summarize(
        signatures_df.dropna(subset=["slot"]),
        ["rest", "slot"],
        size=row_count(),
        lowest=F.min(label_col),
    )

    probe_slots = [
        record(slot=position, distance=F.when(is_original, 0).otherwise(1)),
        record(
            slot=F.when(is_original, _SHORTENED).when(is_distinct_variant, _WHOLE),
            distance=1,
        ),
    ]
    matches_df = probes_df.select(text_col, "rest", explode_records(probe_slots)).join(
        index_df, ["rest", "slot"]
    )
    return summarize(
        matches_df,
        [text_col],
        distance=F.min("distance"),
        candidates=F.coalesce(_min_of_exact_matches("size"), F.sum("size")),
        **{label_col: F.coalesce(_min_of_exact_matches("lowest"), F.min("lowest"))},
    )


def _generate_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Emit each original string (``place`` 0) and its single-character deletions (1 to n)."""
    positions_df = df.withColumn(
        "place", F.explode(F.sequence(F.lit(_WHOLE), F.length(text_col)))
    )
    variant = F.expr(
        f"concat(left(`{text_col}`, place - 1), substr(`{text_col}`, place + 1))"
    )
    return positions_df.withColumn("rest", variant)


def _min_of_exact_matches(column: str) -> Column:
    return F.expr(f"min({column}) FILTER (WHERE distance = 0)")
