"""Match text against a table of wildcard patterns.

A small rule table is compiled into a single expression. A large one is joined: patterns are grouped
by the positions of their literal characters, and each string is compared only with the patterns
that match it at all of those positions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from decantry.functions.patterns import (
    characters_at,
    matches_pattern,
    literal_positions,
    literal_prefix,
    pattern_to_regex,
)
from decantry.operators.joins import distinct_keys, matching_rows, collect_if_small
from decantry.operators.projection import compute_once
from decantry.operators.skew import salted_join

# More rules would make the generated method too large for the JVM to JIT-compile.
MAX_INLINE_RULES = 48

_PLACES = "_places"
_MASKED = "_masked"
_WINNER = "_winner"


def match_rules(
    df: DataFrame,
    rules_df: DataFrame,
    text_col: str,
    pattern_col: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Append ``value_cols`` from the first rule that matches ``text_col``, or nulls if none does."""
    rule_result = F.struct(*value_cols).alias(_WINNER)
    ordered_df = rules_df.orderBy(*order_by).select(
        pattern_col, literal_prefix(pattern_col), rule_result
    )
    inline_rules = collect_if_small(ordered_df, MAX_INLINE_RULES)
    if inline_rules is None:
        matches_df = join_matching_rules(
            distinct_keys(df, [text_col]), rules_df, text_col, pattern_col
        )
        first_match_df = matches_df.groupBy(text_col).agg(
            F.min_by(rule_result, F.struct(*order_by)).alias(_WINNER)
        )
        result_df = salted_join(df, first_match_df, [text_col], "left")
    else:
        rule_index = F.when(F.lit(False), 0)
        for i, is_match in enumerate(_build_inline_predicates(inline_rules, text_col)):
            rule_index = rule_index.when(is_match, i)
        result_df = compute_once(
            df,
            _WINNER,
            F.get(_build_inline_results(inline_rules, ordered_df), rule_index),
        )
    return result_df.select(*df.columns, f"{_WINNER}.*")


def join_matching_rules(
    df: DataFrame, rules_df: DataFrame, text_col: str, pattern_col: str
) -> DataFrame:
    """Join each row to every rule whose pattern matches ``text_col``."""
    packed_df = rules_df.select(
        pattern_col, literal_prefix(pattern_col), F.struct("*").alias(_WINNER)
    )
    inline_rules = collect_if_small(packed_df, MAX_INLINE_RULES)
    if inline_rules is None:
        # For patterns without a % wildcard, the join has checked everything except the length.
        is_match = F.when(
            F.col(pattern_col).contains("%"), matches_pattern(text_col, pattern_col)
        )
        candidates_df = join_candidate_rules(df, rules_df, text_col, pattern_col)
        return candidates_df.filter(
            is_match.otherwise(F.length(text_col) == F.length(pattern_col))
        )
    rule_indices = [
        F.when(is_match, i)
        for i, is_match in enumerate(_build_inline_predicates(inline_rules, text_col))
    ]
    matches_df = df.withColumn(
        _WINNER, F.explode(F.array(*rule_indices).cast("array<int>"))
    )
    return (
        matches_df.dropna(subset=[_WINNER])
        .withColumn(
            _WINNER, F.get(_build_inline_results(inline_rules, packed_df), _WINNER)
        )
        .select(*df.columns, f"{_WINNER}.*")
    )


def matches_any_pattern(
    df: DataFrame, rules_df: DataFrame, text_col: str, pattern_col: str
) -> DataFrame:
    """Return the rows that match at least one pattern.

    Uses regular expressions, whereas ``match_rules`` uses LIKE, so the two can be cross-checked.
    """
    regex = pattern_to_regex(pattern_col)
    inline_rules = collect_if_small(
        rules_df.dropna(subset=[pattern_col]).select(regex), MAX_INLINE_RULES
    )
    if inline_rules is None:
        candidates_df = join_candidate_rules(
            distinct_keys(df, [text_col]), rules_df, text_col, pattern_col
        )
        return matching_rows(
            df, candidates_df.filter(F.rlike(text_col, regex)), [text_col]
        )
    # Anchor the whole alternation to avoid retrying every pattern at each offset in the string.
    alternatives = "|".join(rule[0] for rule in inline_rules) or "(?!)"
    return df.filter(F.col(text_col).rlike(rf"\A(?:{alternatives})"))


def join_candidate_rules(
    df: DataFrame, rules_df: DataFrame, text_col: str, pattern_col: str
) -> DataFrame:
    """Join each row to the rules whose fixed-position literal characters match ``text_col``.

    Each string is masked once per distinct set of literal positions. There are few such masks, as
    their number is bounded by the pattern width regardless of the number of rules.
    """
    patterns_df = rules_df.dropna(subset=[pattern_col]).withColumn(
        _PLACES, literal_positions(pattern_col)
    )
    masks_json = json.dumps(
        [positions for (positions,) in distinct_keys(patterns_df, [_PLACES]).collect()]
    )
    probe_df = df.withColumn(
        _PLACES, F.explode(F.from_json(F.lit(masks_json), "array<array<int>>"))
    )

    def apply_mask(input_df: DataFrame, column: str) -> DataFrame:
        return input_df.withColumn(_MASKED, characters_at(column, _PLACES))

    join_keys = [_PLACES, _MASKED]
    joined_df = salted_join(
        apply_mask(probe_df, text_col),
        apply_mask(patterns_df, pattern_col),
        join_keys,
        row_id=[text_col],
    )
    return joined_df.drop(*join_keys)


def _build_inline_predicates(rules: Sequence[Row], text_col: str) -> list[Column]:
    return [
        F.startswith(text_col, F.lit(prefix))
        & matches_pattern(text_col, F.lit(pattern))
        for pattern, prefix, _ in rules
    ]


def _build_inline_results(rules: Sequence[Row], rules_df: DataFrame) -> Column:
    results = F.array(*(F.struct(*map(F.lit, rule[_WINNER])) for rule in rules))
    return results.cast(f"array<{dict(rules_df.dtypes)[_WINNER]}>")
