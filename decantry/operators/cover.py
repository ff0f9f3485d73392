"""Greedy maximum coverage for problems that can be partitioned into independent blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from decantry.operators.aggregates import summarize
from decantry.operators.projection import record
from decantry.operators.ranking import deduplicate


def greedy_cover(
    items_df: DataFrame, block_col: str, options_col: str, weight_col: str, budget: int
) -> list[Row]:
    """Select up to ``budget`` options, each time taking the one covering the most uncovered weight.

    ``options_col`` lists the structs that cover an item; an option only applies within its own
    block. Ties are broken by lowest block, then option. Returns ``(block, option, gain)`` rows in
    selection order. ``items_df`` is read repeatedly and should be checkpointed.

    Blocks are independent and their marginal gains never increase, so one pass advances them all.
    A block is pruned once its latest candidate is not among the top ``budget`` so far.
    """
    selected: list[Row] = []
    candidates = _best_per_block(items_df, block_col, options_col, weight_col, budget)
    while candidates:
        selected = sorted(
            selected + candidates, key=lambda row: (-row.gain, row[block_col])
        )[:budget]
        active_blocks = [row[block_col] for row in candidates if row in selected]
        if not active_blocks:
            break
        uncovered_df = _filter_uncovered(
            items_df.filter(F.col(block_col).isin(active_blocks)),
            block_col,
            options_col,
            selected,
        )
        candidates = _best_per_block(
            uncovered_df, block_col, options_col, weight_col, budget
        )
    return selected


def _best_per_block(
    items_df: DataFrame, block_col: str, options_col: str, weight_col: str, limit: int
) -> list[Row]:
    options_df = items_df.select(
        block_col, weight_col, F.explode(options_col).alias("option")
    )
    gains_df = summarize(options_df, [block_col, "option"], gain=F.sum(weight_col))
    best_df = deduplicate(gains_df, [block_col], [F.desc("gain"), "option"])
    return best_df.orderBy(F.desc("gain"), block_col).take(limit)


def _filter_uncovered(
    items_df: DataFrame, block_col: str, options_col: str, selected: Sequence[Row]
) -> DataFrame:
    selected_options = [
        record(block=row[block_col], option=record(**row.option.asDict()))
        for row in selected
    ]
    item_options = F.transform(
        options_col, lambda option: record(block=F.col(block_col), option=option)
    )
    return items_df.filter(~F.arrays_overlap(item_options, F.array(*selected_options)))
