"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.concurrency import map_concurrently
from decantry.operators.aggregates import row_count, summarize
from decantry.operators.skew import HotKeys, detect_hot_keys, salted_join
from decantry.session import checkpoint_rows

_EDGE_COLUMNS = ("high", "low")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves get no row. The iteration count is logarithmic in the longest
    chain, the edge count never grows, and no node's neighbours are collected in a single task.
    """
    graph_df = checkpoint_rows(
        edges_df.select(F.greatest(*edges_df.columns), F.least(*edges_df.columns))
        .toDF(*_EDGE_COLUMNS)
        .filter("high != low")
        .distinct()
    )
    while not _has_converged(graph_df):
        # The first step leaves "high" unchanged, so hot keys are detected once for both steps.
        high_hot_keys, low_hot_keys = map_concurrently(
            graph_df.sparkSession,
            partial(detect_hot_keys, graph_df),
            (["high"], ["low"]),
        )
        graph_df = checkpoint_rows(
            _merge_lower_neighbours(
                _shortcut_edges(graph_df, low_hot_keys), high_hot_keys
            )
        )
    return graph_df.selectExpr("high AS node", "low AS component")


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every ``high`` node has degree 1, making another iteration a no-op."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = summarize(
        endpoints_df, ["node"], edges=row_count(), is_high=F.max("is_high")
    )
    return not degrees_df.filter("is_high AND edges > 1").count()


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return summarize(edges_df, ["high"], lowest=F.min("low"))


def _shortcut_edges(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Large-star step: replace each edge's ``low`` node with its lowest lower neighbour, if any."""
    min_neighbours_df = _lowest_neighbours(edges_df).toDF("low", "lowest")
    return salted_join(
        edges_df, min_neighbours_df, ["low"], "left", _EDGE_COLUMNS, hot_keys
    ).selectExpr("high", "coalesce(lowest, low) AS low")


def _merge_lower_neighbours(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Small-star step: reconnect each node and its lower neighbours to the lowest of them."""
    neighbours_df = salted_join(
        edges_df,
        _lowest_neighbours(edges_df),
        ["high"],
        "inner",
        _EDGE_COLUMNS,
        hot_keys,
    )
    return neighbours_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
