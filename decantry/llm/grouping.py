"""Shared deduplication helpers: content keys, tiling and connected components.

Exact duplicates are collapsed into a single *node* before comparison. Candidate nodes are compared
in bounded-size *tiles*, and each tile emits a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.functions import ColumnOrName
from decantry.operators.components import connected_components
from decantry.operators.skew import detect_hot_keys, salted_join


def content_key(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns; 64 bits would collide across billions of rows."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def replicate_to_tiles(
    df: DataFrame, block_id: Column, n_probe_blocks: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile, or block pair ``(low, high)``, that includes ``block_id``.

    A group has ``n_blocks`` blocks. The first ``n_probe_blocks`` are paired with every block,
    including themselves; the remaining blocks are not paired with each other.
    """
    n_tiles = F.when(F.col("block") < n_probe_blocks, n_blocks).otherwise(
        n_probe_blocks
    )
    return (
        df.withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair once."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    rows = np.flatnonzero(block == low)
    columns = np.flatnonzero(block == high)
    return rows, columns, (rows[:, None] < columns) | (low[0] != high[0])


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component, given edges ``(left[i], right[i])``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge components connected by ``edges_df`` and return the ``component`` of each ``node``."""
    if edges_df.isEmpty():
        return components_df
    merged_df = connected_components(edges_df)
    remapped_df = salted_join(
        components_df,
        merged_df.toDF("component", "merged"),
        ["component"],
        "left",
        ["node"],
    )
    return remapped_df.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).union(merged_df)


def assign_component_ids(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``component_id`` column with the minimum ``first_id`` in each node's component."""
    membership_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids_df = membership_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    hot_keys = detect_hot_keys(components_df, ["component"])
    return salted_join(
        membership_df, component_ids_df, ["component"], row_id=["node"], hot=hot_keys
    ).drop("component")
