"""Near-duplicate detection for embeddings, based on SemDeDup (Abbas et al., 2023).

Spherical k-means partitions the vectors into cells. Each cell is compared with itself and with
every cell that cannot be pruned by centroid and radius, so the result equals an all-pairs
comparison. The partitioning only affects cost: well-separated cells need few comparisons, while
overlapping cells degrade to comparing all pairs within a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.llm.arrays import iter_run_slices
from decantry.llm.batches import map_groups, whole
from decantry.llm.cells import (
    CellIndex,
    cosine_to_angle,
    enclosing_cap,
    to_unit_vectors,
)
from decantry.llm.grouping import (
    content_key,
    replicate_to_tiles,
    assign_component_ids,
    split_tile,
    find_component_roots,
)
from decantry.llm.scratch import ScratchDirectory
from decantry.llm.workers import prepare_workers
from decantry.operators.components import connected_components
from decantry.operators.skew import salted_join

_VALID_VECTOR_FILTER = """
    label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))
"""
# Each vector is shuffled once per tile, so a tile side spans several matrix multiplication chunks.
_CHUNKS_PER_SIDE = 8
# In radians; well above the floating-point rounding error in a sum of angles.
_ANGLE_TOLERANCE = 1e-4


def find_duplicate_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    index: CellIndex = CellIndex(),
    block_rows: int = 1_024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors_df``.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, and their
    double-precision cosine similarity is at least ``threshold``. A row is never linked if its label
    is null or its vector is null, empty, all zeros, or contains a null or non-finite element.
    Duplicate rows are linked to each other. ``component_id`` is the minimum id in the row's
    connected component, and ``kept`` is true when that is the row's own id.

    All links are found regardless of ``index``. Similarities are computed in batches of about
    ``block_rows`` by ``block_rows`` vectors.
    """
    prepare_workers(vectors_df.sparkSession)
    with ScratchDirectory(vectors_df.sparkSession) as scratch:
        # Upcast float32 vectors only inside the tasks, which halves the shuffle size.
        is_float32 = dict(vectors_df.dtypes)["embedding"] == "array<float>"
        vector = F.col("embedding").cast(
            "array<float>" if is_float32 else "array<double>"
        )
        keyed_df = vectors_df.select(
            "vec_id", "label", vector.alias("vector")
        ).withColumn(
            "key", F.when(F.expr(_VALID_VECTOR_FILTER), content_key("label", "vector"))
        )
        nodes_df = scratch.store(
            keyed_df.filter("key IS NOT NULL")
            .groupBy("key", "label", "vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        cells_df = index.assign(nodes_df, scratch)
        links_df = scratch.store(
            _compare_cells(cells_df, nodes_df, threshold, block_rows)
        )

        components_df = connected_components(links_df.select("node", "root"))
        node_stats_df = assign_component_ids(
            nodes_df.select("node", "key", "copies", "first_id"), components_df
        ).join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        row_keys_df = keyed_df.select("vec_id", "key")
        component_id = F.coalesce("component_id", "vec_id")
        return scratch.result(
            salted_join(row_keys_df, node_stats_df, ["key"], "left", ["vec_id"]).select(
                "vec_id",
                F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _compare_cells(
    cells_df: DataFrame, nodes_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the matching row count (``links``) and ``root`` of each linked ``node``, per tile.

    Chunks are first pruned by their bounding spherical caps, so vectors are shuffled only to tiles
    where a match is possible.
    """
    max_angle = cosine_to_angle(threshold) + _ANGLE_TOLERANCE
    vectors_df = nodes_df.select("node", "label", "vector", "copies")
    chunked_df = (
        _split_into_chunks(cells_df, block_rows)
        .join(vectors_df, "node")
        .repartition("piece")
    )
    cap_schema = "family long, piece long, block int, blocks int, centre array<double>, radius double"
    caps_df = map_groups(chunked_df, ["piece"], _compute_chunk_cap, cap_schema)
    tile_keys = ["family", "low", "high"]
    n_blocks = F.col("blocks")
    chunk_tiles_df = map_groups(
        replicate_to_tiles(caps_df, F.col("block"), n_blocks, n_blocks),
        tile_keys,
        partial(_filter_nearby_chunks, reach=max_angle),
        "piece long, low int, high int",
    )
    link_fn = partial(
        _link_tile, threshold=threshold, reach=max_angle, block_rows=block_rows
    )
    return map_groups(
        chunked_df.join(chunk_tiles_df, "piece"),
        ["label", *tile_keys],
        link_fn,
        "node long, links long, root long",
        order_by=["block", "piece"],
    )


def _split_into_chunks(cells_df: DataFrame, block_rows: int) -> DataFrame:
    """Split cells into bounded-size chunks, hash-partitioned across their family's blocks."""
    cell_sizes_df = cells_df.groupBy("family", "cell").agg(F.count("*").alias("size"))
    n_blocks = F.ceil(F.sum("size") / (block_rows * _CHUNKS_PER_SIDE)).cast("int")
    block_counts_df = cell_sizes_df.groupBy("family").agg(n_blocks.alias("blocks"))
    cell_sizes_df = salted_join(
        cell_sizes_df, block_counts_df, ["family"], row_id=["cell"]
    )
    chunk_index = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / block_rows))
    return (
        salted_join(cells_df, cell_sizes_df, ["family", "cell"], row_id=["node"])
        .select(
            "node", "family", "blocks", F.xxhash64("cell", chunk_index).alias("piece")
        )
        .withColumn("block", F.pmod("piece", "blocks").cast("int"))
    )


def _compute_chunk_cap(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = whole(parts)
    centre, radius = enclosing_cap(to_unit_vectors(chunk["vector"]))
    first_row = chunk.select(["family", "piece", "block", "blocks"]).take([0])
    yield first_row.append_column("centre", pa.array([centre])).append_column(
        "radius", [radius]
    )


def _filter_nearby_chunks(
    parts: Iterator[pa.RecordBatch], reach: float
) -> Iterator[pa.RecordBatch]:
    """Keep chunks whose cap is within ``reach`` radians of a cap on the other side of the tile."""
    tile = whole(parts)
    centres = to_unit_vectors(tile["centre"])
    radii = tile["radius"].to_numpy()
    rows, columns, _ = split_tile(tile)
    cap_distances = (
        cosine_to_angle(centres[rows] @ centres[columns].T)
        - radii[rows, None]
        - radii[columns]
    )
    is_nearby = cap_distances <= reach
    candidate_indices = np.union1d(
        rows[is_nearby.any(axis=1)], columns[is_nearby.any(axis=0)]
    )
    yield tile.select(["piece", "low", "high"]).take(candidate_indices)


def _link_tile(
    parts: Iterator[pa.RecordBatch], threshold: float, reach: float, block_rows: int
) -> Iterator[pa.RecordBatch]:
    tile = whole(parts)
    unit_vectors = to_unit_vectors(tile["vector"])
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns in _iter_candidates(tile, unit_vectors, reach, block_rows):
        is_linked = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
        if is_linked.any():
            is_linked &= rows[:, None] < columns
            link_counts[rows] += is_linked @ copy_counts[columns]
            link_counts[columns] += copy_counts[rows] @ is_linked
            left, right = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
            roots = find_component_roots(
                len(tile), roots[rows[left]], roots[columns[right]]
            )[roots]
    yield pa.record_batch(
        {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
    ).filter(link_counts > 0)


def _iter_candidates(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, reach: float, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each low-block chunk's row indices with batches of candidate high-block row indices.

    Candidates are within ``reach`` radians of the chunk's cap. The tile must be sorted by ``block``
    and ``piece``. Rows preceding a chunk are skipped because those pairs are already covered.
    """
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    high_start = np.count_nonzero(block != high)
    for chunk in iter_run_slices(tile["piece"].to_numpy()[block == low]):
        centre, radius = enclosing_cap(unit_vectors[chunk])
        start = max(chunk.start, high_start)
        columns = start + np.flatnonzero(
            cosine_to_angle(unit_vectors[start:] @ centre) <= radius + reach
        )
        for offset in range(0, len(columns), block_rows):
            yield np.arange(chunk.start, chunk.stop), columns[
                offset : offset + block_rows
            ]
