"""Cluster near-duplicate documents using SetSketch LSH and exact Jaccard verification.

Texts that match on a band of registers share a bucket. Each member is first compared only with its
bucket's leader, which resolves a cluster of near duplicates in linear time. Buckets that still span
multiple components are then split into tiles, where members outside the largest component are
compared with all others. Bucket size is never capped, and every pair in a bucket is either compared
or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decantry.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    bytes_of,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
    iter_run_slices,
)
from decantry.llm.batches import (
    map_groups,
    pieces_of,
    chunked_udf,
    whole,
    with_struct_fields,
)
from decantry.llm.grouping import (
    content_key,
    replicate_to_tiles,
    merge_components,
    assign_component_ids,
    split_tile,
    find_component_roots,
)
from decantry.llm.scratch import ScratchDirectory, measured_broadcasts
from decantry.llm.set_sketch import NUM_REGISTERS, JointEstimate, sketch_sets
from decantry.llm.words import hash_words
from decantry.llm.workers import prepare_workers
from decantry.operators.components import connected_components
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.narrowing import prefilter_by_keys
from decantry.operators.ranking import deduplicate
from decantry.operators.skew import salted_join

# With four registers per band, the false negative rate at similarity 0.75 is five in a million.
BANDS = NUM_REGISTERS // 4

_BAND_BYTES = 8
_BLOCK_SHINGLES = 1 << 18
_BLOCK_TEXTS = 512
_PAIR_BATCH_SIZE = 1 << 14
_EDGES_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match."""

    words: int = 5
    percent: int = 75

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        pad_width = self.words - 1
        padded = np.insert(hashes, np.repeat(offsets[1:], pad_width), 0)
        rolling_hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for step in range(self.words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : len(rolling_hashes) + step]
        counts = np.maximum(lengths - pad_width, lengths > 0)
        shingles = mix64(
            rolling_hashes[
                concat_ranges(offsets[:-1] + pad_width * np.arange(len(counts)), counts)
            ]
        )
        shingle_offsets = counts_to_offsets(counts)
        for start, stop in pairwise(shingle_offsets.tolist()):
            shingles[start:stop].sort()
        distinct_idx = run_starts(shingles, offsets_to_parent_indices(shingle_offsets))
        return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        registers = sketch_sets(shingles, offsets).ravel().view(np.uint8)
        packed = binary_array(registers, np.arange(len(offsets)) * 2 * NUM_REGISTERS)
        return pa.StructArray.from_arrays(
            [np.diff(offsets), packed], ["n_shingles", "registers"]
        )

    def confirm(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row pairs whose exact Jaccard similarity meets the threshold.

        Pairs are expected to be sorted by ``left``.
        """
        if not len(left):
            return np.zeros(0, bool)
        row_idx, pairs = np.unique(np.concatenate([left, right]), return_inverse=True)
        left, right = pairs.reshape(2, -1)
        shingles, offsets = self.shingle_sets(texts.take(row_idx))
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        sizes = np.diff(offsets)
        in_left = np.zeros(len(shingle_ids), bool)
        intersection_sizes = np.zeros(len(left), np.int64)
        for run in iter_run_slices(left):
            left_shingles = shingle_ids[slice(*offsets[left[run.start] :][:2])]
            candidates = right[run]
            in_left[left_shingles] = True
            is_shared = in_left[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            intersection_sizes[run] = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            in_left[left_shingles] = False
        return 100 * intersection_sizes >= self.percent * (
            sizes[left] + sizes[right] - intersection_sizes
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` for each row.

    Texts are compared by their distinct shingles; a text shorter than the shingle size forms a
    single shingle. Null texts and texts without words have no shingles and never match.
    ``component_id`` is the minimum ID in the connected component, and ``kept`` is true when it
    equals the row's ``doc_id``. Duplicate rows therefore get the same flag, and a null ID is kept
    only if its component has no other ID.
    """
    prepare_workers(docs.sparkSession)
    with measured_broadcasts(docs.sparkSession), ScratchDirectory(
        docs.sparkSession
    ) as scratch:
        sketch_udf = chunked_udf(config.sketch, "n_shingles long, registers binary")
        keyed_docs = docs.select(
            "doc_id", content_key("text").alias("text_key"), "text"
        )
        sketches = scratch.store(
            with_struct_fields(keyed_docs, sketch_udf("text")).drop("text")
        )
        nodes = scratch.store(
            sketches.filter("n_shingles > 0")
            .groupBy("text_key", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = scratch.store(_bucket_members(nodes))
        texts = scratch.store(
            _with_texts(nodes.join(members, "node", "left_semi"), keyed_docs, scratch)
        )
        components = connected_components(_links_to_leaders(members, texts, config))
        components = merge_components(
            components,
            scratch.store(
                _links_between_groups(members, texts, components, config, scratch)
            ),
        )
        component_lookup = assign_component_ids(
            nodes.select("node", "text_key", "first_id"), components
        )
        doc_keys = sketches.select("doc_id", "text_key", "n_shingles")
        component_id = F.coalesce("component_id", "doc_id")
        return scratch.result(
            salted_join(
                doc_keys, component_lookup, ["text_key"], "left", ["doc_id"]
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                "text_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``, deduplicated by ID and text."""
    representatives = find_near_duplicates(docs, config).filter("kept")
    # Nearly every document has a key, too many to broadcast regardless of Spark's size estimate.
    keys = representatives.select(content_key("doc_id", "text_key").alias("key")).hint(
        "merge"
    )
    keyed_docs = docs.select(
        content_key("doc_id", content_key("text")).alias("key"),
        F.struct("*").alias("row"),
    )
    return (
        deduplicate(keyed_docs, ["key"], ["key"])
        .join(keys, "key", "left_semi")
        .select("row.*")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket``, ``size`` and ``leader`` for members of non-singleton buckets."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    band_hash = F.xxhash64(
        F.substring("registers", F.col("band") * _BAND_BYTES + 1, _BAND_BYTES)
    )
    bucket = band_hash - F.pmod(band_hash, F.lit(BANDS)) + F.col("band")
    node_buckets = nodes.select("node", "registers", band).select(
        "node", bucket.alias("bucket")
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    return salted_join(
        node_buckets, bucket_stats.filter("size > 1"), ["bucket"], row_id=["node"]
    )


def _with_texts(
    nodes: DataFrame, keyed_docs: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    nodes = scratch.store(nodes)
    candidate_texts = prefilter_by_keys(
        keyed_docs.select("text_key", "text"), nodes, ["text_key"]
    )
    return nodes.join(
        drop_exact_duplicates(candidate_texts, ["text_key"]), "text_key"
    ).select("node", "n_shingles", "registers", "text")


def _links_to_leaders(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces_of(batches):
            stacked = whole(
                chunk.select(names).rename_columns(node_cols)
                for names in (node_cols, leader_cols)
            )
            member_idx = np.arange(len(chunk))
            left, right = _filter_candidate_pairs(
                stacked, member_idx, member_idx + len(chunk), config
            )
            matched_idx = left[config.confirm(stacked["text"], left, right)]
            yield chunk.select(["node", "leader"]).take(matched_idx).rename_columns(
                ["one", "other"]
            )

    node_cols = texts.columns
    leader_cols = ["leader", *(f"leader_{name}" for name in node_cols[1:])]
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    with_leader_texts = salted_join(
        pairs, texts.toDF(*leader_cols), ["leader"], row_id=["node"]
    )
    return with_leader_texts.join(texts, "node").mapInArrow(find_edges, _EDGES_SCHEMA)


def _links_between_groups(
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find edges between components that are still disconnected after the leader comparison."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = whole(batches)
        component_ids, component_idx = np.unique(
            tile["group"].to_numpy(), return_inverse=True
        )
        rows, columns, pair_mask = split_tile(tile)
        left, right = np.nonzero(
            pair_mask & (component_idx[rows][:, None] != component_idx[columns])
        )
        band = tile["bucket"][0].as_py() % BANDS
        left, right = _filter_candidate_pairs(
            tile, rows[left], columns[right], config, band
        )
        is_match = config.confirm(tile["text"], left, right)
        if is_match.any():
            roots = component_ids[
                find_component_roots(
                    len(component_ids),
                    component_idx[left[is_match]],
                    component_idx[right[is_match]],
                )
            ]
            yield pa.record_batch({"one": component_ids, "other": roots}).filter(
                component_ids != roots
            )

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / _BLOCK_SHINGLES).cast("int")

    node_components = texts.join(components, "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("group"),
        F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_TEXTS)).alias("load"),
    )
    members = scratch.store(
        members.filter("size > 2")
        .select("bucket", "node")
        .join(node_components, "node")
    )
    unresolved_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max_by("group", F.struct("load", "group")).alias("largest"),
            count_blocks(F.sum("load") - F.max("load")).alias("probing"),
            count_blocks(F.max("load")).alias("settled"),
        )
        .filter("probing > 0")
    )
    block = F.expr(
        "if(group = largest, probing + pmod(hash(node), settled), pmod(hash(node), probing))"
    )
    candidates = salted_join(
        members, unresolved_buckets, ["bucket"], row_id=["node"]
    ).join(texts, "node")
    tiles = replicate_to_tiles(
        candidates, block, F.col("probing"), F.col("probing") + F.col("settled")
    )
    keys = ["bucket", "low", "high"]
    return map_groups(
        tiles.select(*keys, "block", "group", *texts.columns),
        keys,
        find_edges,
        _EDGES_SCHEMA,
    )


def _filter_candidate_pairs(
    batch: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    config: SimilarityConfig,
    band: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that are ruled out by their sketches or already collided in an earlier band."""
    registers = (
        bytes_of(batch["registers"])[0].view(np.uint16).reshape(-1, NUM_REGISTERS)
    )
    earlier_bands = registers.view(np.uint64)[:, :band]
    sizes = batch["n_shingles"].to_numpy()
    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        unseen_idx = start + np.flatnonzero(
            (earlier_bands[left[chunk]] != earlier_bands[right[chunk]]).all(axis=1)
        )
        if len(unseen_idx):
            left_idx = left[unseen_idx]
            right_idx = right[unseen_idx]
            estimate = JointEstimate(
                registers[left_idx],
                registers[right_idx],
                sizes[left_idx],
                sizes[right_idx],
            )
            is_candidate[unseen_idx] = estimate.may_reach(config.percent / 100)
    return left[is_candidate], right[is_candidate]
