"""Partition vectors into cells using hierarchical spherical k-means.

A single k-means fit produces at most a few hundred cells, so larger datasets use more levels to
keep cell size roughly constant. Each cell in a level is fitted in its own task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.llm.scratch import ScratchDirectory
from decantry.operators.skew import salted_join

_KMEANS_ITERATIONS = 10
_ASSIGN_BATCH_SIZE = 4_096
_SKIP_FIT_THRESHOLD = 4


@dataclass(frozen=True)
class CellIndex:
    """Assigns each vector to exactly one cell, targeting ``cell_rows`` vectors per cell.

    Each cell is split into at most ``fan_out`` children, whose centroids are fitted on a sample of
    about ``sample_rows`` vectors per child. Every vector is assigned, whether sampled or not.
    """

    cell_rows: int = 256
    fan_out: int = 512
    sample_rows: int = 32

    def assign(self, nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Assign each ``node`` a ``cell`` within its ``family`` (same label and vector dimension)."""
        family = F.xxhash64("label", F.size("vector"))
        max_family_size = (
            nodes.groupBy(family).count().agg(F.max("count")).first()[0] or 0
        )
        num_leaves = max(max_family_size / self.cell_rows, 1)
        depth = (
            math.ceil(math.log(num_leaves, self.fan_out))
            if num_leaves > _SKIP_FIT_THRESHOLD
            else 0
        )
        assignments = nodes.select(
            "node", "key", family.alias("family"), family.alias("cell")
        )
        for _ in range(depth):
            assignments = scratch.store(
                self._split(assignments, nodes, math.ceil(num_leaves ** (1 / depth)))
            )
        return assignments.drop("key")

    def _split(
        self, assignments: DataFrame, nodes: DataFrame, fan_out: int
    ) -> DataFrame:
        """Split each cell and reassign its nodes to the child with the nearest centroid."""

        def fit_centroids(sample: pa.Table) -> pa.Table:
            points = to_unit_vectors(
                sample.sort_by("key")["vector"].combine_chunks()
            ).astype(np.float32)
            centroids = spherical_kmeans(points, sample["parts"][0].as_py())
            cell_row = sample.select(["cell", "batches"])[:1]
            return cell_row.append_column("centroids", [[centroids.ravel()]])

        def assign_to_nearest(members: pa.Table, cell_centroids: pa.Table) -> pa.Table:
            points = to_unit_vectors(members["vector"].combine_chunks()).astype(
                np.float32
            )
            centroids = (
                cell_centroids["centroids"].combine_chunks().flatten().to_numpy()
            )
            nearest = (points @ centroids.reshape(-1, points.shape[1]).T).argmax(axis=1)
            result = members.select(["node", "key", "family", "cell"])
            return result.append_column("part", [nearest])

        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("size"), F.min("key").alias("first")
        )
        members = salted_join(
            assignments, cell_stats, ["cell"], row_id=["node"]
        ).withColumns(
            {
                "parts": F.least(
                    F.ceil(F.col("size") / self.cell_rows), F.lit(fan_out)
                ),
                "batches": F.ceil(F.col("size") / _ASSIGN_BATCH_SIZE),
            }
        )
        vectors = nodes.select("node", "vector")
        is_sampled = (
            F.pmod(F.xxhash64("key", "cell"), "size")
            < F.col("parts") * self.sample_rows
        )
        cell_centroids = (
            members.filter(is_sampled | (F.col("key") == F.col("first")))
            .join(vectors, "node")
            .groupBy("cell")
            .applyInArrow(
                fit_centroids, "cell long, batches long, centroids array<float>"
            )
            .selectExpr(
                "cell AS of_cell",
                "explode(sequence(0L, batches - 1)) AS of",
                "centroids",
            )
        )
        batched = members.withColumn("batch", F.pmod(F.xxhash64("key"), "batches"))
        child_assignments = (
            batched.select("cell", "batch", "node", "key", "family")
            .join(vectors, "node")
            .groupBy("cell", "batch")
            .cogroup(cell_centroids.groupBy("of_cell", "of"))
            .applyInArrow(
                assign_to_nearest,
                "node long, key binary, family long, cell long, part long",
            )
        )
        return child_assignments.withColumn("cell", F.xxhash64("cell", "part")).drop(
            "part"
        )


def spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit unit centroids to pre-shuffled unit vectors. An empty cluster keeps its centroid."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def enclosing_cap(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the unit centre and angular radius of a spherical cap enclosing the unit vectors."""
    total = points.sum(axis=0)
    norm = np.linalg.norm(total)
    # Vectors that sum to zero have no mean direction; any centre still gives a valid cap.
    centre = total / norm if norm > 1e-9 else points[0]
    return centre, cosine_to_angle((points @ centre).min())


def cosine_to_angle(cosines: np.ndarray | float) -> np.ndarray | float:
    return np.arccos(np.clip(cosines, -1, 1))


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a matrix of L2-normalized rows."""
    points = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
