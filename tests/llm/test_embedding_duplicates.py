from __future__ import annotations

import numpy as np
import pytest

from decantry.llm.cells import CellIndex, spherical_kmeans
from decantry.llm.embedding_duplicates import find_duplicate_embeddings
from decantry.llm.queries import group_embeddings
from tests.llm.corpora import (
    read_dataset_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def generate_vectors_at_cosine(
    rng: np.random.Generator, points: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=points.shape)
    orthogonal = unit(noise - (noise * points).sum(axis=1, keepdims=True) * points)
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, points, labels):
    return with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, zip(range(len(points)), points, labels))
    )


def reference_duplicate_groups(points, labels, ids=None) -> list[tuple]:
    adjacency = (unit(points) @ unit(points).T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    ids = np.arange(len(points)) if ids is None else np.array(ids)
    component_ids = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1))
    ]


def test_links_and_groups_match_brute_force(any_session):
    rng = np.random.default_rng(1)
    base_points = unit(rng.normal(size=(300, 24)))
    dense_cluster = generate_vectors_at_cosine(
        rng, np.repeat(base_points[:1], 200, axis=0), 0.995
    )
    above_threshold = generate_vectors_at_cosine(rng, base_points[:60], 0.99)
    below_threshold = generate_vectors_at_cosine(rng, base_points[60:90], 0.9299)
    points = np.concatenate(
        [
            base_points,
            dense_cluster,
            above_threshold,
            below_threshold,
            3 * base_points[:30],
            *[base_points[:10]] * 4,
        ]
    )
    labels = np.arange(len(points)) % 2
    vectors = table(any_session, points, labels)
    result = find_duplicate_embeddings(
        vectors, index=CellIndex(cell_rows=20), block_rows=25
    )
    assert rows_of(result) == reference_duplicate_groups(points, labels)


@pytest.mark.parametrize(
    "fan_out, recall", [(512, 0.97), (20, 0.95)], ids=["flat", "two levels"]
)
def test_recall_at_threshold_with_many_cells(spark, fan_out, recall):
    rng = np.random.default_rng(2)
    base_points = unit(rng.normal(size=(3_000, 64)))
    points = np.concatenate(
        [base_points, generate_vectors_at_cosine(rng, base_points, 0.9301)]
    )
    vectors = table(spark, points, [0] * len(points))
    result = find_duplicate_embeddings(
        vectors, index=CellIndex(cell_rows=16, fan_out=fan_out)
    )
    assert result.filter("n_links = 1").count() >= recall * len(points)


@pytest.mark.parametrize(
    "index", [CellIndex(), CellIndex(fan_out=16)], ids=["flat", "two levels"]
)
def test_full_recall_at_threshold_for_large_label_group(spark, index):
    rng = np.random.default_rng(6)
    base_points = unit(rng.normal(size=(10_000, 64)))
    points = np.concatenate(
        [base_points, generate_vectors_at_cosine(rng, base_points, 0.9301)]
    )
    result = find_duplicate_embeddings(
        table(spark, points, [0] * len(points)), index=index
    )
    assert rows_of(result) == [
        (vec_id, 1, vec_id % 10_000, vec_id < 10_000) for vec_id in range(len(points))
    ]


def test_finds_all_links_in_dense_cluster_spanning_many_cells(spark):
    rng = np.random.default_rng(4)
    centre = unit(rng.normal(size=(1, 64)))
    points = generate_vectors_at_cosine(rng, np.repeat(centre, 10_000, axis=0), 0.995)
    link_counts = np.concatenate(
        [(batch @ points.T >= 0.93).sum(axis=1) for batch in np.split(points, 10)]
    )
    result = find_duplicate_embeddings(table(spark, points, [0] * len(points)))
    assert rows_of(result) == [
        (vec_id, count - 1, 0, vec_id == 0) for vec_id, count in enumerate(link_counts)
    ]


@pytest.mark.parametrize("dimensions", [2, 3, 6])
def test_finds_all_links_when_most_cells_are_pruned(spark, dimensions):
    distinct = np.random.default_rng(5).normal(size=(800, dimensions))
    points = np.concatenate([distinct, distinct[:100], distinct[:10]])
    labels = np.arange(len(points)) % 2
    vectors = table(spark, points, labels)
    result = find_duplicate_embeddings(
        vectors, index=CellIndex(cell_rows=4), block_rows=3
    )
    assert rows_of(result) == reference_duplicate_groups(points, labels)


def test_finds_links_when_vectors_sum_to_zero(spark):
    points = np.array([[1.0, 0.0], [2.0, 0.0], [-1.0, 0.0], [-2.0, 0.0]])
    result = find_duplicate_embeddings(table(spark, points, [0] * 4))
    assert rows_of(result) == reference_duplicate_groups(points, [0] * 4)


def test_invalid_vectors_are_unlinked_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
    ]
    unlinked_rows += [(23, [1.0, 1.0, 0.0], 1)]
    linked_rows = [(None, [1e300, 1e300], 1), (30, [1.0, 1.0], 1), (30, [1.0, 1.0], 1)]
    linked_rows += [(31, [1e-300, 1e-300], 1)]
    assert rows_of(
        find_duplicate_embeddings(
            create_df(spark, VECTOR_SCHEMA, unlinked_rows + linked_rows)
        )
    ) == [
        (None, 3, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows),
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_embeddings(create_df(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_report_matches_brute_force(spark):
    ids, points, labels = zip(
        *sorted(tuple(row.values()) for row in read_dataset_rows("embeddings"))
    )
    expected = reference_duplicate_groups(np.array(points), labels, ids)
    assert rows_of(group_embeddings(spark, get_data_dir("sf0.001"))) == expected


def test_spherical_kmeans_converges_to_cluster_centres():
    rng = np.random.default_rng(3)
    points = generate_vectors_at_cosine(rng, np.tile(np.eye(8)[:3], (100, 1)), 0.9)
    assert (np.diag(spherical_kmeans(points, 3)) > 0.99).all()
