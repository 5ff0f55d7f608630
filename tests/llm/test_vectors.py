"""Test embedding deduplication and nearest-neighbour search against brute force."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from caskline.llm import queries
from caskline.llm.embedding_dedup import find_near_duplicate_vectors
from caskline.llm.kmeans_tree import KMeansTree
from caskline.llm.multi_index import multi_sequence, l2_normalize
from caskline.llm.neighbours import TreeSearchConfig, find_nearest_neighbours
from tests.llm.support import (
    compute_reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def create_embeddings_df(spark, vectors, labels=itertools.repeat(0)):
    return table(spark, list(zip(itertools.count(), vectors.tolist(), labels)), SCHEMA)


def find_exact_neighbours(vectors, query_id, k):
    scores = vectors.astype(float) @ vectors[query_id].astype(float)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


def compute_recall(rows, vectors, k):
    hits_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id].astype(float) @ vectors[row.vec_id], abs=1e-12
        )
        hits_by_query[row.query_id].append(row)
    assert list(hits_by_query) == list(range(0, len(vectors), 20))
    for hits in hits_by_query.values():
        assert [hit.rank for hit in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
    exact_neighbours = {
        query_id: find_exact_neighbours(vectors, query_id, k)
        for query_id in hits_by_query
    }
    return np.mean([row.vec_id in exact_neighbours[row.query_id] for row in rows])


def test_multi_sequence_visits_cells_in_distance_order():
    first_distances = [0, 1, 5, 9]
    second_distances = [0, 2, 2.5, 20]
    cells_in_range = [
        (i, j)
        for i in range(4)
        for j in range(4)
        if first_distances[i] + second_distances[j] <= 9
    ]
    assert list(multi_sequence(first_distances, second_distances, 9)) == sorted(
        cells_in_range,
        key=lambda cell: first_distances[cell[0]] + second_distances[cell[1]],
    )


def test_deduplication_finds_pairs_near_threshold_and_in_skewed_cluster(spark):
    rng = np.random.default_rng(7)
    base_vectors = l2_normalize(rng.normal(size=(700, 16)))
    base_indices = np.concatenate([np.arange(700), np.arange(700), np.zeros(700, int)])
    vectors = base_vectors[base_indices] + rng.normal(scale=0.03, size=(2100, 16))
    vectors = (vectors * rng.uniform(0.1, 9, (2100, 1))).astype(np.float32)
    vectors[-50:] = vectors[-51]
    labels = np.where(np.arange(2100) % 50 == 0, 9, base_indices % 3)
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(2100, dtype=bool)
    )
    expected_components = compute_reference_components(
        range(2100), np.argwhere(adjacency).tolist()
    )

    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, vectors, labels.tolist()), cell_size=8, tile_size=50
    )
    rows = sorted(result_df.collect())
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert (
        link_counts.sum() >= 0.99 * adjacency.sum()
        and link_counts[1:700].sum() >= 0.98 * adjacency[1:700].sum() > 400
    )
    assert all(
        expected_components[row.component_id] == expected_components[row.vec_id]
        for row in rows
    )
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in rows])
        >= 0.99
    )


def test_deduplication_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [3.0, 0.1], 0),
        (2, [1e-30], 0),
        (3, [1.0, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0], None), (5, [1.0, 0.0], None), (6, [-1.0, 0.0], 0)]
    rows += [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(INVALID_VECTORS * 2, start=7)
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, SCHEMA), "vector", "node", "kept")
    )
    expected_duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    assert_same_rows(
        result_df.collect(),
        expected_duplicates + [(vec_id, 0, vec_id, True) for vec_id in range(3, 19)],
    )
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_kmeans_tree_visits_each_leaf_once_and_does_not_split_identical_points():
    points = np.vstack(
        [np.random.default_rng(8).normal(size=(500, 4)), np.ones((200, 4))]
    )
    tree = KMeansTree(points, branching=4, leaf_size=10, seed=0)
    assert sorted(tree.best_first(points[0])) == list(range(tree.leaf_count))
    assert tree.leaf_count >= 50 and len(set(tree.leaves_of(points[500:]))) == 1


def test_recall_on_sample(spark, sample):
    rows = queries.read_table(spark, sample, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows], np.float32)
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample).collect(), vectors, 20
        )
        >= 0.95
    )


def test_recall_beyond_training_sample_with_varying_norms_and_dense_cluster(
    spark, as_if_large
):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(4000, 12)) * rng.lognormal(sigma=0.5, size=(4000, 1))
    vectors[::3] = vectors[1] + rng.normal(scale=0.01, size=(1334, 12))
    embeddings_df = create_embeddings_df(spark, vectors := vectors.astype(np.float32))
    config = TreeSearchConfig(
        leaf_size=8, sample_size=600, calibration_queries=50, tile_size=60
    )
    assert (
        compute_recall(
            find_nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10, config
            ).collect(),
            vectors,
            10,
        )
        >= 0.9
    )


def test_search_handles_ties_and_edge_case_vectors(spark):
    rows = [(vec_id, [0.1, 0.7], 0) for vec_id in (0, *range(30))] + [
        (None, [9.0, 9.0], 0),
        (30, [9.0], 0),
    ]
    rows += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_VECTORS, start=40)
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "vector", "node", "copy", "score"
    )
    neighbours = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 25) OR vec_id >= 40"), 3
    ).collect()
    assert sorted(row[:3] for row in neighbours) == [
        (0, 1, 30),
        (0, 2, 1),
        (0, 3, 2),
        (25, 1, 30),
        (25, 2, 0),
        (25, 3, 1),
    ]

    subset_df = embeddings_df.filter("vec_id >= 29")
    assert sorted(
        row[:3] for row in find_nearest_neighbours(subset_df, subset_df, 5).collect()
    ) == [(29, 1, 30), (30, 1, 29)]
    single_row_df = embeddings_df.filter("vec_id = 30")
    assert (
        find_nearest_neighbours(single_row_df, single_row_df, 5).collect()
        == find_nearest_neighbours(single_row_df.limit(0), single_row_df, 5).collect()
        == []
    )
