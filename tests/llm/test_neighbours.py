"""Tests for the k-means tree and its nearest-neighbour recall against brute-force search."""

import math
from itertools import islice

import numpy as np
import pytest

from stargrove.llm import neighbours
from stargrove.llm.kmeans_tree import KMeansTree
from stargrove.llm.neighbours import SearchConfig, TreeIndex, nearest_neighbours
from stargrove.llm.queries import similar_vectors
from stargrove.runtime.bounded import create_local_dataframe
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.frames import documents

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(num_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=num_rows)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(results, ids, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosine_by_id = dict(
            zip(ids, (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1))
        )
        exact_top_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-cosine_by_id[vec_id], vec_id)
        )[:5]
        query_results = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in query_results] == [1, 2, 3, 4, 5]
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(cosine_by_id[row.vec_id], abs=1e-14)
            for row in query_results
        )
        hits += len({row.vec_id for row in query_results} & set(exact_top_ids))
    return hits / (5 * len(query_ids))


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    vectors = make_clustered_vectors(2000)
    tree = KMeansTree.fit(vectors, branching=4, leaf_rows=20, seed=1)
    leaves = tree.leaves_of(vectors)
    assert np.bincount(leaves).max() <= 20
    for vector, leaf in islice(zip(vectors, leaves), 20):
        visit_order = list(tree.best_bins(vector))
        assert visit_order[0] == leaf
        assert sorted(visit_order) == sorted(set(leaves))


def test_attaching_subtrees_keeps_leaves_reachable_within_node_limit():
    vectors = make_clustered_vectors(2000)
    base_tree = KMeansTree.fit(vectors[:100], branching=4, leaf_rows=30, seed=1)
    vectors_by_leaf = {
        leaf: vectors[base_tree.leaves_of(vectors) == leaf]
        for leaf in base_tree.best_bins(vectors[0])
    }
    tree = base_tree.grafted(
        {
            leaf: KMeansTree.fit(members, 4, 1, 1, 10)
            for leaf, members in vectors_by_leaf.items()
        }
    )

    assert (
        len(base_tree.children)
        < len(tree.children)
        <= len(base_tree.children) + 10 * len(vectors_by_leaf)
    )
    assert sorted(tree.best_bins(vectors[0])) == sorted(set(tree.leaves_of(vectors)))
    assert vectors_by_leaf.keys().isdisjoint(tree.leaves_of(vectors))


def test_splitting_oversized_leaves_grows_tree_beyond_sample_size(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    index = TreeIndex(
        vectors_df, 12, SearchConfig(leaf_rows=8, sample_rows=100, crowded_rows=24)
    )
    *_, second_largest, largest = sorted(index.leaf_sizes)
    assert index.tree.leaf_count > 100 and index.leaf_sizes.sum() == 3000
    assert second_largest < 150 and largest >= 1000

    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results = index.search(queries_df, index.calibrate(queries_df).visits).collect()
    assert (
        compute_recall(results, list(range(3000)), vectors, range(0, 3000, 50)) >= 0.9
    )


def test_recall_on_sample_embeddings(spark, sample):
    rows = read_table_rows(sample, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    results = similar_vectors(spark, sample).collect()
    assert (
        compute_recall(
            results, ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0]
        )
        >= 0.9
    )


def test_recall_with_small_tiles_and_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_TILE_VALUES", 128 * 40)
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0")
    ).collect()
    assert compute_recall(results, list(range(1500)), vectors, range(0, 1500, 5)) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 0) == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_calibrated_visits_grow_with_target_recall_and_stay_low_on_clustered_data(
    spark,
):
    vectors_df = create_local_dataframe(
        spark, enumerate(make_clustered_vectors(4000).tolist()), VECTOR_SCHEMA
    )
    low, high = (
        TreeIndex(vectors_df, 12, SearchConfig(recall=recall, leaf_rows=16)).calibrate(
            vectors_df
        )
        for recall in (0.6, 0.97)
    )
    assert low.visits < high.visits < high.leaves / 5
    assert 0.6 <= low.recall < 0.97 <= high.recall


def test_search_returns_k_neighbours_even_with_tiny_leaves(spark):
    vectors_df = create_local_dataframe(
        spark, enumerate(make_clustered_vectors(100).tolist()), VECTOR_SCHEMA
    )
    assert (
        TreeIndex(vectors_df, 12, SearchConfig(leaf_rows=1))
        .search(vectors_df, visits=1)
        .count()
        == 500
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 0.0])
    ]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300]),
        (2, [1e-300, 0.0]),
        (1, [-3.0, 4.0]),
    ]
    vectors_df = documents(spark, [*rows, (1, [-3.0, 4.0])], VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    expected = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)]
    assert_same_rows(result_df.drop("calibrated_recall"), expected)
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
