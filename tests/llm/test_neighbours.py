"""Tests for learned partitioning, and for nearest neighbour search against brute force."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from lotledger.llm.neighbours import NeighbourIndex
from lotledger.llm.routing import partition_graph, build_knn_graph
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_multiset, create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((num_clusters, 24))[
        np.arange(num_vectors) % num_clusters
    ]
    return (centres + 0.6 * rng.standard_normal(centres.shape)).astype(np.float32)


def brute_force_neighbours(vectors: np.ndarray, query_id: int) -> list[tuple]:
    distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
    nearest_ids = [
        vec_id for vec_id in np.argsort(distances, kind="stable") if vec_id != query_id
    ][:10]
    return [
        (query_id, rank, vec_id, distances[vec_id])
        for rank, vec_id in enumerate(nearest_ids, 1)
    ]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(2005, 32))
    partition_ids = partition_graph(graph, halvings=4)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.85


def test_search_achieves_high_recall_with_few_probes(spark):
    vectors = generate_clustered_vectors(6000, 60)
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = NeighbourIndex.build(embeddings_df, sample_size=2500)
    assert index.rows.count() == len(vectors)
    assert index.probes_for(0.98) <= index.router.partitions() / 4

    results = index.search(embeddings_df.filter("vec_id % 20 = 0")).collect()
    ground_truth = {
        match[::2]
        for query_id in range(0, 6000, 20)
        for match in brute_force_neighbours(vectors, query_id)
    }
    assert len(results) == len(ground_truth)
    assert len(
        {(row.query_id, row.vec_id) for row in results} & ground_truth
    ) >= 0.95 * len(ground_truth)
    vectors_f64 = vectors.astype(float)
    distances = [
        np.linalg.norm(vectors_f64[row.query_id] - vectors_f64[row.vec_id])
        for row in results
    ]
    assert [row.score for row in results] == pytest.approx(distances, rel=1e-14)


def test_search_splits_skewed_partition_and_breaks_ties_by_id(spark):
    vectors = generate_clustered_vectors(1500, 10)
    vectors[::3] = vectors[0]
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = NeighbourIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id < 600")
    results = collect_multiset(index.search(queries_df, block_size=40))
    assert results == collect_multiset(index.search(queries_df))
    assert {
        row
        for query_id in range(0, 600, 3)
        for row in brute_force_neighbours(vectors, query_id)
    } <= set(results)


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, nan], [-inf, 1], [1, 2, 3]]
    rows = [(1, [1, 0]), (2, [1, 3]), (2, [1, 3]), (3, [5, 0]), (None, [1, 1])]
    embeddings_df = create_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_SCHEMA
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "partition", "score", "rank"
    )
    assert sorted(
        NeighbourIndex.build(embeddings_df).search(embeddings_df).collect()
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 5.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert NeighbourIndex.build(embeddings_df).search(embeddings_df).collect() == []
