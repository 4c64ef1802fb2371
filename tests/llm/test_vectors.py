"""Tests of top-k search and near-duplicate embedding detection against brute-force references."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orgpulse.llm import definitions, queries
from orgpulse.llm.vectors import near_duplicates
from orgpulse.llm.vectors.ball_tree import NO_ID, NO_SCORE, BallTree, TopKSearch
from orgpulse.llm.vectors.flat_graph import FlatGraph
from orgpulse.llm.vectors.near_duplicates import (
    GraphSearchConfig,
    LowRecallError,
    find_duplicate_vectors,
)
from orgpulse.llm.vectors.shards import HOME, VISITOR, cluster_shards
from orgpulse.llm.vectors.top_k import quantize, find_top_k_by_inner_product
from tests.llm.support import query_duckdb, reference_components, stored

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def make_vector_rows(vectors, labels=1):
    return [
        (vec_id, vector.tolist(), vec_id % labels)
        for vec_id, vector in enumerate(vectors)
    ]


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_top_k(spark, rows, k, **options):
    vectors_df = quantize(
        embeddings(spark, rows).withColumn("vector", lit("clash")), scale=1
    )
    return sorted(
        find_top_k_by_inner_product(vectors_df, vectors_df, k, **options).collect()
    )


def brute_force_top_k(vectors, k):
    quantized = np.floor(vectors).astype(np.int64)
    results = []
    for query_id, scores in enumerate(quantized @ quantized.T):
        neighbours = [
            vec_id for vec_id in np.argsort(-scores, stable=True) if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbours[:k], 1)
        ]
    return results


def brute_force_links(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (normalize(vectors) @ normalize(vectors).T >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (vec_id, degree, components[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1), strict=True)
    ]


@pytest.mark.parametrize("scale", [1.5, 40, 5e8])
def test_top_k_is_exact_with_ties_and_large_scores(spark, scale):
    vectors = np.random.default_rng(0).uniform(-scale, scale, (700, 3))
    vectors[::3] = vectors[0]
    assert collect_top_k(spark, make_vector_rows(vectors), 6) == brute_force_top_k(
        vectors, 6
    )


def test_top_k_is_exact_across_shards_rounds_and_blocks(spark):
    vectors = np.random.default_rng(1).uniform(-4, 4, (300, 4))
    actual = collect_top_k(
        spark, make_vector_rows(vectors), 20, shard_rows=15, block_rows=100
    )
    assert actual == brute_force_top_k(vectors, 20)


def test_ball_tree_pruning_improves_with_shared_lower_bound():
    points = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    tree = BallTree(points, np.arange(20_000))
    ids = np.arange(50)

    def count_scored_pairs(lower_bound):
        return TopKSearch(
            tree, points[:50], ids, np.tile([lower_bound, NO_ID], (50, 1)), 5
        ).scored_pairs

    assert (
        count_scored_pairs(2_000_000) < count_scored_pairs(NO_SCORE) < 0.1 * 50 * 20_000
    )


def test_top_k_handles_edge_case_rows(spark):
    rows = [
        (1, [2.5, -0.5]),
        (1, [2.5, -0.5]),
        (2, [3.0]),
        (3, []),
        (None, [9.0]),
        (4, [1e300]),
    ]
    rows += enumerate(INVALID_VECTORS, 5)
    assert collect_top_k(spark, [(*row, None) for row in rows], 5) == [
        *[(1, 1, 2, 6), (1, 2, 3, 0)],
        *[(2, 1, 1, 6), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0)],
    ]
    assert (
        collect_top_k(spark, [], 5) == collect_top_k(spark, [(1, [1.0], None)], 5) == []
    )


def test_top_k_query_matches_sql_definition(spark, sample_sources):
    expected = query_duckdb(
        sample_sources, "embeddings", definitions.NEAREST_EMBEDDINGS_SQL
    )
    assert sorted(
        queries.nearest_embeddings(spark, sample_sources).collect()
    ) == sorted(expected)


def test_graph_search_has_high_recall_for_unindexed_queries_despite_dense_cluster():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 64))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(667, 64))
    vectors = normalize(vectors)
    query_vectors = normalize(vectors[:500] + 0.035 * rng.normal(size=(500, 64)))
    graph = FlatGraph.build(vectors, degree=16, beam=24)
    actual = graph.range_search(query_vectors, np.full(500, graph.none), 0.93, beam=24)
    expected = query_vectors @ vectors.T >= 0.93
    has_neighbours = expected.any(axis=1)
    assert (
        (actual & expected).sum(axis=1)[has_neighbours]
        / expected.sum(axis=1)[has_neighbours]
    ).mean() > 0.97


def test_shard_size_is_bounded_for_near_identical_vectors(spark):
    rows = [(vec_id, "one", [1.0, vec_id * 1e-18]) for vec_id in range(600)]
    points_df = spark.createDataFrame(
        rows, "vec_id long, group string, vector array<double>"
    )
    assignments = cluster_shards(points_df, shard_rows=200, margin=0.5).toPandas()
    assert sorted(assignments[assignments.role == HOME].vec_id) == list(range(600))
    members = assignments[assignments.role != VISITOR]
    assert members.groupby("shard").size().max() <= 200 and len(members) >= 1200


def test_cross_shard_links_meet_recall_target_without_false_positives(
    spark, no_broadcasts
):
    rng = np.random.default_rng(4)
    vectors = np.tile(rng.normal(size=(600, 24)), (3, 1)) + 0.25 * rng.normal(
        size=(1800, 24)
    )
    rows = make_vector_rows(vectors, labels=2)
    config = GraphSearchConfig(shard_rows=300, visitor_rows=150, audit_rows=2000)
    actual = sorted(
        find_duplicate_vectors(embeddings(spark, rows), 0.93, config).collect()
    )
    expected = brute_force_links(rows, 0.93)
    for row, (_, link_count, component) in zip(actual, expected, strict=True):
        assert row.n_links <= link_count and expected[row.component_id][2] == component
    recall = sum(row.n_links for row in actual) / sum(
        link_count for _, link_count, _ in expected
    )
    assert recall >= 0.97 and actual[0].audited_recall == pytest.approx(
        recall, abs=0.01
    )


def test_handles_large_clusters_of_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 32))
    vectors[1::3] = vectors[1] + 0.05 * rng.normal(size=(500, 32))
    vectors[2::3] = vectors[4]
    rows = make_vector_rows(vectors)
    result_df = find_duplicate_vectors(
        embeddings(spark, rows), 0.93, GraphSearchConfig(shard_rows=400)
    )
    assert sorted(row[:3] for row in result_df.collect()) == brute_force_links(
        rows, 0.93
    )


def test_pooling_a_dense_cluster_preserves_links_to_border_points(spark):
    rng = np.random.default_rng(6)
    noise_scales = np.repeat([0.07, 0.36, 5], [1000, 4, 200])[:, None]
    rows = make_vector_rows(np.ones(32) + noise_scales * rng.normal(size=(1204, 32)))
    input_counts = []

    def cluster_shards_spy(points_df, *args):
        input_counts.append(points_df.count())
        return cluster_shards(points_df, *args)

    with patch.object(near_duplicates, "cluster_shards", cluster_shards_spy):
        result_df = find_duplicate_vectors(
            embeddings(spark, rows), 0.93, GraphSearchConfig(pool_rows=500)
        )
    assert sorted(row[:3] for row in result_df.collect()) == brute_force_links(
        rows, 0.93
    )
    assert 205 < input_counts[0] <= 204 + 2**4


def test_duplicate_detection_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0], 7),
        (1, [1.0, 0.0], 7),
        (2, [1e300, 1e299], 7),
        (3, [1e-300, 0.0], 7),
    ]
    singletons = [
        ([1.0, 0.0], 8),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0, 0.0], 7),
    ]
    singletons += [(vector, 7) for vector in [[0.0, 0.0], [], *INVALID_VECTORS] * 2]
    rows += [
        (None, [1.0, 0.0], 7),
        *((vec_id, *row) for vec_id, row in enumerate(singletons, 4)),
    ]
    input_df = embeddings(spark, rows).withColumns(
        {name: lit(0) for name in ("vector", "n_links")}
    )
    assert sorted(
        row[:4] for row in find_duplicate_vectors(input_df, 0.93).collect()
    ) == [
        *[(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 4 + len(singletons))),
    ]
    assert find_duplicate_vectors(embeddings(spark, []), 0.93).isEmpty()


def test_unreachable_recall_target_raises(spark):
    with pytest.raises(LowRecallError):
        find_duplicate_vectors(
            embeddings(spark, [(1, [1.0], 0)]), 0.93, GraphSearchConfig(min_recall=1.1)
        )


def test_near_duplicate_query_matches_brute_force(spark, sample_sources):
    rows = [tuple(row.values()) for row in stored(sample_sources, "embeddings")]
    actual = queries.near_duplicate_embeddings(spark, sample_sources).collect()
    assert sorted(row[:3] for row in actual) == sorted(brute_force_links(rows, 0.93))
