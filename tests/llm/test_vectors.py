"""Tests for nearest neighbours and near duplicates against brute-force cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from celltally.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from celltally.llm.embedding_dedup import EmbeddingJoin
from celltally.llm.neighbours import nearest_neighbours
from celltally.llm.support.vectors import l2_normalise
from tests.llm.corpus import find_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [math.nan] * 8,
    [1.0] * 7 + [-math.inf],
]


def embeddings(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {n}" for n in ("block", "dimensions", "score"))
    )


def cosine(u, v):
    return math.fsum(a * b for a, b in zip(u, v)) / (math.hypot(*u) * math.hypot(*v))


@pytest.fixture(scope="module")
def usable():
    """Return valid vectors by ID: loose clusters, exact and near duplicates, and a few in 2-D."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    clustered = centres[rng.integers(12, size=240)] + rng.normal(size=(240, 8)) * 0.25
    near_duplicates = centres[1] + rng.normal(size=(60, 8)) * 1e-3
    rows = [*clustered, *[centres[0]] * 100, *near_duplicates, *rng.normal(size=(3, 2))]
    return dict(
        zip(rng.permutation(len(rows)).tolist(), (row.tolist() for row in rows))
    )


@pytest.fixture(scope="module")
def table(spark, usable):
    edge_case_rows = [
        *enumerate(INVALID_VECTORS, 1000),
        (None, usable[0]),
        (5, usable[5]),
        (6, None),
    ]
    return embeddings(spark, [*usable.items(), *edge_case_rows])


@pytest.mark.parametrize("block_values", [500, 10**6])
def test_nearest_neighbours_match_brute_force(table, usable, block_values):
    expected = []
    for query_id, query in usable.items():
        candidate_ids = (
            n for n in usable if n != query_id and len(usable[n]) == len(query)
        )
        ranked = sorted((-cosine(query, usable[n]), n) for n in candidate_ids)[:5]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked, 1)
        ]
    actual = sorted(nearest_neighbours(table, table, 5, block_values).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    assert [row.score for row in actual] == pytest.approx(
        [r[3] for r in sorted(expected)], rel=1e-12
    )


def test_cosine_is_stable_at_extreme_magnitudes(spark):
    df = embeddings(spark, [(1, [3e300, 4e300]), (2, [4e-310, 3e-310])])
    assert [row.score for row in nearest_neighbours(df, df).collect()] == pytest.approx(
        [0.96] * 2
    )


@pytest.mark.parametrize("threshold, block_values", [(0.95, 600), (0.5, 10**6)])
def test_duplicate_pairs_and_clusters_match_brute_force(
    table, usable, threshold, block_values
):
    pairs = (
        p
        for p in combinations(sorted(usable), 2)
        if len(usable[p[0]]) == len(usable[p[1]])
    )
    edges = [(a, b) for a, b in pairs if cosine(usable[a], usable[b]) >= threshold]
    component_ids = find_connected_components(
        [*usable, *range(1000, 1000 + len(INVALID_VECTORS))], edges
    )
    degree = Counter(vec_id for edge in edges for vec_id in edge)

    join = EmbeddingJoin(table, threshold, block_values)
    assert sorted(row[:2] for row in join.pairs().collect()) == edges
    expected = [
        (n, degree[n], component_ids[n], component_ids[n] == n)
        for n in sorted(component_ids)
    ]
    assert sorted(join.classes().collect()) == expected


def test_threshold_comparison_uses_double_precision(spark):
    def unit_vector(similarity):
        return [similarity, math.sqrt(1 - similarity**2)]

    df = embeddings(
        spark,
        [
            (1, [1.0, 0.0]),
            (2, unit_vector(0.95 + 1e-12)),
            (3, unit_vector(0.95 - 1e-12)),
        ],
    )
    assert sorted(row[:2] for row in EmbeddingJoin(df).pairs().collect()) == [
        (1, 2),
        (2, 3),
    ]


def test_empty_input_returns_no_rows(spark, table):
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(table, empty_df).collect() == []
    assert nearest_neighbours(empty_df, table).collect() == []
    assert EmbeddingJoin(empty_df).classes().collect() == []


def test_cover_tree_nesting_covering_and_radius_invariants():
    tree = CoverTree(
        np.arange(2000),
        np.random.default_rng(1).normal(size=(2000, 3)),
        cosine_to_distance(0.99),
    )
    points = l2_normalise(tree.originals)
    for node in np.flatnonzero(tree.fanout):
        node_points = points[tree.begin[node] : tree.begin[node] + tree.size[node]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radius[node])
        children = tree.opened(np.array([node]))
        assert tree.begin[children[0]] == tree.begin[node]
        assert tree.size[children].sum() == tree.size[node]
        assert (
            tree.radius[children].max()
            < 2 ** math.ceil(math.log2(tree.radius[node])) / 2 + 1e-4
        )


def test_dense_cluster_is_matched_without_enumerating_pairs():
    cluster = 1 + np.random.default_rng(2).normal(size=(5000, 16)) * 0.01
    tree = CoverTree(np.arange(5000), cluster, cosine_to_distance(0.95))
    assert (
        sum(len(nodes) for nodes, _ in find_similar_node_pairs(tree, tree, 0.95)) == 1
    )
