"""Tests for approximate and exact nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lanecost.llm import queries
from lanecost.llm.vectors.approximate import build_index, nearest_neighbours, recall
from lanecost.llm.vectors.best_matches import TopKAccumulator, Vectors
from lanecost.llm.vectors.exact import (
    quantize,
    search_shard,
    segment_statistics,
    top_matches,
)
from lanecost.llm.vectors.vantage_tree import VantageTree
from lanecost.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.helpers import read_table_rows

INVALID_VECTOR_ROWS = [(900, None), (901, []), (902, [1.0] * 7 + [None])]
INVALID_VECTOR_ROWS += [
    (903, [math.nan] * 8),
    (904, [-math.inf] * 8),
    (None, [1.0] * 8),
]


def embeddings(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("unrelated") for name in ("shard", "score", "vector", "rank")}
    )


def brute_force_knn(rows, query_ids, k):
    matches = []
    for query_id, query in (
        (vec_id, vector) for vec_id, vector in rows if vec_id in query_ids
    ):
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        matches += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return matches


def make_mixed_vector_rows():
    """Generate vectors with widely varying norms, a third of them identical, plus two of a different dimension."""
    rng = np.random.default_rng(1)
    values = rng.normal(size=(600, 8)) * rng.lognormal(size=(600, 1))
    values[::3] = 4 * values[0]
    return [*enumerate(values.tolist()), (700, [1.0, 2.0]), (701, [3.0, -1.0])]


def make_clustered_vectors(count: int, dimension: int) -> Vectors:
    rng = np.random.default_rng(2)
    values = rng.normal(size=(40, dimension))[rng.integers(40, size=count)]
    values += rng.normal(0, 0.1, (count, dimension))
    return Vectors(
        np.arange(count), values / np.linalg.norm(values, axis=1, keepdims=True)
    )


def test_factor_one_is_exact_with_ties_and_invalid_rows(spark):
    rows = make_mixed_vector_rows()
    embeddings_df = embeddings(
        spark, [*rows, *rows[:20], *INVALID_VECTOR_ROWS, (910, [0.0] * 8)]
    )
    index = build_index(embeddings_df, leaf_size=4)
    assert index.rows.count() == len(rows)
    queries_df = embeddings_df.filter("vec_id % 10 = 0 OR vec_id >= 900")
    matches_df = nearest_neighbours(
        index, queries_df, 7, factor=1, queries_per_block=25
    )
    assert_same_rows(matches_df.collect(), brute_force_knn(rows, range(0, 800, 10), 7))


def test_tree_prunes_more_candidates_with_larger_factor(monkeypatch):
    points = make_clustered_vectors(4000, 16)
    candidate_counts = []
    original_offer = TopKAccumulator.offer
    monkeypatch.setattr(
        TopKAccumulator,
        "offer",
        lambda self, *args: (
            candidate_counts.append(args[2].size),
            original_offer(self, *args),
        ),
    )
    tree = VantageTree.grow(points, 16)
    scored_fractions = []
    for factor in (1, 4):
        candidate_counts.clear()
        tree.search(points.take(np.arange(100)), 10, factor)
        scored_fractions.append(sum(candidate_counts) / (4000 * 100))
    assert scored_fractions[1] < scored_fractions[0] < 0.25


def test_aggressive_factor_is_reduced_until_min_recall_is_met(spark):
    embeddings_df = embeddings(
        spark,
        list(enumerate(np.random.default_rng(3).normal(size=(3000, 32)).tolist())),
    )
    index = build_index(embeddings_df, leaf_size=16)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_df = top_matches(embeddings_df, queries_df, 10)
    assert (
        recall(
            nearest_neighbours(index, queries_df, 10, factor=100, min_recall=0),
            exact_df,
        )
        < 0.9
    )
    assert (
        recall(nearest_neighbours(index, queries_df, 10, factor=100), exact_df) > 0.95
    )


def test_exact_search_with_ties_and_invalid_rows(spark):
    rows = [
        *make_mixed_vector_rows(),
        (710, [0.0] * 8),
        (720, [3e5 + 0.01] * 8),
        (730, [7e5 + 0.03] * 8),
    ]
    embeddings_df = embeddings(
        spark, [*rows, *rows[:20], *INVALID_VECTOR_ROWS]
    ).withColumn("embedding", quantize("embedding", 256))
    matches_df = top_matches(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0 OR vec_id >= 900"),
        5,
        queries_per_block=25,
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert_same_rows(
        matches_df.collect(), brute_force_knn(quantized_rows, range(0, 800, 10), 5)
    )


def test_distance_bounds_tighten_and_prune_most_candidates():
    points = make_clustered_vectors(6000, 30)
    left = points.values[:500]
    right = points.values[500:1000]
    bounds = [
        ((segment_statistics(left, w) - segment_statistics(right, w)) ** 2).sum(1)
        for w in (32, 8, 2)
    ]
    assert (np.diff([*bounds, ((left - right) ** 2).sum(1)], axis=0) > -1e-12).all()

    top_k, num_scored = search_shard(points, points.take(np.arange(50)), 5)
    scores = points.values[:50] @ points.values.T - 9 * np.eye(50, 6000)
    assert (
        top_k.to_table()["vec_id"].to_pylist()
        == np.argsort(-scores)[:, :5].ravel().tolist()
    )
    assert num_scored < 0.1 * scores.size


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 0.0])]])
def test_search_without_candidates_returns_no_matches(spark, rows):
    df = embeddings(spark, rows)
    assert (
        nearest_neighbours(build_index(df), df, 3).collect()
        == top_matches(df, df, 3).collect()
        == []
    )


def test_neighbour_queries_against_brute_force(spark, tiny_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(tiny_dir, "embeddings")
    ]
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            rows, range(0, len(rows), 20), 20
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.approximate_neighbours(spark, tiny_dir).collect()
    }
    assert len(actual) == len(exact) and len(
        actual.keys() & exact.keys()
    ) >= 0.95 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12)
        for pair in actual.keys() & exact.keys()
    )

    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = brute_force_knn(quantized_rows, range(0, len(rows), 50), 5)
    assert_same_rows(queries.exact_neighbours(spark, tiny_dir).collect(), expected)
