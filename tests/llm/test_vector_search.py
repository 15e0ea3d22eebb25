"""Test k-d tree and multi-probe LSH vector search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import vectors
from starsift.llm.kd_search import KDTree, exact_top_k
from starsift.llm.multiprobe import HashFamily, build_neighbour_index, perturbation_sets
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import add_conflicting_columns

EDGE_CASE_VECTORS = [
    *[
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [-5.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 0.0]),
    ],
    *[
        (4, [0.0, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [0.0, 1e300]),
        (None, [9.0, 0.0]),
        (7, None),
        (8, []),
    ],
    *[
        (9, [9.0, None]),
        (10, [9.0, math.nan]),
        (11, [math.inf, 0.0]),
        (12, [9.0, 0.0, 0.0]),
    ],
]


def table(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def clustered(count, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_normal((20, dimensions))[rng.integers(20, size=count)]
    points = centres + spread * rng.standard_normal((count, dimensions))
    points[::3] = points[0]
    return points


def brute_force_knn(points, k=5):
    neighbours = []
    for query_id in range(0, len(points), 10):
        scores = (points * points[query_id]).sum(1)
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        neighbours += [
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


@pytest.fixture
def in_small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "row_size", lambda dimensions: 1)
    monkeypatch.setattr(vectors, "SHARD_BYTES", 400)
    monkeypatch.setattr(vectors, "BLOCK_BYTES", 60)


@pytest.mark.parametrize("dimensions", [64, 1024])
def test_shard_bytes_are_bounded_regardless_of_dimensions(
    spark, monkeypatch, dimensions
):
    monkeypatch.setattr(vectors, "SHARD_BYTES", 2**20)
    vectors_df = spark.range(3000).select(
        F.col("id").alias("vec_id"),
        F.array_repeat(F.lit(1.0), dimensions).alias("vector"),
    )
    shards = vectors.Shards.of(vectors_df)
    max_shard_rows = (
        shards.vectors.groupBy(shards.home()).count().agg(F.max("count")).first()[0]
    )
    assert max_shard_rows * 8 * dimensions < 1.3 * 2**20


@pytest.mark.usefixtures("in_small_tiles")
@pytest.mark.parametrize(
    ("dimensions", "scale"), [(2, 2), (24, 256)], ids=["many ties", "wide"]
)
def test_exact_top_k_matches_brute_force(spark, dimensions, scale):
    points = clustered(1500, dimensions, spread=0.5)
    df = table(spark, enumerate(points.tolist()))
    result_df = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), 5, scale=scale, leaf_rows=8
    )
    assert_same_rows(
        result_df, brute_force_knn(np.floor(scale * points).astype(np.int64))
    )


def test_kd_tree_prunes_more_with_initial_bound():
    points = np.floor(256 * clustered(6000, 3, spread=0.3)).astype(np.int64)
    tree = KDTree(np.arange(6000), points, leaf_rows=16)
    ids, scores = tree.search(points[1], 40, own_id=1)
    baseline_rows_scored, tree.rows_scored = tree.rows_scored, 0
    ids_above_bound, _ = tree.search(
        points[1], 40, own_id=1, bar=(int(scores[2]), int(ids[2]))
    )
    assert list(ids_above_bound) == list(ids[:2])
    assert tree.rows_scored < baseline_rows_scored < 600


def test_kd_tree_prunes_duplicates_of_best_vector():
    tree = KDTree(np.arange(5000), np.ones((5000, 4), np.int64), leaf_rows=16)
    assert list(tree.search(np.ones(4, np.int64), 3, own_id=1)[0]) == [0, 2, 3]
    assert tree.rows_scored <= 16


def test_large_scores_do_not_lose_precision():
    points = 2**30 + np.random.default_rng(0).integers(4, size=(200, 3))
    ids, scores = KDTree(np.arange(200), points, leaf_rows=1).search(
        points[0], 5, own_id=0
    )
    assert list(zip(ids, scores)) == [row[2:] for row in brute_force_knn(points)[:5]]


def test_exact_top_k_on_edge_cases(spark):
    df = add_conflicting_columns(table(spark, EDGE_CASE_VECTORS)).withColumn(
        "vector", F.lit(0)
    )
    result_df = exact_top_k(
        df, df.filter("vec_id = 1 OR vec_id > 5 OR vec_id IS NULL"), 5
    )
    assert_same_rows(
        result_df,
        [(1, 1, 2, 2**17), (1, 2, 3, 2**17), (1, 3, 4, 0), (1, 4, 5, -(2**16))],
    )


@pytest.mark.usefixtures("in_small_tiles")
@pytest.mark.parametrize("spread", [0.2, 50], ids=["clustered", "uniform"])
def test_lsh_search_has_high_recall(spark, spread):
    points = clustered(1500, 32, spread)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    df = table(spark, enumerate(points.tolist()))
    index = build_neighbour_index(df, 5, sample_rows=100)
    queries_df = df.filter("vec_id % 10 = 0")
    actual = sorted(index.search(queries_df).collect())
    expected = brute_force_knn(unit_vectors)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    cosines = [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(cosines, abs=1e-12)
    recall = len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )
    assert index.recall(queries_df) == recall >= 0.93


def test_lsh_probes_few_candidates_for_well_separated_clusters(spark):
    points = clustered(1500, 32, spread=0.2)[1::3]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    index = build_neighbour_index(
        table(spark, enumerate(points.tolist())), 5, sample_rows=50
    )
    is_probed = np.isin(
        index.family.keys(unit_vectors),
        index.family.probes(unit_vectors[0])[: index.probes],
    )
    assert is_probed.any(1).mean() < 0.15


def test_perturbation_sets_cover_each_adjacent_bucket_once():
    perturbations = perturbation_sets(3, count=100).astype(int)
    offsets = [tuple(row[:3] - row[:2:-1]) for row in perturbations]
    assert sorted(offsets) == sorted(product((-1, 0, 1), repeat=3))
    assert offsets[:3] == [(0, 0, 0), (1, 0, 0), (0, 1, 0)]


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(0)
    family = HashFamily(16, 1, 6, width=1.0, seed=0)
    hits = sum(
        family.probes(query)
        == family.keys(query + 0.07 * rng.standard_normal((1, 16)))[0]
        for query in rng.standard_normal((2000, 16))
    )
    assert hits[0] > hits[1:4].mean() > hits[4:16].mean() > hits[16:].mean() > 0


def test_lsh_search_on_edge_cases(spark):
    df = add_conflicting_columns(table(spark, EDGE_CASE_VECTORS))
    queries_df = df.filter("vec_id IN (1, 4) OR vec_id > 6 OR vec_id IS NULL")
    result_df = build_neighbour_index(df, 5).search(queries_df)
    assert_same_rows(
        result_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 6, 0.0), (1, 4, 5, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = table(spark, rows)
    assert exact_top_k(rows, rows, 5).collect() == []
    assert build_neighbour_index(rows, 5).search(rows).collect() == []
