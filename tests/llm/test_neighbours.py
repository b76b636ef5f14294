import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.leaf_scoring import top_k_in_tile
from matinee.llm.neighbours import IndexSettings, VectorIndex, build_index
from matinee.llm.queries import nearest_embeddings
from matinee.runtime import session_settings
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows_of

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def make_embeddings_df(spark, pairs):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in pairs], pa.int64()),
        "embedding": pa.array([vector for _, vector in pairs], pa.list_(pa.float64())),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def collect_neighbours(results_df):
    neighbours = defaultdict(list)
    for row in rows_of(results_df.orderBy("query_id", "rank")):
        neighbours[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours[row["query_id"]])
    return dict(neighbours)


def brute_force_knn(vectors, query_id, k):
    scores = np.array(list(vectors.values())) @ vectors[query_id]
    candidates = [pair for pair in zip(vectors, scores.tolist()) if pair[0] != query_id]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]


def recall(neighbours, vectors, k):
    hits = 0
    for query_id, retrieved in neighbours.items():
        assert len(retrieved) == k
        for vec_id, score in retrieved:
            assert score == pytest.approx(
                np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
            )
        hits += len(
            dict(retrieved).keys() & dict(brute_force_knn(vectors, query_id, k)).keys()
        )
    return hits / (k * len(neighbours))


def test_nearest_embeddings_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    neighbours = collect_neighbours(nearest_embeddings(spark, sample_dir))
    assert set(neighbours) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall(neighbours, vectors, 20) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(spark, output):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[np.arange(4000) % 40] + rng.normal(
        0, 0.3, (4000, 16)
    )
    vectors = dict(enumerate((points * rng.uniform(0.5, 1.5, (4000, 1))).tolist()))
    df = make_embeddings_df(spark, vectors.items())
    index = build_index(
        df, IndexSettings(k=10, leaf_rows=20, sample_rows=1500, probe_rows=100)
    )
    assert index.rows.count() == 4000
    assert index.visits < np.count_nonzero(index.leaf_sizes) / 5
    results_df = index.search(df.filter("vec_id % 21 = 0"))
    assert recall(collect_neighbours(results_df), vectors, 10) >= 0.9
    assert_same_rows(
        index.search(df.filter("vec_id = 42")), results_df.filter("query_id = 42")
    )
    index.save(output)
    assert_same_rows(
        VectorIndex.load(spark, output).search(df.filter("vec_id % 21 = 0")), results_df
    )


def test_tiled_search_matches_brute_force_with_ties_and_skew(spark, as_if_large):
    points = np.random.default_rng(1).integers(1, 4, (300, 5)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_embeddings_df(spark, vectors.items())
    with session_settings(spark, {"spark.matinee.llm.tileRows": 40}):
        index = build_index(df, IndexSettings(k=7, leaf_rows=10, probe_rows=20))
        neighbours = collect_neighbours(replace(index, visits=10**6).search(df))
    assert neighbours == {
        query_id: brute_force_knn(vectors, query_id, 7) for query_id in vectors
    }


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (3, [5.0, 5.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(INVALID_VECTORS, 10)]
    )
    assert collect_neighbours(
        build_index(df, IndexSettings(leaf_rows=1)).search(df)
    ) == {
        1: [(2, 3.0), (3, -1.0)],
        2: [(1, 3.0), (3, -3.0)],
        3: [(1, -1.0), (2, -3.0)],
    }


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_top_k_in_tile_searches_only_probed_leaves(monkeypatch, k):
    monkeypatch.setattr("matinee.llm.leaf_scoring.VISITORS_AT_ONCE", 16)
    rng = np.random.default_rng(2)
    points = rng.integers(-2, 3, (900, 3)).astype(float)
    leaf_ids = rng.integers(40, size=900)
    probed_leaves = [
        rng.choice(45, 1 + query_id % 30, replace=False) for query_id in range(50)
    ]
    index_table = pa.table(
        {"vec_id": range(900), "vector": list(points), "leaf": leaf_ids}
    )
    query_table = pa.table(
        {"vec_id": range(50), "vector": list(points[:50]), "leaves": probed_leaves}
    )
    results = top_k_in_tile(
        query_table, index_table.take(rng.permutation(900)), k
    ).to_pylist()
    for query_id, leaves in enumerate(probed_leaves):
        candidates = {
            row: points[row]
            for row in [query_id, *np.flatnonzero(np.isin(leaf_ids, leaves))]
        }
        actual = [
            (row["vec_id"], row["score"])
            for row in results
            if row["query_id"] == query_id
        ]
        assert actual == brute_force_knn(candidates, query_id, k)
