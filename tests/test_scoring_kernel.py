"""Test the scoring kernel against brute force on vectors with many ties, duplicates and zeros."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.kernels import scoring, terms
from matinee.kernels.cones import find_candidate_cones, distinct_unit_vectors
from matinee.kernels.scoring import (
    build_blocks_by_norm,
    search_all,
    search_shard,
    build_searcher,
)
from tests.search_cases import SearchCase


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    kind=st.sampled_from(["dense", "buckets", "words"]),
    n_items=st.sampled_from([1, 2, 9, 130, 700]),
    coarse=st.booleans(),
)
def test_search_all_matches_brute_force(seed, kind, n_items, coarse):
    case = SearchCase(seed, kind, n_items, n_queries=12, coarse=coarse)
    assert (
        search_all(case.queries, build_blocks_by_norm(case.items)).to_pylist()
        == case.best()
    )


@pytest.mark.parametrize("kind", ["dense", "buckets", "words"])
def test_search_across_blocks_and_tiles_matches_brute_force(kind):
    case = SearchCase(1, kind, n_items=9000, n_queries=300)
    assert (
        search_all(case.queries, build_blocks_by_norm(case.items)).to_pylist()
        == case.best()
    )


def test_prefilter_avoids_16_bit_overflow_on_long_vectors():
    case = SearchCase(2, "buckets", n_items=600, n_queries=5, n_terms=1500, density=1.0)
    assert (
        search_all(case.queries, build_blocks_by_norm(case.items)).to_pylist()
        == case.best()
    )


@pytest.mark.parametrize("kind", ["dense", "buckets"])
def test_search_shard_deduplicates_items_across_blocks_and_respects_score_thresholds(
    kind,
):
    case = SearchCase(3, kind, n_items=1500, n_queries=40)
    expected = case.best()
    thresholds = {
        row["query_id"]: row["score"] for row in expected if row["query_id"] % 2
    }
    items = case.items.append_column(
        "blocks", [[[i % 3, 3 + i % 2] for i in range(1500)]]
    )
    queries = case.queries.append_column(
        "blocks", [[list(range(5))] * 40]
    ).append_column(
        "floor", [[thresholds.get(query_id, -np.inf) for query_id in range(40)]]
    )
    assert search_shard(queries, items).to_pylist() == expected


def test_scores_round_half_away_from_zero():
    items = pa.table({"item_id": [1, 2, 3], "vector": [[1 / 128], [-1 / 128], [-1e-9]]})
    queries = pa.table({"query_id": [0], "vector": [[1.0]], "k": [3], "seen": [[9]]})
    scores = search_all(queries, build_blocks_by_norm(items))["score"].to_pylist()
    assert list(map(repr, scores)) == ["0.007813", "0.0", "-0.007813"]


def test_cone_upper_bound_holds_for_all_dot_products():
    vectors = np.random.default_rng(4).normal(size=(400, 4))
    batch = pa.record_batch(
        {"id": range(400), "vector": list(vectors), "least_reach": np.zeros(400)}
    )
    centroids = distinct_unit_vectors(
        pa.chunked_array([batch["vector"][:20], batch["vector"][:2]])
    )
    (assigned,), (probes,) = (
        find_candidate_cones(batch, centroids, limit) for limit in (1, None)
    )
    cone_bounds = probes["reach"].to_numpy().reshape(400, 20)
    bounds = (
        cone_bounds[:, assigned["list_id"].to_numpy()] * assigned["reach"].to_numpy()
    )
    norms = np.linalg.norm(vectors, axis=1)
    assert (vectors @ vectors.T <= bounds + 1e-12).all()
    assert bounds.mean() < 0.8 * np.outer(norms, norms).mean()


@pytest.mark.parametrize(
    "pair_cost", [1e-9, 32, 1e9], ids=["lists", "either", "screen"]
)
@pytest.mark.parametrize("kind", ["buckets", "words"])
@pytest.mark.parametrize("coarse", [False, True])
@pytest.mark.parametrize(
    ("n_items", "density"), [(1, 0.04), (9, 0.04), (2000, 0.04), (500, 0.25)]
)
def test_inverted_index_matches_brute_force(
    monkeypatch, pair_cost, kind, coarse, n_items, density
):
    monkeypatch.setattr(terms, "_PAIR_COST", pair_cost)
    monkeypatch.setattr(terms, "_TILE_WIDTH", 70)
    case = SearchCase(6, kind, n_items, n_queries=100, coarse=coarse, density=density)
    assert build_searcher(case.items)(case.queries).to_pylist() == case.best()


@pytest.mark.parametrize("kind", ["unit", "dense"])
@pytest.mark.parametrize("coarse", [False, True])
def test_pruning_by_angle_or_norm_matches_brute_force(monkeypatch, kind, coarse):
    monkeypatch.setattr(scoring, "_CONE_ROWS", 32)
    monkeypatch.setattr(scoring, "_DENSE_BLOCK_ROWS", 200)
    case = SearchCase(7, kind, n_items=3000, n_queries=150, coarse=coarse)
    assert build_searcher(case.items)(case.queries).to_pylist() == case.best()


def test_candidate_count_stays_bounded_across_blocks(monkeypatch):
    case = SearchCase(9, "buckets", n_items=1500, n_queries=40)
    items = case.items.append_column(
        "blocks", pa.array([[row % 150] for row in range(1500)])
    )
    queries = case.queries.append_column("floor", pa.array([-np.inf] * 40))
    queries = queries.append_column("blocks", pa.array([list(range(150))] * 40))
    original_joined = scoring.Candidates.joined
    candidate_counts = []

    def spy_joined(parts):
        candidate_counts.append(sum(len(part.items) for part in parts))
        return original_joined(parts)

    monkeypatch.setattr(scoring.Candidates, "joined", spy_joined)
    assert search_shard(queries, items).to_pylist() == case.best()
    assert max(candidate_counts) <= 40 * 40


@pytest.mark.parametrize("kind", ["buckets", "words"])
@pytest.mark.parametrize("coarse", [False, True])
@pytest.mark.parametrize(
    ("n_items", "density"), [(1, 0.04), (9, 0.04), (2000, 0.04), (500, 0.25)]
)
def test_posting_list_scan_matches_brute_force(
    monkeypatch, kind, coarse, n_items, density
):
    monkeypatch.setattr(terms, "_LEAST_SWEEP_WIDTH", 1)
    monkeypatch.setattr(terms, "_SWEEP_CELLS", 60 * 70)
    monkeypatch.setattr(terms, "_STRETCH_ROWS", 40)
    case = SearchCase(10, kind, n_items, n_queries=100, coarse=coarse, density=density)
    assert build_searcher(case.items)(case.queries).to_pylist() == case.best()


def test_many_queries_over_few_terms_avoid_full_scan(monkeypatch):
    case = SearchCase(
        11, "buckets", n_items=1500, n_queries=1200, n_terms=512, density=0.01
    )
    original_offer_to = terms._Screen.offer_to
    prefilter_counts = []

    def spy_offer_to(prefilter, tile):
        prefilter_counts.append(len(np.unique(tile.columns)))
        original_offer_to(prefilter, tile)

    monkeypatch.setattr(terms._Screen, "offer_to", spy_offer_to)
    assert build_searcher(case.items)(case.queries).to_pylist() == case.best()
    assert sum(prefilter_counts) == 0
