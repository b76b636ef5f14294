"""Test distributed exact and approximate search against brute force."""

import pytest
from pyspark.sql import functions as F

from matinee import Warehouse
from matinee.operators.search import Audience, approximate_search, exact_search
from matinee.operators.search.approximate import ApproximateSearch
from matinee.operators.search.blocks import BlockIndex
from matinee.operators.search.exact import BoundedSearch, BroadcastSearch
from matinee.operators.search.layouts import (
    ExactDenseLayout,
    ItemStats,
    IndexLayout,
    PrefixFilterLayout,
)
from matinee.plans.models import content_model, saved_model
from matinee.recommenders.base import as_items, as_queries, as_seen
from matinee.runtime import materialize, session_settings
from tests.search_cases import SearchCase
from tests.support import assert_same_rows, rows_of


def make_search_dfs(spark, case):
    items = spark.createDataFrame(case.items)
    queries = spark.createDataFrame(case.queries)
    seen = queries.select("query_id", F.explode("seen").alias("item_id"))
    return items, queries.drop("seen"), seen.union(seen)


def test_small_item_table_uses_broadcast_search(spark):
    case = SearchCase(1, "buckets", n_items=200, n_queries=50)
    items, queries, seen = make_search_dfs(spark, case)
    search = exact_search(items)
    assert isinstance(search, BroadcastSearch)
    assert_same_rows(search.search(queries, seen), case.best())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("kind", "coarse"),
    [("dense", True), ("unit", False), ("buckets", False), ("words", True)],
)
def test_large_item_table_uses_bounded_search_and_matches_brute_force(
    spark, kind, coarse
):
    case = SearchCase(2, kind, n_items=1200, n_queries=120, coarse=coarse)
    items, queries, seen = make_search_dfs(spark, case)
    search = exact_search(items)
    assert isinstance(search, BoundedSearch)
    assert_same_rows(search.search(queries, seen), case.best())


@pytest.mark.parametrize(
    ("kind", "layout"),
    [
        ("dense", ExactDenseLayout),
        ("unit", ExactDenseLayout),
        ("buckets", PrefixFilterLayout),
    ],
)
def test_score_bounds_prune_most_items(spark, kind, layout):
    case = SearchCase(3, kind, n_items=12_000, n_queries=60, n_terms=300, density=0.008)
    items, queries, _ = make_search_dfs(spark, case)
    tenth_best = [sorted(scores)[-10].item() for scores in case.scores]
    threshold = F.lit(tenth_best)[F.col("query_id").cast("int")]
    stats = ItemStats.of(items)
    index = BlockIndex(items, stats, layout(items, stats))
    probes = index.stops(
        index.admit(queries, seen=None, exclude_self=False).queries, threshold
    )
    n_scored_pairs = index.blocks_at(probes).join(index.places(), "block").count()
    assert 0 < n_scored_pairs < 0.1 * case.scores.size


def test_term_count_bound_reduces_scored_pairs_for_user_profiles(
    spark, larger_sample_dir, monkeypatch
):
    data = Warehouse(spark, larger_sample_dir)
    model = content_model(data)
    items = as_items(model.vectors)
    stats = ItemStats.of(as_items(model.vectors))
    index = BlockIndex(items, stats, PrefixFilterLayout(items, stats))
    profiles = as_queries(model.profiles(data.ratings()), "user_id", 10)
    seen = data.ratings()
    top_k = exact_search(items).search(profiles, as_seen(seen))
    thresholds = top_k.filter("rank = 10").select("query_id", "score")
    queries = materialize(
        index.admit(profiles, None, False).queries.join(thresholds, "query_id")
    )

    def count_scored_pairs():
        blocks = index.blocks_at(index.stops(queries, F.col("score")))
        return blocks.join(index.places(), "block").count()

    n_pairs_with_term_bound = count_scored_pairs()
    monkeypatch.setattr(PrefixFilterLayout, "bound", IndexLayout.bound)
    assert n_pairs_with_term_bound < 0.6 * count_scored_pairs()


def test_approximate_results_for_single_user_match_full_batch(spark, sample_dir):
    data = Warehouse(spark, sample_dir)
    all_recs = content_model(data, approximate_search).recommend(data.ratings())
    user_id = all_recs.first()["user_id"]
    user_recs = content_model(data, approximate_search).recommend(
        data.ratings(), users=[user_id]
    )
    assert_same_rows(user_recs, all_recs.filter(F.col("user_id") == user_id))


@pytest.mark.parametrize("build", [content_model, saved_model])
def test_calibrated_cutoff_is_saved_with_model(
    spark, sample_dir, output, monkeypatch, build
):
    model = build(Warehouse(spark, sample_dir), approximate_search)
    expected = model.similar_movies()
    model.save(output)
    monkeypatch.delattr(ApproximateSearch, "_measure_cut")
    assert_same_rows(
        type(model).load(spark, output, approximate_search).similar_movies(), expected
    )


def test_approximate_results_match_for_broadcast_and_sharded_indexes(spark):
    items, queries, seen = make_search_dfs(
        spark, SearchCase(5, "dense", n_items=600, n_queries=60)
    )
    expected = approximate_search(items, least_promise=1.5).search(queries, seen)
    with session_settings(spark, {"spark.matinee.broadcastItems": 5}):
        assert_same_rows(
            approximate_search(items, least_promise=1.5).search(queries, seen), expected
        )


@pytest.mark.parametrize("kind", ["dense", "buckets"])
def test_approximate_search_returns_full_top_k_with_exact_scores_and_high_recall(
    spark, kind
):
    case = SearchCase(4, kind, n_items=1500, n_queries=700)
    items, queries, seen = make_search_dfs(spark, case)
    calibration_set = Audience(
        "first half", queries.filter("query_id < 350"), seen=seen
    )
    search = approximate_search(items).serving(calibration_set, {})
    actual = rows_of(search.search(queries, seen))
    expected = case.best()
    item_index = {
        item: index for index, item in enumerate(case.items["item_id"].to_pylist())
    }
    seen_by_query = [set(ids) for ids in case.queries["seen"].to_pylist()]
    kth_score = {row["query_id"]: row["score"] for row in expected}

    assert sorted((r["query_id"], r["rank"]) for r in actual) == [
        (r["query_id"], r["rank"]) for r in expected
    ]
    assert all(
        r["score"] == case.scores[r["query_id"], item_index[r["item_id"]]]
        for r in actual
    )
    assert not any(r["item_id"] in seen_by_query[r["query_id"]] for r in actual)
    assert sum(r["score"] >= kth_score[r["query_id"]] for r in actual) >= 0.9 * len(
        actual
    )
    held_out = [r for r in actual if r["query_id"] >= 350]
    assert sum(r["score"] >= kth_score[r["query_id"]] for r in held_out) >= 0.9 * len(
        held_out
    )
