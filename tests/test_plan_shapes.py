"""Test the physical plan properties that affect performance at scale."""

import re

import pytest

from matinee import CollaborativeRecommender, Warehouse, split_by_time
from matinee.operators.blend import blend, pool_candidates, with_titles
from matinee.operators.documents import nest_lists
from matinee.operators.preparation import center_ratings
from matinee.operators.profiles import predict_by_content, compute_profile_sums
from matinee.operators.quality import find_leaked_pairs
from matinee.operators.search import approximate_search
from matinee.operators.tfidf import BucketWeights
from matinee.plans import exploration
from matinee.plans.models import content_model, load_saved_hybrid, saved_model
from matinee.recommenders.tuning import ALS_WEIGHTS, sweep_weights
from matinee.runtime import session_settings
from tests.search_cases import SearchCase
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(exploration.most_rated_movies(spark, odd_dir))
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert "ReadSchema: struct<movie_id:bigint,title:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_movies_per_genre_applies_window_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    assert "row_number(), 20, Partial" in plan_of(
        exploration.top_movies_per_genre(spark, odd_dir)
    )


def test_vectorising_uses_no_shuffle_or_python_udf(spark, odd_dir, plan_of):
    catalog = Warehouse(spark, odd_dir).catalog()
    plan = plan_of(BucketWeights.fit(catalog).vectorise(catalog))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_time_split_and_profiles_use_one_shuffle_each(spark, odd_dir, plan_of):
    data = Warehouse(spark, odd_dir)
    assert count_shuffles(plan_of(split_by_time(data.ratings()).rows)) == 1
    assert count_shuffles(plan_of(content_model(data).profiles(data.ratings()))) == 1


def test_pooling_scaling_and_ranking_share_one_shuffle(spark, odd_dir, plan_of):
    ratings = Warehouse(spark, odd_dir).ratings()
    candidates = (
        ratings.withColumnRenamed("rating", name)
        for name in ("als_score", "content_score")
    )
    assert count_shuffles(plan_of(blend(pool_candidates(*candidates), 0.6, 10))) == 1


def get_max_user_partitions(plan):
    return max(map(int, re.findall(r"hashpartitioning\(user_id#\d+L, (\d+)\)", plan)))


def test_profile_partitions_scale_with_positive_rating_count(spark, odd_dir, plan_of):
    data = Warehouse(spark, odd_dir)
    with session_settings(spark, {"spark.matinee.taskRows": 2}):
        plan = plan_of(content_model(data).profiles(data.ratings()))
    assert (
        get_max_user_partitions(plan)
        >= data.ratings().filter("rating >= 3.5").count() / 2
        > 3
    )


def test_time_split_and_leakage_check_partitions_scale_with_rating_count(
    spark, odd_dir, plan_of
):
    ratings = Warehouse(spark, odd_dir).ratings()
    with session_settings(spark, {"spark.matinee.taskRows": ratings.count() // 8}):
        split = split_by_time(ratings)
        assert get_max_user_partitions(plan_of(split.rows)) >= 8
        assert get_max_user_partitions(plan_of(find_leaked_pairs(split))) >= 8


@pytest.mark.usefixtures("as_if_large")
def test_predict_avoids_sort_merge_join(spark, odd_dir, plan_of):
    data = Warehouse(spark, odd_dir)
    plan = plan_of(saved_model(data).predict(data.ratings(), "keep"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_weight_sweep_partitions_scale_with_candidate_and_weight_counts(
    spark, odd_dir, plan_of
):
    score_exprs = ("id / 100 AS als_scaled", "1 - id / 100 AS content_scaled")
    pool = spark.range(100).selectExpr(
        "id % 10 AS user_id", "id AS movie_id", *score_exprs
    )
    with session_settings(spark, {"spark.matinee.taskRows": 50}):
        plan = plan_of(sweep_weights(pool, Warehouse(spark, odd_dir).ratings()))
    assert get_max_user_partitions(plan) == 2 * len(ALS_WEIGHTS)


def test_approximate_search_merge_partitions_scale_with_match_count(spark, plan_of):
    case = SearchCase(1, "dense", n_items=100, n_queries=40)
    items, queries = map(
        spark.createDataFrame, (case.items, case.queries.drop_columns("seen"))
    )
    with session_settings(
        spark, {"spark.matinee.broadcastItems": 5, "spark.matinee.taskRows": 20}
    ):
        plan = plan_of(approximate_search(items, least_promise=1.5).search(queries))
    n_partitions = max(
        map(int, re.findall(r"hashpartitioning\(query_id#\d+L, (\d+)\)", plan))
    )
    assert n_partitions >= sum(case.queries["k"].to_pylist()) / 20 > 3


def test_content_predictions_do_not_shuffle_bucket_sums_without_hot_keys(
    spark, odd_dir, plan_of
):
    data = Warehouse(spark, odd_dir)
    ratings = data.ratings()
    vectors = content_model(data).vectors
    predictions = predict_by_content(ratings, ratings, vectors)
    assert not re.search(
        r"hashpartitioning\(user_id#\d+L, bucket#", plan_of(predictions)
    )
    with session_settings(spark, {"spark.matinee.hotKeyRows": 5}):
        assert_same_rows(predict_by_content(ratings, ratings, vectors), predictions)


def test_nest_lists_shuffles_before_aggregating(spark, plan_of):
    recommendations = spark.range(20).selectExpr(
        "id % 2 AS user_id", "10 - id div 2 AS rec_rank", "id"
    )
    nested = nest_lists(recommendations, ["user_id"], "entries")
    plan_tree = plan_of(nested).split("\n\n")[0]
    assert "Aggregate" not in plan_tree[plan_tree.index("Exchange") :]
    assert [entry.id for entry in nested.sort("user_id").first().entries] == [
        *range(18, -1, -2)
    ]


def test_candidate_pool_partitions_scale_with_candidate_count(spark, odd_dir, plan_of):
    with session_settings(spark, {"spark.matinee.taskRows": 20}):
        pool = load_saved_hybrid(Warehouse(spark, odd_dir)).candidate_pool()
    assert get_max_user_partitions(plan_of(pool)) >= pool.count() / 20 > 3


@pytest.mark.usefixtures("as_if_large")
def test_with_titles_avoids_sort_merge_join(spark, odd_dir, plan_of):
    data = Warehouse(spark, odd_dir)
    plan = plan_of(with_titles(data.ratings(), data.catalog()))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_center_ratings_avoids_sort_merge_join(spark, odd_dir, plan_of):
    plan = plan_of(center_ratings(Warehouse(spark, odd_dir).ratings()))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture
def without_training(spark, odd_dir, monkeypatch):
    """Stub ``fit`` to use the saved factors, so tests of downstream steps can skip training."""
    factors = saved_model(Warehouse(spark, odd_dir)).factors
    monkeypatch.setattr(
        CollaborativeRecommender,
        "fit",
        lambda model, _: model.adopt(factors.users, factors.movies, 10),
    )


def test_high_shuffle_parallelism_does_not_increase_shard_replication(
    spark, plan_of, monkeypatch
):
    case = SearchCase(1, "dense", n_items=100, n_queries=40)
    items, queries = map(
        spark.createDataFrame, (case.items, case.queries.drop_columns("seen"))
    )
    monkeypatch.setattr("matinee.operators.search.blocks.parallelism", lambda _: 200)
    with session_settings(spark, {"spark.matinee.broadcastItems": 5}):
        plan = plan_of(approximate_search(items, least_promise=1.5).search(queries))
    partition_counts = set(map(int, re.findall(r"task#\d+\), (\d+)\)", plan)))
    assert partition_counts == {spark.sparkContext.defaultParallelism}


def test_profile_partitions_scale_with_term_count_of_liked_movies(spark, plan_of):
    likes = spark.range(100).selectExpr(
        "id AS user_id", "id AS movie_id", "5F AS rating"
    )
    vectors = likes.selectExpr(
        "movie_id", "map(1, .5D, 2, .5D, 3, .5D, 4, .5D) AS vector"
    )
    with session_settings(spark, {"spark.matinee.taskRows": 20}):
        assert (
            get_max_user_partitions(plan_of(compute_profile_sums(likes, vectors))) == 20
        )


def test_hot_key_does_not_trigger_reshuffle_of_all_profiles(spark, plan_of):
    likes = spark.range(100).selectExpr(
        "greatest(id, 49) user_id", "id movie_id", "5F rating"
    )
    vectors = likes.selectExpr("movie_id", "map(1, 1D) AS vector")
    with session_settings(
        spark, {"spark.matinee.taskRows": 20, "spark.matinee.hotKeyRows": 10}
    ):
        user_sums = (
            compute_profile_sums(likes, vectors)
            .groupBy("user_id")
            .agg({"sums": "first"})
        )
    plan_tree = plan_of(user_sums).split("\n\n")[0]
    assert "Exchange" not in plan_tree[: plan_tree.index("Union")]
    assert dict(user_sums.collect()) == {49: {1: 250}} | {
        user: {1: 5} for user in range(50, 100)
    }
