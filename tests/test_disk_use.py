"""Test that long-running jobs limit write amplification and clean up intermediate data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matinee import AlsSettings, CollaborativeRecommender, Warehouse, split_by_time
from matinee.jobs.study import run_study
from matinee.operators import als, metrics, profiles
from matinee.operators.search import exact_search
from matinee.plans.models import content_model
from matinee.recommenders import tuning
from matinee.runtime import (
    SHUFFLE_CLEANUP_KEY,
    run_concurrently,
    materialize,
    session_settings,
    get_shared_folder,
)
from matinee.sources.tables import KeyedTable
from tests.search_cases import SearchCase
from tests.support import assert_same_rows, rows_of


def list_staged_tables(spark):
    return {
        path.parent
        for path in Path(get_shared_folder(spark)).glob("stage-*/rows/*.parquet")
    }


def test_large_search_stages_only_queries_and_results(spark):
    case = SearchCase(8, "buckets", n_items=900, n_queries=50, density=0.2)
    items = spark.createDataFrame(case.items)
    queries = spark.createDataFrame(case.queries.drop_columns("seen"))
    before = list_staged_tables(spark)
    with session_settings(spark, {"spark.matinee.broadcastItems": 5}):
        n_matches = exact_search(items).search(queries).count()
    new_tables = list_staged_tables(spark) - before
    assert (
        sum(spark.read.parquet(str(path)).count() for path in new_tables)
        <= 50 + n_matches
    )


def test_concurrent_writes_restore_shuffle_cleanup_setting(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    with session_settings(spark, {SHUFFLE_CLEANUP_KEY: False}):
        tables = run_concurrently(spark, *[lambda: materialize(counts)] * 3)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    assert [table.count() for table in tables] == [7, 7, 7]


def test_large_training_stages_each_iteration_and_deletes_old_ones(
    spark, odd_dir, monkeypatch
):
    ratings = Warehouse(spark, odd_dir).ratings()
    model = CollaborativeRecommender(AlsSettings(3, 4))
    expected = rows_of(model.fit(ratings).factors.stacked())
    original_relay = als.ALSTrainer._relay
    chained_iterations = []

    def spy_relay(trainer, movies, iterations):
        chained_iterations.append(iterations)
        return original_relay(trainer, movies, iterations)

    monkeypatch.setattr(als.ALSTrainer, "_relay", spy_relay)
    before = list_staged_tables(spark)
    with session_settings(spark, {"spark.matinee.jobShuffleBytes": 1}):
        assert_same_rows(model.fit(ratings).factors.stacked(), expected)
    assert chained_iterations == [0, 0, 0, 0]
    assert (
        len(list_staged_tables(spark) - before) == 3
    ), "the rated pairs and both final sides"


@pytest.mark.parametrize(
    ("experiment", "choices"),
    [
        (tuning.sweep_ranks, {"ranks": (2, 3)}),
        (tuning.sweep_penalties, {"penalties": (0.1, 0.5)}),
        (tuning.training_curve, {}),
    ],
)
def test_large_experiments_evaluate_models_sequentially(
    spark, odd_dir, monkeypatch, experiment, choices
):
    split = split_by_time(Warehouse(spark, odd_dir).ratings()).stored()
    settings = AlsSettings(3, 2)
    expected = rows_of(experiment(split, settings=settings, **choices))
    original_test_errors = tuning._test_errors
    model_counts = []

    def spy_test_errors(*tables, **labels):
        model_counts.extend(map(len, labels.values()))
        return original_test_errors(*tables, **labels)

    monkeypatch.setattr(tuning, "_test_errors", spy_test_errors)
    with session_settings(spark, {"spark.matinee.jobShuffleBytes": 1}):
        assert_same_rows(experiment(split, settings=settings, **choices), expected)
    assert model_counts == [1, 1]


def make_similar_movies(spark, count):
    columns = (
        "id AS movie_id",
        "string(id) AS title",
        "map(1, 0.6D, 2, 0.8D) AS vector",
    )
    return spark.range(count).selectExpr(*columns)


@pytest.mark.parametrize(("hot_key_rows", "n_parts"), [(1000, 1), (50, 4)])
def test_only_top_explanations_per_group_are_ranked(
    spark, monkeypatch, hot_key_rows, n_parts
):
    rating_expr = "IF(id IN (1, 150, 160), 5F, 4F) AS rating"
    history = spark.range(200).selectExpr("7 AS user_id", "id AS movie_id", rating_expr)
    recommendations = spark.range(1, 400, 199).selectExpr(
        "7L AS user_id", "id AS movie_id"
    )
    original_top_within = profiles.top_within
    ranked_row_counts = []

    def spy_top_within(df, *args):
        ranked_row_counts.append(df.count())
        return original_top_within(df, *args)

    monkeypatch.setattr(profiles, "top_within", spy_top_within)
    with session_settings(spark, {"spark.matinee.hotKeyRows": hot_key_rows}):
        explanations = profiles.explain_recommendations(
            recommendations, history, make_similar_movies(spark, 300)
        ).collect()
    assert sorted(map(tuple, explanations)) == [
        (7, 1, 150, "150", 5.0),
        (7, 200, 1, "1", 5.0),
        (7, 399, None, None, None),
    ]
    assert ranked_row_counts == [2 * n_parts]


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        path
        for folder in local_dirs
        for path in Path(folder.getPath()).glob("*/shuffle_*.data")
    }


def test_table_writes_clean_up_shuffle_files(spark, output):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    table = KeyedTable(spark, output, ["key"])
    before = list_shuffle_files(spark)
    with session_settings(spark, {SHUFFLE_CLEANUP_KEY: False}):
        table.replace(counts)
        table.upsert(counts.filter("key < 3"))
        assert list_shuffle_files(spark) <= before
    assert table.read().count() == 7


@pytest.mark.usefixtures("as_if_large")
def test_large_search_retains_only_result_table(spark):
    case = SearchCase(8, "buckets", n_items=900, n_queries=50)
    items, queries = map(spark.createDataFrame, (case.items, case.queries))
    seen = queries.select("query_id", F.explode("seen").alias("item_id"))
    before = list_staged_tables(spark)
    assert_same_rows(
        exact_search(items).search(queries.drop("seen"), seen), case.best()
    )
    assert len(list_staged_tables(spark) - before) == 1


def test_ratings_for_large_user_subset_are_materialized_once(
    spark, odd_dir, monkeypatch, capsys
):
    data = Warehouse(spark, odd_dir)
    model = content_model(data)
    ratings = data.ratings()
    expected = rows_of(model.recommend(ratings))
    original_profiles = model.profiles

    def spy_profiles(df):
        df.explain()
        return original_profiles(df)

    monkeypatch.setattr(model, "profiles", spy_profiles)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(model.recommend(ratings, users=ratings), expected)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_training_curve_reuses_materialized_test_set(spark, odd_dir, monkeypatch):
    split = split_by_time(Warehouse(spark, odd_dir).ratings()).stored()
    original_test_errors = tuning._test_errors
    test_dfs = []

    def spy_test_errors(test_df, *tables, **labels):
        test_dfs.append(test_df)
        return original_test_errors(test_df, *tables, **labels)

    monkeypatch.setattr(tuning, "_test_errors", spy_test_errors)
    with session_settings(spark, {"spark.matinee.jobShuffleBytes": 1}):
        tuning.training_curve(split, AlsSettings(3, 2))
    first, second = test_dfs
    assert (
        first is second and first.agg(F.sum("copies")).first()[0] == split.test.count()
    )


def test_training_cleans_up_shuffles_from_block_construction(spark, odd_dir):
    before = list_shuffle_files(spark)
    with als.training(Warehouse(spark, odd_dir).ratings(), [3], 0.1) as trainer:
        trainer.iterate(trainer.random_start(1), 1)
        shuffle_ids = {
            path.name.split("_")[1] for path in list_shuffle_files(spark) - before
        }
    assert (
        len(shuffle_ids) <= 2
    ), "one per side, which puts the finished blocks in their places"


def test_study_cleans_up_intermediate_experiment_tables(spark, odd_dir, output):
    data = Warehouse(spark, odd_dir)
    before = list_staged_tables(spark)
    run_study(
        spark, data.rating_files(), data.catalog_files(), output, AlsSettings(2, 1)
    )
    assert (
        len(list_staged_tables(spark) - before) == 4
    ), "the rated pairs and the model's three tables"


def test_weight_sweep_deduplicates_recommendations_before_hit_lookup(
    spark, monkeypatch
):
    score_exprs = ("id / 20 AS als_scaled", "id / 20 AS content_scaled")
    pool = spark.range(20).selectExpr(
        "id div 20 AS user_id", "id AS movie_id", *score_exprs
    )
    test_df = spark.range(8, 13).selectExpr(
        "id div 20 AS user_id", "id AS movie_id", "5F AS rating"
    )
    original_with_hit = metrics._with_hit
    lookup_row_counts = []

    def spy_with_hit(recommendations, relevant):
        lookup_row_counts.append(recommendations.count())
        return original_with_hit(recommendations, relevant)

    monkeypatch.setattr(metrics, "_with_hit", spy_with_hit)
    assert [row.hits for row in tuning.sweep_weights(pool, test_df).collect()] == [
        3
    ] * 6
    assert lookup_row_counts == [10]
