"""Test the distributed ALS trainer against the reference implementation and MLlib."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from matinee import (
    AlsSettings,
    CollaborativeRecommender,
    Table,
    Warehouse,
    split_by_time,
)
from matinee.operators import als
from matinee.operators.metrics import compute_rmse
from matinee.plans import saved_model as saved_model_queries
from matinee.plans.models import saved_model
from matinee.plans.shared_sql import (
    EVENTS,
    FILE_CATALOG,
    FILE_RATINGS,
    SAVED_VECTORS,
    VALID_RATINGS,
    build_statement,
)
from tests.support import (
    ReferenceALS,
    assert_same_rows,
    rows_of,
    run_sql,
    solve_als_half_step,
)


def load_saved_movie_factors(data_dir):
    rows = run_sql(
        data_dir, build_statement(SAVED_VECTORS, "SELECT * FROM movie_vectors")
    )
    return {row["movie_id"]: np.array(row["appeal"]) for row in rows}


def compute_expected_resumed_factors(data_dir, iterations):
    ratings_sql = "SELECT * FROM valid SEMI JOIN movie_vectors USING (movie_id)"
    ratings = run_sql(
        data_dir, build_statement(VALID_RATINGS, SAVED_VECTORS, ratings_sql)
    )
    reference = ReferenceALS(ratings, load_saved_movie_factors(data_dir), iterations)
    return [
        {"side": side, "entity_id": entity_id, "features": vector.tolist()}
        for side, vectors in (("user", reference.users), ("movie", reference.movies))
        for entity_id, vector in vectors.items()
    ]


@pytest.mark.parametrize("warehouse", ["odd_dir", "empty_dir"])
def test_resumed_training_matches_reference_als(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    expected = [
        {
            "side": row["side"],
            "entity_id": row["entity_id"],
            "dim": dim,
            "factor": factor,
        }
        for row in compute_expected_resumed_factors(data_dir, 10)
        for dim, factor in enumerate(row["features"], start=1)
    ]
    assert_same_rows(saved_model_queries.als_resume_training(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_hot_keys_across_blocks_preserves_factors(spark, sample_dir, output):
    spark.conf.set(als.PAIRS_PER_BLOCK.key, 800)
    data = Warehouse(spark, sample_dir)
    factors = saved_model(data).resume(data.ratings(), 2, output).factors
    assert_same_rows(
        factors.stacked().drop("n_ratings"),
        compute_expected_resumed_factors(sample_dir, 2),
    )


def test_interrupted_training_resumes_from_checkpoint(
    spark, odd_dir, output, monkeypatch
):
    data = Warehouse(spark, odd_dir)
    original_iterate = als.ALSTrainer.iterate
    requested_iterations = []

    def iterate_until_first_checkpoint(trainer, movies, iterations, save_progress):
        def save_and_interrupt(vectors, n_completed):
            save_progress(vectors, n_completed)
            raise InterruptedError

        requested_iterations.append(iterations)
        return original_iterate(trainer, movies, iterations, save_and_interrupt)

    monkeypatch.setattr(als.ALSTrainer, "iterate", iterate_until_first_checkpoint)
    with pytest.raises(InterruptedError):
        saved_model(data).resume(data.ratings(), 7, output)
    factors = saved_model(data).resume(data.ratings(), 7, output).factors

    assert requested_iterations == [7, 2]
    assert_same_rows(
        factors.stacked().drop("n_ratings"),
        compute_expected_resumed_factors(odd_dir, 7),
    )

    with pytest.raises(InterruptedError):
        saved_model(data).resume(data.ratings().filter("user_id != 1"), 7, output)
    saved_model(data).resume(data.ratings(), 1, output)
    assert requested_iterations == [
        7,
        2,
        7,
        1,
    ], "other ratings or settings must not use that progress"


def test_training_recovers_from_lost_cached_blocks_and_shuffle_files(
    spark, odd_dir, output, monkeypatch
):
    data = Warehouse(spark, odd_dir)
    original_replace = Table.replace
    evicted_rdd_ids = []

    def replace_and_simulate_executor_loss(table, df):
        stored = original_replace(table, df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return stored

    monkeypatch.setattr(Table, "replace", replace_and_simulate_executor_loss)
    factors = saved_model(data).resume(data.ratings(), 6, output).factors
    assert len(evicted_rdd_ids) >= 2
    assert_same_rows(
        factors.stacked().drop("n_ratings"),
        compute_expected_resumed_factors(odd_dir, 6),
    )


@pytest.mark.parametrize("warehouse", ["sample_dir", "odd_dir", "empty_dir"])
def test_user_fold_in_matches_ridge_solution(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    events_sql = (
        "SELECT * FROM events SEMI JOIN movie_vectors USING (movie_id) "
        "ANTI JOIN user_vectors USING (user_id)"
    )
    events = run_sql(data_dir, build_statement(EVENTS, SAVED_VECTORS, events_sql))
    user_ids = [event["user_id"] for event in events]
    expected = [
        {
            "user_id": user_id,
            "dim": dim,
            "n_ratings": user_ids.count(user_id),
            "factor": factor,
        }
        for user_id, vector in solve_als_half_step(
            events, "user_id", load_saved_movie_factors(data_dir)
        ).items()
        for dim, factor in enumerate(vector.tolist(), start=1)
    ]
    assert_same_rows(saved_model_queries.als_fold_in_users(spark, data_dir), expected)


@pytest.mark.parametrize("warehouse", ["sample_dir", "odd_dir", "empty_dir"])
def test_movie_fold_in_matches_ridge_solution(spark, request, warehouse):
    data_dir = request.getfixturevalue(warehouse)
    ratings_sql = """
        FROM (FROM file_ratings UNION ALL BY NAME FROM events)
        SEMI JOIN file_catalog USING (movie_id) ANTI JOIN movie_vectors USING (movie_id)
        JOIN user_vectors USING (user_id)"""
    rows = run_sql(
        data_dir,
        build_statement(EVENTS, FILE_RATINGS, FILE_CATALOG, SAVED_VECTORS, ratings_sql),
    )
    movie_ids = [row["movie_id"] for row in rows]
    user_factors = {r["user_id"]: r["taste"] for r in rows}
    expected = [
        {
            "movie_id": movie_id,
            "dim": dim,
            "n_ratings": movie_ids.count(movie_id),
            "factor": factor,
        }
        for movie_id, vector in solve_als_half_step(
            rows, "movie_id", user_factors
        ).items()
        for dim, factor in enumerate(vector.tolist(), start=1)
    ]
    assert_same_rows(saved_model_queries.als_fold_in_movies(spark, data_dir), expected)


def test_fit_depends_on_seed_but_not_partitioning(spark, odd_dir):
    ratings = Warehouse(spark, odd_dir).ratings()

    def fit_factors(df, seed):
        model = CollaborativeRecommender(
            AlsSettings(rank=3, iterations=1, seed=seed)
        ).fit(df)
        return rows_of(model.factors.stacked().orderBy("side", "entity_id"))

    baseline = fit_factors(ratings, 1)
    assert_same_rows(fit_factors(ratings.repartition(5), 1), baseline)
    assert fit_factors(ratings, -2)[0]["features"] != baseline[0]["features"]


def test_rmse_and_recommendation_scores_are_stable_across_initialisations(
    spark, sample_dir
):
    split = split_by_time(Warehouse(spark, sample_dir).ratings()).stored()
    train = rows_of(split.train.orderBy("movie_id"))
    rng = np.random.default_rng(0)
    reference = ReferenceALS(
        train, {row["movie_id"]: rng.normal(0, 0.2, 20) for row in train}
    )
    model = CollaborativeRecommender().fit(split.train)

    rmse = compute_rmse(model.predict(split.test)).first()["rmse"]
    assert rmse == pytest.approx(reference.rmse(rows_of(split.test)), rel=0.02)
    all_scores = (
        np.array([*reference.users.values()]) @ np.array([*reference.movies.values()]).T
    )
    recommended_scores = [reference.predict(row) for row in rows_of(model.recommend())]
    assert np.mean(recommended_scores) >= 0.98 * np.sort(all_scores)[:, -10:].mean()


def test_holdout_rmse_matches_mllib(spark, sample_dir):
    small_id_ratings = (
        Warehouse(spark, sample_dir)
        .ratings()
        .filter("greatest(user_id, movie_id) < 1e9")
    )
    split = split_by_time(small_id_ratings).stored()
    mllib = ALS(
        rank=20, maxIter=15, regParam=0.1, userCol="user_id", itemCol="movie_id", seed=1
    )
    mllib_predictions = (
        mllib.setNumBlocks(2).fit(split.train).transform(split.test).dropna()
    )
    predictions = CollaborativeRecommender().fit(split.train).predict(split.test)
    (expected,), (actual,) = rows_of(compute_rmse(mllib_predictions)), rows_of(
        compute_rmse(predictions)
    )
    assert actual["n_scored"] == expected["n_scored"]
    assert actual["rmse"] == pytest.approx(expected["rmse"], rel=0.02)


@pytest.mark.parametrize("setting", ["rank", "iterations", "regularisation"])
def test_settings_must_be_positive(setting):
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(**{setting: 0})


@pytest.mark.parametrize(
    ("n_pairs", "n_blocks"),
    [(0, 2), (450, 5), (1300, 12), (1790, 12), (1810, 24), (7300, 72)],
)
def test_block_count_fills_task_waves_and_bounds_block_size(n_pairs, n_blocks):
    assert (
        als.choose_block_count(n_pairs, pairs_per_block=100, cores=12)
        == n_blocks
        >= n_pairs / 150
    )


def test_send_vectors_receives_routing_arrays_without_ratings(
    spark, odd_dir, output, monkeypatch
):
    data = Warehouse(spark, odd_dir)
    original_send_vectors = als.send_vectors

    def checked_send_vectors(packed, factors):
        assert all(len(arrays) == 3 for arrays in packed["arrays"])
        return original_send_vectors(packed, factors)

    monkeypatch.setattr(als, "send_vectors", checked_send_vectors)
    factors = saved_model(data).resume(data.ratings(), 1, output).factors
    assert_same_rows(
        factors.stacked().drop("n_ratings"),
        compute_expected_resumed_factors(odd_dir, 1),
    )


def test_checkpoint_lookup_does_not_join_ratings(
    spark, odd_dir, output, monkeypatch, capsys
):
    def explain_and_interrupt(*dfs):
        for df in dfs:
            df.explain()
        raise InterruptedError

    monkeypatch.setattr(
        "matinee.recommenders.collaborative.fingerprint", explain_and_interrupt
    )
    data = Warehouse(spark, odd_dir)
    with pytest.raises(InterruptedError):
        saved_model(data).resume(data.ratings(), 1, output)
    plans = capsys.readouterr().out
    assert "rating#" in plans and "Join" not in plans
