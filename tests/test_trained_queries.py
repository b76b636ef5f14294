"""Queries that train a model match the reference ALS implementation given the same initial factors.

Recommendations and metrics are checked by running the saved-model SQL against the reference factors.
``test_als`` shows that results on realistic data do not depend on the initialisation.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from matinee import AlsSettings, CollaborativeRecommender, Table, Warehouse
from matinee.jobs import update
from matinee.operators.als import init_random_factors
from matinee.operators.frames import create_literal_table
from matinee.plans import (
    batch_jobs,
    batch_jobs_sql,
    hybrid_sql,
    saved_model,
    saved_model_sql,
    shared_sql,
)
from matinee.plans.shared_sql import (
    CATALOG,
    EVENTS,
    FROM_FILES,
    SPLIT,
    VALID_RATINGS,
    build_statement,
)
from matinee.runtime import run_concurrently
from tests import made_up
from tests.support import ReferenceALS, assert_same_rows, rows_of, run_sql


class ReferenceTraining:
    """Train/test split of the synthetic tables or raw files, with a reference ALS model fitted on it."""

    def __init__(self, spark, odd_dir, tmp_path_factory, from_files):
        self._spark = spark
        self._folders = tmp_path_factory
        self._from_files = from_files
        self.train, self.test = (
            self._run(
                odd_dir,
                build_statement(
                    VALID_RATINGS,
                    SPLIT,
                    f"SELECT * EXCLUDE split_name FROM {split_name}",
                ),
            )
            for split_name in ("train", "test")
        )
        self.fit = ReferenceALS(self.train, self.start())

    def start(self, rank=20, ratings=None):
        movie_ids = {row["movie_id"] for row in ratings or self.train}
        movies = create_literal_table(self._spark, id=list(movie_ids))
        factors = rows_of(init_random_factors(movies, [rank], seed=42))
        return {row["id"]: np.array(row["features"]) for row in factors}

    def sql(self, sql, model=None):
        """Run a SQL statement using a reference model's factors in place of the saved model."""
        model = model or self.fit
        tables = made_up.make_edge_case_tables()
        for entity, factors in (("user", model.users), ("movie", model.movies)):
            columns = {
                f"{entity}_id": list(factors),
                "features": list(factors.values()),
            }
            tables[f"saved_{entity}_factors"] = pa.table(columns)
        warehouse_dir = made_up.write_warehouse(self._folders.mktemp("fitted"), tables)
        return self._run(warehouse_dir, sql.replace(shared_sql.IS_VALID_VECTOR, "true"))

    def _run(self, warehouse_dir, sql):
        if self._from_files:
            sql = sql.replace(f"{CATALOG.strip()},", "").replace(
                VALID_RATINGS, FROM_FILES
            )
        return run_sql(warehouse_dir, sql)


@pytest.fixture(scope="module")
def by_hand(spark, odd_dir, tmp_path_factory):
    return ReferenceTraining(spark, odd_dir, tmp_path_factory, from_files=False)


@pytest.fixture(scope="module")
def from_files(spark, odd_dir, tmp_path_factory):
    return ReferenceTraining(spark, odd_dir, tmp_path_factory, from_files=True)


@pytest.fixture
def result_of(spark, odd_dir, empty_dir):
    """Run a query on the synthetic tables and check that it also handles empty tables."""

    def run_query(query):
        tasks = (
            partial(query, spark, warehouse_dir)
            for warehouse_dir in (odd_dir, empty_dir)
        )
        rows, empty_input_rows = map(rows_of, run_concurrently(spark, *tasks))
        assert not any(list(row.values())[-1] for row in empty_input_rows)
        return rows

    return run_query


@pytest.fixture
def written(spark, tmp_path_factory, monkeypatch):
    """Read an output table from the batch job run that had non-empty ratings."""
    output_dirs = []

    def create_tracked_dir(spark, purpose):
        output_dirs.append(output_dir := tmp_path_factory.mktemp(purpose))
        return str(output_dir)

    def read_table(name):
        (output_dir,) = [
            path
            for path in output_dirs
            if Table(spark, f"{path}/ratings").read().count()
        ]
        return Table(spark, f"{output_dir}/{name}").read()

    monkeypatch.setattr(batch_jobs, "new_folder", create_tracked_dir)
    return read_table


def test_promotes_better_candidate_model(result_of, by_hand, odd_dir):
    all_ratings = by_hand.train + by_hand.test
    candidate = ReferenceALS(all_ratings, by_hand.start(ratings=all_ratings))
    errors_sql = """
        SELECT *, rating - list_dot_product(taste, appeal) AS error
        FROM events LEFT JOIN user_vectors USING (user_id)
        LEFT JOIN movie_vectors USING (movie_id)"""
    events = run_sql(
        odd_dir, build_statement(EVENTS, shared_sql.SAVED_VECTORS, errors_sql)
    )
    scored_by_saved = [event for event in events if event["error"] is not None]
    scored_by_both = candidate.scorable(scored_by_saved)
    expected = {
        "n_events": len(events),
        "n_saved_scored": len(scored_by_saved),
        "n_candidate_scored": len(candidate.scorable(events)),
        "n_compared": len(scored_by_both),
        "saved_rmse": float(
            np.sqrt(np.mean([event["error"] ** 2 for event in scored_by_both]))
        ),
        "candidate_rmse": candidate.rmse(scored_by_both),
        "promoted": True,
        "published_rmse": candidate.rmse(scored_by_both),
    }
    assert_same_rows(result_of(saved_model.retrain_and_promote_model), [expected])


def test_keeps_current_model_when_candidate_is_worse(spark, odd_dir, output):
    ratings = Warehouse(spark, odd_dir).ratings()
    current_model = CollaborativeRecommender(AlsSettings(rank=4, iterations=2)).fit(
        ratings
    )
    underfit_settings = AlsSettings(rank=1, iterations=1, regularisation=1000.0)
    (report,) = rows_of(
        update.retrain_and_promote(
            current_model, ratings, ratings, output, underfit_settings
        )
    )
    assert not report["promoted"]
    assert report["published_rmse"] == pytest.approx(report["saved_rmse"])
    assert (
        CollaborativeRecommender.load(spark, f"{output}/factor_model").settings
        == current_model.settings
    )


def test_als_job_reports_test_metrics(result_of, from_files, written):
    metrics_sql = f"SELECT * EXCLUDE f1 FROM ({saved_model_sql.SAVED_MODEL_EVALUATION})"
    assert_same_rows(result_of(batch_jobs.als_batch_job), from_files.sql(metrics_sql))
    expected_recommendations = from_files.sql(saved_model_sql.SAVED_MODEL_TOP_MOVIES)
    assert_same_rows(written("recommendations"), expected_recommendations)


def test_hybrid_job_blends_recommendations_from_raw_files(
    result_of, from_files, written
):
    expected = from_files.sql(hybrid_sql.HYBRID_RECOMMENDATIONS)
    assert_same_rows(result_of(batch_jobs.hybrid_batch_job), expected)
    assert_same_rows(
        written("metrics"), from_files.sql(saved_model_sql.SAVED_MODEL_EVALUATION)
    )
    centred_sql = "SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS rating_norm FROM split"
    for split_name in ("train", "test"):
        split_sql = f"SELECT * EXCLUDE split_name FROM ({centred_sql}) WHERE split_name = '{split_name}'"
        assert_same_rows(
            written(split_name),
            from_files.sql(build_statement(VALID_RATINGS, SPLIT, split_sql)),
        )


def test_full_analysis_reports_metrics_for_all_steps(result_of, from_files, odd_dir):
    rows = result_of(batch_jobs.full_analysis_run)
    metrics = {(row["section"], row["label"]): row["amount"] for row in rows}
    assert len(metrics) == len(rows)
    for row in run_sql(odd_dir, batch_jobs_sql.EXPLORATION_REPORT):
        assert metrics[row["section"], row["label"]] == pytest.approx(row["amount"])
    for label, amount in run_sql(odd_dir, batch_jobs_sql.PREPROCESS_RATING_FILES)[
        0
    ].items():
        assert metrics["summary", label] == pytest.approx(amount)
    test_ratings = from_files.test
    rank_5_model = ReferenceALS(from_files.train, from_files.start(5), 10)
    assert metrics["rating_errors", "als/rmse"] == pytest.approx(
        from_files.fit.rmse(test_ratings)
    )
    assert metrics["rank_sweep", "5/test_rmse"] == pytest.approx(
        rank_5_model.rmse(test_ratings)
    )
    assert (
        metrics["weight_sweep", "0.6/hits"] == metrics["comparison", "hybrid/hits"] > 0
    )
    assert metrics["similar_movies", "n_lists"] == metrics["size", "movies"]
    scores = [
        row["hybrid_score"] for row in from_files.sql(hybrid_sql.HYBRID_RECOMMENDATIONS)
    ]
    assert metrics["recommendations", "mean_hybrid_score"] == pytest.approx(
        np.mean(scores)
    )
