"""Test that large exact searches read vectors directly from storage and match brute force."""

import pytest
from pyspark.sql import functions as F

from matinee.operators.search import exact, exact_search
from matinee.runtime import materialize, session_settings
from tests.search_cases import SearchCase
from tests.support import assert_same_rows

SEARCH_QUERIES = [
    "similar_movies_by_keywords",
    "new_movie_neighbours",
    "factor_similar_movies",
    "saved_model_unseen_top_movies",
    "saved_model_evaluation",
]


@pytest.fixture
def search_plans(spark, monkeypatch, capsys):
    """Capture each scoring job's plan, with a low broadcast limit so small inputs act as large."""
    plans = []

    def spy_materialize(rows, **options):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return materialize(rows, **options)

    monkeypatch.setattr(exact, "materialize", spy_materialize)
    with session_settings(spark, {"spark.matinee.broadcastItems": 5}):
        yield plans


def test_query_partitions_and_shards_are_searched_in_bounded_jobs(
    spark, search_plans, monkeypatch
):
    for limit, value in {
        "_FILE_QUERIES": 4,
        "_MOST_LANE_QUERIES": 13,
        "_WAVES_PER_JOB": 1,
    }.items():
        monkeypatch.setattr(exact, limit, value)
    case = SearchCase(8, "dense", n_items=400, n_queries=50)
    items, queries = map(spark.createDataFrame, (case.items, case.queries))
    seen = queries.select("query_id", F.explode("seen").alias("item_id"))
    with session_settings(spark, {"spark.matinee.heldItems": 256}):
        assert_same_rows(
            exact_search(items).search(queries.drop("seen"), seen), case.best()
        )
    assert [plan.count("Coalesce 1") for plan in search_plans] == [4, 4]
