"""Test that approximate queries match the exact results within their error bounds."""

from collections import Counter

import pytest

from matinee.plans import (
    content,
    content_sql,
    exploration,
    saved_model,
    saved_model_sql,
)
from matinee.plans.shared_sql import (
    CATALOG,
    GENRE_TABLES,
    VALID_RATINGS,
    build_statement,
)
from tests.support import group_ranked_lists, rows_of, run_sql

DISTINCT_COUNTS_SQL = build_statement(
    VALID_RATINGS,
    CATALOG,
    GENRE_TABLES,
    """
    SELECT genre, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) movies
    FROM (FROM valid JOIN movie_genres USING (movie_id)
          UNION ALL BY NAME SELECT *, 'all' AS genre FROM valid)
    GROUP BY genre
    """,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (content.approx_similar_movies, content_sql.SIMILAR_MOVIES),
        (content.approx_content_recommendations, content_sql.CONTENT_RECOMMENDATIONS),
        (saved_model.approx_top_movies, saved_model_sql.SAVED_MODEL_TOP_MOVIES),
    ],
    ids=["similar", "content", "factors"],
)
def test_top_k_recall_is_at_least_ninety_percent(spark, data_dir, query, exact_sql):
    result = query(spark, data_dir)
    key_col = result.columns[0]
    score_col = result.columns[-1]
    rows = rows_of(result)
    approx = group_ranked_lists(rows, key_col)
    exact = group_ranked_lists(run_sql(data_dir, exact_sql), key_col)

    assert {key: len(approx[key]) for key in approx} == {
        key: len(exact[key]) for key in exact
    }
    for entries in approx.values():
        assert entries == sorted(
            entries, key=lambda entry: (-entry[score_col], entry["movie_id"])
        )
    assert sum(
        row[score_col] >= exact[row[key_col]][-1][score_col] for row in rows
    ) >= 0.9 * len(rows)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {row["genre"]: row for row in run_sql(data_dir, DISTINCT_COUNTS_SQL)}
    rows = rows_of(exploration.approx_distinct_counts(spark, data_dir))
    assert len({row["segment"] for row in rows}) == len(rows) == 19
    for row in rows:
        expected = exact.get(row["segment"], Counter())
        assert row["n_ratings"] == expected["n"]
        assert row["approx_users"] == pytest.approx(expected["users"], rel=0.05)
        assert row["approx_movies"] == pytest.approx(expected["movies"], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    ratings = run_sql(data_dir, build_statement(VALID_RATINGS, "SELECT * FROM valid"))
    rows = rows_of(exploration.approx_activity_quantiles(spark, data_dir))
    assert len({(row["side"], row["quantile"]) for row in rows}) == len(rows) == 10
    for row in rows:
        counts = Counter(rating[f"{row['side']}_id"] for rating in ratings).values()
        value = row["approx_ratings"]
        assert row["n_entities"] == len(counts)
        assert value in (counts or [None])
        assert sum(count < value for count in counts) <= (
            row["quantile"] + 0.005
        ) * len(counts)
        assert sum(count <= value for count in counts) >= (
            row["quantile"] - 0.005
        ) * len(counts)
