"""Tests on small synthetic inputs with hand-calculated expected results."""

import pytest

from matinee import Warehouse, split_by_time
from matinee.operators.attribution import outcomes_by_rank
from matinee.operators.exploration import movies_by_genre, rating_distribution
from matinee.operators.merge import diff_movies, diff_ratings
from matinee.operators.quality import audit_ratings
from matinee.operators.requests import validate_requests
from tests.support import assert_same_rows

RATING_COLUMNS = "user_id, movie_id, rating, rated_at"


@pytest.fixture
def table(spark):
    def create_df(columns, *rows):
        values_sql = (
            ", ".join(map(str, rows)).replace("None", "NULL").replace(",)", ")")
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t ({columns})")

    return create_df


def values(df, *columns):
    return [tuple(row) for row in df.select(*columns or "*").collect()]


@pytest.mark.parametrize(
    ("ratio", "n_train"),
    [(0.99999, 99), (0.29, 29), (1 - 2**-53, 99), (1e-300, 0), (1, 100)],
)
def test_train_size_is_rounded_down_exactly(spark, ratio, n_train):
    ratings = spark.range(100).selectExpr(
        "1 user_id", "id movie_id", "3 rating", "id rated_at"
    )
    assert split_by_time(ratings, ratio).train.count() == n_train


def test_diff_ratings_assigns_upsert_actions(table):
    existing = table(
        RATING_COLUMNS, (1, 1, 3, 10), (1, 2, 3, 10), (1, 3, 3, 10), (1, 4, 3, 10)
    )
    matched_rows = [
        (1, 1, 5, 9),
        (1, 2, 3, 10),
        (1, 3, 2, 10),
        (1, 4, 1, 11),
        (1, 4, 2, 11),
    ]
    incoming = table(RATING_COLUMNS, *matched_rows, (2, 1, 4, 0))
    assert sorted(values(diff_ratings(existing, incoming))) == [
        (1, 1, 5, 9, "kept"),
        (1, 2, 3, 10, "kept"),
        (1, 3, 2, 10, "updated"),
        (1, 4, 2, 11, "updated"),
        (2, 1, 4, 0, "inserted"),
    ]


def test_diff_movies_assigns_upsert_actions(table):
    columns = "movie_id, title, release_date, genre_string"
    existing = table(columns, (1, "A", None, "War"), (2, "B", "2001", "War"))
    incoming = table(
        columns, (1, "A", None, "War"), (2, "B", None, "War"), (3, None, "1999", "")
    )
    actions = values(diff_movies(existing, incoming), "movie_id", "action")
    assert dict(actions) == {1: "unchanged", 2: "updated", 3: "inserted"}


def test_audit_counts_data_quality_issues(table):
    valid_rows = [(1, 1, 4, 5), (1, 1, 4, 5), (1, 1, 2, 6), (2, 9, 3, 5)]
    invalid_rows = [(None, 1, 4, 5), (1, None, 9, None), (3, 1, None, 5), (3, 1, 0, 5)]
    audit = audit_ratings(
        table(RATING_COLUMNS, *valid_rows, *invalid_rows), table("movie_id", (1,))
    )
    assert dict(values(audit)) == {
        "total": 8,
        **dict.fromkeys(["null_user", "null_movie", "null_rating", "null_time"], 1),
        "off_scale": 2,
        "valid": 4,
        "exact_repeat": 1,
        "pair_repeat": 2,
        "unknown_movie": 1,
        "single_rating_user": 1,
    }


def test_request_validation(table):
    requests = table(
        "request_id, endpoint, user_id, movie_id, top_n, page_no, page_size",
        (1, "/recommend", 5, -1, None, 0, 0),
        (2, "/recommend", 5, None, 51, None, None),
        (3, "/similar", 5, None, 3, None, None),
        (4, "/movies", None, None, 0, None, 100),
        (5, "/Movies", None, None, None, None, None),
    )
    assert values(
        validate_requests(requests), "status", "top_n", "page_no", "page_size"
    ) == [
        (200, 10, None, None),
        (422, None, None, None),
        (422, None, None, None),
        (200, None, 1, 100),
        (404, None, None, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_attributes_event_to_latest_prior_impression(table):
    repeat_impressions = [(100 + i, 7, 1, i, 4) for i in range(30)]
    impressions = table(
        "request_id, user_id, movie_id, requested_at, rec_rank",
        *[
            (1, 1, 1, 10, 1),
            (2, 1, 1, 10, 2),
            (3, 1, 1, 20, 3),
            (1, 1, 2, 10, 2),
            *repeat_impressions,
        ],
    )
    events = table(
        "user_id, movie_id, received_at, rating",
        *[(1, 1, 10, 5), (1, 1, 15, 1), (1, 1, 20, 4), (1, 1, 21, 2), (2, 1, 30, 5)],
        *[(7, 1, 5, 4), (7, 1, 9, 1), (7, 1, 50, 5), (7, 1, 60, 5)],
    )
    outcomes = outcomes_by_rank(impressions, events).orderBy("rec_rank")
    counts = values(outcomes, "n_shown", "n_rated", "n_liked")
    assert counts == [(1, 0, 0), (2, 1, 1), (1, 1, 0), (30, 3, 2)]


def test_distribution_is_sorted_by_rating(table):
    distribution = rating_distribution(table("rating", (5,), (1,), (None,), (5,)))
    assert values(distribution) == [(None, 1, 0.25), (1, 1, 0.25), (5, 2, 0.5)]


def test_movies_by_genre_filters_to_requested_genre(spark, odd_dir):
    catalog = Warehouse(spark, odd_dir).catalog()
    expected = movies_by_genre(catalog).filter("genre = 'War'")
    assert_same_rows(movies_by_genre(catalog, "War"), expected)
