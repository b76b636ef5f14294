"""Test the public API on ten synthetic ratings against hand-computed results."""

import pytest

from matinee import (
    AlsSettings,
    CollaborativeRecommender,
    ContentRecommender,
    HybridRecommender,
    NotFittedError,
    center_ratings,
    split_by_time,
)
from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.operators.blend import blend, pool_candidates
from matinee.operators.exploration import (
    activity_histogram,
    activity_summary,
    movies_in_genre,
)
from matinee.operators.tfidf import BucketWeights, with_tokens
from tests.support import assert_same_rows, rows_of

RATINGS = [
    (1, 1, 5.0, 10),
    (1, 2, 3.0, 11),
    (1, 3, 1.0, 12),
    (1, 9, 3.0, 13),
    (1, 9, 3.0, 13),
    (2, 1, 2.0, 20),
    (2, 4, 4.0, 20),
    (3, 2, 1.0, 30),
    (3, 3, 2.0, 31),
    (4, 5, 4.5, 40),
]
MOVIES = [
    (1, "Red River", ["Western"], "Western"),
    (2, "Red Storm", ["Action", "War"], "Action|War"),
    (3, "Night Garden", ["Drama"], "Drama"),
    (4, "Red River", ["Western"], "Western"),
    (5, "Iron Echo", ["Action"], "Action"),
]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(
        RATINGS, "user_id int, movie_id int, rating double, rated_at long"
    )


@pytest.fixture(scope="module")
def catalog(spark):
    schema = "movie_id int, title string, genres array<string>, genre_string string"
    return spark.createDataFrame(MOVIES, schema)


@pytest.fixture(scope="module")
def hybrid(ratings, catalog):
    collaborative = CollaborativeRecommender(AlsSettings(rank=2, iterations=2))
    return HybridRecommender(collaborative).fit(
        split_by_time(ratings).train, ratings, catalog
    )


def values(df, *columns):
    return [
        tuple(row.values()) for row in rows_of(df.select(*columns).orderBy(*columns))
    ]


def test_center_ratings_subtracts_user_mean(ratings):
    centered = values(center_ratings(ratings), "user_id", "movie_id", "rating_norm")
    assert [norm for *_, norm in centered] == [2, 0, -2, 0, 0, -1, 1, -0.5, 0.5, 0]


@pytest.mark.parametrize(
    ("options", "held_out"),
    [
        ({}, [(1, 1), (2, 1), (3, 2), (4, 5)]),
        ({"holdout": "newest"}, [(1, 9), (2, 4), (3, 3), (4, 5)]),
        ({"train_ratio": 0.6}, [(1, 1), (1, 2), (2, 1), (3, 2), (4, 5)]),
        ({"train_ratio": 1}, []),
    ],
)
def test_split_by_time_holds_out_oldest_or_newest_ratings_per_user(
    ratings, options, held_out
):
    split = split_by_time(ratings, **options)
    assert values(split.test, "user_id", "movie_id") == held_out
    assert_same_rows(split.train.union(split.test), ratings)


def test_activity_median_is_exact_and_equal_counts_fall_in_middle_bin(ratings):
    assert values(
        activity_summary(ratings.filter("user_id > 2")), "median_ratings"
    ) == [(1.5,)]
    histogram = activity_histogram(ratings.filter("user_id IN (2, 3)")).filter(
        "n_users > 0"
    )
    assert values(histogram, *histogram.columns) == [(21, 2.0, 2.025, 2)]


def test_filters_movies_by_genre(catalog):
    assert values(movies_in_genre(catalog, "Action"), "movie_id") == [(2,), (5,)]
    with pytest.raises(ValueError, match="not one of the genres"):
        movies_in_genre(catalog, "action")


def test_tokens_and_hash_buckets_match_known_values(spark):
    movies = spark.createDataFrame(
        [(1, "Zé & Bo (1999)", "Action|Sci-Fi"), (2, None, "Drama")],
        "movie_id long, title string, genre_string string",
    )
    assert values(with_tokens(movies), "tokens") == [
        (["action|sci-fi", "z", "", "bo", "1999"],),
        (["drama"],),
    ]
    drama = BucketWeights.fit(movies).vectorise(movies).filter("movie_id = 2")
    assert drama.first()["vector"] == {368: 1.0}


def test_blend_fills_missing_scores_with_zero_and_scales_constant_scores_to_half(spark):
    als = spark.createDataFrame(
        [(1, 1, 4.0), (1, 2, -1.0), (2, 1, 3.0)], [*USER_MOVIE_KEY, "als_score"]
    )
    content = spark.createDataFrame([(1, 3, 0.2)], [*USER_MOVIE_KEY, "content_score"])
    blended = blend(pool_candidates(als, content), 0.6, n=10)
    assert values(blended, *blended.columns) == [
        (1, 1, 1, 0.6, 1.0, 0.0),
        (1, 2, 3, 0.52, 0.2, 1.0),
        (1, 3, 2, 0.0, 0.0, 0.0),
        (2, 1, 1, 0.5, 0.5, 0.5),
    ]


def test_similar_movies_excludes_seed_by_default_and_ranks_unrelated_last(hybrid):
    assert values(hybrid.similar_movies(3, [4]), "rec_rank", "movie_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    with_seed = hybrid.content.similar_movies(2, [4], exclude_self=False)
    assert values(with_seed, "movie_id", "content_score") == [(1, 1.0), (4, 1.0)]
    with pytest.raises(ValueError, match=r"no movies \[9\]"):
        hybrid.similar_movies(seeds=[1, 9])


def test_content_recommender_excludes_rated_movies_unless_seen_is_given(
    spark, hybrid, ratings
):
    assert values(hybrid.content.recommend(ratings, users=[1, 3]), "movie_id") == [
        (4,),
        (5,),
    ]
    seen = spark.createDataFrame([(1, 4)], "user_id int, movie_id int")
    assert values(hybrid.content.recommend(ratings, 1, [1], seen), "movie_id") == [(1,)]


def test_cold_start_users_and_movies_are_dropped_or_flagged(hybrid, ratings):
    model = hybrid.collaborative
    assert values(model.recommend(2, users=[1, 4, 77]), "user_id", "rec_rank") == [
        (1, 1),
        (1, 2),
    ]
    assert model.predict(ratings).count() == 7
    unscored = model.predict(ratings, cold_start="keep").filter("prediction IS NULL")
    assert values(unscored, "coverage") == [("neither",), ("no_movie",), ("no_movie",)]


@pytest.mark.parametrize(
    ("als_weight", "decisive"), [(0, "content_score"), (1, "als_score")]
)
def test_als_weight_of_zero_or_one_uses_single_model_score(
    hybrid, als_weight, decisive
):
    model = HybridRecommender(
        hybrid.collaborative, hybrid.content, hybrid.history, als_weight
    )
    rows = rows_of(model.recommend(3, users=[1]))
    assert len(rows) == 3 and all(row["hybrid_score"] == row[decisive] for row in rows)


def test_hybrid_evaluation_reports_metrics_for_all_recommenders(spark, hybrid, ratings):
    test_df = spark.createDataFrame([(1, 4, 5.0, 50), (1, 77, 5.0, 50)], ratings.schema)
    metrics = {
        row.pop("recommender"): row for row in rows_of(hybrid.evaluate(test_df, k=1))
    }
    assert set(metrics) == {"als", "content", "hybrid"}
    assert_same_rows([metrics["als"]], hybrid.collaborative.evaluate(test_df, k=1))
    assert (
        metrics["content"]["precision_at_1"],
        metrics["content"]["recall_at_1"],
    ) == (1, 0.5)


def test_loaded_model_can_overwrite_its_source_path(spark, hybrid, output):
    hybrid.save(output)
    loaded = HybridRecommender.load(spark, output)
    assert_same_rows(loaded.recommend(), hybrid.recommend())
    loaded.als_weight = 0.25
    loaded.with_history(loaded.history.filter("user_id = 2")).save(output)

    reloaded = HybridRecommender.load(spark, output)
    assert (reloaded.als_weight, reloaded.history.count()) == (0.25, 2)
    assert (
        CollaborativeRecommender.load(spark, output).settings
        == hybrid.collaborative.settings
    )
    assert ContentRecommender.load(spark, output).weights == hybrid.content.weights


def test_loading_collaborative_model_as_hybrid_raises(spark, hybrid, output):
    hybrid.collaborative.save(output)
    with pytest.raises(ValueError, match="holds no HybridRecommender"):
        HybridRecommender.load(spark, output)


@pytest.mark.parametrize(
    "use",
    [
        lambda ratings: CollaborativeRecommender().predict(ratings),
        lambda ratings: CollaborativeRecommender().recommend(),
        lambda ratings: CollaborativeRecommender().evaluate(ratings),
        lambda ratings: ContentRecommender().recommend(ratings),
        lambda ratings: ContentRecommender().similar_movies(),
        lambda ratings: HybridRecommender().recommend(),
        lambda ratings: HybridRecommender().to_parts(),
    ],
)
def test_unfitted_recommender_raises_not_fitted_error(ratings, use):
    with pytest.raises(NotFittedError):
        use(ratings)


@pytest.mark.parametrize(
    "use",
    [
        lambda model, ratings: split_by_time(ratings, train_ratio=1.2),
        lambda model, ratings: split_by_time(ratings, holdout="middle"),
        lambda model, ratings: HybridRecommender(als_weight=-0.1),
        lambda model, ratings: model.recommend(0),
        lambda model, ratings: model.collaborative.predict(ratings, cold_start="guess"),
    ],
)
def test_invalid_arguments_raise_value_error(hybrid, ratings, use):
    with pytest.raises(ValueError):
        use(hybrid, ratings)
