"""DuckDB reference SQL for the preparation queries."""

from matinee.plans.shared_sql import CATALOG, SPLIT, VALID_RATINGS, build_statement

RATINGS_QUALITY_AUDIT = build_statement(
    VALID_RATINGS,
    """
    SELECT 'total' AS check_name, count(*) AS n_rows FROM ratings
    UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE isnan(rating) OR abs(rating - 3) > 2
    UNION ALL SELECT 'valid', count(*) FROM valid
    UNION ALL SELECT 'exact_repeat', count(*) - count(DISTINCT valid) FROM valid
    UNION ALL SELECT 'pair_repeat', count(*) - count(DISTINCT (user_id, movie_id)) FROM valid
    UNION ALL SELECT 'unknown_movie', count(*) FROM valid ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'single_rating_user', count(*)
        FROM (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) = 1)
    """,
)

SUMMARY_ROW = """
    SELECT count(*) AS n_ratings, (SELECT count(*) FROM catalog) AS n_catalog_movies,
           (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_rated_movies,
           avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
           min(rating)::DOUBLE AS min_rating, max(rating)::DOUBLE AS max_rating
    FROM valid
"""

RATING_HISTORY_SUMMARY = build_statement(VALID_RATINGS, CATALOG, SPLIT, SUMMARY_ROW)

CENTER_USER_RATINGS = build_statement(
    VALID_RATINGS,
    "SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS rating_norm FROM valid",
)

USER_TIME_SPLIT = build_statement(VALID_RATINGS, SPLIT, "SELECT * FROM split")

USER_TIME_SPLIT_NEWEST_TEST = build_statement(
    VALID_RATINGS,
    """
    split AS (
        SELECT *, CASE WHEN 5 * row_number() OVER (PARTITION BY user_id
                                                   ORDER BY rated_at, movie_id, rating)
                            <= 4 * count(*) OVER (PARTITION BY user_id)
                       THEN 'train' ELSE 'test' END AS split_name
        FROM valid)
    """,
    """
    SELECT *, rating - avg(rating) FILTER (split_name = 'train') OVER (PARTITION BY user_id)
        AS rating_norm
    FROM split
    """,
)

SPLIT_LEAKAGE_CHECK = build_statement(
    VALID_RATINGS,
    SPLIT,
    """
    SELECT user_id, movie_id, n_train, n_test, coalesce(n, 0) AS n_same_time
    FROM (SELECT user_id, movie_id, count(*) AS n_train FROM train GROUP BY ALL)
    JOIN (SELECT user_id, movie_id, count(*) AS n_test FROM test GROUP BY ALL)
        USING (user_id, movie_id)
    LEFT JOIN (SELECT user_id, movie_id, count(*) AS n
               FROM train JOIN test USING (user_id, movie_id, rated_at) GROUP BY ALL)
        USING (user_id, movie_id)
    """,
)

SPLIT_COLD_START_REPORT = build_statement(
    VALID_RATINGS,
    SPLIT,
    """
    SELECT category, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies,
           count(user_id) / (SELECT nullif(count(*), 0) FROM test) AS share
    FROM (VALUES ('warm', true, true), ('cold_user', false, true), ('cold_movie', true, false),
                 ('cold_both', false, false)) categories (category, has_user, has_movie)
    LEFT JOIN (SELECT *, user_id IN (SELECT user_id FROM train) AS has_user,
                      movie_id IN (SELECT movie_id FROM train) AS has_movie FROM test)
        USING (has_user, has_movie)
    GROUP BY category
    """,
)

RELEVANT_TEST_MOVIES = build_statement(
    VALID_RATINGS,
    SPLIT,
    """
    SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n_relevant
    FROM relevant GROUP BY user_id
    """,
)
