"""DuckDB reference SQL for the exact exploration queries."""

from matinee.plans.shared_sql import (
    CATALOG,
    EVENTS,
    GENRE_TABLES,
    VALID_RATINGS,
    build_statement,
)

ACTIVITY = """
activity AS (SELECT count(*) AS n FROM valid GROUP BY user_id),
activity_range AS (
    SELECT min(n) - CASE WHEN min(n) = max(n) THEN 0.5 ELSE 0 END AS lo,
           max(n) + CASE WHEN min(n) = max(n) THEN 0.5 ELSE 0 END AS hi
    FROM activity HAVING count(*) > 0),
histogram AS (
    SELECT range::INTEGER AS bin_no, lo + (range - 1) * (hi - lo) / 40 AS lower_edge,
           lo + range * (hi - lo) / 40 AS upper_edge,
           (SELECT count(*) FROM activity
            WHERE 40 * (n - lo) >= (range - 1) * (hi - lo)
                AND (40 * (n - lo) < range * (hi - lo) OR range = 40)) AS n_users
    FROM activity_range, range(1, 41))"""

POPULARITY = """
popularity AS (
    SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS avg_rating
    FROM valid GROUP BY movie_id),
most_rated AS (
    SELECT (row_number() OVER (ORDER BY n_ratings DESC, movie_id))::INTEGER AS place,
           movie_id, title, n_ratings, avg_rating
    FROM popularity JOIN catalog USING (movie_id) QUALIFY place <= 20)"""

_GENRE_RATINGS = """
genre_ratings AS (
    FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM valid)
    JOIN movie_genres USING (movie_id))"""

RATING_DISTRIBUTION = build_statement(
    "stars AS (SELECT CASE WHEN isfinite(rating) THEN rating + 0 END AS rating FROM ratings)",
    """
    SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM ratings) AS share
    FROM stars GROUP BY rating
    """,
)

USER_ACTIVITY = build_statement(
    VALID_RATINGS,
    """
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
           count(*) FILTER (rating >= 3.5) AS n_liked, avg(rating) AS mean_rating
    FROM valid GROUP BY user_id
    """,
)

USER_ACTIVITY_SUMMARY = build_statement(
    VALID_RATINGS,
    ACTIVITY,
    """
    SELECT count(*) AS n_users, avg(n) AS mean_ratings, median(n) AS median_ratings,
           max(n) AS max_ratings
    FROM activity
    """,
)

USER_ACTIVITY_HISTOGRAM = build_statement(
    VALID_RATINGS, ACTIVITY, "SELECT * FROM histogram"
)

MOVIE_RATING_STATS = build_statement(
    VALID_RATINGS,
    CATALOG,
    POPULARITY,
    """
    SELECT movie_id, title, catalog.movie_id IS NOT NULL AS in_catalog, n_ratings, n_users,
           avg_rating
    FROM popularity LEFT JOIN catalog USING (movie_id)
    """,
)

MOST_RATED_MOVIES = build_statement(
    VALID_RATINGS, CATALOG, POPULARITY, "SELECT * FROM most_rated"
)

GENRE_MOVIE_COUNTS = build_statement(
    CATALOG,
    GENRE_TABLES,
    """
    SELECT genre, count(movie_id) AS n_movies,
           (row_number() OVER (ORDER BY count(movie_id), flag))::INTEGER AS place
    FROM named_genres LEFT JOIN movie_genres USING (genre) GROUP BY genre, flag
    """,
)

GENRE_RATING_STATS = build_statement(
    VALID_RATINGS,
    CATALOG,
    GENRE_TABLES,
    _GENRE_RATINGS,
    """
    SELECT genre, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS avg_rating, avg((rating >= 3.5)::INTEGER) AS liked_share,
           avg(user_mean) AS avg_user_mean
    FROM named_genres LEFT JOIN genre_ratings USING (genre) GROUP BY genre
    """,
)

TOP_MOVIES_PER_GENRE = build_statement(
    VALID_RATINGS,
    CATALOG,
    GENRE_TABLES,
    POPULARITY,
    """
    SELECT genre,
           (row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id))::INTEGER
               AS place,
           movie_id, title, n_ratings, avg_rating
    FROM movie_genres JOIN popularity USING (movie_id) QUALIFY place <= 20
    """,
)

USER_GENRE_AFFINITY = build_statement(
    VALID_RATINGS,
    CATALOG,
    GENRE_TABLES,
    _GENRE_RATINGS,
    """
    SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS genre_mean, user_mean,
           avg(rating) - user_mean AS affinity
    FROM genre_ratings GROUP BY user_id, genre, user_mean
    """,
)

MOVIES_BY_GENRE = build_statement(
    CATALOG,
    GENRE_TABLES,
    """
    SELECT genre, movie_id, catalog.title, genre_string
    FROM movie_genres JOIN catalog USING (movie_id)
    """,
)

RATING_DRIFT_REPORT = build_statement(
    VALID_RATINGS,
    EVENTS,
    """
    counts AS (
        SELECT rating, count(*) - count(event_id) AS n_history, count(event_id) AS n_feed
        FROM (FROM valid UNION ALL BY NAME FROM events) GROUP BY rating)
    """,
    """
    SELECT (row_number() OVER up_to)::INTEGER AS place, rating, n_history, n_feed,
           sum(n_history) OVER up_to / nullif(sum(n_history) OVER (), 0) AS history_cumulative,
           sum(n_feed) OVER up_to / nullif(sum(n_feed) OVER (), 0) AS feed_cumulative
    FROM counts WINDOW up_to AS (ORDER BY rating)
    """,
)
