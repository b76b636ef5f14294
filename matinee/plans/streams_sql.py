"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from matinee.plans.serving_sql import (
    VALIDATED_REQUESTS,
    RECOMMEND_RESPONSES,
    SIMILAR_RESPONSES,
)
from matinee.plans.shared_sql import (
    CATALOG,
    CONTENT_INDEX,
    EVENTS,
    FILE_RATINGS,
    MODELS,
    PROFILES,
    SAVED_VECTORS,
    VALID_RATINGS,
    WHOLE_HISTORY,
    build_statement,
)

STREAM_INGEST_RATING_FILES = build_statement(
    FILE_RATINGS,
    """
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (accepted) AS n_accepted,
           count(*) FILTER (NOT accepted) AS n_rejected,
           min(rated_at) FILTER (accepted) AS min_rated_at,
           max(rated_at) FILTER (accepted) AS max_rated_at
    FROM parsed_ratings GROUP BY file_name
    """,
)

STREAM_UPSERT_RATINGS = build_statement(
    VALID_RATINGS,
    EVENTS,
    """
    SELECT user_id, movie_id, rating, rated_at, event_id
    FROM (FROM valid UNION ALL BY NAME FROM events)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC, event_id DESC NULLS LAST, rating DESC) = 1
    """,
)

STREAM_MOVIE_RATING_STATS = build_statement(
    EVENTS,
    """
    SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (rating >= 3.5) AS n_liked,
           avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
    FROM events GROUP BY movie_id
    """,
)

STREAM_DAILY_TOP_MOVIES = build_statement(
    EVENTS,
    """
    SELECT day_no,
           (row_number() OVER (PARTITION BY day_no ORDER BY n_ratings DESC, movie_id))::INTEGER
               AS place,
           movie_id, title, n_ratings, avg_rating
    FROM (SELECT ((rated_at::HUGEINT - (rated_at % 86400 + 86400) % 86400) // 86400)::BIGINT
                     AS day_no,
                 movie_id, title, count(*) AS n_ratings, avg(rating) AS avg_rating
          FROM events JOIN movies USING (movie_id) GROUP BY ALL)
    QUALIFY place <= 20
    """,
)

STREAM_USER_PROFILES = build_statement(
    VALID_RATINGS,
    EVENTS,
    "history AS (FROM valid UNION ALL BY NAME FROM events)",
    CATALOG,
    CONTENT_INDEX,
    PROFILES,
    """
    SELECT * FROM profiles
    WHERE weight > 0 AND user_id IN (SELECT user_id FROM liked WHERE event_id IS NOT NULL)
    """,
)

STREAM_MODEL_ERROR = build_statement(
    EVENTS,
    SAVED_VECTORS,
    """
    SELECT received_at::DATE AS received_day, count(*) AS n_events, count(error) AS n_scored,
           (n_events - n_scored) / n_events AS cold_share, sqrt(avg(error * error)) AS rmse
    FROM (SELECT received_at, rating - list_dot_product(taste, appeal) AS error
          FROM events LEFT JOIN user_vectors USING (user_id)
          LEFT JOIN movie_vectors USING (movie_id))
    GROUP BY received_day
    """,
)

STREAM_ANSWER_REQUESTS = build_statement(
    VALID_RATINGS,
    WHOLE_HISTORY,
    MODELS,
    VALIDATED_REQUESTS,
    RECOMMEND_RESPONSES,
    SIMILAR_RESPONSES,
    """
    SELECT request_id, endpoint, status, count(movie_id)::INTEGER AS n_results,
           coalesce(list(movie_id ORDER BY rec_rank) FILTER (rec_rank > 0), []) AS movie_ids
    FROM (FROM recommend_answers UNION ALL BY NAME FROM similar_answers)
    JOIN checked USING (request_id) GROUP BY request_id, endpoint, status
    """,
)
