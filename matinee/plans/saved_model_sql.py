"""DuckDB reference SQL for the exact queries on the saved model."""

from matinee.plans.shared_sql import (
    CATALOG,
    SAVED_VECTORS,
    SPLIT,
    VALID_RATINGS,
    als_recs_cte,
    ranked,
    ranking_metrics_sql,
    build_statement,
)

SAVED_MODEL_PREDICTIONS = build_statement(
    VALID_RATINGS,
    SAVED_VECTORS,
    """
    SELECT user_id, movie_id, rating, rated_at, list_dot_product(taste, appeal) AS prediction,
           CASE WHEN taste IS NULL AND appeal IS NULL THEN 'neither'
                WHEN taste IS NULL THEN 'no_user'
                WHEN appeal IS NULL THEN 'no_movie' ELSE 'scored' END AS coverage
    FROM valid LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)
    """,
)

SAVED_MODEL_TOP_MOVIES = build_statement(
    SAVED_VECTORS,
    als_recs_cte(10),
    "SELECT user_id, rec_rank, movie_id, als_score FROM als_lists",
)

SAVED_MODEL_UNSEEN_TOP_MOVIES = build_statement(
    VALID_RATINGS,
    CATALOG,
    SAVED_VECTORS,
    als_recs_cte(10, unseen_only=True),
    """
    SELECT user_id, rec_rank, movie_id, title, als_score
    FROM als_lists JOIN catalog USING (movie_id)
    """,
)

_COSINES = """
    SELECT a.movie_id AS seed_movie_id, b.movie_id,
           round(coalesce(list_dot_product(a.appeal, b.appeal) / nullif(a.norm * b.norm, 0), 0), 6)
               + 0 AS cosine
    FROM measured a JOIN measured b ON a.movie_id <> b.movie_id"""

FACTOR_SIMILAR_MOVIES = build_statement(
    SAVED_VECTORS,
    "measured AS (SELECT *, sqrt(list_dot_product(appeal, appeal)) AS norm FROM movie_vectors)",
    f"lists AS ({ranked(_COSINES, 'seed_movie_id', 'cosine', 10)})",
    "SELECT seed_movie_id, rec_rank, movie_id, cosine FROM lists",
)

SAVED_MODEL_EVALUATION = build_statement(
    VALID_RATINGS,
    SPLIT,
    SAVED_VECTORS,
    als_recs_cte(10),
    """
    errors AS (
        SELECT count(*) AS n_scored,
               sqrt(avg(pow(rating - list_dot_product(taste, appeal), 2))) AS rmse
        FROM test JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id))
    """,
    f"SELECT * FROM errors, ({ranking_metrics_sql('als_lists', 'als_lists')})",
)

SAVED_MODEL_USER_HITS = build_statement(
    VALID_RATINGS,
    SPLIT,
    SAVED_VECTORS,
    als_recs_cte(10),
    """
    SELECT user_id, count(*) AS n_relevant, count(rec_rank) AS hits, hits / 10 AS precision_at_10,
           hits / n_relevant AS recall_at_10, min(rec_rank) AS first_hit_rank
    FROM relevant LEFT JOIN als_lists USING (user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM als_lists) GROUP BY user_id
    """,
)
