"""DuckDB reference SQL for the batch jobs that do not train an ALS model."""

from matinee.plans.exploration_sql import ACTIVITY, POPULARITY
from matinee.plans.preparation_sql import SUMMARY_ROW
from matinee.plans.shared_sql import (
    CONTENT_INDEX,
    FROM_FILES,
    GENRE_TABLES,
    PROFILES,
    SPLIT,
    WHOLE_HISTORY,
    content_recs_cte,
    similar_movies_cte,
    build_statement,
)

PREPROCESS_RATING_FILES = build_statement(FROM_FILES, SPLIT, SUMMARY_ROW)

EXPLORATION_REPORT = build_statement(
    FROM_FILES,
    ACTIVITY,
    POPULARITY,
    GENRE_TABLES,
    """
    SELECT 'size' AS section, 'ratings' AS label, count(*)::DOUBLE AS amount FROM valid
    UNION ALL SELECT 'size', 'movies', count(*) FROM catalog
    UNION ALL SELECT 'stars', printf('%.2f', floor(rating::DOUBLE * 100 + 0.5) / 100), count(*)
        FROM valid GROUP BY 2
    UNION ALL SELECT 'activity', 'mean', avg(n) FROM activity HAVING count(*) > 0
    UNION ALL SELECT 'activity', 'median', median(n) FROM activity HAVING count(*) > 0
    UNION ALL SELECT 'activity', 'max', max(n) FROM activity HAVING count(*) > 0
    UNION ALL SELECT 'activity_bin', bin_no::VARCHAR, n_users FROM histogram
    UNION ALL SELECT 'most_rated', movie_id::VARCHAR, n_ratings FROM most_rated
    UNION ALL SELECT 'genre', genre, count(movie_id)
        FROM named_genres LEFT JOIN movie_genres USING (genre) GROUP BY genre
    """,
)

CONTENT_BATCH_JOB = build_statement(
    FROM_FILES,
    WHOLE_HISTORY,
    CONTENT_INDEX,
    PROFILES,
    similar_movies_cte("catalog", "catalog_vectors", 10),
    content_recs_cte(10),
    """
    SELECT 'similar' AS kind, seed_movie_id AS subject_id, rec_rank, movie_id, title, content_score
    FROM similar_lists
    UNION ALL SELECT 'for_user', user_id, rec_rank, movie_id, title, content_score
    FROM content_lists
    """,
)
