"""DuckDB reference SQL for the ingestion queries."""

from matinee.plans.shared_sql import (
    CATALOG,
    FILE_CATALOG,
    FILE_RATINGS,
    VALID_RATINGS,
    build_statement,
)

INGEST_RATINGS_FILE = build_statement(FILE_RATINGS, "SELECT * FROM file_ratings")

INGEST_CATALOG_FILE = build_statement(FILE_CATALOG, "SELECT * FROM file_catalog")

CATALOG_GENRES = build_statement(CATALOG, "SELECT * FROM catalog")

_IS_LATEST = "row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1"

MERGE_RATINGS_FILE = build_statement(
    VALID_RATINGS,
    FILE_RATINGS,
    f"s AS (FROM valid QUALIFY {_IS_LATEST})",
    f"d AS (FROM file_ratings QUALIFY {_IS_LATEST})",
    """
    SELECT user_id, movie_id,
           CASE WHEN s.rated_at IS NULL OR d.rated_at >= s.rated_at THEN d.rating
                ELSE s.rating END AS rating,
           greatest(s.rated_at, d.rated_at) AS rated_at,
           CASE WHEN s.rated_at IS NULL THEN 'inserted'
                WHEN d.rated_at > s.rated_at THEN 'updated'
                WHEN d.rated_at = s.rated_at AND d.rating <> s.rating THEN 'updated'
                ELSE 'kept' END AS action
    FROM s FULL JOIN d USING (user_id, movie_id)
    """,
)

MERGE_CATALOG_FILE = build_statement(
    CATALOG,
    FILE_CATALOG,
    """
    SELECT movie_id, d.title, d.release_date, d.genre_string,
           CASE WHEN s.movie_id IS NULL THEN 'inserted'
                WHEN s.title IS DISTINCT FROM d.title OR s.genre_string <> d.genre_string
                    OR s.release_date IS DISTINCT FROM d.release_date THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM file_catalog d LEFT JOIN catalog s USING (movie_id)
    UNION ALL
    SELECT movie_id, title, release_date, genre_string, 'kept'
    FROM catalog ANTI JOIN file_catalog USING (movie_id)
    """,
)
