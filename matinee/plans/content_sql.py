"""DuckDB reference SQL for the exact content queries."""

from matinee.plans.shared_sql import (
    CATALOG,
    CONTENT_INDEX,
    EVENTS,
    FILE_CATALOG,
    PROFILES,
    VALID_RATINGS,
    WHOLE_HISTORY,
    content_recs_cte,
    ranked,
    similar_movies_cte,
    build_statement,
    token_ctes,
    l2_normalize_sql,
    vector_ctes,
)

_INDEX = f"{CATALOG}, {CONTENT_INDEX}"
_INCOMING_MOVIE_CTES = (
    f"{FILE_CATALOG}, {token_ctes('file_catalog')}, {vector_ctes('file_catalog')}"
)
_PROFILE_CTES = f"{VALID_RATINGS}, {WHOLE_HISTORY}, {_INDEX}, {PROFILES}"
_SELECT_CONTENT_RECS = (
    "SELECT user_id, rec_rank, movie_id, title, content_score FROM content_lists"
)

_KEYWORD_WEIGHTS = f"""
occurrences AS (
    SELECT movie_id, lower(unnest(genres)) AS keyword FROM catalog
    UNION ALL
    SELECT movie_id, unnest(string_split(regexp_replace(lower(title), '[^a-z0-9 ]', '', 'g'), ' '))
    FROM catalog),
keyword_counts AS (
    SELECT movie_id, keyword, count(*)::INTEGER AS term_count,
           count(*) OVER (PARTITION BY keyword) AS doc_freq
    FROM occurrences WHERE keyword <> '' GROUP BY movie_id, keyword),
keyword_weights AS (
    SELECT * EXCLUDE n,
           {l2_normalize_sql("term_count * ln((n + 1) / (doc_freq + 1))", "movie_id")} AS weight
    FROM keyword_counts, (SELECT count(*) AS n FROM catalog))"""

_KEYWORD_SCORES = """
    FROM (SELECT a.movie_id AS seed_movie_id, b.movie_id,
                 round(sum(a.weight * b.weight), 6) AS content_score, count(*)::INTEGER AS n_shared
          FROM keyword_weights a JOIN keyword_weights b USING (keyword)
          WHERE a.movie_id <> b.movie_id GROUP BY ALL)
    WHERE content_score > 0"""

MOVIE_FEATURE_TOKENS = build_statement(
    _INDEX, "SELECT *, len(tokens)::INTEGER AS n_tokens FROM catalog_tokens"
)

CONTENT_BUCKET_WEIGHTS = build_statement(
    _INDEX,
    """
    SELECT bucket, doc_freq, count(token) AS n_distinct_tokens, idf
    FROM idf LEFT JOIN catalog_buckets USING (bucket) GROUP BY ALL
    """,
)

MOVIE_CONTENT_VECTORS = build_statement(_INDEX, "SELECT * FROM catalog_vectors")

CONTENT_INDEX_SAVE_AND_RELOAD = build_statement(
    _INDEX, _INCOMING_MOVIE_CTES, "SELECT * FROM file_catalog_vectors"
)

SIMILAR_MOVIES = build_statement(
    _INDEX,
    similar_movies_cte("catalog", "catalog_vectors", 10),
    "SELECT seed_movie_id, rec_rank, movie_id, title, content_score FROM similar_lists",
)

NEW_MOVIE_NEIGHBOURS = build_statement(
    _INDEX,
    _INCOMING_MOVIE_CTES,
    "new_movies AS (FROM file_catalog ANTI JOIN catalog USING (movie_id))",
    similar_movies_cte("new_movies", "file_catalog_vectors", 10),
    """
    SELECT seed_movie_id AS new_movie_id, rec_rank, movie_id, title, content_score
    FROM similar_lists
    """,
)

USER_CONTENT_PROFILES = build_statement(
    _PROFILE_CTES, "SELECT * FROM profiles WHERE weight > 0"
)

CONTENT_RECOMMENDATIONS = build_statement(
    _PROFILE_CTES, content_recs_cte(10), _SELECT_CONTENT_RECS
)

CONTENT_RECOMMENDATIONS_GIVEN_SEEN = build_statement(
    _PROFILE_CTES,
    EVENTS,
    "seen AS (FROM valid UNION ALL BY NAME FROM events)",
    content_recs_cte(10, seen="seen"),
    f"{_SELECT_CONTENT_RECS} SEMI JOIN events USING (user_id)",
)

MOVIE_KEYWORD_WEIGHTS = build_statement(
    CATALOG, _KEYWORD_WEIGHTS, "SELECT * FROM keyword_weights"
)

SIMILAR_MOVIES_BY_KEYWORDS = build_statement(
    CATALOG,
    _KEYWORD_WEIGHTS,
    f"lists AS ({ranked(_KEYWORD_SCORES, 'seed_movie_id', 'content_score', 10)})",
    "SELECT seed_movie_id, rec_rank, movie_id, content_score, n_shared FROM lists",
)
