"""DuckDB reference SQL for the serving queries on the saved model."""

from matinee.plans.shared_sql import (
    CATALOG,
    CONTENT_INDEX,
    EVENTS,
    HYBRID_RECS_CTES,
    MODELS,
    VALID_RATINGS,
    WHOLE_HISTORY,
    als_recs_cte,
    hybrid_recs_ctes,
    content_recs_cte,
    similar_movies_cte,
    build_statement,
)

VALIDATED_REQUESTS = """
checked AS (
    SELECT *, CASE WHEN endpoint NOT IN ('/recommend', '/similar', '/movies', '/health') THEN 404
                   WHEN endpoint = '/recommend' AND user_id >= 1 AND n BETWEEN 1 AND 50 THEN 200
                   WHEN endpoint = '/similar' AND seed >= 1 AND n BETWEEN 1 AND 50 THEN 200
                   WHEN endpoint = '/movies' AND page >= 1 AND size BETWEEN 1 AND 100 THEN 200
                   WHEN endpoint = '/health' THEN 200 ELSE 422 END AS verdict
    FROM (SELECT request_id, endpoint, user_id, movie_id AS seed, coalesce(top_n, 10) AS n,
                 coalesce(page_no, 1) AS page, coalesce(page_size, 20) AS size
          FROM api_requests))"""

RECOMMEND_RESPONSES = f"""{als_recs_cte(150)}, {content_recs_cte(150)},
wishes AS (SELECT DISTINCT user_id, n FROM checked WHERE endpoint = '/recommend' AND verdict = 200),
{hybrid_recs_ctes()},
recommend_answers AS (
    SELECT request_id, CASE WHEN verdict = 200 AND rec_rank IS NULL THEN 404 ELSE verdict END
               AS status,
           coalesce(rec_rank, 0) AS rec_rank, movie_id, title, hybrid_score, als_score,
           content_score
    FROM checked LEFT JOIN blended USING (user_id, n) WHERE endpoint = '/recommend')"""

SIMILAR_RESPONSES = f"""{similar_movies_cte("catalog", "catalog_vectors", 50)},
similar_answers AS (
    SELECT request_id, CASE WHEN verdict = 200 AND c.movie_id IS NULL THEN 404 ELSE verdict END
               AS status,
           coalesce(rec_rank, 0) AS rec_rank, c.title AS seed_title, s.movie_id, s.title,
           content_score
    FROM checked LEFT JOIN catalog c ON c.movie_id = CASE WHEN verdict = 200 THEN seed END
    LEFT JOIN similar_lists s ON seed_movie_id = c.movie_id AND rec_rank <= n
    WHERE endpoint = '/similar')"""

VALIDATE_API_REQUESTS = build_statement(
    VALIDATED_REQUESTS,
    """
    SELECT request_id, verdict AS status,
           CASE WHEN verdict = 200 AND endpoint IN ('/recommend', '/similar') THEN n END AS top_n,
           CASE WHEN verdict = 200 AND endpoint = '/movies' THEN page END AS page_no,
           CASE WHEN verdict = 200 AND endpoint = '/movies' THEN size END AS page_size
    FROM checked
    """,
)

ANSWER_RECOMMEND_REQUESTS = build_statement(
    VALID_RATINGS,
    WHOLE_HISTORY,
    MODELS,
    VALIDATED_REQUESTS,
    RECOMMEND_RESPONSES,
    "SELECT * FROM recommend_answers",
)

ANSWER_SIMILAR_REQUESTS = build_statement(
    CATALOG,
    CONTENT_INDEX,
    VALIDATED_REQUESTS,
    SIMILAR_RESPONSES,
    "SELECT * FROM similar_answers",
)

ANSWER_CATALOG_REQUESTS = build_statement(
    CATALOG,
    VALIDATED_REQUESTS,
    """
    SELECT request_id, verdict AS status, coalesce(ordinal - skipped, 0)::INTEGER AS slot,
           CASE WHEN verdict = 200 THEN (SELECT count(*) FROM catalog) END AS total,
           movie_id, title, genre_string
    FROM (SELECT *, CASE WHEN verdict = 200 THEN (page::BIGINT - 1) * size END AS skipped
          FROM checked WHERE endpoint = '/movies')
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY movie_id) AS ordinal FROM catalog)
        ON ordinal > skipped AND ordinal <= skipped + size
    """,
)

EXPORT_RECOMMENDATION_DOCUMENTS = build_statement(
    VALID_RATINGS,
    WHOLE_HISTORY,
    HYBRID_RECS_CTES,
    """
    SELECT user_id, n,
           list(struct_pack(rank := rec_rank, movie_id := movie_id, title := title,
                            hybrid_score := hybrid_score, als_score := als_score,
                            content_score := content_score) ORDER BY rec_rank) AS recommendations
    FROM blended GROUP BY user_id, n
    """,
)

EXPORT_SIMILARITY_DOCUMENTS = build_statement(
    CATALOG,
    CONTENT_INDEX,
    similar_movies_cte("catalog", "catalog_vectors", 10),
    """
    SELECT movie_id, title AS movie_title, 10 AS n, coalesce(entries, []) AS "similar"
    FROM catalog
    LEFT JOIN (SELECT seed_movie_id,
                      list(struct_pack(rank := rec_rank, movie_id := movie_id, title := title,
                                       content_score := content_score) ORDER BY rec_rank) AS entries
               FROM similar_lists GROUP BY seed_movie_id) ON movie_id = seed_movie_id
    """,
)

EXPORT_CATALOG_PAGES = build_statement(
    CATALOG,
    """
    SELECT total, page, 20 AS "limit",
           list(struct_pack(movie_id, title, genre_string) ORDER BY movie_id) AS movies
    FROM (SELECT *, count(*) OVER () AS total,
                 (row_number() OVER (ORDER BY movie_id) + 19) // 20 AS page FROM catalog)
    GROUP BY total, page
    """,
)

REFRESH_RECOMMENDATIONS = build_statement(
    VALID_RATINGS,
    EVENTS,
    "history AS (FROM valid UNION ALL BY NAME FROM events)",
    HYBRID_RECS_CTES,
    """
    SELECT user_id, rec_rank, movie_id, hybrid_score,
           user_id IN (SELECT user_id FROM events) AS refreshed
    FROM blended
    """,
)

SERVED_RECOMMENDATION_OUTCOMES = build_statement(
    VALID_RATINGS,
    EVENTS,
    WHOLE_HISTORY,
    MODELS,
    VALIDATED_REQUESTS,
    RECOMMEND_RESPONSES,
    """
    showings AS (
        SELECT request_id, rec_rank, user_id, a.movie_id, requested_at
        FROM recommend_answers a JOIN api_requests USING (request_id) WHERE status = 200),
    credits AS (
        SELECT request_id, rec_rank, rating FROM events JOIN showings USING (user_id, movie_id)
        WHERE requested_at < received_at
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC) = 1)
    """,
    """
    SELECT rec_rank, count(*) AS n_shown, count(best) AS n_rated,
           count(*) FILTER (best >= 3.5) AS n_liked, n_rated / n_shown AS rated_share,
           n_liked / n_shown AS liked_share
    FROM showings
    LEFT JOIN (SELECT request_id, rec_rank, max(rating) AS best FROM credits GROUP BY ALL)
        USING (request_id, rec_rank)
    GROUP BY rec_rank
    """,
)
