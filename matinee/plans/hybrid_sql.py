"""DuckDB reference SQL for the hybrid queries that use the saved model."""

from matinee.plans.shared_sql import (
    ALL_USER_REQUESTS,
    HYBRID_RECS_CTES,
    MODELS,
    SPLIT,
    VALID_RATINGS,
    WHOLE_HISTORY,
    als_recs_cte,
    hybrid_recs_ctes,
    content_recs_cte,
    ranking_metrics_sql,
    build_statement,
)

_SELECT_HYBRID_RECS = """
    SELECT user_id, rec_rank, movie_id, title, hybrid_score, als_score, content_score FROM blended
"""
_WEIGHTS = [0.1, 0.2, 0.4, 0.6, 0.8, 0.9]

HYBRID_CANDIDATE_POOL = build_statement(
    VALID_RATINGS, WHOLE_HISTORY, HYBRID_RECS_CTES, "SELECT * EXCLUDE n FROM pool"
)

HYBRID_RECOMMENDATIONS = build_statement(
    VALID_RATINGS, WHOLE_HISTORY, HYBRID_RECS_CTES, _SELECT_HYBRID_RECS
)

HYBRID_UNSEEN_RECOMMENDATIONS = build_statement(
    VALID_RATINGS,
    WHOLE_HISTORY,
    MODELS,
    als_recs_cte(30, unseen_only=True),
    content_recs_cte(30),
    ALL_USER_REQUESTS,
    hybrid_recs_ctes(),
    _SELECT_HYBRID_RECS,
)

RECOMMENDATION_EXPOSURE = build_statement(
    VALID_RATINGS,
    WHOLE_HISTORY,
    HYBRID_RECS_CTES,
    """
    SELECT movie_id, movie_id IN (SELECT movie_id FROM catalog) AS in_catalog,
           count(user_id) AS n_lists, min(rec_rank) AS best_rank,
           avg(hybrid_score) AS avg_hybrid_score,
           (SELECT count(*) FROM valid WHERE valid.movie_id = known.movie_id) AS n_ratings
    FROM (SELECT movie_id FROM catalog UNION SELECT movie_id FROM blended) known
    LEFT JOIN blended USING (movie_id) GROUP BY known.movie_id
    """,
)

SAVED_MODEL_WEIGHT_SWEEP = build_statement(
    VALID_RATINGS,
    SPLIT,
    "history AS (FROM train)",
    MODELS,
    als_recs_cte(30),
    content_recs_cte(30),
    ALL_USER_REQUESTS,
    hybrid_recs_ctes(str(_WEIGHTS)),
    " UNION ALL ".join(f"""
        SELECT {weight}::DOUBLE AS als_weight, * EXCLUDE f1
        FROM ({ranking_metrics_sql(f"blended WHERE als_weight = {weight}", "blended")})
        """ for weight in _WEIGHTS),
)

_RATING_PREDICTIONS = """
predictions AS (
    SELECT rating, list_dot_product(taste, appeal) AS als,
           (coalesce(stars, 0) + user_mean) / (coalesce(similarity, 0) + 1) AS content,
           0.6 * als + 0.4 * content AS hybrid
    FROM test JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, b.movie_id, sum(rating * a.weight * b.weight) AS stars,
                      sum(a.weight * b.weight) AS similarity
               FROM (FROM train JOIN catalog_vectors USING (movie_id)) a
               JOIN (FROM (SELECT DISTINCT user_id, movie_id FROM test)
                     JOIN catalog_vectors USING (movie_id)) b USING (user_id, bucket)
               GROUP BY ALL) USING (user_id, movie_id))"""
_RECS_CTE_BY_MODEL = {
    "als": "als_lists",
    "content": "content_lists",
    "hybrid": "blended",
}

SAVED_HYBRID_EVALUATION = build_statement(
    VALID_RATINGS,
    SPLIT,
    "history AS (FROM train)",
    HYBRID_RECS_CTES,
    _RATING_PREDICTIONS,
    " UNION ALL ".join(f"""
        SELECT '{model_name}' AS recommender, *
        FROM (SELECT count(*) AS n_scored, sqrt(avg(pow(rating - {model_name}, 2))) AS rmse
              FROM predictions),
             ({ranking_metrics_sql(f"{recs_cte} WHERE rec_rank <= 10", "blended")})
        """ for model_name, recs_cte in _RECS_CTE_BY_MODEL.items()),
)

EXPLAIN_RECOMMENDATIONS = build_statement(
    VALID_RATINGS,
    WHOLE_HISTORY,
    HYBRID_RECS_CTES,
    """
    contributions AS (
        SELECT user_id, b.movie_id, a.movie_id AS because_movie_id, a.title AS because_title,
               round(sum(rating::DOUBLE * a.weight * b.weight), 6) AS contribution
        FROM (FROM liked JOIN catalog_vectors USING (movie_id) JOIN catalog USING (movie_id)) a
        JOIN (FROM blended JOIN catalog_vectors USING (movie_id)) b USING (user_id, bucket)
        WHERE a.movie_id <> b.movie_id GROUP BY ALL),
    reasons AS (
        FROM contributions WHERE contribution > 0
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY contribution DESC, because_movie_id) = 1)
    """,
    """
    SELECT user_id, rec_rank, movie_id, because_movie_id, because_title, contribution
    FROM blended LEFT JOIN reasons USING (user_id, movie_id)
    """,
)
