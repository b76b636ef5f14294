"""DuckDB reference SQL for the baseline queries."""

from matinee.plans.shared_sql import (
    SPLIT,
    VALID_RATINGS,
    ranked,
    ranking_metrics_sql,
    build_statement,
)

BASELINE_RMSE = build_statement(
    VALID_RATINGS,
    SPLIT,
    """
    scored AS (
        SELECT *, (SELECT avg(rating) FROM train) AS global_mean
        FROM test
        JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
        JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL) USING (movie_id))
    """,
    " UNION ALL ".join(f"""
        SELECT '{predictor}' AS predictor, count(*) AS n_scored,
               sqrt(avg(pow(rating - {predictor}, 2))) AS rmse
        FROM scored
        """ for predictor in ("global_mean", "user_mean", "movie_mean")),
)

_UNSEEN_CANDIDATES = "FROM offers ANTI JOIN train USING (user_id, movie_id)"

POPULARITY_PRECISION_RECALL = build_statement(
    VALID_RATINGS,
    SPLIT,
    """
    offers AS (FROM (SELECT DISTINCT user_id FROM train),
                    (SELECT movie_id, count(*) AS n FROM train GROUP BY ALL))
    """,
    f"with_rated AS ({ranked('FROM offers', 'user_id', 'n', 10)})",
    f"unseen_only AS ({ranked(_UNSEEN_CANDIDATES, 'user_id', 'n', 10)})",
    " UNION ALL ".join(
        f"SELECT '{policy}' AS policy, * FROM ({ranking_metrics_sql(policy, 'train')})"
        for policy in ("with_rated", "unseen_only")
    ),
)
