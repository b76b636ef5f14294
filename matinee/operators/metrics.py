"""Evaluate predictions and ranked lists against held-out ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY, is_liked
from matinee.functions.scores import harmonic_mean, rmse


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the count of non-null predictions and their RMSE."""
    return predictions.agg(
        F.count("prediction").alias("n_scored"), rmse().alias("rmse")
    )


def compare_predictors(
    predictions: DataFrame, prediction_cols: Sequence[str]
) -> DataFrame:
    """Return one row per prediction column, with its RMSE over the same input rows."""
    errors = predictions.agg(
        F.count("*").alias("n_scored"),
        *(rmse(name).alias(name) for name in prediction_cols),
    )
    per_predictor = errors.unpivot(
        ["n_scored"], list(prediction_cols), "predictor", "rmse"
    )
    return per_predictor.select("predictor", "n_scored", "rmse")


def relevant_pairs(test: DataFrame, liked_from: float = LIKE_THRESHOLD) -> DataFrame:
    """Return distinct ground-truth user-movie pairs. Metrics use these rows, not per-user sets."""
    return test.filter(is_liked(liked_from)).select(*USER_MOVIE_KEY).distinct()


def relevant_sets(relevant: DataFrame) -> DataFrame:
    """Collect relevant movies into a sorted array per user, for consumers that need that format."""
    return relevant.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        F.count("*").alias("n_relevant"),
    )


def per_user_ranking_metrics(
    lists: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute ranking metrics for each user with both a top-``k`` list and a relevant movie."""
    user_hits = (
        _with_hit(lists, relevant)
        .groupBy("user_id")
        .agg(
            F.count("hit").alias("hits"),
            F.min(F.when(F.col("hit"), F.col("rec_rank"))).alias("first_hit_rank"),
        )
    )
    return (
        _relevant_counts(relevant)
        .join(user_hits, "user_id")
        .select(
            "user_id",
            "n_relevant",
            "hits",
            *_precision_recall(F.lit(1), k),
            "first_hit_rank",
        )
    )


def ranking_metrics(
    lists: DataFrame, relevant: DataFrame, k: int, eval_users: DataFrame | None = None
) -> DataFrame:
    """Compute precision, recall and F1 at ``k``, micro-averaged over users with a relevant movie.

    By default, only users with a list are evaluated. If ``eval_users`` is given, those users are
    evaluated whether or not they have a list. Precision divides by ``k`` even for shorter lists.
    """
    single_variant = lists.withColumn("variant", F.lit(0))
    return compare_ranking_metrics(
        single_variant, "variant", [0], relevant, k, eval_users
    ).drop("variant")


def compare_ranking_metrics(
    lists: DataFrame,
    variant_col: str,
    variants: Sequence[object],
    relevant: DataFrame,
    k: int,
    eval_users: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`ranking_metrics` for each variant in ``variant_col``, over the same users."""
    hit_cols = {f"hits_{index}": value for index, value in enumerate(variants)}
    indicators = {
        name: (F.col(variant_col) == value).cast("long")
        for name, value in hit_cols.items()
    }
    flagged = lists.withColumns(indicators)
    if len(variants) > 1:
        # Variants mostly recommend the same movies, so pre-aggregate to join each pair only once.
        flagged = flagged.groupBy(*USER_MOVIE_KEY).agg(
            *(F.sum(name).alias(name) for name in hit_cols)
        )
    user_hits = (
        _with_hit(flagged, relevant)
        .groupBy("user_id")
        .agg(
            *(F.sum(F.when(F.col("hit"), F.col(name))).alias(name) for name in hit_cols)
        )
    )
    user_counts = _relevant_counts(relevant)
    if eval_users is None:
        user_counts = user_counts.join(user_hits, "user_id")
    else:
        eval_user_ids = eval_users.select("user_id").distinct()
        user_counts = user_counts.join(eval_user_ids, "user_id").join(
            user_hits, "user_id", "left"
        )
    variant_hits = (
        F.struct(F.lit(value).alias(variant_col), _total(name).alias("hits"))
        for name, value in hit_cols.items()
    )
    totals = user_counts.agg(
        F.count("*").alias("n_users"),
        _total("n_relevant").alias("n_relevant"),
        F.array(*variant_hits).alias("variants"),
    )
    f1 = harmonic_mean(F.col(f"precision_at_{k}"), F.col(f"recall_at_{k}"))
    return (
        totals.select("n_users", "n_relevant", F.inline("variants"))
        .select(
            variant_col,
            "n_users",
            "n_relevant",
            "hits",
            *_precision_recall(F.col("n_users"), k),
        )
        .withColumn("f1", f1)
    )


def movie_exposure(
    lists: DataFrame, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count recommendations and ratings for each movie in ``catalog`` or ``lists``."""
    exposure = lists.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        F.min("rec_rank").alias("best_rank"),
        F.avg("hybrid_score").alias("avg_hybrid_score"),
    )
    return (
        catalog.select("movie_id", F.lit(True).alias("in_catalog"))
        .join(exposure, "movie_id", "full")
        .join(
            ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings")),
            "movie_id",
            "left",
        )
        .fillna({"in_catalog": False, "n_lists": 0, "n_ratings": 0})
    )


def _with_hit(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    return lists.join(relevant.withColumn("hit", F.lit(True)), USER_MOVIE_KEY, "left")


def _relevant_counts(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("user_id").agg(F.count("*").alias("n_relevant"))


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _precision_recall(n_users: Column, k: int) -> list[Column]:
    return [
        F.try_divide("hits", n_users * k).alias(f"precision_at_{k}"),
        F.try_divide("hits", "n_relevant").alias(f"recall_at_{k}"),
    ]
