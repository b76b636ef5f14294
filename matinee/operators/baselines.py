"""Baseline recommenders that need no training, used to benchmark trained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.operators.metrics import compare_predictors
from matinee.operators.preparation import Split, user_means
from matinee.operators.ranking import with_global_row_number, with_group_row_number
from matinee.operators.skew import join_lookup_tables
from matinee.runtime import materialize

POPULARITY_POLICIES = ("with_rated", "unseen_only")


def evaluate_mean_baselines(split: Split) -> DataFrame:
    """Compute RMSE of the global, user and movie means on test rows a factor model can score."""
    means = {
        "user_id": user_means(split.train),
        "movie_id": split.train.groupBy("movie_id").agg(
            F.avg("rating").alias("movie_mean")
        ),
    }
    global_mean = split.train.agg(F.avg("rating")).scalar()
    predictions = join_lookup_tables(split.test, means).withColumn(
        "global_mean", global_mean
    )
    return compare_predictors(predictions, ["global_mean", "user_mean", "movie_mean"])


def recommend_popular(ratings: DataFrame, n: int) -> DataFrame:
    """Recommend the ``n`` most-rated movies per user and ``policy`` (with or without rated movies).

    Avoids scanning the popularity ranking for each user. A user's i-th rated movie in rank order
    has ``place - i`` unrated movies above it, and each rated movie with fewer than j unrated movies
    above it shifts the user's j-th unrated movie down by one rank.
    """
    counts = ratings.groupBy("movie_id").count()
    popularity_ranks = materialize(
        with_global_row_number(counts, [F.desc("count"), "movie_id"]).selectExpr(
            "movie_id", "position place"
        )
    )
    rated_ranks = materialize(
        join_lookup_tables(
            ratings.select(*USER_MOVIE_KEY), {"movie_id": popularity_ranks}
        )
        .select("user_id", "place")
        .distinct()
    )
    unseen_ranks_sql = ", ".join(
        f"{j} + count_if(place - position < {j})" for j in range(1, n + 1)
    )
    recommended_ranks = (
        with_group_row_number(rated_ranks, "user_id", ["place"])
        .groupBy("user_id")
        .agg(
            F.expr(f"sequence(1L, {n}) AS with_rated"),
            F.expr(f"array({unseen_ranks_sql}) AS unseen_only"),
        )
        .unpivot(["user_id"], list(POPULARITY_POLICIES), "policy", "places")
        .select("policy", "user_id", F.posexplode("places").alias("index", "place"))
    )
    return join_lookup_tables(
        recommended_ranks, {"place": popularity_ranks}, costly=True
    ).selectExpr("policy", "user_id", "index + 1 AS rec_rank", "movie_id")
