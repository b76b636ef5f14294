"""Change detection for upserting incoming batches into the stored ratings and catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import USER_MOVIE_KEY


def get_latest_ratings(ratings: DataFrame, tie_breaker: str = "rating") -> DataFrame:
    """Deduplicate to the latest row per user and movie. Ties go to the largest ``tie_breaker``."""
    other_cols = [
        name
        for name in ratings.columns
        if name not in (*USER_MOVIE_KEY, "rated_at", tie_breaker)
    ]
    latest = F.max(F.struct("rated_at", tie_breaker, *other_cols)).alias("latest")
    return (
        ratings.groupBy(*USER_MOVIE_KEY)
        .agg(latest)
        .select(*USER_MOVIE_KEY, "latest.*")
        .select(*ratings.columns)
    )


def diff_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming ratings and add their merge ``action``. Stale rows never overwrite."""
    old_values = existing.select(
        *USER_MOVIE_KEY, F.struct("rating", "rated_at").alias("old")
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("rated_at") < F.col("old.rated_at"), "kept")
        .when(F.struct("rating", "rated_at") == F.col("old"), "kept")
        .otherwise("updated")
    )
    joined = get_latest_ratings(incoming).join(old_values, USER_MOVIE_KEY, "left")
    return joined.select(*incoming.columns, action.alias("action"))


def diff_movies(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the merge ``action`` to incoming movies. Struct fields are compared null-safely."""
    attributes = F.struct("title", "release_date", "genre_string")
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(attributes == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    old_values = existing.select("movie_id", attributes.alias("old"))
    joined = incoming.join(old_values, "movie_id", "left")
    return joined.select(*incoming.columns, action.alias("action"))


def is_change() -> Column:
    return F.col("action").isin("inserted", "updated")
