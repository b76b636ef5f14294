"""Data quality checks on the ratings and the train/test split, to run before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    is_valid_rating,
    is_valid,
)
from matinee.operators.frames import create_literal_table, combine_summaries
from matinee.operators.preparation import Split, is_train
from matinee.operators.skew import aggregate_per_key, hot_keys, join_lookup_tables

COLD_START_CATEGORIES = ("warm", "cold_user", "cold_movie", "cold_both")


def audit_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the number of rows matching each check. ``ratings`` may contain invalid rows."""
    field_checks = ratings.agg(
        F.count("*").alias("total"),
        F.count_if(F.isnull("user_id")).alias("null_user"),
        F.count_if(F.isnull("movie_id")).alias("null_movie"),
        F.count_if(F.isnull("rating")).alias("null_rating"),
        F.count_if(F.isnull("rated_at")).alias("null_time"),
        F.count_if(~is_valid_rating()).alias("off_scale"),
        F.count_if(is_valid()).alias("valid"),
    )
    valid_ratings = ratings.filter(is_valid())
    duplicate_counts = (
        valid_ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"))
        .selectExpr(
            "sum(n_rows - n_distinct) AS exact_repeat", "sum(n_rows - 1) AS pair_repeat"
        )
    )
    unknown_movies = (
        valid_ratings.groupBy("movie_id").count().join(catalog, "movie_id", "left_anti")
    )
    single_rating_users = valid_ratings.groupBy("user_id").count().filter("count = 1")
    checks = combine_summaries(
        field_checks,
        duplicate_counts,
        unknown_movies.agg(F.sum("count").alias("unknown_movie")),
        single_rating_users.agg(F.count("*").alias("single_rating_user")),
    )
    return checks.unpivot([], checks.columns, "check_name", "n_rows").fillna(
        {"n_rows": 0}
    )


def find_leaked_pairs(split: Split) -> DataFrame:
    """Return the user-movie pairs that appear in both the training and test sets.

    ``n_same_time`` counts the train/test row combinations with the same timestamp. It is computed
    by multiplying counts, which avoids a join.
    """

    def count_by_pair(df: DataFrame) -> DataFrame:
        timestamp_counts = df.groupBy(*USER_MOVIE_KEY, "rated_at").agg(
            F.count_if(is_train()).alias("train"), F.count_if(~is_train()).alias("test")
        )
        return timestamp_counts.groupBy(*USER_MOVIE_KEY).agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.sum(F.col("train") * F.col("test")).alias("n_same_time"),
        )

    ratings = split.stored().rows
    counts = aggregate_per_key(
        ratings,
        "user_id",
        hot_keys(ratings, ["user_id"]),
        count_by_pair,
        ratings.count(),
    )
    return counts.filter("n_train > 0 AND n_test > 0")


def cold_start_report(split: Split) -> DataFrame:
    """Summarize test rows by whether their user and movie appear in the training set."""
    train_lookups = {
        key: split.train.select(key).distinct().withColumn(f"{key}_known", F.lit(True))
        for key in USER_MOVIE_KEY
    }
    category = (
        F.when(F.expr("user_id_known AND movie_id_known"), "warm")
        .when(F.col("movie_id_known"), "cold_user")
        .when(F.col("user_id_known"), "cold_movie")
        .otherwise("cold_both")
    )
    counts = (
        join_lookup_tables(split.test, train_lookups, "left")
        .groupBy(category.alias("category"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )
    n_test = split.test.agg(F.count("*")).scalar()
    return (
        create_literal_table(counts.sparkSession, category=COLD_START_CATEGORIES)
        .join(counts, "category", "left")
        .fillna(0)
        .withColumn("share", F.try_divide("n_rows", n_test))
    )
