"""Descriptive statistics for ratings, users, movies and genres."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import exploration, sketches
from matinee.sources.warehouse import Warehouse


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value, including out-of-range and null values."""
    return exploration.rating_distribution(Warehouse(spark, data_dir).table("ratings"))


def rating_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's rating distribution with the historical one to detect drift."""
    warehouse = Warehouse(spark, data_dir)
    return exploration.rating_drift(warehouse.ratings(), warehouse.feed_ratings())


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating, movie and like counts, and their mean rating."""
    return exploration.user_activity(Warehouse(spark, data_dir).ratings())


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median and maximum number of ratings per user."""
    return exploration.activity_summary(Warehouse(spark, data_dir).ratings())


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per user, with 40 equal-width bins."""
    return exploration.activity_histogram(Warehouse(spark, data_dir).ratings())


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics per rated movie, flagging movies missing from the catalog."""
    warehouse = Warehouse(spark, data_dir)
    return exploration.movie_stats(warehouse.ratings(), warehouse.catalog())


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-rated catalog movies."""
    warehouse = Warehouse(spark, data_dir)
    return exploration.most_rated(warehouse.ratings(), warehouse.catalog())


def movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre and catalog movie, for lookups by genre."""
    return exploration.movies_by_genre(Warehouse(spark, data_dir).catalog())


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog movies per genre, including genres with no movies."""
    return exploration.genre_movie_counts(Warehouse(spark, data_dir).catalog())


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics per genre, with its raters' overall mean as a baseline."""
    warehouse = Warehouse(spark, data_dir)
    return exploration.genre_rating_stats(warehouse.ratings(), warehouse.catalog())


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-rated movies in each genre."""
    warehouse = Warehouse(spark, data_dir)
    return exploration.most_rated_per_genre(warehouse.ratings(), warehouse.catalog())


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating per genre relative to their overall mean."""
    warehouse = Warehouse(spark, data_dir)
    return exploration.user_genre_affinity(warehouse.ratings(), warehouse.catalog())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and rated movies, overall and per genre."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.distinct_counts_by_genre(warehouse.ratings(), warehouse.catalog())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per user and per movie to show the long tail."""
    return sketches.activity_quantiles(Warehouse(spark, data_dir).ratings())
