"""Streaming jobs that each run until all available warehouse data is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.tfidf import explode_buckets
from matinee.plans.models import content_model, load_saved_hybrid, saved_model
from matinee.runtime import new_folder
from matinee.sources.line_archive import restore_rating_files
from matinee.sources.warehouse import Warehouse
from matinee.streaming import feed, files, serving


def stream_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming rating files, quarantine invalid lines and return a per-file report."""
    landing_dir = new_folder(spark, "landing")
    restore_rating_files(Warehouse(spark, data_dir).table("rating_lines"), landing_dir)
    return files.ingest_arriving_files(spark, landing_dir, new_folder(spark, "stream"))


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating per user and movie, handling late and redelivered events."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    return feed.maintain_latest_ratings(
        warehouse.stream("rating_feed"), warehouse.ratings(), output_dir
    )


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's running rating count and mean, deduplicating redelivered events."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    return feed.maintain_movie_stats(warehouse.stream("rating_feed"), output_dir)


def stream_daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most-rated catalog movies per day, updating when late ratings arrive."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    return feed.maintain_daily_top_movies(
        warehouse.stream("rating_feed"), warehouse.catalog(), output_dir
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profiles updated by positive ratings from the feed."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    events = warehouse.stream("rating_feed")
    profiles = feed.maintain_profiles(
        events, warehouse.ratings(), content_model(warehouse), output_dir
    )
    return explode_buckets(profiles, "user_id").filter(F.col("weight") > 0)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's daily RMSE and cold-start rate, which indicate when to retrain."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    return feed.maintain_model_error(
        warehouse.stream("rating_feed"), saved_model(warehouse), output_dir
    )


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce exactly one response per recommendation or similar-movie request in the stream."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    return serving.serve_requests(
        warehouse.stream("api_requests"), load_saved_hybrid(warehouse), output_dir
    )
