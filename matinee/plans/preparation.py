"""Data quality checks, mean-centering and train/test splits for the rating history."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.prepare import summarize_dataset, write_split
from matinee.operators import metrics, quality
from matinee.operators.preparation import (
    Split,
    center_ratings,
    split_by_time,
    user_means,
)
from matinee.runtime import new_folder
from matinee.sources.warehouse import Warehouse


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations, duplicates and ratings of movies missing from the catalog."""
    warehouse = Warehouse(spark, data_dir)
    return quality.audit_ratings(warehouse.table("ratings"), warehouse.catalog())


def rating_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with dataset and split sizes, user and movie counts, and rating statistics."""
    warehouse = Warehouse(spark, data_dir)
    return summarize_dataset(warehouse.ratings(), warehouse.catalog())


def center_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each user's mean from their ratings to remove user bias."""
    return center_ratings(Warehouse(spark, data_dir).ratings())


def user_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the split used by the training jobs, holding out each user's oldest 20% of ratings."""
    split = split_by_time(Warehouse(spark, data_dir).ratings())
    return write_split(split, new_folder(spark, "split")).rows


def user_time_split_newest_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split that holds out each user's newest ratings, centered on their training mean."""
    split = split_by_time(
        Warehouse(spark, data_dir).ratings(), holdout="newest"
    ).stored()
    centered = center_ratings(split.rows, user_means(split.train))
    return write_split(Split(centered), new_folder(spark, "split")).rows.select(
        *centered.columns
    )


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-movie pairs that appear in both train and test because of repeated ratings."""
    return quality.find_leaked_pairs(
        split_by_time(Warehouse(spark, data_dir).ratings())
    )


def split_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test ratings ALS cannot score because the user or movie is not in the training set."""
    return quality.cold_start_report(
        split_by_time(Warehouse(spark, data_dir).ratings()).stored()
    )


def relevant_test_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked movies in the test set, the ground truth for ranking metrics."""
    test = split_by_time(Warehouse(spark, data_dir).ratings()).test
    return metrics.relevant_sets(metrics.relevant_pairs(test))
