"""End-to-end batch jobs that run on the raw files archived in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import explore, prepare, study, train
from matinee.runtime import run_concurrently, new_folder
from matinee.sources.warehouse import Warehouse


def preprocess_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean-centered train and test tables from raw files and return a dataset summary."""
    return prepare.run_preparation(spark, *_resolve_paths(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chart data for ratings, users, movies and genres from raw files."""
    return explore.run_exploration(spark, *_resolve_paths(spark, data_dir))


def als_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ALS model on raw files, write its recommendations and return its test metrics."""
    rating_files = Warehouse(spark, data_dir).rating_files()
    return train.run_collaborative(spark, rating_files, new_folder(spark, "job")).drop(
        "f1"
    )


def content_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similar movies and per-user content-based recommendations from raw files."""
    return train.run_content(spark, *_resolve_paths(spark, data_dir))


def hybrid_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare raw files, train and evaluate both models, and return each user's hybrid top 10."""
    return train.run_hybrid(spark, *_resolve_paths(spark, data_dir))


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on exploration, all three recommenders, both sweeps and the final recommendations."""
    return study.run_study(spark, *_resolve_paths(spark, data_dir))


def _resolve_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "job")
    return (
        *run_concurrently(spark, warehouse.rating_files, warehouse.catalog_files),
        output_dir,
    )
