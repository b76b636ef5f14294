"""Queries that ingest and merge raw files."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import ingest, merge
from matinee.operators.merge import get_latest_ratings
from matinee.runtime import new_folder
from matinee.sources.warehouse import Warehouse


def ingest_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rating files into a typed table, quarantining invalid records with a reason."""
    files = Warehouse(spark, data_dir).rating_files()
    return ingest.ingest_ratings(spark, files, new_folder(spark, "ingest"))


def ingest_catalog_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog file into a table with genre labels, quarantining invalid records."""
    files = Warehouse(spark, data_dir).catalog_files()
    return ingest.ingest_catalog(spark, files, new_folder(spark, "ingest"))


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with its genre flags converted to a label array and a display string."""
    return Warehouse(spark, data_dir).catalog()


def merge_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the latest per user and movie, with its merge action."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "merge")
    merge.get_ratings_table(spark, output_dir).replace(
        get_latest_ratings(warehouse.ratings())
    )
    return merge.merge_ratings(spark, warehouse.rating_files(), output_dir)


def merge_catalog_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming catalog file and return every movie with its merge action."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "merge")
    merge.get_catalog_table(spark, output_dir).replace(warehouse.catalog())
    return merge.merge_catalog(spark, warehouse.catalog_files(), output_dir).drop(
        "genres"
    )
