"""Ingestion jobs that load raw files into typed tables and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ratings import RATING_COLUMNS
from matinee.runtime import run_concurrently, materialize
from matinee.sources.catalog_files import accepted_movies, read_catalog_files
from matinee.sources.lines import QUARANTINE_COLUMNS, is_accepted, rejected_lines
from matinee.sources.rating_files import read_rating_files
from matinee.sources.tables import route_to_tables, write_tables


def ingest_ratings(spark: SparkSession, rating_files: str, output: str) -> DataFrame:
    """Write the tables ``ratings`` and ``rejected_rating_lines``; return the ratings."""
    ratings, _ = route_to_tables(
        read_rating_files(spark, rating_files),
        output,
        F.when(is_accepted(), "ratings").otherwise("rejected_rating_lines"),
        ratings=RATING_COLUMNS,
        rejected_rating_lines=QUARANTINE_COLUMNS,
    )
    return ratings


def ingest_catalog(spark: SparkSession, catalog_files: str, output: str) -> DataFrame:
    """Write the tables ``catalog`` and ``rejected_catalog_lines``; return the catalog."""
    lines = read_catalog_files(spark, catalog_files)
    parsed = materialize(
        lines.withColumn("raw_line", F.when(~is_accepted(), F.col("raw_line")))
    )
    catalog, _ = write_tables(
        output,
        catalog=accepted_movies(parsed),
        rejected_catalog_lines=rejected_lines(parsed),
    )
    return catalog


def ingest_ratings_and_catalog(
    spark: SparkSession, rating_files: str, catalog_files: str, output: str
) -> list[DataFrame]:
    """Ingest rating and catalog files concurrently; return the ratings and the catalog."""
    return run_concurrently(
        spark,
        lambda: ingest_ratings(spark, rating_files, output),
        lambda: ingest_catalog(spark, catalog_files, output),
    )
