"""Preparation job that builds mean-centered train and test tables and a summary from raw files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.ingest import ingest_ratings_and_catalog
from matinee.operators.exploration import rating_summary
from matinee.operators.frames import combine_summaries
from matinee.operators.preparation import (
    Split,
    center_ratings,
    split_by_time,
    train_row_count,
)
from matinee.runtime import run_concurrently
from matinee.sources.tables import route_to_tables, write_table


@dataclass(frozen=True)
class PreparedData:
    ratings: DataFrame
    catalog: DataFrame
    split: Split
    summary: DataFrame


def run_preparation(
    spark: SparkSession, rating_files: str, catalog_files: str, output: str
) -> DataFrame:
    """Write ``ratings``, ``catalog``, ``train``, ``test`` and ``summary``; return the summary."""
    return prepare(spark, rating_files, catalog_files, output).summary


def prepare(
    spark: SparkSession, rating_files: str, catalog_files: str, output: str
) -> PreparedData:
    """Like :func:`run_preparation`, but return all the tables for downstream jobs."""
    ratings, catalog = ingest_ratings_and_catalog(
        spark, rating_files, catalog_files, output
    )
    split, summary = run_concurrently(
        spark,
        lambda: write_split(split_by_time(center_ratings(ratings)), output),
        lambda: write_table(summarize_dataset(ratings, catalog), output, "summary"),
    )
    return PreparedData(ratings, catalog, split, summary)


def write_split(split: Split, output: str) -> Split:
    """Write the tables ``train`` and ``test`` in one pass; return a split backed by them."""
    columns = split.train.columns
    tables = route_to_tables(
        split.rows, output, F.col("split_name"), train=columns, test=columns
    )
    return Split.of(*tables)


def summarize_dataset(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with the catalog size, split sizes and rating statistics.

    Split sizes are derived from per-user rating counts, which avoids a sort.
    """
    n_train = train_row_count("count")
    user_counts = ratings.groupBy("user_id").count()
    split_sizes = user_counts.agg(
        F.sum(n_train).alias("n_train"), F.sum(F.col("count") - n_train).alias("n_test")
    )
    n_movies = catalog.agg(F.count("*").alias("n_catalog_movies"))
    summary = combine_summaries(
        n_movies, split_sizes.fillna(0), rating_summary(ratings)
    )
    return summary.select("n_ratings", *summary.drop("n_ratings").columns)
