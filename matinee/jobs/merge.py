"""Merge jobs that upsert batches of raw files into the ratings and catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.ratings import USER_MOVIE_KEY
from matinee.jobs.ingest import ingest_catalog, ingest_ratings
from matinee.operators.merge import diff_movies, diff_ratings, is_change
from matinee.sources.tables import KeyedTable, write_table


def get_ratings_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/current_ratings", USER_MOVIE_KEY)


def get_catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/current_catalog", ["movie_id"])


def merge_ratings(spark: SparkSession, rating_files: str, output: str) -> DataFrame:
    """Upsert files into ``current_ratings``; return that table with each row's ``action``."""
    table = get_ratings_table(spark, output)
    incoming = ingest_ratings(spark, rating_files, f"{output}/last_delivery")
    diff = diff_ratings(table.read_or_empty(incoming.schema), incoming)
    return _upsert_changes(
        write_table(diff, f"{output}/last_delivery", "rating_actions"), table
    )


def merge_catalog(spark: SparkSession, catalog_files: str, output: str) -> DataFrame:
    """Upsert files into ``current_catalog``; return that table with each row's ``action``."""
    table = get_catalog_table(spark, output)
    incoming = ingest_catalog(spark, catalog_files, f"{output}/last_delivery")
    diff = diff_movies(table.read_or_empty(incoming.schema), incoming)
    return _upsert_changes(
        write_table(diff, f"{output}/last_delivery", "movie_actions"), table
    )


def _upsert_changes(diff: DataFrame, table: KeyedTable) -> DataFrame:
    table.upsert(diff.filter(is_change()).drop("action"))
    actions = diff.select(*table.key, "action")
    return table.read().join(actions, table.key, "left").fillna({"action": "kept"})
