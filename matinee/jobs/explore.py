"""Exploration job that computes chart statistics for ratings, users, movies and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.ingest import ingest_ratings_and_catalog
from matinee.operators import exploration
from matinee.operators.frames import unpivot_to_report, rows_to_report, union_all
from matinee.sources.tables import write_table


def run_exploration(
    spark: SparkSession, rating_files: str, catalog_files: str, output: str
) -> DataFrame:
    """Ingest raw rating and catalog files, then write and return ``exploration_report``."""
    ratings, catalog = ingest_ratings_and_catalog(
        spark, rating_files, catalog_files, output
    )
    return write_table(
        build_exploration_report(ratings, catalog), output, "exploration_report"
    )


def build_exploration_report(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a long-format report with one ``amount`` per ``section`` and ``label``."""
    rating_counts = ratings.groupBy("rating").count()
    rating_counts = rating_counts.groupBy(
        F.col("rating").cast("decimal(3, 2)").alias("stars")
    ).sum("count")
    activity = exploration.activity_summary(ratings).selectExpr(
        "mean_ratings AS mean", "median_ratings AS median", "max_ratings AS max"
    )
    histogram = exploration.activity_histogram(ratings)
    most_rated = exploration.most_rated(ratings, catalog)
    return union_all(
        [
            unpivot_to_report("size", ratings.selectExpr("count(*) AS ratings")),
            unpivot_to_report("size", catalog.selectExpr("count(*) AS movies")),
            rows_to_report("stars", rating_counts, "stars", "sum(count)"),
            unpivot_to_report("activity", activity).dropna(),
            rows_to_report("activity_bin", histogram, "bin_no", "n_users"),
            rows_to_report("most_rated", most_rated, "movie_id", "n_ratings"),
            rows_to_report(
                "genre", exploration.genre_movie_counts(catalog), "genre", "n_movies"
            ),
        ]
    )
