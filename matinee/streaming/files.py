"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.runtime import run_concurrently
from matinee.sources.lines import is_accepted, rejected_lines
from matinee.sources.rating_files import (
    accepted_ratings,
    stream_rating_files,
    with_original_file_names,
)
from matinee.sources.tables import Table
from matinee.streaming.runner import run_stream


def ingest_arriving_files(
    spark: SparkSession, rating_files: str, output: str, interval: str | None = None
) -> DataFrame:
    """Append to ``ratings`` and ``rejected_rating_lines``; return a report with a row per file."""
    parsed = stream_rating_files(spark, rating_files)
    ratings, quarantine, counts = (
        Table(spark, f"{output}/{name}")
        for name in ("ratings", "rejected_rating_lines", "line_counts")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines = with_original_file_names(batch_df, rating_files)
        run_concurrently(
            spark,
            lambda: ratings.append(accepted_ratings(lines), label),
            lambda: quarantine.append(rejected_lines(lines), label),
            lambda: counts.append(_count_lines_by_file(lines), label),
        )

    run_stream(parsed, ratings, process_batch, interval)
    # Re-aggregate the counts, since one file may span several micro-batches.
    return (
        counts.read_or_empty(_count_lines_by_file(parsed).schema)
        .groupBy("file_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_lines", "n_accepted", "n_rejected")
            ),
            F.min("min_rated_at").alias("min_rated_at"),
            F.max("max_rated_at").alias("max_rated_at"),
        )
    )


def _count_lines_by_file(lines: DataFrame) -> DataFrame:
    accepted_rated_at = F.when(is_accepted(), F.col("rated_at"))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_accepted()).alias("n_accepted"),
        F.count_if(~is_accepted()).alias("n_rejected"),
        F.min(accepted_rated_at).alias("min_rated_at"),
        F.max(accepted_rated_at).alias("max_rated_at"),
    )
