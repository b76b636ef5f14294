"""Approximate aggregates from fixed-size sketches, where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.genres import NAMED_GENRES
from matinee.operators.exploration import ALL_GENRES, explode_by_genre
from matinee.operators.frames import create_literal_table, union_all

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

# 2^14 registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def distinct_counts_by_genre(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate distinct users and rated movies with HyperLogLog, overall and per genre."""
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(f"{entity}_id", _LOG_REGISTERS)).alias(
            f"approx_{entity}s"
        )
        for entity in ("user", "movie")
    ]
    counts = (
        explode_by_genre(ratings, catalog)
        .groupBy(F.col("genre").alias("segment"))
        .agg(F.count("*").alias("n_ratings"), *estimates)
    )
    segments = create_literal_table(
        ratings.sparkSession, segment=[ALL_GENRES, *NAMED_GENRES]
    )
    return segments.join(counts, "segment", "left").fillna(0)


def activity_quantiles(
    ratings: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of the number of ratings per user and per movie."""
    probabilities = F.lit([float(quantile) for quantile in quantiles])

    def compute_quantiles(entity: str) -> DataFrame:
        summary = (
            ratings.groupBy(f"{entity}_id")
            .count()
            .agg(
                probabilities.alias("quantile"),
                F.count("*").alias("n_entities"),
                F.percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
                    "values"
                ),
            )
        )
        return summary.select("*", F.posexplode("quantile")).select(
            F.lit(entity).alias("side"),
            F.col("col").alias("quantile"),
            "n_entities",
            F.get("values", "pos").alias("approx_ratings"),
        )

    return union_all(compute_quantiles(entity) for entity in ("user", "movie"))
