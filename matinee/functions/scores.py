"""Rounding, scaling and combining scores."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Scores are published and ranked with six decimals.
SCORE_SCALE = 1e6


def round_score(score: Column) -> Column:
    """Round a non-negative score half up, without the per-row decimal conversion of ``round``."""
    return F.floor(score * SCORE_SCALE + 0.5) / SCORE_SCALE


def min_max_scale(score: Column, window: WindowSpec) -> Column:
    """Scale scores to [0, 1] within the window. If all are equal, return a neutral 0.5."""
    min_score = F.min(score).over(window)
    max_score = F.max(score).over(window)
    return F.coalesce(
        F.try_divide(score - min_score, max_score - min_score), F.lit(0.5)
    )


def rmse(prediction_col: str = "prediction") -> Column:
    """Compute the root mean squared error over rows with a non-null prediction."""
    error = F.col("rating") - F.col(prediction_col)
    return F.sqrt(F.avg(error * error))


def harmonic_mean(left: Column, right: Column) -> Column:
    return F.when(left + right == 0, 0.0).otherwise(2 * left * right / (left + right))
