"""Column expressions for validating ratings and identifying likes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
USER_MOVIE_KEY = ["user_id", "movie_id"]
LIKE_THRESHOLD = 3.5


def is_valid_rating() -> Column:
    """Check that the rating is from 1 to 5. NaN fails, as Spark orders it above every number."""
    return F.col("rating").between(1, 5)


def is_valid() -> Column:
    """Check that all rating columns are non-null and the rating is in range."""
    all_not_null = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS)
    )
    return all_not_null & is_valid_rating()


def is_liked(like_threshold: float = LIKE_THRESHOLD) -> Column:
    return F.col("rating") >= like_threshold


def epoch_day(seconds_col: str) -> Column:
    """Convert epoch seconds to UTC days since 1970, exact for any 64-bit value."""
    return F.expr(f"{seconds_col} div 86400 - IF({seconds_col} % 86400 < 0, 1, 0)")
