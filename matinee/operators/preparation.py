"""Per-user mean centering and time-based train/test splitting of ratings."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.ranking import with_group_row_number
from matinee.operators.skew import join_lookup_tables
from matinee.runtime import materialize

TRAIN_RATIO = 0.8

Holdout = Literal["oldest", "newest"]


def is_train() -> Column:
    return F.col("split_name") == "train"


@dataclass(frozen=True)
class Split:
    """Ratings with a ``split_name`` of 'train' or 'test'."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(is_train()).drop("split_name")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~is_train()).drop("split_name")

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame) -> "Split":
        train = train.withColumn("split_name", F.lit("train"))
        return cls(train.unionByName(test.withColumn("split_name", F.lit("test"))))

    def stored(self) -> "Split":
        """Return a materialized copy of the split to avoid recomputing it on each read."""
        return Split(materialize(self.rows))


def split_by_time(
    ratings: DataFrame, train_ratio: float = TRAIN_RATIO, holdout: Holdout = "oldest"
) -> Split:
    """Assign ``floor(train_ratio * n)`` of each user's ``n`` rows to train and the rest to test.

    Timestamp ties are broken by movie ID and then rating, so the split is independent of input
    order. A user with a single rating appears only in the test set.
    """
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"train_ratio must lie from 0 to 1, not {train_ratio}")
    if holdout not in ("oldest", "newest"):
        raise ValueError(f"holdout must be 'oldest' or 'newest', not {holdout!r}")
    direction = F.desc if holdout == "oldest" else F.asc
    order = [direction(name) for name in ("rated_at", "movie_id", "rating")]
    in_train = F.col("position") <= train_row_count("group_size", train_ratio)
    split_name = F.when(in_train, "train").otherwise("test").alias("split_name")
    return Split(
        with_group_row_number(ratings, "user_id", order).select(
            *ratings.columns, split_name
        )
    )


def train_row_count(count_col: str, train_ratio: float = TRAIN_RATIO) -> Column:
    """Compute ``floor(train_ratio * count_col)``, treating the ratio as an exact decimal."""
    ratio = Fraction(str(train_ratio))
    # Use longs if the product cannot overflow, otherwise decimals. It is always below 10^37.
    type_suffix = "L" if ratio.denominator <= 10**6 else "BD"
    return F.expr(
        f"{count_col} * {ratio.numerator}{type_suffix} div {min(ratio.denominator, 10**37)}{type_suffix}"
    )


def user_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))


def center_ratings(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add ``rating_norm``: the rating minus the user's mean, or null for users not in ``means``.

    Pass means computed on the training set to avoid leaking test ratings.
    """
    means = user_means(ratings) if means is None else means
    centered = (F.col("rating") - F.col("user_mean")).alias("rating_norm")
    with_means = join_lookup_tables(ratings, {"user_id": means}, "left", hashed=True)
    return with_means.select(*ratings.columns, centered)
