"""Model persistence and search query helpers shared by the recommenders."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.frames import create_literal_table
from matinee.operators.search import Audience, SearchFactory, exact_search
from matinee.sources.saved_models import ModelParts

DEFAULT_TOP_N = 10

# IDs to recommend for: None for all, a sequence, or a DataFrame with an optional per-ID ``n``.
QueryIds = DataFrame | Sequence[int] | None

State = TypeVar("State")


class NotFittedError(RuntimeError):
    """Raised when a recommender is used before it is fitted or loaded."""


class Recommender(ABC):
    def save(self, model_dir: str) -> None:
        """Save all state needed for recommendations, overwriting any previous save.

        Cutoffs already calibrated by approximate searches are included to avoid recomputing them.
        """
        self.to_parts().save(model_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, search: SearchFactory = exact_search
    ) -> Self:
        """Load a model without refitting. Either component of a hybrid can be loaded on its own."""
        parts = ModelParts.load(spark, model_dir)
        try:
            return cls.from_parts(parts, search)
        except KeyError as missing_key:
            raise ValueError(
                f"{model_dir} holds no {cls.__name__}: it lacks {missing_key}"
            ) from None

    @abstractmethod
    def to_parts(self) -> ModelParts: ...

    @classmethod
    @abstractmethod
    def from_parts(cls, parts: ModelParts, search: SearchFactory) -> Self: ...

    def _fitted(self, state: State | None) -> State:
        if state is None:
            raise NotFittedError(f"fit or load the {type(self).__name__} first")
        return state


def resolve_top_n(
    spark: SparkSession, query_ids: QueryIds, key: str, n: int
) -> DataFrame | None:
    """Return one row per query ID with its largest requested ``n``, or None for all IDs."""
    if n < 1:
        raise ValueError(f"a list needs a length of at least 1, not {n}")
    if query_ids is None:
        return None
    if not isinstance(query_ids, DataFrame):
        query_ids = create_literal_table(
            spark, **{key: pa.array(query_ids, pa.int64())}
        )
    requested_n = F.col("n") if "n" in query_ids.columns else F.lit(n)
    return (
        query_ids.groupBy(key)
        .agg(F.max(requested_n).cast("int").alias("n"))
        .filter("n > 0")
    )


def as_items(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    return vectors.selectExpr("movie_id AS item_id", f"{vector} AS vector")


def as_queries(
    vectors: DataFrame,
    key: str,
    n: int,
    query_ids: QueryIds = None,
    vector: str = "vector",
) -> DataFrame:
    top_n_by_id = resolve_top_n(vectors.sparkSession, query_ids, key, n)
    queries = (
        vectors.withColumn("n", F.lit(n))
        if top_n_by_id is None
        else vectors.join(top_n_by_id, key)
    )
    return queries.selectExpr(
        f"bigint({key}) AS query_id", f"{vector} AS vector", "n AS k"
    )


def all_seed_queries(vectors: DataFrame, n: int) -> Audience:
    return Audience(f"seeds-{n}", as_queries(vectors, "movie_id", n), exclude_self=True)


def as_seen(pairs: DataFrame | None) -> DataFrame | None:
    if pairs is None:
        return None
    return pairs.selectExpr(
        "bigint(user_id) AS query_id", "bigint(movie_id) AS item_id"
    )


def as_recommendations(matches: DataFrame, query_col: str, score_col: str) -> DataFrame:
    return matches.selectExpr(
        f"query_id AS {query_col}",
        "rank AS rec_rank",
        "item_id AS movie_id",
        f"score AS {score_col}",
    )
