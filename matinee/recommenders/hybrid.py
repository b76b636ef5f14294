"""Hybrid recommendation: rescale collaborative and content scores per user and blend them."""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY, is_liked
from matinee.operators.blend import blend, pool_candidates, with_titles
from matinee.operators.metrics import compare_predictors
from matinee.operators.profiles import predict_by_content, explain_recommendations
from matinee.operators.search import SearchFactory
from matinee.operators.skew import join_lookup_tables
from matinee.recommenders.base import (
    DEFAULT_TOP_N,
    Recommender,
    QueryIds,
    resolve_top_n,
)
from matinee.recommenders.collaborative import CollaborativeRecommender
from matinee.recommenders.content import ContentRecommender
from matinee.recommenders.tuning import compare_recommenders
from matinee.runtime import run_concurrently, materialize
from matinee.sources.buckets import Buckets, prune_buckets
from matinee.sources.saved_models import ModelParts

ALS_WEIGHT = 0.6
# Each model generates this many candidates per requested recommendation.
CANDIDATE_MULTIPLIER = 3


class _UserTables(NamedTuple):
    """Precomputed inputs for candidate generation. ``None`` falls back to the model's default."""

    factors: DataFrame | None = None
    profiles: DataFrame | None = None
    seen: DataFrame | None = None


class HybridRecommender(Recommender):
    """Blends collaborative and content-based recommendations.

    ``history`` holds the ratings used to derive user profiles and seen movies.
    """

    def __init__(
        self,
        collaborative: CollaborativeRecommender | None = None,
        content: ContentRecommender | None = None,
        history: DataFrame | None = None,
        als_weight: float = ALS_WEIGHT,
    ):
        if not 0 <= als_weight <= 1:
            raise ValueError(f"als_weight must lie from 0 to 1, not {als_weight}")
        self.collaborative = collaborative or CollaborativeRecommender()
        self.content = content or ContentRecommender()
        self.als_weight = als_weight
        self._history = history
        self._stored, self._buckets = _UserTables(), None

    @property
    def history(self) -> DataFrame:
        return self._fitted(self._history).select("user_id", "movie_id", "rating")

    def fit(self, train: DataFrame, history: DataFrame, catalog: DataFrame) -> Self:
        """Fit both models. To evaluate on held-out rows, pass ``train`` as the history too."""
        run_concurrently(
            train.sparkSession,
            lambda: self.collaborative.fit(train),
            lambda: self.content.fit(catalog),
        )
        self._history, self._stored, self._buckets = history, _UserTables(), None
        return self

    def with_history(self, history: DataFrame) -> Self:
        """Return a recommender with the same fitted models and a different rating history."""
        return type(self)(self.collaborative, self.content, history, self.als_weight)

    def warm_up(self) -> Self:
        """Precompute searches and bucketed tables, so a request reads only its users' buckets."""
        history = self.history
        buckets = Buckets.sized_for(self.history, ["user_id"])
        seen = history.select(*USER_MOVIE_KEY).distinct()
        tables = (
            self.collaborative.factors.users,
            self.content.profiles(history),
            seen,
        )
        steps = (partial(materialize, buckets.arrange(table)) for table in tables)
        self._stored = _UserTables(*run_concurrently(history.sparkSession, *steps))
        self._buckets = buckets
        self.collaborative.movie_search()
        self.content.movie_search()
        return self

    def candidate_pool(
        self, n: int = DEFAULT_TOP_N, users: QueryIds = None, unseen_only: bool = False
    ) -> DataFrame:
        """Return scaled candidates for top-``n`` recommendations, reusable across blend weights.

        Collaborative candidates may be rated already or missing from the catalog, unless
        ``unseen_only`` is set. Content candidates are always unseen and in the catalog.
        """
        users = resolve_top_n(self.history.sparkSession, users, "user_id", n)
        users = None if users is None else materialize(users.select("user_id"))
        n_candidates = n * CANDIDATE_MULTIPLIER
        n_rows = min(n_candidates, self._n_movies()) * self._n_lists(users)
        return pool_candidates(
            *self._candidates(users, n_candidates, unseen_only), n_rows=n_rows
        )

    def recommend(
        self,
        n: int = DEFAULT_TOP_N,
        users: QueryIds = None,
        unseen_only: bool = False,
        titles: bool = True,
    ) -> DataFrame:
        """Return the top ``n`` movies by blended score for each user known to either model.

        To vary ``n`` per request, use :meth:`recommend_each`.
        """
        return self.lists_from(self.candidate_pool(n, users, unseen_only), n, titles)

    def lists_from(
        self, pool: DataFrame, n: int = DEFAULT_TOP_N, titles: bool = True
    ) -> DataFrame:
        """Blend an existing :meth:`candidate_pool` into top-``n`` recommendations."""
        recs = blend(pool, self.als_weight, n)
        return with_titles(recs, self.content.vectors) if titles else recs

    def explain(self, n: int = DEFAULT_TOP_N, users: QueryIds = None) -> DataFrame:
        """Pair each recommendation with the liked movie, if any, that most raises its content score."""
        recs = self.recommend(n, users, titles=False).select(
            "user_id", "rec_rank", "movie_id"
        )
        vectors = self.content.vectors
        like_threshold = self.content.liked_from
        return explain_recommendations(
            materialize(recs), self.history, vectors, like_threshold
        )

    def recommend_each(self, requests: DataFrame) -> DataFrame:
        """Return recommendations for each distinct (``user_id``, ``n``) request.

        Scores depend on ``n``, since the candidate pool does. Candidates are retrieved once per
        user, for their largest ``n``, and truncated for smaller requests.
        """
        requests, group_cols = materialize(requests), ["user_id", "n"]
        n_candidates = F.col("n") * CANDIDATE_MULTIPLIER
        als, content = (
            candidates.join(requests, "user_id").filter(
                F.col("rec_rank") <= n_candidates
            )
            for candidates in self._candidates(requests.withColumn("n", n_candidates))
        )
        n_rows = 2 * (
            requests.agg(F.sum(F.least(n_candidates, F.lit(self._n_movies())))).first()[
                0
            ]
            or 0
        )
        recs = blend(
            pool_candidates(als, content, group_cols, n_rows),
            self.als_weight,
            F.col("n"),
            group_cols,
        )
        return with_titles(recs, self.content.vectors)

    def similar_movies(
        self, n: int = DEFAULT_TOP_N, seeds: QueryIds = None
    ) -> DataFrame:
        return self.content.similar_movies(n, seeds)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``als``, ``content`` and ``hybrid`` predicted ratings to rows both models can score."""
        content_lookup = {
            tuple(USER_MOVIE_KEY): predict_by_content(
                df, self.history, self.content.vectors
            )
        }
        predictions = join_lookup_tables(
            self.collaborative.predict(df), content_lookup, costly=True
        )
        als = F.col("prediction")
        content = F.col("content_prediction")
        hybrid = self.als_weight * als + (1 - self.als_weight) * content
        return predictions.select(
            *df.columns,
            als.alias("als"),
            content.alias("content"),
            hybrid.alias("hybrid"),
        )

    def rating_errors(self, test: DataFrame) -> DataFrame:
        """Compute the RMSE of the ALS, content and hybrid predictions on the same test rows."""
        return compare_predictors(self.predict(test), ["als", "content", "hybrid"])

    def evaluate(
        self,
        test: DataFrame,
        k: int = DEFAULT_TOP_N,
        liked_from: float = LIKE_THRESHOLD,
    ) -> DataFrame:
        """Compute RMSE, precision@k, recall@k and F1@k for each model and for their blend."""
        errors = self.rating_errors(test).withColumnRenamed("predictor", "recommender")
        pool = self.candidate_pool(
            k, users=test.filter(is_liked(liked_from)).select("user_id")
        )
        metrics = compare_recommenders(
            pool, self.als_weight, test, k=k, liked_from=liked_from
        )
        return errors.join(metrics, "recommender")

    def to_parts(self) -> ModelParts:
        hybrid_parts = ModelParts(
            {"history": self.history}, {"als_weight": self.als_weight}
        )
        return self.collaborative.to_parts() | self.content.to_parts() | hybrid_parts

    @classmethod
    def from_parts(cls, parts: ModelParts, search: SearchFactory) -> Self:
        return cls(
            CollaborativeRecommender.from_parts(parts, search),
            ContentRecommender.from_parts(parts, search),
            parts.tables["history"],
            parts.settings["als_weight"],
        )

    def _n_movies(self) -> int:
        """Return the larger of the models' movie counts, an upper bound on candidate list length."""
        return max(
            self.content.vectors.count(), self.collaborative.factors.movies.count()
        )

    def _n_lists(self, users: DataFrame | None) -> int:
        """Estimate the number of candidate lists across both models, without running a search."""
        if users is not None:
            return 2 * users.count()
        n_history_users = self.history.agg(F.approx_count_distinct("user_id")).first()[
            0
        ]
        return n_history_users + self.collaborative.factors.users.count()

    def _candidates(
        self,
        users: DataFrame | None,
        n_candidates: int = DEFAULT_TOP_N,
        unseen_only: bool = False,
    ) -> list[DataFrame]:
        """Generate candidates from both models. A per-user ``n`` overrides ``n_candidates``."""
        user_tables = self._stored
        if self._buckets is not None and users is not None:
            bucket_ids = self._buckets.holding(users)
            user_tables = _UserTables(
                *(prune_buckets(table, bucket_ids) for table in user_tables)
            )
        seen = self.history if user_tables.seen is None else user_tables.seen
        collaborative, excluded = self.collaborative, None
        if unseen_only:
            collaborative, excluded = (
                collaborative.limited_to(self.content.vectors),
                seen,
            )
        return run_concurrently(
            self.history.sparkSession,
            lambda: collaborative.recommend(
                n_candidates, users, excluded, user_tables.factors
            ),
            lambda: self.content.recommend(
                self.history,
                n_candidates,
                users,
                user_tables.seen,
                user_tables.profiles,
                titles=False,
            ),
        )
