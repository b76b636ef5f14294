"""Collaborative filtering that predicts ratings as the dot product of user and movie factors."""

from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY
from matinee.functions.vectors import dot, is_valid_vector, normalize_array
from matinee.operators.als import AlsSettings, Solution, training
from matinee.operators.frames import fingerprint, combine_summaries
from matinee.operators.metrics import compute_rmse, ranking_metrics, relevant_pairs
from matinee.operators.preparation import Split, center_ratings, user_means
from matinee.operators.search import Audience, Cuts, Search, SearchFactory, exact_search
from matinee.operators.skew import join_lookup_tables
from matinee.recommenders.base import (
    DEFAULT_TOP_N,
    Recommender,
    QueryIds,
    all_seed_queries,
    as_items,
    as_recommendations,
    as_queries,
    as_seen,
)
from matinee.runtime import materialize
from matinee.sources.saved_models import ModelParts
from matinee.sources.tables import Table


@dataclass(frozen=True)
class Factors:
    """Factor tables keyed by ``user_id`` and ``movie_id``; ``features`` is an array of doubles."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def of(cls, solution: Solution) -> "Factors":
        return cls(
            _rename_id_column(solution.users, "user_id"),
            _rename_id_column(solution.movies, "movie_id"),
        )

    def stacked(self) -> DataFrame:
        """Return the union of both factor tables, keyed by ``side`` and ``entity_id``."""
        users, movies = (
            df.withColumnRenamed(f"{side}_id", "entity_id").select(
                F.lit(side).alias("side"), "*"
            )
            for side, df in (("user", self.users), ("movie", self.movies))
        )
        return users.unionByName(movies)


class CollaborativeRecommender(Recommender):
    def __init__(
        self,
        settings: AlsSettings = AlsSettings(),
        search: SearchFactory = exact_search,
    ):
        self.settings = settings
        self._prepare_search = search
        self._factors: Factors | None = None
        self._search: Search | None = None
        self._cuts: Cuts = {}

    @property
    def factors(self) -> Factors:
        return self._fitted(self._factors)

    def fit(self, ratings: DataFrame, rating_col: str = "rating") -> Self:
        """Train on ``rating_col`` from randomly initialized factors.

        Expects valid rows. Repeated ratings are not deduplicated.
        """
        settings = self.settings
        with training(
            ratings, [settings.rank], settings.regularisation, rating_col
        ) as trainer:
            solution = trainer.iterate(
                trainer.random_start(settings.seed), settings.iterations
            )
        return self._using(Factors.of(solution))

    def adopt(self, users: DataFrame, movies: DataFrame, rank: int) -> Self:
        """Use pretrained factors, dropping vectors that do not have ``rank`` finite values."""
        self.settings = replace(self.settings, rank=rank)
        features = F.col("features").cast("array<double>")
        users, movies = (
            df.filter(is_valid_vector("features", rank)).select(
                F.col(key).cast("long"), features
            )
            for key, df in (("user_id", users), ("movie_id", movies))
        )
        return self._using(Factors(users, movies))

    def resume(self, ratings: DataFrame, iterations: int, checkpoint_dir: str) -> Self:
        """Warm-start training from the current movie factors, using only those movies' ratings.

        Checkpoints are stored in ``checkpoint_dir``, keyed by a fingerprint of the inputs.
        Repeating an interrupted call resumes from its checkpoint; different inputs start a new run.
        """
        self.settings = settings = replace(self.settings, iterations=iterations)
        ratings = ratings.select(*USER_MOVIE_KEY, "rating")
        train_ratings = self._of_known_movies(ratings)
        movies, completed_iterations = (
            self.factors.movies.selectExpr("movie_id AS id", "features"),
            0,
        )
        run_name = (
            f"{fingerprint(ratings, movies)}-{settings.regularisation}-{iterations}"
        )
        checkpoint = Table(ratings.sparkSession, f"{checkpoint_dir}/{run_name}")
        if checkpoint.exists():
            movies = checkpoint.read()
            completed_iterations = movies.agg(F.max("iteration")).first()[0] or 0

        def save_checkpoint(vectors: DataFrame, new_iterations: int) -> DataFrame:
            return checkpoint.replace(
                vectors.withColumn(
                    "iteration", F.lit(completed_iterations + new_iterations)
                )
            )

        with training(
            train_ratings, [settings.rank], settings.regularisation
        ) as trainer:
            solution = trainer.iterate(
                movies, iterations - completed_iterations, save_checkpoint
            )
        return self._using(Factors.of(solution))

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Fit factors for new users from their ratings and return only the new factors.

        Movie factors stay fixed. The model is updated in place to serve the new users.
        """
        factors = self.factors
        users, new_users = self._extended(
            ratings, factors.users, factors.movies, "user_id"
        )
        self._using(replace(factors, users=users))
        return new_users

    def fold_in_movies(self, ratings: DataFrame) -> DataFrame:
        """Fit factors for new movies with the user factors fixed. See :meth:`fold_in`."""
        factors = self.factors
        movies, new_movies = self._extended(
            ratings, factors.movies, factors.users, "movie_id"
        )
        self._using(replace(factors, movies=movies))
        return new_movies

    def predict(
        self, df: DataFrame, cold_start: Literal["drop", "keep"] = "drop"
    ) -> DataFrame:
        """Add the unclipped ``prediction`` for each row's user and movie.

        Rows with missing factors are dropped by default. With ``cold_start="keep"``, they get a
        null prediction and a ``coverage`` column indicates which factors are missing.
        """
        if cold_start not in ("drop", "keep"):
            raise ValueError(f"cold_start must be 'drop' or 'keep', not {cold_start!r}")
        factor_lookups = {
            "user_id": self.factors.users.selectExpr("user_id", "features AS taste"),
            "movie_id": self.factors.movies.selectExpr(
                "movie_id", "features AS appeal"
            ),
        }
        prediction = dot("taste", "appeal", self.settings.rank).alias("prediction")
        if cold_start == "drop":
            return join_lookup_tables(df, factor_lookups, hashed=True).select(
                *df.columns, prediction
            )
        coverage = (
            F.when(F.isnull("taste") & F.isnull("appeal"), "neither")
            .when(F.isnull("taste"), "no_user")
            .when(F.isnull("appeal"), "no_movie")
            .otherwise("scored")
        )
        joined = join_lookup_tables(df, factor_lookups, "left", hashed=True)
        return joined.select(*df.columns, prediction, coverage.alias("coverage"))

    def recommend(
        self,
        n: int = DEFAULT_TOP_N,
        users: QueryIds = None,
        seen: DataFrame | None = None,
        user_factors: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``n`` movies for each known user, excluding only the pairs in ``seen``.

        Predictions are rounded to six decimals for ranking and output. Pass ``user_factors`` to
        read these users' factors from a smaller table than the model's own.
        """
        vectors = self.factors.users if user_factors is None else user_factors
        all_user_queries = as_queries(
            self.factors.users, "user_id", n, vector="features"
        )
        search = self.movie_search().serving(
            Audience(f"users-{n}", all_user_queries), self._cuts
        )
        matches = search.search(
            as_queries(vectors, "user_id", n, users, "features"), as_seen(seen)
        )
        return as_recommendations(matches, "user_id", "als_score")

    def similar_movies(
        self, n: int = DEFAULT_TOP_N, seeds: QueryIds = None
    ) -> DataFrame:
        """Return each movie's ``n`` nearest neighbors, excluding the movie itself.

        Uses the cosine similarity of the movie factors, which reflects similar audiences.
        """
        unit_vectors = self.factors.movies.select(
            "movie_id", normalize_array("features").alias("vector")
        )
        seed_queries = all_seed_queries(unit_vectors, n)
        search = self._prepare_search(as_items(unit_vectors)).serving(
            seed_queries, self._cuts
        )
        matches = search.search(
            as_queries(unit_vectors, "movie_id", n, seeds), exclude_self=True
        )
        return as_recommendations(matches, "seed_movie_id", "cosine")

    def evaluate(
        self,
        test: DataFrame,
        k: int = DEFAULT_TOP_N,
        like_threshold: float = LIKE_THRESHOLD,
        lists: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row with the test RMSE and the precision, recall and F1 at ``k``.

        Pass ``lists`` to reuse a precomputed result of ``recommend(k)``.
        """
        relevant = relevant_pairs(test, like_threshold)
        lists = self.recommend(k, users=relevant) if lists is None else lists
        rmse_summary = compute_rmse(self.predict(test))
        return combine_summaries(rmse_summary, ranking_metrics(lists, relevant, k))

    def limited_to(self, catalog: DataFrame) -> Self:
        """Return a new recommender restricted to the movies in ``catalog``."""
        movies = self.factors.movies.join(catalog, "movie_id", "left_semi")
        model = type(self)(self.settings, self._prepare_search)
        return model._using(replace(self.factors, movies=movies))

    def movie_search(self) -> Search:
        """Return the vector search over the movie factors, built on first use and cached."""
        if self._search is None:
            self._search = self._prepare_search(
                as_items(self.factors.movies, "features")
            )
        return self._search

    def to_parts(self) -> ModelParts:
        tables = {
            "user_factors": self.factors.users,
            "movie_factors": self.factors.movies,
        }
        return ModelParts(
            tables, {"als": asdict(self.settings), "factor_cuts": self._cuts}
        )

    @classmethod
    def from_parts(cls, parts: ModelParts, search: SearchFactory) -> Self:
        factors = Factors(parts.tables["user_factors"], parts.tables["movie_factors"])
        model = cls(AlsSettings(**parts.settings["als"]), search)._using(factors)
        model._cuts.update(parts.settings.get("factor_cuts", {}))
        return model

    def _using(self, factors: Factors) -> Self:
        self._factors, self._search, self._cuts = factors, None, {}
        return self

    def _extended(
        self,
        ratings: DataFrame,
        target_factors: DataFrame,
        fixed_factors: DataFrame,
        key: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Fold in IDs missing from ``target_factors`` and return (all factors, new factors)."""
        (fixed_key,) = set(USER_MOVIE_KEY) - {key}
        existing_factors = target_factors.select(key, "features")
        cold_start_ratings = join_lookup_tables(
            ratings, {key: existing_factors}, "left_anti", costly=True
        )
        train_ratings = join_lookup_tables(
            cold_start_ratings,
            {fixed_key: fixed_factors.select(fixed_key)},
            "left_semi",
        )
        with training(
            train_ratings, [self.settings.rank], self.settings.regularisation
        ) as trainer:
            solve = trainer.solve_users if key == "user_id" else trainer.solve_movies
            new_factors = _rename_id_column(
                solve(fixed_factors.withColumnRenamed(fixed_key, "id")), key
            )
        return existing_factors.union(new_factors.drop("n_ratings")), new_factors

    def _of_known_movies(self, ratings: DataFrame) -> DataFrame:
        return join_lookup_tables(
            ratings, {"movie_id": self.factors.movies.select("movie_id")}, "left_semi"
        )


def predict_with_mean_centring(
    split: Split, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train on ratings mean-centered per user, and predict the test rows on the original scale.

    Movies absent from the training set fall back to the user's mean and are flagged ``cold_movie``.
    """
    means = materialize(user_means(split.train))
    centered_ratings = center_ratings(split.train, means)
    model = CollaborativeRecommender(settings).fit(centered_ratings, "rating_norm")
    test = materialize(
        join_lookup_tables(
            split.test.select(*USER_MOVIE_KEY, "rating"),
            {"user_id": means},
            hashed=True,
        )
    )
    return model.predict(test, "keep").selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "user_mean",
        "prediction IS NULL AS cold_movie",
        "user_mean + coalesce(prediction, 0D) AS prediction",
    )


def _rename_id_column(factors: DataFrame, key: str) -> DataFrame:
    return factors.selectExpr(f"id AS {key}", "n_ratings", "features")
