"""Content-based recommendation using the similarity of movie genres and title tokens."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY
from matinee.operators.blend import with_titles
from matinee.operators.profiles import compute_profile_sums, normalize_profiles
from matinee.operators.search import Audience, Cuts, Search, SearchFactory, exact_search
from matinee.operators.skew import (
    fits_broadcast,
    join_lookup_tables,
    ensure_parallelism,
)
from matinee.operators.tfidf import N_BUCKETS, BucketWeights, keyword_vectors
from matinee.recommenders.base import (
    DEFAULT_TOP_N,
    Recommender,
    QueryIds,
    all_seed_queries,
    as_items,
    as_recommendations,
    as_queries,
    as_seen,
    resolve_top_n,
)
from matinee.runtime import materialize
from matinee.sources.saved_models import ModelParts


class ContentRecommender(Recommender):
    """Ranks by cosine similarity of hashed TF-IDF vectors. Zero-score movies pad short lists."""

    def __init__(
        self,
        n_buckets: int = N_BUCKETS,
        liked_from: float = LIKE_THRESHOLD,
        search: SearchFactory = exact_search,
    ):
        self.n_buckets = n_buckets
        self.liked_from = liked_from
        self._prepare_search = search
        self._weights: BucketWeights | None = None
        self._vectors: DataFrame | None = None
        self._search: Search | None = None
        self._cuts: Cuts = {}

    @property
    def weights(self) -> BucketWeights:
        return self._fitted(self._weights)

    @property
    def vectors(self) -> DataFrame:
        """The content index: ``movie_id``, ``title`` and ``vector`` of every fitted movie."""
        return self._fitted(self._vectors)

    def fit(self, catalog: DataFrame) -> Self:
        """Index a catalog of unique ``movie_id`` with ``title`` and ``genre_string``."""
        catalog = ensure_parallelism(
            catalog.select("movie_id", "title", "genre_string"), "movie_id"
        )
        weights = BucketWeights.fit(catalog, self.n_buckets)
        return self._using(weights, materialize(weights.vectorise(catalog)))

    def similar_movies(
        self,
        n: int = DEFAULT_TOP_N,
        seeds: QueryIds = None,
        exclude_self: bool = True,
        titles: bool = True,
    ) -> DataFrame:
        """Return the ``n`` most similar movies for each seed movie.

        Unknown seeds are skipped if passed in a DataFrame, and raise ``ValueError`` otherwise.
        """
        queries = as_queries(self.vectors, "movie_id", n, seeds)
        if seeds is not None and not isinstance(seeds, DataFrame):
            known_ids = queries.select("query_id").toArrow()["query_id"].to_pylist()
            if unknown_ids := sorted(set(seeds).difference(known_ids)):
                raise ValueError(f"the content index has no movies {unknown_ids}")
        search = self.movie_search().serving(
            all_seed_queries(self.vectors, n), self._cuts
        )
        matches = search.search(queries, exclude_self=exclude_self)
        return self._lists(matches, "seed_movie_id", titles)

    def similar_to_each(self, requests: DataFrame) -> DataFrame:
        """Return similar movies for each ``movie_id`` in ``requests``, using its largest ``n``."""
        return self.similar_movies(seeds=requests)

    def neighbours_of(self, new_movies: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the ``n`` most similar indexed movies for each new movie, without refitting."""
        queries = as_queries(self.weights.vectorise(new_movies), "movie_id", n)
        search = self.movie_search().serving(
            all_seed_queries(self.vectors, n), self._cuts
        )
        return self._lists(search.search(queries), "new_movie_id", titles=True)

    def profiles(self, ratings: DataFrame) -> DataFrame:
        """Return the L2-normalised, rating-weighted sum of each user's liked movie vectors."""
        return normalize_profiles(
            compute_profile_sums(ratings, self.vectors, self.liked_from)
        )

    def recommend(
        self,
        ratings: DataFrame,
        n: int = DEFAULT_TOP_N,
        users: QueryIds = None,
        seen: DataFrame | None = None,
        profiles: DataFrame | None = None,
        titles: bool = True,
    ) -> DataFrame:
        """Return the ``n`` unseen movies most similar to each user's profile.

        Users with no liked movies get no recommendations. ``seen`` defaults to all user-movie
        pairs in ``ratings``, and ``profiles`` to the profiles built from ``ratings``.
        """
        users = resolve_top_n(ratings.sparkSession, users, "user_id", n)

        def filter_to_users(df: DataFrame) -> DataFrame:
            if users is None:
                return df
            # The result is read several times, so materialise it if the join needs a shuffle.
            filtered = join_lookup_tables(df, {"user_id": users}, "left_semi")
            return filtered if fits_broadcast(users) else materialize(filtered)

        if profiles is None:
            user_ratings = filter_to_users(ratings.select(*USER_MOVIE_KEY, "rating"))
            profiles = self.profiles(user_ratings)
            seen = (
                user_ratings
                if seen is None
                else filter_to_users(seen.select(*USER_MOVIE_KEY))
            )
        else:
            seen = filter_to_users(
                (ratings if seen is None else seen).select(*USER_MOVIE_KEY)
            )
        queries = as_queries(profiles, "user_id", n, users)
        all_users = Audience(
            f"users-{n}",
            ratings.withColumn("query_id", F.col("user_id").cast("long")),
            lambda df: as_queries(self.profiles(df), "user_id", n),
            as_seen(ratings),
        )
        matches = (
            self.movie_search()
            .serving(all_users, self._cuts)
            .search(queries, as_seen(seen))
        )
        return self._lists(matches, "user_id", titles)

    def movie_search(self) -> Search:
        """Return the search over the content index, building and caching it on first use."""
        if self._search is None:
            self._search = self._prepare_search(as_items(self.vectors))
        return self._search

    def to_parts(self) -> ModelParts:
        weights = self.weights.to_table(self.vectors.sparkSession)
        tables = {"bucket_weights": weights, "movie_vectors": self.vectors}
        return ModelParts(
            tables, {"liked_from": self.liked_from, "content_cuts": self._cuts}
        )

    @classmethod
    def from_parts(cls, parts: ModelParts, search: SearchFactory) -> Self:
        weights = BucketWeights.from_table(parts.tables["bucket_weights"])
        model = cls(len(weights.doc_freq), parts.settings["liked_from"], search)
        model._using(weights, parts.tables["movie_vectors"])
        model._cuts.update(parts.settings.get("content_cuts", {}))
        return model

    def _using(self, weights: BucketWeights, vectors: DataFrame) -> Self:
        self._weights, self._vectors, self._search, self._cuts = (
            weights,
            vectors,
            None,
            {},
        )
        return self

    def _lists(self, matches: DataFrame, query_col: str, titles: bool) -> DataFrame:
        recs = as_recommendations(matches, query_col, "content_score")
        return with_titles(recs, self.vectors) if titles else recs


def similar_by_keywords(catalog: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return up to ``n`` similar movies per seed, using the unhashed vocabulary.

    ``n_shared`` is the number of keywords that a movie shares with its seed.
    """
    vectors = materialize(keyword_vectors(catalog).select("movie_id", "vector"))
    search = exact_search(as_items(vectors))
    matches = search.search(as_queries(vectors, "movie_id", n), exclude_self=True)
    recs = as_recommendations(
        matches.filter("score > 0"), "seed_movie_id", "content_score"
    )
    keywords = {
        key: vectors.select(
            F.col("movie_id").alias(key), F.map_keys("vector").alias(f"of_{key}")
        )
        for key in ("movie_id", "seed_movie_id")
    }
    n_shared = F.size(F.array_intersect("of_movie_id", "of_seed_movie_id")).alias(
        "n_shared"
    )
    return join_lookup_tables(recs, keywords, costly=True, hashed=True).select(
        *recs.columns, n_shared
    )
