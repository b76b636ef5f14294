"""Statistics on ratings, users, movies and genres.

Statistics are aggregated before joining or ranking to limit skew: a very active user or a very
popular movie contributes only one row per task to a shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.genres import GENRES, NAMED_GENRES, known_genres
from matinee.functions.ratings import is_liked
from matinee.operators.frames import create_literal_table, union_all
from matinee.operators.ranking import global_top_n, top_within
from matinee.operators.skew import join_lookup_tables
from matinee.runtime import materialize

CHART_LENGTH = 20
ACTIVITY_BINS = 40
ALL_GENRES = "all"
_BUCKETS_PER_STAR = 64


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Return one row of dataset counts and rating summary statistics."""
    rating = F.col("rating").cast("double")
    return ratings.agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_rated_movies"),
        F.avg(rating).alias("mean_rating"),
        F.stddev_samp(rating).alias("stddev_rating"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count and share per rating, sorted by rating. NaN and infinities count as null."""
    finite_rating = F.when(F.abs("rating") < float("inf"), F.col("rating"))
    counts = ratings.groupBy(finite_rating.alias("rating")).agg(
        F.count("*").alias("n_ratings")
    )
    share = F.col("n_ratings") / ratings.agg(F.count("*")).scalar()
    return counts.withColumn("share", share).orderBy("rating")


def rating_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each source's count and cumulative share per valid rating value, ranked ascending.

    There may be millions of distinct values, so running totals are computed within narrow rating
    buckets. Only the few hundred bucket totals are processed in a single partition.
    """
    sources = {"history": history, "feed": feed}
    combined = union_all(
        df.select("rating", F.lit(1).alias(source)) for source, df in sources.items()
    )
    counts = materialize(
        combined.groupBy("rating")
        .agg(*(F.count(name).alias(f"n_{name}") for name in sources))
        .withColumns(
            {"n_values": F.lit(1), "band": F.floor(F.col("rating") * _BUCKETS_PER_STAR)}
        )
    )
    count_cols = ["n_values", "n_history", "n_feed"]
    preceding_window = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bucket_totals = counts.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = bucket_totals.select(
        "band",
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_below")
            for name in count_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_total")
            for name in count_cols
        ),
    )
    bucket_window = Window.partitionBy("band").orderBy("rating")
    running_totals = {
        name: F.col(f"{name}_below") + F.sum(name).over(bucket_window)
        for name in count_cols
    }
    shares = (
        F.try_divide(running_totals[f"n_{name}"], f"n_{name}_total").alias(
            f"{name}_cumulative"
        )
        for name in sources
    )
    rank = running_totals["n_values"].cast("int").alias("place")
    with_offsets = counts.join(F.broadcast(offsets.fillna(0)), "band")
    return with_offsets.select(rank, "rating", "n_history", "n_feed", *shares)


def user_activity(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_if(is_liked()).alias("n_liked"),
        F.avg("rating").alias("mean_rating"),
    )


def activity_summary(ratings: DataFrame) -> DataFrame:
    """Return the mean, exact median and maximum number of ratings per user.

    The median's aggregation buffer stores each distinct count once, and ``n`` ratings produce at
    most ``sqrt(2n)`` distinct counts.
    """
    return _ratings_per_user(ratings).agg(
        F.count("*").alias("n_users"),
        F.avg("n").alias("mean_ratings"),
        F.median("n").alias("median_ratings"),
        F.max("n").alias("max_ratings"),
    )


def activity_histogram(ratings: DataFrame, bins: int = ACTIVITY_BINS) -> DataFrame:
    """Build an equal-width histogram of ratings per user. Boundary values go in the upper bin.

    Bins are assigned with integer arithmetic. Counts are doubled to keep the bounds integral,
    because a zero-width range is padded by 0.5 on each side.
    """
    counts = _ratings_per_user(ratings)
    padding = "IF(min(n) = max(n), 1, 0)"
    doubled_range = counts.selectExpr(
        f"2 * min(n) - {padding} AS low", f"2 * (max(n) - min(n) + {padding}) AS width"
    )
    bin_no = F.expr(
        f"int(least({bins}, {bins} * (2 * n - span.low) div span.width + 1))"
    )
    bin_counts = (
        counts.withColumn("span", doubled_range.select(F.struct("*")).scalar())
        .groupBy(bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n_users"))
    )
    return (
        doubled_range.filter("low IS NOT NULL")
        .withColumn("bin_no", F.expr(f"explode(sequence(1, {bins}))"))
        .join(bin_counts, "bin_no", "left")
        .selectExpr(
            "bin_no",
            f"(low + (bin_no - 1) * width / {bins}) / 2 AS lower_edge",
            f"(low + bin_no * width / {bins}) / 2 AS upper_edge",
            "coalesce(n_users, 0) AS n_users",
        )
    )


def movie_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return statistics for each rated movie, including movies missing from the catalog."""
    stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )
    catalog_movies = catalog.select(
        "movie_id", "title", F.lit(True).alias("in_catalog")
    )
    return catalog_movies.join(stats, "movie_id", "right").fillna({"in_catalog": False})


def most_rated(
    ratings: DataFrame, catalog: DataFrame, n: int = CHART_LENGTH
) -> DataFrame:
    rated_movies = catalog.select("movie_id", "title").join(
        _movie_popularity(ratings), "movie_id"
    )
    return global_top_n(
        rated_movies, F.struct(-F.col("n_ratings"), "movie_id"), n, "place"
    )


def most_rated_per_genre(
    ratings: DataFrame, catalog: DataFrame, n: int = CHART_LENGTH
) -> DataFrame:
    rated_movies = catalog.join(_movie_popularity(ratings), "movie_id")
    movie_genres = rated_movies.withColumn("genre", F.explode(known_genres()))
    top_movies = top_within(
        movie_genres, ["genre"], [F.desc("n_ratings"), "movie_id"], n, "place"
    )
    return top_movies.select(
        "genre", "place", "movie_id", "title", "n_ratings", "avg_rating"
    )


def movies_in_genre(catalog: DataFrame, genre: str) -> DataFrame:
    if genre not in GENRES:
        raise ValueError(f"{genre!r} is not one of the genres {GENRES}")
    return catalog.filter(F.array_contains("genres", genre))


def movies_by_genre(catalog: DataFrame, genre: str | None = None) -> DataFrame:
    """Return one row per movie and named genre, or only the movies in ``genre`` if given."""
    if genre is None:
        movie_genres = catalog.withColumn("genre", F.explode(known_genres()))
    else:
        movie_genres = movies_in_genre(catalog, genre).withColumn("genre", F.lit(genre))
    return movie_genres.select("genre", "movie_id", "title", "genre_string")


def genre_movie_counts(catalog: DataFrame) -> DataFrame:
    """Count movies per genre, ranked by ascending count and including genres with no movies."""
    counts = catalog.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    genres = (
        create_literal_table(
            catalog.sparkSession, genre=NAMED_GENRES, flag=range(len(NAMED_GENRES))
        )
        .join(counts, "genre", "left")
        .withColumn("n_movies", F.coalesce("count", F.lit(0)))
    )
    ranked = global_top_n(
        genres, F.struct("n_movies", "flag"), len(NAMED_GENRES), "place"
    )
    return ranked.select("genre", "n_movies", "place")


def genre_rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize users and ratings per genre. ``avg_user_mean`` is the raters' baseline rating."""
    n_ratings = F.sum("n_ratings")
    stats = (
        _user_genre_totals(ratings, catalog)
        .groupBy("genre")
        .agg(
            n_ratings.alias("n_ratings"),
            F.count("*").alias("n_users"),
            (F.sum("total") / n_ratings).alias("avg_rating"),
            (F.sum("n_liked") / n_ratings).alias("liked_share"),
            (F.sum(F.col("user_mean") * F.col("n_ratings")) / n_ratings).alias(
                "avg_user_mean"
            ),
        )
    )
    genres = create_literal_table(ratings.sparkSession, genre=NAMED_GENRES)
    return genres.join(stats, "genre", "left").fillna({"n_ratings": 0, "n_users": 0})


def user_genre_affinity(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each user's mean rating per rated genre minus their overall mean rating."""
    return _user_genre_totals(ratings, catalog).selectExpr(
        "user_id",
        "genre",
        "n_ratings",
        "total / n_ratings AS genre_mean",
        "user_mean",
        "total / n_ratings - user_mean AS affinity",
    )


def explode_by_genre(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode each rating into one row per movie genre, plus one row with ``genre`` 'all'."""
    genres = catalog.select("movie_id", known_genres().alias("genres"))
    segments = F.array_append(F.coalesce("genres", F.array()), ALL_GENRES)
    return join_lookup_tables(ratings, {"movie_id": genres}, "left").select(
        *ratings.columns, F.explode(segments).alias("genre")
    )


def _user_genre_totals(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each user's genre and overall totals in one pass, with at most 19 rows per window."""
    totals = (
        explode_by_genre(ratings, catalog)
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(is_liked()).alias("n_liked"),
            F.sum("rating").alias("total"),
        )
    )
    is_overall = F.col("genre") == ALL_GENRES
    user_mean = F.max(F.when(is_overall, F.col("total") / F.col("n_ratings")))
    with_mean = totals.withColumn(
        "user_mean", user_mean.over(Window.partitionBy("user_id"))
    )
    return with_mean.filter(~is_overall)


def _ratings_per_user(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.count("*").alias("n"))


def _movie_popularity(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
