"""User profiles built from the content vectors of each user's liked movies."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY, is_liked
from matinee.functions.vectors import collect_map, normalize_map
from matinee.kernels.reasons import EXPLANATION_SCHEMA, best_reasons
from matinee.operators.frames import union_all
from matinee.operators.preparation import user_means
from matinee.operators.ranking import top_within
from matinee.operators.skew import (
    aggregate_per_key,
    cogroup_bounded,
    repartition_by_key,
    hot_keys,
    join_lookup_tables,
)
from matinee.runtime import materialize


def compute_profile_sums(
    ratings: DataFrame, vectors: DataFrame, liked_from: float = LIKE_THRESHOLD
) -> DataFrame:
    """Sum the rating-weighted vectors of liked movies, for each user who likes an indexed movie."""

    def sum_vectors(rated_vectors: DataFrame) -> DataFrame:
        per_user = _bucket_sums(rated_vectors).groupBy("user_id")
        return per_user.agg(collect_map("bucket", "stars").alias("sums"))

    likes = ratings.filter(is_liked(liked_from))
    hot_users = hot_keys(likes, ["user_id"])
    n_terms = _estimate_term_count(likes, vectors)
    return aggregate_per_key(
        _with_vectors(likes, vectors), "user_id", hot_users, sum_vectors, n_terms
    )


def merge_profile_sums(deltas: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each user's existing sums to ``deltas``. Normalized vectors would not be additive."""
    previous_sums = existing.select("user_id", F.col("sums").alias("before"))
    merged_sums = F.map_zip_with(
        "sums", "before", lambda _, new, old: F.coalesce(new + old, new, old)
    )
    joined = deltas.join(previous_sums, "user_id", "left")
    return joined.select("user_id", F.coalesce(merged_sums, "sums").alias("sums"))


def normalize_profiles(sums: DataFrame) -> DataFrame:
    """Normalize each user's profile to a unit-length ``vector``. Zero vectors remain zero."""
    return sums.select("user_id", normalize_map("sums").alias("vector"))


def predict_by_content(
    rows: DataFrame, history: DataFrame, vectors: DataFrame, damping: float = 1.0
) -> DataFrame:
    """Compute ``content_prediction`` for each distinct user-movie pair.

    The prediction is a similarity-weighted average of the user's ratings. The user's mean is
    included with weight ``damping``, making it the fallback when no rated movie is similar. Both
    weighted sums are dot products with per-user bucket sums, which avoids a pairwise movie join.
    Non-hot users' rows are repartitioned by user before being exploded into buckets, so only hot
    users' sums are shuffled.
    """
    target_pairs = (
        rows.select(*USER_MOVIE_KEY).distinct().withColumn("is_wanted", F.lit(True))
    )
    observed = history.select(
        *USER_MOVIE_KEY, "rating", F.lit(False).alias("is_wanted")
    )
    combined = materialize(union_all([target_pairs, observed]).dropna(subset="user_id"))
    hot_users = hot_keys(combined, ["user_id"])
    non_hot_rows = (
        combined
        if hot_users is None
        else combined.join(hot_users, "user_id", "left_anti")
    )
    term_dfs = [_profile_terms_by_partition(non_hot_rows, vectors)]
    if hot_users is not None:
        term_dfs.append(
            _profile_terms_by_lookup(
                combined.join(hot_users, "user_id", "left_semi"), vectors
            )
        )
    agg_exprs = F.expr("sum(weight * stars) AS stars"), F.expr(
        "sum(weight * presence) AS similarity"
    )
    dot_products = union_all(
        terms.groupBy(*USER_MOVIE_KEY).agg(*agg_exprs) for terms in term_dfs
    )
    dot_products = dot_products.fillna({"stars": 0.0, "similarity": 0.0})
    prediction = (F.col("stars") + damping * F.col("user_mean")) / (
        F.col("similarity") + damping
    )
    with_means = join_lookup_tables(
        dot_products, {"user_id": user_means(history)}, costly=True
    )
    return with_means.select(*USER_MOVIE_KEY, prediction.alias("content_prediction"))


def explain_recommendations(
    lists: DataFrame,
    history: DataFrame,
    vectors: DataFrame,
    liked_from: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Add the top contributing liked movie to each recommendation in the materialized ``lists``.

    A movie cannot explain itself, and the added columns are null if there is no explanation. A
    movie's contribution is the sum of the user's liked ratings for it times its similarity to the
    recommendation. Likes and recommendations are cogrouped in bounded groups that emit only the
    best explanation per recommendation. This avoids sorting or shuffling their cross product and
    keeps a hot user's likes distributed across tasks.
    """
    key_cols = [F.col(key).cast("long").alias(key) for key in USER_MOVIE_KEY]
    likes = (
        history.filter(is_liked(liked_from))
        .groupBy(*key_cols)
        .agg(F.sum("rating").alias("stars"))
    )
    likes = materialize(likes.withColumn("stars", F.col("stars").cast("double")))
    liked_vectors, recommended_vectors = (
        materialize(_with_vectors(df.dropna(subset=USER_MOVIE_KEY), vectors))
        for df in (likes, lists.select(*key_cols))
    )
    cogrouped = cogroup_bounded(
        liked_vectors, recommended_vectors, "user_id", "movie_id"
    )
    order = [F.desc("contribution"), "because_movie_id"]
    explanations = top_within(
        cogrouped.applyInArrow(best_reasons, EXPLANATION_SCHEMA),
        USER_MOVIE_KEY,
        order,
        1,
        "place",
    )
    explained = lists.join(explanations.drop("place"), USER_MOVIE_KEY, "left")
    titles = vectors.selectExpr(
        "movie_id AS because_movie_id", "title AS because_title"
    )
    with_titles = join_lookup_tables(
        explained, {"because_movie_id": titles}, "left", costly=True, hashed=True
    )
    return with_titles.select(*lists.columns, *titles.columns, "contribution")


def _profile_terms_by_partition(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the user's bucket sums to each term of the target pairs. A user must fit in one task."""
    n_terms = _estimate_term_count(rows, vectors)
    terms = _explode_terms(
        repartition_by_key(_with_vectors(rows, vectors, "left"), n_terms, "user_id")
    )
    bucket_window = Window.partitionBy("user_id", "bucket")
    history_weight = F.when(~F.col("is_wanted"), F.col("weight"))
    value_exprs = {
        "presence": history_weight,
        "stars": F.col("rating") * history_weight,
    }
    with_sums = terms.withColumns(
        {name: F.sum(value).over(bucket_window) for name, value in value_exprs.items()}
    )
    return with_sums.filter("is_wanted")


def _profile_terms_by_lookup(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Like :func:`_profile_terms_by_partition`, but use a join to keep user rows distributed."""
    target_terms = _explode_terms(
        _with_vectors(rows.filter("is_wanted").select(*USER_MOVIE_KEY), vectors, "left")
    )
    profile_sums = materialize(
        _bucket_sums(_with_vectors(rows.filter("NOT is_wanted"), vectors))
    )
    return join_lookup_tables(
        target_terms, {("user_id", "bucket"): profile_sums}, "left", costly=True
    )


def _with_vectors(rows: DataFrame, vectors: DataFrame, how: str = "inner") -> DataFrame:
    return join_lookup_tables(
        rows, {"movie_id": vectors.select("movie_id", "vector")}, how
    )


def _estimate_term_count(rows: DataFrame, vectors: DataFrame) -> int:
    """Estimate the total vector terms for ``rows``. Each task holds a sum per term it processes."""
    terms_per_movie = vectors.agg(F.avg(F.size("vector"))).first()[0] or 1
    return math.ceil(rows.count() * max(1, terms_per_movie))


def _explode_terms(rows: DataFrame) -> DataFrame:
    """Explode vectors into one row per ``bucket``. A null or empty vector gets one null bucket."""
    return rows.select("*", F.explode_outer("vector").alias("bucket", "weight")).drop(
        "vector"
    )


def _bucket_sums(rated_vectors: DataFrame) -> DataFrame:
    return (
        _explode_terms(rated_vectors)
        .groupBy("user_id", "bucket")
        .agg(F.sum("weight").alias("presence"), F.expr("sum(rating * weight) AS stars"))
    )
