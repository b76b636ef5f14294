"""Blend collaborative and content-based candidates into one ranked list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.scores import min_max_scale, round_score
from matinee.operators.frames import union_all
from matinee.operators.ranking import top_within
from matinee.operators.skew import repartition_by_key, join_lookup_tables

UNKNOWN_TITLE = "Unknown"
SCORE_COLUMNS = ("hybrid_score", "als_score", "content_score")


def pool_candidates(
    als: DataFrame,
    content: DataFrame,
    per: Sequence[str] = ("user_id",),
    n_rows: int = 0,
) -> DataFrame:
    """Merge both sources into one row per group and movie, with raw and min-max scaled scores.

    Missing scores are treated as 0 when scaling. Each pool is bounded by its two candidate lists,
    and a single shuffle covers the merge, the scaling and any later ranking. Partitions are sized
    by ``n_rows``, the estimated row count of both inputs.
    """
    sources = {"als": als, "content": content}
    candidates = union_all(
        df.select(*per, "movie_id", F.col(f"{source}_score").alias(f"{source}_raw"))
        for source, df in sources.items()
    )
    pool = (
        repartition_by_key(candidates, n_rows, *per)
        .groupBy(*per, "movie_id")
        .agg(*(F.max(f"{source}_raw").alias(f"{source}_raw") for source in sources))
    )
    pool_window = Window.partitionBy(*per)
    return pool.withColumns(
        {
            f"{source}_scaled": min_max_scale(
                F.coalesce(f"{source}_raw", F.lit(0.0)), pool_window
            )
            for source in sources
        }
    )


def collaborative_top_n(pool: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` by ALS score alone, a prefix of the pooled ALS candidates."""
    als_candidates = pool.filter(F.col("als_raw").isNotNull())
    return top_within(
        als_candidates, ["user_id"], [F.desc("als_raw"), "movie_id"], n, "rec_rank"
    )


def hybrid_score(als_weight: float | Column) -> Column:
    """Return the rounded weighted mean of a pooled candidate's scaled scores."""
    als = F.col("als_scaled")
    content = F.col("content_scaled")
    return round_score(als_weight * als + (1 - als_weight) * content)


def blend(
    pool: DataFrame,
    als_weight: float | Column,
    n: int | Column,
    per: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return the top ``n`` of each pool by hybrid score, breaking ties by smaller movie id."""
    scored = pool.select(
        *per,
        "movie_id",
        hybrid_score(als_weight).alias("hybrid_score"),
        round_score(F.col("als_scaled")).alias("als_score"),
        round_score(F.col("content_scaled")).alias("content_score"),
    )
    top_candidates = top_within(
        scored, per, [F.desc("hybrid_score"), "movie_id"], n, "rec_rank"
    )
    return top_candidates.select(*per, "rec_rank", "movie_id", *SCORE_COLUMNS)


def with_titles(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``title`` after ``movie_id``: the catalog value (even if null), or 'Unknown' if unmatched."""
    titles = catalog.select("movie_id", "title", F.lit(True).alias("in_catalog"))
    title = (
        F.when(F.col("in_catalog"), F.col("title"))
        .otherwise(UNKNOWN_TITLE)
        .alias("title")
    )
    title_index = recs.columns.index("movie_id") + 1
    joined = join_lookup_tables(
        recs, {"movie_id": titles}, "left", costly=True, hashed=True
    )
    return joined.select(
        *recs.columns[:title_index], title, *recs.columns[title_index:]
    )
