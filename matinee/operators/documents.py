"""Build nested documents from ranked lists, matching the service response format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.ranking import with_global_row_number

RECOMMENDATION_DOCUMENT_SCHEMA = (
    "user_id bigint, n int, recommendations array<struct<rank int, movie_id bigint, title string, "
    "hybrid_score double, als_score double, content_score double>>"
)
SIMILARITY_DOCUMENT_SCHEMA = (
    "movie_id bigint, movie_title string, n int, "
    "similar array<struct<rank int, movie_id bigint, title string, content_score double>>"
)
CATALOG_PAGE_DOCUMENT_SCHEMA = (
    "total bigint, page bigint, limit int, "
    "movies array<struct<movie_id bigint, title string, genre_string string>>"
)


def nest_lists(lists: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return one row per list, with its entries sorted by rank in the array ``output_col``.

    Repartitions by ``keys`` first. Otherwise partial aggregation would sort and shuffle entries
    from different partitions as separate single-element lists.
    """
    fields = [column for column in lists.columns if column not in (*keys, "rec_rank")]
    entry = F.struct(F.col("rec_rank").alias("rank"), *fields)
    return (
        lists.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(entry)).alias(output_col))
    )


def build_recommendation_documents(lists: DataFrame, n: int) -> DataFrame:
    nested = nest_lists(lists, ["user_id"], "recommendations")
    return nested.select("user_id", F.lit(n).alias("n"), "recommendations")


def build_similarity_documents(
    lists: DataFrame, catalog: DataFrame, n: int
) -> DataFrame:
    nested = nest_lists(lists, ["seed_movie_id"], "similar")
    return catalog.join(
        nested, F.col("movie_id") == F.col("seed_movie_id"), "left"
    ).select(
        "movie_id",
        F.col("title").alias("movie_title"),
        F.lit(n).alias("n"),
        F.coalesce("similar", F.array()).alias("similar"),
    )


def build_catalog_page_documents(catalog: DataFrame, page_size: int) -> DataFrame:
    """Paginate the full catalog by movie ID and return one document per page."""
    movies = catalog.select(
        F.struct("movie_id", "title", "genre_string").alias("movie")
    )
    total = catalog.agg(F.count("*")).scalar()
    return (
        with_global_row_number(movies, ["movie.movie_id"])
        .groupBy(F.expr(f"(position - 1) div {page_size} + 1 AS page"))
        .agg(F.sort_array(F.collect_list("movie")).alias("movies"))
        .select(total.alias("total"), "page", F.lit(page_size).alias("limit"), "movies")
    )
