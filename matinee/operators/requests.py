"""Build responses for a log of service requests in batch.

Each distinct parameter combination is computed once, as a single row with a nested list, and then
joined back to the requests. A user who sends a third of all requests therefore needs no more
scoring than any other.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.blend import SCORE_COLUMNS
from matinee.operators.documents import nest_lists
from matinee.operators.ranking import with_global_row_number
from matinee.operators.skew import join_lookup_tables

OK, NOT_FOUND, INVALID = 200, 404, 422
RECOMMEND = "/recommend"
SIMILAR = "/similar"
MOVIES = "/movies"
HEALTH = "/health"
PAGE_SIZE = 20

RecommendFn = Callable[[DataFrame], DataFrame]


class RequestParameter(NamedTuple):
    """A positive integer request parameter, required unless it has a default."""

    endpoints: tuple[str, ...]
    default: int | None = None
    largest: int | None = None


# The supported endpoints, default value and upper bound of each request parameter.
PARAMETERS = {
    "user_id": RequestParameter((RECOMMEND,)),
    "movie_id": RequestParameter((SIMILAR,)),
    "top_n": RequestParameter((RECOMMEND, SIMILAR), default=10, largest=50),
    "page_no": RequestParameter((MOVIES,), default=1),
    "page_size": RequestParameter((MOVIES,), default=PAGE_SIZE, largest=100),
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if valid, its effective parameters; others are null."""
    endpoint = F.col("endpoint")
    status = F.when(~endpoint.isin(RECOMMEND, SIMILAR, MOVIES, HEALTH), NOT_FOUND)
    effective_params = []
    for name, parameter in PARAMETERS.items():
        is_applicable = endpoint.isin(*parameter.endpoints)
        value = F.coalesce(name, F.lit(parameter.default))
        in_bounds = (
            value.between(1, parameter.largest) if parameter.largest else value >= 1
        )
        status = status.when(is_applicable & ~in_bounds.eqNullSafe(True), INVALID)
        effective_params.append(
            F.when(is_applicable & (F.col("status") == OK), value).alias(name)
        )
    validated = requests.withColumn("status", status.otherwise(OK))
    return validated.select("request_id", "endpoint", "status", *effective_params)


def build_recommend_responses(
    validated: DataFrame, recommend_fn: RecommendFn
) -> DataFrame:
    """Return the ``entries`` for each validated '/recommend' request, or a 404 if there are none.

    ``recommend_fn`` returns one ranked list for each distinct ``user_id`` and ``n``.
    """
    requests = _filter_by_endpoint(validated, RECOMMEND).withColumnRenamed("top_n", "n")
    param_cols = ("user_id", "n")
    results = nest_lists(
        recommend_fn(_distinct_valid_params(requests, param_cols)),
        param_cols,
        "entries",
    )
    return join_lookup_tables(requests, {param_cols: results}, "left").select(
        "request_id", "endpoint", _not_found_if(F.isnull("entries")), "entries"
    )


def build_similar_responses(
    validated: DataFrame, catalog: DataFrame, recommend_fn: RecommendFn
) -> DataFrame:
    """Return the ``entries`` for each validated '/similar' request, or a 404 for an unknown movie.

    ``recommend_fn`` takes rows of ``movie_id`` and ``n`` and returns the longest requested list per
    seed movie. Requests with a smaller ``n`` receive a prefix of that list.
    """
    requests = _filter_by_endpoint(validated, SIMILAR).withColumnRenamed("top_n", "n")
    lists = recommend_fn(_distinct_valid_params(requests, ("movie_id", "n")))
    nested = nest_lists(lists, ["seed_movie_id"], "entries")
    results = catalog.join(
        nested, F.col("movie_id") == F.col("seed_movie_id"), "left"
    ).select(
        "movie_id",
        F.lit(True).alias("in_catalog"),
        F.col("title").alias("seed_title"),
        "entries",
    )
    return join_lookup_tables(requests, {"movie_id": results}, "left").select(
        "request_id",
        "endpoint",
        _not_found_if(F.isnull("in_catalog")),
        "seed_title",
        F.slice("entries", F.lit(1), "n").alias("entries"),
    )


def build_catalog_responses(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the page ``entries`` and catalog ``total`` for each validated '/movies' request."""
    requests = _filter_by_endpoint(validated, MOVIES)
    param_cols = ("page_no", "page_size")
    pages = paginate_catalog(catalog, _distinct_valid_params(requests, param_cols))
    results = nest_lists(
        pages.withColumnRenamed("slot", "rec_rank"), param_cols, "entries"
    )
    total = F.when(F.col("status") == OK, catalog.agg(F.count("*")).scalar())
    return join_lookup_tables(requests, {param_cols: results}, "left").select(
        "request_id", "endpoint", "status", total.alias("total"), "entries"
    )


def paginate_catalog(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the movies for each ``page_no`` and ``page_size``, with their ``slot`` in ID order."""
    numbered = with_global_row_number(
        catalog.select("movie_id", "title", "genre_string"), ["movie_id"]
    )
    slots = pages.withColumn("slot", F.expr("explode(sequence(1, page_size))"))
    positions = slots.withColumn(
        "position", F.expr("(page_no - 1L) * page_size + slot")
    )
    return positions.join(numbered, "position").drop("position")


def flatten_recommend_responses(responses: DataFrame) -> DataFrame:
    return _flatten_responses(
        responses, "rec_rank", [], ["movie_id", "title", *SCORE_COLUMNS]
    )


def flatten_similar_responses(responses: DataFrame) -> DataFrame:
    return _flatten_responses(
        responses, "rec_rank", ["seed_title"], ["movie_id", "title", "content_score"]
    )


def flatten_catalog_responses(responses: DataFrame) -> DataFrame:
    return _flatten_responses(
        responses, "slot", ["total"], ["movie_id", "title", "genre_string"]
    )


def _flatten_responses(
    responses: DataFrame,
    rank_col: str,
    response_cols: list[str],
    entry_fields: list[str],
) -> DataFrame:
    """Explode responses into one row per entry. An empty response yields one row with rank 0."""
    return responses.withColumn("entry", F.explode_outer("entries")).select(
        "request_id",
        "status",
        F.coalesce("entry.rank", F.lit(0)).alias(rank_col),
        *response_cols,
        *(f"entry.{field}" for field in entry_fields),
    )


def _filter_by_endpoint(validated: DataFrame, endpoint: str) -> DataFrame:
    return validated.filter(F.col("endpoint") == endpoint)


def _distinct_valid_params(
    requests: DataFrame, param_cols: tuple[str, ...]
) -> DataFrame:
    return requests.filter(F.col("status") == OK).select(*param_cols).distinct()


def _not_found_if(is_missing: Column) -> Column:
    status = F.col("status")
    return (
        F.when((status == OK) & is_missing, NOT_FOUND).otherwise(status).alias("status")
    )
