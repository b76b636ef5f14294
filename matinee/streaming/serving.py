"""Serve recommendations for a stream of API requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.frames import union_all
from matinee.operators.requests import (
    build_recommend_responses,
    build_similar_responses,
    validate_requests,
)
from matinee.recommenders import HybridRecommender
from matinee.sources.tables import Table
from matinee.streaming.runner import run_stream

_RESPONSE_SCHEMA = (
    "request_id long, endpoint string, status int, n_results int, movie_ids array<long>"
)


def serve_requests(
    request_stream: DataFrame,
    model: HybridRecommender,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Append exactly one row to ``responses`` per '/recommend' or '/similar' request."""
    table = Table(request_stream.sparkSession, f"{output}/responses", _RESPONSE_SCHEMA)
    model.warm_up()

    def process_batch(requests: DataFrame, label: str) -> None:
        responses = (
            build_recommend_responses(requests, model.recommend_each),
            build_similar_responses(
                requests, model.content.vectors, model.content.similar_to_each
            ),
        )
        table.append(union_all(map(_summarize_responses, responses)), label)

    run_stream(validate_requests(request_stream), table, process_batch, interval)
    return table.read_or_empty(_RESPONSE_SCHEMA)


def _summarize_responses(responses: DataFrame) -> DataFrame:
    movie_ids = F.coalesce("entries.movie_id", F.array())
    return responses.select(
        "request_id",
        "endpoint",
        "status",
        F.size(movie_ids).alias("n_results"),
        movie_ids.alias("movie_ids"),
    )
