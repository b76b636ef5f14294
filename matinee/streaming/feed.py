"""Tables maintained incrementally from the rating feed. Each batch upserts only changed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    epoch_day,
    is_liked,
    is_valid,
)
from matinee.kernels.redeliveries import one_copy_per_batch
from matinee.operators.exploration import CHART_LENGTH
from matinee.operators.merge import get_latest_ratings
from matinee.operators.profiles import (
    merge_profile_sums,
    compute_profile_sums,
    normalize_profiles,
)
from matinee.operators.ranking import top_within
from matinee.operators.skew import join_lookup_tables
from matinee.recommenders import CollaborativeRecommender, ContentRecommender
from matinee.sources.buckets import Buckets
from matinee.sources.tables import KeyedTable, Table
from matinee.streaming.runner import upsert_streaming_aggregate, run_stream

_DAILY_TOP_MOVIES_SCHEMA = "day_no long, place int, movie_id long, title string, n_ratings long, avg_rating double"
_ERROR_REPORT_SCHEMA = (
    "received_day date, n_events long, n_scored long, squared_error double, cold_share double, "
    "rmse double"
)


def maintain_latest_ratings(
    feed: DataFrame, history: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``latest_ratings``, seeded from ``history``.

    Timestamp ties go to feed events over historical rows, then to the larger ``event_id``. This
    total ordering handles late and redelivered events correctly without any streaming state.
    """
    table = KeyedTable(
        feed.sparkSession,
        f"{output}/latest_ratings",
        USER_MOVIE_KEY,
        precedence=["rated_at", "event_id"],
    )
    if not table.exists():
        initial_ratings = get_latest_ratings(history.select(*RATING_COLUMNS))
        table.replace(initial_ratings.withColumn("event_id", F.lit(None).cast("long")))

    def process_batch(events: DataFrame, label: str) -> None:
        table.upsert(get_latest_ratings(events, tie_breaker="event_id"), label)

    valid_events = feed.filter(is_valid()).select(*RATING_COLUMNS, "event_id")
    run_stream(valid_events, table, process_batch, interval)
    return table.read()


def maintain_movie_stats(
    feed: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``movie_stats``: per-movie rating and like counts, mean and latest rating time."""
    stats = (
        deduplicate_valid_events(feed)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(is_liked()).alias("n_liked"),
            F.avg("rating").alias("avg_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    return upsert_streaming_aggregate(
        stats, output, "movie_stats", "movie_id", interval
    )


def maintain_daily_top_movies(
    feed: DataFrame,
    catalog: DataFrame,
    output: str,
    interval: str | None = None,
    n: int = CHART_LENGTH,
) -> DataFrame:
    """Maintain ``daily_chart``: the ``n`` most-rated catalog movies for each rating date.

    Counts only increase, so a day's top N can be recomputed from its previous top N and its
    updated counts.
    """
    table = KeyedTable(feed.sparkSession, f"{output}/daily_chart", ["day_no"])
    counts = (
        deduplicate_valid_events(feed)
        .groupBy(epoch_day("rated_at").alias("day_no"), "movie_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )

    def process_batch(updated_counts: DataFrame, label: str) -> None:
        unchanged = (
            table.read_or_empty(_DAILY_TOP_MOVIES_SCHEMA)
            .drop("place")
            .join(updated_counts.select("day_no").distinct(), "day_no")
            .join(updated_counts, ["day_no", "movie_id"], "left_anti")
        )
        enriched = join_lookup_tables(
            updated_counts, {"movie_id": catalog.select("movie_id", "title")}
        )
        order = [F.desc("n_ratings"), "movie_id"]
        top_movies = top_within(
            unchanged.unionByName(enriched), ["day_no"], order, n, "place"
        )
        table.upsert(top_movies, label)

    run_stream(counts, table, process_batch, interval)
    return table.read_or_empty(_DAILY_TOP_MOVIES_SCHEMA).select(
        "day_no", "place", "movie_id", "title", "n_ratings", "avg_rating"
    )


def maintain_profiles(
    feed: DataFrame,
    history: DataFrame,
    model: ContentRecommender,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``profiles``, seeded from ``history``, and return those updated by the feed.

    The table is bucketed by user, so each batch reads only the buckets containing its users.
    """
    spark = feed.sparkSession
    path = f"{output}/profiles"
    key = ["user_id"]

    def compute_sums(ratings: DataFrame) -> DataFrame:
        return compute_profile_sums(ratings, model.vectors, model.liked_from)

    if Table(spark, path).exists():
        table = KeyedTable.open(spark, path)
    else:
        table = KeyedTable(
            spark, path, key, n_buckets=Buckets.sized_for(history, key).count
        )
        table.replace(compute_sums(history).withColumn("changed", F.lit(False)))

    def process_batch(events: DataFrame, label: str) -> None:
        if table.has_write(label):
            return
        updated = merge_profile_sums(compute_sums(events), table.read_keys(events))
        table.upsert(updated.withColumn("changed", F.lit(True)), label)

    likes = deduplicate_valid_events(feed.filter(is_liked(model.liked_from)))
    run_stream(likes, table, process_batch, interval)
    return normalize_profiles(table.read().filter("changed"))


def maintain_model_error(
    feed: DataFrame,
    model: CollaborativeRecommender,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``model_error``: the model's RMSE and cold-start rate for each arrival date."""
    report = KeyedTable(feed.sparkSession, f"{output}/model_error", ["received_day"])

    def process_batch(events: DataFrame, label: str) -> None:
        if report.has_write(label):
            return
        event_metrics = model.predict(events, cold_start="keep").selectExpr(
            "date(received_at) AS received_day",
            "1L AS n_events",
            "bigint(prediction IS NOT NULL) AS n_scored",
            "pow(rating - prediction, 2) AS squared_error",
        )
        days = events.selectExpr("date(received_at) AS received_day").distinct()
        stored_totals = report.read_or_empty(_ERROR_REPORT_SCHEMA).join(
            days, "received_day"
        )
        totals = (
            event_metrics.unionByName(stored_totals.select(*event_metrics.columns))
            .groupBy("received_day")
            .agg(*(F.sum(name).alias(name) for name in event_metrics.columns[1:]))
            .withColumn("cold_share", F.expr("(n_events - n_scored) / n_events"))
            .withColumn("rmse", F.expr("sqrt(try_divide(squared_error, n_scored))"))
        )
        report.upsert(totals, label)

    run_stream(deduplicate_valid_events(feed), report, process_batch, interval)
    return report.read_or_empty(_ERROR_REPORT_SCHEMA).drop("squared_error")


def deduplicate_valid_events(feed: DataFrame) -> DataFrame:
    """Deduplicate valid events by ``event_id``. State holds only the IDs, evenly hash-partitioned.

    Streaming ``dropDuplicates`` does no map-side aggregation, so each task deduplicates locally
    before the shuffle. Otherwise a heavily redelivered event would skew one partition.
    """
    locally_deduplicated = feed.filter(is_valid()).mapInArrow(
        one_copy_per_batch, feed.schema
    )
    return locally_deduplicated.dropDuplicates(["event_id"])
