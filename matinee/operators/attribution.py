"""Last-touch attribution of ratings to recommendation impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY, is_liked
from matinee.operators.frames import union_all
from matinee.operators.ranking import with_group_row_number
from matinee.operators.skew import join_lookup_tables
from matinee.runtime import materialize

OUTCOMES = ("rated", "liked")


def outcomes_by_rank(
    impressions: DataFrame, events: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Count impressions per ``rec_rank``, and how many were subsequently rated and liked.

    An event is attributed to the latest impression for the same user and movie with ``requested_at``
    strictly before the event's ``received_at``. Ties go to the larger ``request_id``.

    To avoid a many-to-many join, impressions and events are unioned into one timeline per user,
    movie and outcome. An impression is credited if the next row is an event. Long timelines are
    sorted across multiple tasks.
    """
    impressions = materialize(
        impressions.select(*USER_MOVIE_KEY, "request_id", "requested_at", "rec_rank")
    )
    outcomes = F.array_compact(
        F.array(F.lit("rated"), F.when(is_liked(like_threshold), "liked"))
    )
    conversions = events.select(
        *USER_MOVIE_KEY, "received_at", F.explode(outcomes).alias("outcome")
    )
    outcomes_by_pair = conversions.groupBy(*USER_MOVIE_KEY).agg(
        F.collect_set("outcome").alias("outcomes")
    )
    candidates = join_lookup_tables(
        impressions, {tuple(USER_MOVIE_KEY): outcomes_by_pair}
    )
    candidates_by_outcome = candidates.withColumn("outcome", F.explode("outcomes"))
    timelines = union_all([candidates_by_outcome, conversions]).select(
        F.concat_ws("/", *USER_MOVIE_KEY, "outcome").alias("timeline"),
        F.coalesce("requested_at", "received_at").alias("moment"),
        "request_id",
        "rec_rank",
        "outcome",
    )
    sort_cols = ["moment", F.asc_nulls_first("request_id")]
    numbered = materialize(
        with_group_row_number(materialize(timelines), "timeline", sort_cols)
    )
    is_event = F.isnull("request_id")
    preceding_positions = numbered.filter(is_event).selectExpr(
        "timeline", "position - 1 AS position"
    )
    attributed = numbered.filter(~is_event).join(
        preceding_positions, ["timeline", "position"]
    )

    shown = impressions.select("rec_rank", F.lit("shown").alias("outcome"))
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("shown", *OUTCOMES)
    )
    totals = (
        shown.union(attributed.select(*shown.columns)).groupBy("rec_rank").agg(*counts)
    )
    return totals.withColumns(
        {f"{outcome}_share": F.expr(f"n_{outcome} / n_shown") for outcome in OUTCOMES}
    )
