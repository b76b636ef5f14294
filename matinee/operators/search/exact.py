"""Exact top-k search: broadcast for item tables known to be small, and sharded otherwise."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.scoring import (
    MATCH_SCHEMA,
    search_in_batches,
    search_lane,
    build_searcher,
)
from matinee.operators.frames import (
    SEPARATE_TASKS_CONF,
    one_partition_per_group,
    union_all,
)
from matinee.operators.ranking import top_within
from matinee.operators.search.blocks import attach_seen_items, with_seen_column
from matinee.operators.search.layouts import ItemStats
from matinee.operators.skew import repartition_by_key, hot_keys
from matinee.runtime import (
    Limit,
    materialize,
    rolling_store,
    clone_session,
    broadcast_scoped,
)

HELD_ITEMS = Limit("spark.matinee.heldItems", 1 << 20)
_HELD_BYTES_PER_ITEM = 256
# Each query batch reads and indexes the items, so it needs enough queries to amortise that cost.
_LEAST_LANE_QUERIES = 1 << 12
_MOST_LANE_QUERIES = 1 << 19
_FILE_QUERIES = 1 << 13
# Limits the size of a job's plan, which lists each task's input, and its unmerged results on disk.
_WAVES_PER_JOB = 16

# Calibrated approximate search thresholds for one set of items, keyed by audience and recall.
Cuts = dict[str, float]


@dataclass(frozen=True)
class Audience:
    """The full population for one type of query, independent of the current request.

    ``rows`` has a ``query_id`` column. ``as_queries`` converts the rows for any subset of those
    ids into queries.
    """

    name: str
    rows: DataFrame
    as_queries: Callable[[DataFrame], DataFrame] = lambda df: df
    seen: DataFrame | None = None
    exclude_self: bool = False


class Search(Protocol):
    def serving(self, audience: Audience, thresholds: Cuts) -> Self:
        """Return a search calibrated for ``audience``, caching any new threshold in ``thresholds``.

        Exact searches need no calibration.
        """
        return self

    def search(
        self,
        queries: DataFrame,
        seen: DataFrame | None = None,
        exclude_self: bool = False,
    ) -> DataFrame:
        """Return the top-k items for each query.

        ``seen`` holds the ``query_id`` and ``item_id`` pairs to exclude, and ``exclude_self``
        excludes the item with the query's own id. Both filters apply before top-k selection.
        """


class BroadcastSearch(Search):
    """Exact search that broadcasts the items and scores the queries in streaming batches."""

    def __init__(self, items: DataFrame):
        table = items.select("item_id", "vector").toArrow()
        self._items = items
        self._shared = broadcast_scoped(items.sparkSession, {"items": table})

    def search(
        self,
        queries: DataFrame,
        seen: DataFrame | None = None,
        exclude_self: bool = False,
    ) -> DataFrame:
        broadcast_items = self._shared

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers reuse the broadcast value across tasks, so cache the index in it.
            cache = broadcast_items.value
            if "search" not in cache:
                cache["search"] = build_searcher(cache["items"].combine_chunks())
            yield from search_in_batches(batches, cache["search"])

        queries_with_seen = attach_seen_items(queries, seen, self._items, exclude_self)
        return queries_with_seen.mapInArrow(search_partition, MATCH_SCHEMA)


class BoundedSearch(Search):
    """Exact search over size-limited item shards and query batches.

    Each task indexes one shard and streams one query batch through that index, pruning candidates
    locally. Items and queries are written once, regardless of how many tasks read them, and only
    the per-shard results are shuffled for merging.
    """

    def __init__(self, items: DataFrame, stats: ItemStats):
        effective_size = max(stats.n_items, stats.n_bytes / _HELD_BYTES_PER_ITEM)
        self._items = items.select("item_id", "vector")
        self._n_shards = max(
            1, math.ceil(effective_size / HELD_ITEMS.of(items.sparkSession))
        )

    def search(
        self,
        queries: DataFrame,
        seen: DataFrame | None = None,
        exclude_self: bool = False,
    ) -> DataFrame:
        spark = queries.sparkSession
        with rolling_store(clone_session(spark, SEPARATE_TASKS_CONF), keep=2) as store:
            queries_with_seen = with_seen_column(
                self._with_seen(queries, seen), exclude_self
            )
            query_batches = _split_query_batches(
                store(queries_with_seen, maxRecordsPerFile=_FILE_QUERIES)
            )
            items = self._items.withColumn("shard", self._shard(F.col("item_id")))
            items = store(items, partition_by=["shard"])
            max_tasks = _WAVES_PER_JOB * spark.sparkContext.defaultParallelism
            jobs = batched(query_batches, math.ceil(max_tasks / self._n_shards))
            return union_all(
                materialize(self._matches(items, job), into=spark) for job in jobs
            )

    def _matches(
        self, items: DataFrame, query_batches: Sequence[DataFrame]
    ) -> DataFrame:
        n_tasks = self._n_shards * len(query_batches)
        task_inputs = (
            (
                items.filter(F.col("shard") == shard).drop("shard"),
                self._asking(query_batch, shard),
            )
            for shard in range(self._n_shards)
            for query_batch in query_batches
        )
        matches = (
            one_partition_per_group(task_inputs)
            .withColumn("is_query", F.isnotnull("seen"))
            .sortWithinPartitions("is_query")
            .mapInArrow(search_lane, MATCH_SCHEMA)
        )
        if self._n_shards > 1:
            by_query = matches.drop("rank").repartition(n_tasks, "query_id")
            order = [F.desc("score"), "item_id"]
            top_k = top_within(by_query, ["query_id"], order, F.col("k"), "rank")
            matches = top_k.select(*matches.columns)
        return matches

    def _asking(self, lane: DataFrame, shard: int) -> DataFrame:
        """Filter the query batch ``lane`` to the rows and seen items that apply to ``shard``."""
        if self._n_shards > 1:
            seen_in_shard = F.filter(
                "seen", lambda item_id: self._shard(item_id) == shard
            )
            lane = lane.filter(F.array_contains("shards", shard)).withColumn(
                "seen", seen_in_shard
            )
        return lane.drop("shards")

    def _with_seen(self, queries: DataFrame, seen: DataFrame | None) -> DataFrame:
        """Add each query's ``seen`` items and the ``shards`` that the row applies to.

        A query has one row covering all shards, or one row per shard if it has too many seen items
        for a single array.
        """
        all_shards = F.expr(f"sequence(0L, {self._n_shards - 1})")
        query_vectors = queries.select("query_id", "vector", "k")
        if seen is None:
            return query_vectors.withColumn("shards", all_shards)
        seen = seen.select("query_id", "item_id").dropna()
        hot_queries = hot_keys(seen, ["query_id"])
        seen_ids = F.collect_set("item_id").alias("seen")
        non_hot_seen = (
            seen
            if hot_queries is None
            else seen.join(hot_queries, "query_id", "left_anti")
        )
        per_query = repartition_by_key(non_hot_seen, seen.count(), "query_id").groupBy(
            "query_id"
        )
        seen_lists = per_query.agg(seen_ids, all_shards.alias("shards"))
        if hot_queries is not None:
            hot_seen = seen.join(hot_queries, "query_id", "left_semi").distinct()
            valid_seen = hot_seen.join(self._items, "item_id", "left_semi")
            sharded_seen = valid_seen.withColumn("shard", self._shard(F.col("item_id")))
            query_shards = hot_queries.select(
                "query_id", F.explode(all_shards).alias("shard")
            )
            per_shard = union_all([sharded_seen, query_shards]).groupBy(
                "query_id", "shard"
            )
            long_lists = per_shard.agg(seen_ids, F.array("shard").alias("shards")).drop(
                "shard"
            )
            seen_lists = seen_lists.unionByName(long_lists)
        joined = query_vectors.join(seen_lists, "query_id", "left")
        return joined.withColumn("shards", F.coalesce("shards", all_shards))

    def _shard(self, item_id: Column) -> Column:
        return F.pmod(F.xxhash64(item_id.cast("long")), self._n_shards)


def _split_query_batches(stored_queries: DataFrame) -> list[DataFrame]:
    """Split the stored queries into one or more batches with roughly equal file counts."""
    file_name = F.col("_metadata.file_name")
    row_counts = (
        stored_queries.groupBy(file_name.alias("name"))
        .count()
        .toArrow()
        .sort_by("count")
    )
    files = row_counts["name"].to_pylist()
    n_queries = sum(row_counts["count"].to_pylist())
    cores = stored_queries.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(cores, len(files), 1 + n_queries // _LEAST_LANE_QUERIES)
    n_batches = max(1, target_parallelism, math.ceil(n_queries / _MOST_LANE_QUERIES))
    return [
        stored_queries.filter(file_name.isin(files[i::n_batches]))
        for i in range(n_batches)
    ]
