"""A distributed block index over items, and scoring of queries against their candidate blocks.

posting partition (``shelf`` column)
    One class of a layout's posting list, sorted by descending ``reach``. Excess duplicate vectors
    go to separate overflow partitions.
block
    A fixed number of consecutive items in a posting partition. ``depth`` is its zero-based index.
block range
    Consecutive blocks that a query scans, with a ``bound`` on its scores in those blocks.
shard
    A size-limited group of blocks. A query vector is shuffled once per shard, not once per block.
query batch (``lane`` column)
    A size-limited subset of a shard's queries. One task scores it against a replica of the shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import iter_tables
from matinee.kernels.scoring import MATCH_SCHEMA, search_shard
from matinee.operators.ranking import with_group_row_number, top_within
from matinee.operators.search.layouts import N_CLASSES, ItemStats, IndexLayout
from matinee.operators.skew import repartition_by_key, join_lookup_tables
from matinee.runtime import (
    Limit,
    run_concurrently,
    materialize,
    parallelism,
    broadcast_scoped,
)

SHARD_ROWS = Limit("spark.matinee.shardRows", 1 << 17)
QUERY_BATCH_ROWS = Limit("spark.matinee.laneRows", 1 << 16)
SEEN_ROWS = Limit("spark.matinee.seenRows", 1 << 13)

# Id of the posting list of all items in id order, which supplies the zero-score matches.
_BY_ID = -1
# Duplicates of a vector beyond this limit go to overflow partitions, which few queries need.
_MAX_PRIMARY_DUPLICATES = 256
_RUNS_PER_SHARD = 4
_TIERS_PER_DOUBLING = 4


@dataclass(frozen=True)
class StoredQueries:
    """Materialized queries with the ``seen`` items to exclude from their results.

    Large seen lists are stored separately in ``long_lists``, split by shard. A query's ``need`` is
    ``k`` plus its number of excluded items: that many candidates always leave ``k`` results after
    exclusions.
    """

    queries: DataFrame
    long_lists: DataFrame | None


class BlockIndex:
    """A block index that is materialized once in shared storage and reused across searches."""

    def __init__(self, items: DataFrame, stats: ItemStats, layout: IndexLayout):
        shard_rows = SHARD_ROWS.of(items.sparkSession)
        self.n_items = stats.n_items
        self._layout = layout
        self._blocks_per_run = max(
            1, shard_rows // _RUNS_PER_SHARD // layout.block_rows
        )
        postings = materialize(_partition_postings(items, layout))
        self._n_front_shards = math.ceil(postings.count() / shard_rows)
        block_postings = materialize(
            with_group_row_number(postings, "shelf", [F.desc("reach"), "item_id"])
            .withColumn("depth", F.expr(f"(position - 1) div {layout.block_rows}"))
            .drop("position", "group_size")
        )
        self._places = self._addressed(block_postings)
        self._tiers, _ = run_concurrently(
            items.sparkSession,
            lambda: materialize(_tiers(block_postings, layout)),
            lambda: self._keep_vectors(items),
        )

    def admit(
        self, queries: DataFrame, seen: DataFrame | None, exclude_self: bool
    ) -> StoredQueries:
        """Materialize the queries with their seen items and an initial score ``floor`` of -inf."""
        long_lists = None
        if seen is None:
            queries = queries.withColumn("n_seen", F.lit(0))
        else:
            pairs = materialize(seen.distinct())
            counts = materialize(
                pairs.groupBy("query_id").agg(F.count("*").alias("n_seen"))
            )
            pairs = join_lookup_tables(pairs, {"query_id": counts})
            is_long = F.col("n_seen") > SEEN_ROWS.of(queries.sparkSession)
            short_lists = _collect_seen_items(
                pairs.filter(~is_long).repartition("query_id"), "query_id"
            )
            queries = queries.join(counts, "query_id", "left").join(
                short_lists, "query_id", "left"
            )
            if not counts.filter(is_long).isEmpty():
                item_shards = self._shards.groupBy("item_id").agg(
                    F.collect_list("shard").alias("homes")
                )
                with_shards = join_lookup_tables(
                    pairs.filter(is_long), {"item_id": item_shards}, costly=True
                )
                by_shard = with_shards.withColumn("shard", F.explode("homes"))
                long_lists = materialize(
                    _collect_seen_items(by_shard, "query_id", "shard")
                )
        n_candidates = F.expr(f"bigint(k) + coalesce(n_seen, 0) + {int(exclude_self)}")
        queries = queries.withColumns(
            {"need": n_candidates, "floor": F.lit(-math.inf)}
        ).drop("n_seen")
        materialized = materialize(with_seen_column(queries, exclude_self))
        return StoredQueries(materialized, long_lists)

    def stops(
        self, queries: DataFrame, min_bound: Column | float = -math.inf
    ) -> DataFrame:
        """Return each query's block ranges whose score ``bound`` is at least ``min_bound``."""
        probe_queries = queries.select(
            "query_id",
            "vector",
            "k",
            "need",
            "floor",
            F.lit(min_bound).alias("least_bound"),
        )
        probes = self._layout.probes(probe_queries)
        return (
            join_lookup_tables(probes, {"list_id": self._tiers}, costly=True)
            .select(*probes.columns, F.inline("tiers"))
            .withColumn("bound", self._layout.bound())
            .filter("first_copy <= need AND bound >= least_bound")
            .select("query_id", "floor", "shelf", "first_depth", "last_depth", "bound")
        )

    def filler_stops(self, queries: DataFrame) -> DataFrame:
        """Return a fallback block range per query, with enough lowest-id items to fill its top k."""
        return queries.selectExpr(
            "query_id",
            "floor",
            f"{_BY_ID}L AS shelf",
            "0L AS first_depth",
            f"(least(need, {self.n_items}) - 1) div {self._layout.block_rows} AS last_depth",
            "0D AS bound",
        )

    def places(self) -> DataFrame:
        """Return the mapping from ``item_id`` to each ``block`` that contains the item."""
        return self._places.select("item_id", "block")

    def blocks_at(self, block_ranges: DataFrame) -> DataFrame:
        """Explode each block range into one row per ``block``."""
        depths = F.explode(F.sequence("first_depth", "last_depth"))
        return self._addressed(block_ranges.withColumn("depth", depths))

    def lists(self, prepared: StoredQueries, block_ranges: DataFrame) -> DataFrame:
        """Return each query's ranked top-k matches within its block ranges."""
        spark = block_ranges.sparkSession
        block_ranges = materialize(block_ranges.drop("bound"))
        n_scans = (
            block_ranges.agg(F.expr("sum(last_depth - first_depth + 1)")).first()[0]
            or 0
        )
        block_scans = self.blocks_at(
            repartition_by_key(block_ranges, n_scans, "query_id")
        )
        shard_requests = materialize(
            _group_blocks_by_shard(block_scans, "query_id", "floor")
        )
        n_requests = shard_requests.count()
        n_matches = math.ceil(
            n_requests * (prepared.queries.agg(F.avg("k")).first()[0] or 0)
        )
        # Each query batch replicates its shard, so shrink batches only enough to use all cores.
        cores = spark.sparkContext.defaultParallelism
        batch_rows = min(QUERY_BATCH_ROWS.of(spark), 1 + n_requests // cores)
        batch_counts = materialize(
            shard_requests.groupBy("shard").agg(
                F.ceil(F.count("*") / batch_rows).alias("n_lanes")
            )
        )
        queries = join_lookup_tables(
            shard_requests, {"shard": batch_counts}
        ).withColumn("lane", F.pmod(F.xxhash64("query_id"), "n_lanes"))
        seen = F.col("seen")
        if prepared.long_lists is not None:
            seen_in_shard = prepared.long_lists.withColumnRenamed("seen", "seen_here")
            queries = queries.join(seen_in_shard, ["query_id", "shard"], "left")
            seen = F.concat(seen, F.coalesce("seen_here", F.array()))
        query_details = prepared.queries.select("query_id", "vector", "k", "seen")
        queries = (
            queries.join(query_details, "query_id")
            .withColumn("seen", seen)
            .drop("seen_here")
        )
        items = join_lookup_tables(self._shards, {"shard": batch_counts}).withColumn(
            "lane", F.expr("explode(sequence(0L, n_lanes - 1))")
        )
        # Assign a shard's query batches to consecutive tasks to avoid hash partitioning collisions.
        n_tasks = max(cores, math.ceil(n_requests / batch_rows))
        task_id = F.expr(f"int((pmod(shard, {n_tasks}) * n_lanes + lane) % {n_tasks})")
        left, right = (
            side.withColumn("task", task_id)
            .drop("n_lanes")
            .repartitionById(n_tasks, "task")
            .groupBy("task", "shard", "lane")
            for side in (queries, items)
        )
        return _merge_shard_matches(
            left.cogroup(right).applyInArrow(search_shard, MATCH_SCHEMA), n_matches
        )

    def _keep_vectors(self, items: DataFrame) -> None:
        by_item = self._places.repartition("item_id")
        self._shards = materialize(
            _group_blocks_by_shard(by_item, "item_id").join(items, "item_id")
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        """Add ``shard`` and ``block`` ids.

        The first runs of blocks from many posting partitions share a shard. Each subsequent run
        gets its own shard.
        """
        run_index = F.expr(f"depth div {self._blocks_per_run}")
        shared_shard = F.pmod(F.xxhash64("shelf"), F.lit(self._n_front_shards))
        shard = F.when(run_index == 0, shared_shard).otherwise(
            F.xxhash64("shelf", run_index)
        )
        return df.withColumns({"shard": shard, "block": F.xxhash64("shelf", "depth")})


class BroadcastBlockIndex(BlockIndex):
    """A block index for item tables known to be small. All blocks are broadcast to every task."""

    def admit(
        self, queries: DataFrame, seen: DataFrame | None, exclude_self: bool
    ) -> StoredQueries:
        queries_with_seen = attach_seen_items(queries, seen, self._items, exclude_self)
        columns = {"need": F.expr("bigint(k) + size(seen)"), "floor": F.lit(-math.inf)}
        return StoredQueries(materialize(queries_with_seen.withColumns(columns)), None)

    def lists(self, prepared: StoredQueries, block_ranges: DataFrame) -> DataFrame:
        broadcast_items = self._shared
        batch_rows = QUERY_BATCH_ROWS.of(block_ranges.sparkSession)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_batch in iter_tables(batches, batch_rows):
                yield from search_shard(query_batch, broadcast_items.value).to_batches()

        blocks = F.collect_set("block").alias("blocks")
        query_blocks = self.blocks_at(block_ranges).groupBy("query_id").agg(blocks)
        n_tasks = parallelism(block_ranges.sparkSession)
        queries = prepared.queries.join(query_blocks, "query_id").repartition(n_tasks)
        return queries.mapInArrow(search_partition, MATCH_SCHEMA)

    def _keep_vectors(self, items: DataFrame) -> None:
        item_blocks = self._places.groupBy("item_id").agg(
            F.collect_set("block").alias("blocks")
        )
        self._items = items
        self._shared = broadcast_scoped(
            items.sparkSession, item_blocks.join(items, "item_id").toArrow()
        )


def attach_seen_items(
    queries: DataFrame, seen: DataFrame | None, items: DataFrame, exclude_self: bool
) -> DataFrame:
    """Repartition the queries across all cores and add each query's array of ``seen`` item ids.

    ``seen`` is filtered to the ids in ``items``, which must be small enough to broadcast.
    """
    n_tasks = parallelism(queries.sparkSession)
    queries = queries.select("query_id", "vector", "k").repartition(n_tasks, "query_id")
    if seen is not None:
        # Filtering to these items bounds the array size, however many ratings a user has.
        valid_seen = seen.join(
            F.broadcast(items.select("item_id")), "item_id", "left_semi"
        )
        seen_by_query = valid_seen.groupBy("query_id").agg(
            F.collect_set("item_id").alias("seen")
        )
        queries = queries.join(seen_by_query, "query_id", "left")
    return with_seen_column(queries, exclude_self)


def with_seen_column(queries: DataFrame, exclude_self: bool) -> DataFrame:
    """Ensure a non-null ``seen`` array of item ids for the scoring kernel to mask.

    If ``exclude_self`` is set, the query's own id is appended.
    """
    seen = F.array().cast("array<bigint>")
    if "seen" in queries.columns:
        seen = F.coalesce("seen", seen)
    return queries.withColumn(
        "seen", F.concat(seen, F.array("query_id")) if exclude_self else seen
    )


def _merge_shard_matches(matches: DataFrame, n_matches: int) -> DataFrame:
    """Merge per-shard matches into each query's top k, deduplicating items across shards."""
    deduplicated = (
        repartition_by_key(matches, n_matches, "query_id")
        .groupBy("query_id", "k", "item_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_within(
        deduplicated, ["query_id"], [F.desc("score"), "item_id"], F.col("k"), "rank"
    )
    return top_k.select(*matches.columns)


def _collect_seen_items(pairs: DataFrame, *group_cols: str) -> DataFrame:
    return pairs.groupBy(*group_cols).agg(F.collect_list("item_id").alias("seen"))


def _group_blocks_by_shard(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "shard").agg(F.collect_set("block").alias("blocks"))


def _partition_postings(items: DataFrame, layout: IndexLayout) -> DataFrame:
    """Assign each posting to a primary partition, or to an overflow one for excess duplicates.

    Ties between identical vectors are broken by ascending id, so a query never returns a duplicate
    whose rank exceeds its ``need``. Without overflow partitions, every vector in a large group of
    duplicates would be scored against all the others.
    """
    duplicate_ranks = with_group_row_number(
        items.select("item_id", F.sha2(F.to_json("vector"), 256).alias("digest")),
        "digest",
        ["item_id"],
    ).select("item_id", F.col("position").alias("copy"))
    overflow_level = F.greatest(
        F.lit(0), F.ceil(F.log2(F.col("copy") / _MAX_PRIMARY_DUPLICATES))
    )
    postings = layout.postings().join(duplicate_ranks, "item_id")
    by_id = items.selectExpr("item_id", f"{_BY_ID}L AS shelf", "0D AS reach")
    partition_id = (F.col("list_id") * N_CLASSES + F.col("class")) * 64 + overflow_level
    return postings.withColumn("shelf", partition_id).unionByName(
        by_id, allowMissingColumns=True
    )


def _tiers(block_postings: DataFrame, layout: IndexLayout) -> DataFrame:
    """Summarise each posting list as block ranges that grow geometrically to limit their count."""
    tier = F.floor(_TIERS_PER_DOUBLING * F.log2(F.col("depth") + 1))
    summary = F.struct(
        "shelf",
        F.min("depth").alias("first_depth"),
        F.max("depth").alias("last_depth"),
        *(F.max(name).alias(f"top_{name}") for name in layout.measures),
        F.min("copy").alias("first_copy"),
    )
    return (
        block_postings.filter(F.col("shelf") != _BY_ID)
        .groupBy("list_id", "shelf", tier)
        .agg(summary.alias("tier"))
        .groupBy("list_id")
        .agg(F.collect_list("tier").alias("tiers"))
    )
