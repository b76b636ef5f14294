"""Single-pass approximate search that scans only the blocks with the highest estimated scores."""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.vectors import squared_norm
from matinee.operators.search.blocks import BlockIndex
from matinee.operators.search.exact import Audience, Cuts, Search
from matinee.operators.search.layouts import is_sparse
from matinee.runtime import materialize

CALIBRATION_QUERIES = 512


@dataclass(frozen=True)
class ApproximateSearch(Search):
    """Search that returns full-length results with exact scores, but may miss some top-k items.

    A block is scanned if its estimated score, normalised by the query's maximum ``reach``, is at
    least ``least_promise``. If not provided, this threshold is calibrated once per audience:
    ``CALIBRATION_QUERIES`` sampled queries are scored against all items, and the threshold is set
    to achieve the target ``recall`` on that sample. A query's results therefore never depend on
    the other queries in the same request.
    """

    index: BlockIndex
    recall: float
    least_promise: float | None = None

    def serving(self, audience: Audience, thresholds: Cuts) -> Self:
        if self.least_promise is not None:
            return self
        cache_key = f"{audience.name} at recall {self.recall}"
        if cache_key not in thresholds:
            thresholds[cache_key] = self._measure_cut(audience)
        return replace(self, least_promise=thresholds[cache_key])

    def search(
        self,
        queries: DataFrame,
        seen: DataFrame | None = None,
        exclude_self: bool = False,
    ) -> DataFrame:
        if self.least_promise is None:
            raise ValueError("name an audience with serving(), or give least_promise")
        index = self.index
        prepared = index.admit(queries, seen, exclude_self)
        block_ranges = index.stops(
            prepared.queries, _max_score_bound(queries) * self.least_promise
        )
        return index.lists(
            prepared, block_ranges.unionByName(index.filler_stops(prepared.queries))
        )

    def _measure_cut(self, audience: Audience) -> float:
        index = self.index
        query_ids = audience.rows.select("query_id").distinct()
        sampled_ids = query_ids.orderBy(F.xxhash64("query_id")).head(
            CALIBRATION_QUERIES
        )
        if not sampled_ids:
            return 0.0
        sample_filter = (
            f"query_id IN ({', '.join(str(row.query_id) for row in sampled_ids)})"
        )
        seen = None if audience.seen is None else audience.seen.filter(sample_filter)
        sample = audience.as_queries(audience.rows.filter(sample_filter))
        prepared = index.admit(sample, seen, audience.exclude_self)
        sample = prepared.queries
        all_ranges = index.filler_stops(sample.withColumn("need", F.lit(index.n_items)))
        exact_top_k = materialize(
            index.lists(prepared, all_ranges).select("query_id", "item_id")
        )

        max_bounds = sample.select(
            "query_id", _max_score_bound(sample).alias("largest_reach")
        )
        fallback_ranges = index.filler_stops(sample).withColumn(
            "bound", F.lit(math.inf)
        )
        candidate_blocks = index.blocks_at(
            index.stops(sample).unionByName(fallback_ranges)
        )
        relative_bound = F.coalesce(
            F.try_divide("bound", "largest_reach"), F.lit(math.inf)
        )
        match_bounds = (
            F.broadcast(exact_top_k)
            .join(index.places(), "item_id")
            .join(candidate_blocks, ["query_id", "block"])
            .join(F.broadcast(max_bounds), "query_id")
            .groupBy("query_id", "item_id")
            .agg(F.max(relative_bound).alias("promise"))
        )
        bounds = sorted(row.promise for row in match_bounds.collect())
        # Lower the threshold slightly so that rounding cannot prune the block that determines it.
        return (
            bounds[int((1 - self.recall) * (len(bounds) - 1))] * (1 - 1e-9)
            if bounds
            else 0.0
        )


def _max_score_bound(queries: DataFrame) -> Column:
    if is_sparse(queries):
        return F.array_max(F.map_values("vector"))
    return F.sqrt(squared_norm("vector"))
