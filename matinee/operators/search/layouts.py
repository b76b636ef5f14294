"""Index layouts that assign items to posting lists, so that queries can prune lists and blocks.

A layout gives each item and query a score bound factor, ``reach``, in each of its posting lists. In
an exact layout, any pair with a positive score shares a list in which the product of their factors
is an upper bound on that score. A layout may split its lists into classes and give each class a
tighter ``bound`` than that product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from matinee.functions.vectors import squared_norm
from matinee.kernels.cones import find_candidate_cones, distinct_unit_vectors
from matinee.operators.skew import join_lookup_tables
from matinee.runtime import materialize, parallelism

N_CLASSES = 6

_MAX_CLUSTERS = 4096
# When norms vary, sorting by norm does most of the pruning, so smaller clusters do not pay off.
_BLOCKS_PER_LARGE_CLUSTER = 256
_ENTRIES_PER_HASHED_LIST = 256


@dataclass(frozen=True)
class ItemStats:
    n_items: int
    n_entries: int
    n_bytes: int

    @classmethod
    def of(cls, items: DataFrame) -> "ItemStats":
        n_bytes = 16 * F.size("vector")
        if _has_string_terms(items):
            n_bytes += F.octet_length(F.array_join(F.map_keys("vector"), ""))
        totals = items.agg(
            F.count("*"), F.sum(F.size("vector")), F.sum(n_bytes)
        ).first()
        return cls(*(total or 0 for total in totals))

    @property
    def block_rows(self) -> int:
        """Rows per block: a power of two from 64 to 4096 that grows with the item count."""
        return 1 << min(12, max(6, 3 * self.n_items.bit_length() // 5))


class IndexLayout(Protocol):
    block_rows: int
    measures: tuple[str, ...] = ("reach",)

    def postings(self) -> DataFrame:
        """Return ``item_id``, ``list_id``, ``class`` and the ``measures`` for each posting."""

    def bound(self) -> Column:
        """Return a probe's score bound for a block range, from each measure's ``top_`` maximum."""
        return F.col("reach") * F.col("top_reach")

    def probes(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and candidate ``list_id``, with ``reach`` but no vector.

        Posting lists whose bound is below a query's ``least_bound`` may be pruned.
        """


class ExactDenseLayout(IndexLayout):
    """Exact layout that clusters dense vectors by their nearest sampled direction."""

    _is_exact = True

    def __init__(self, items: DataFrame, stats: ItemStats):
        norm = F.sqrt(squared_norm("vector"))
        max_norm, p90_norm = items.agg(
            F.max(norm), F.percentile_approx(norm, 0.9, 100)
        ).first()
        n_clusters, self.block_rows = self._shape(
            stats, lengths_differ=p90_norm < 0.99 * max_norm
        )
        sample = (
            items.orderBy(F.xxhash64("item_id"))
            .limit(min(n_clusters, _MAX_CLUSTERS))
            .toArrow()
        )
        self._items = items
        self._longest = max_norm
        self._centres = distinct_unit_vectors(sample["vector"])

    def postings(self) -> DataFrame:
        items = self._items.withColumns({"class": F.lit(0), "least_reach": F.lit(0.0)})
        return self._cones(items, most=1, exact=True)

    def probes(self, queries: DataFrame) -> DataFrame:
        min_factor = F.coalesce(
            F.try_divide("least_bound", F.lit(self._longest)), F.lit(0.0)
        )
        non_zero = queries.filter(F.exists("vector", lambda x: x != 0))
        return self._cones(
            non_zero.withColumn("least_reach", min_factor), None, self._is_exact
        )

    def _shape(self, stats: ItemStats, lengths_differ: bool) -> tuple[int, int]:
        """Return the number of clusters and the number of rows per block."""
        blocks_per_cluster = _BLOCKS_PER_LARGE_CLUSTER if lengths_differ else 1
        return (
            1 + stats.n_items // (blocks_per_cluster * stats.block_rows),
            stats.block_rows,
        )

    def _cones(self, df: DataFrame, most: int | None, exact: bool) -> DataFrame:
        centres = self._centres

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_candidate_cones(batch, centres, most, exact)

        fields = df.drop("vector", "least_reach").dtypes
        schema = (
            "".join(f"{name} {dtype}, " for name, dtype in fields)
            + "list_id long, reach double"
        )
        return df.repartition(parallelism(df.sparkSession)).mapInArrow(
            assign_clusters, schema
        )


class ApproximateDenseLayout(ExactDenseLayout):
    """Dense layout that uses many clusters at any input size.

    A query's ``reach`` decreases with its angle to the cluster centre. This is an estimate rather
    than an upper bound, so the layout is only suitable for approximate search.
    """

    _is_exact = False

    def _shape(self, stats: ItemStats, lengths_differ: bool) -> tuple[int, int]:
        sqrt_n = math.isqrt(stats.n_items)
        return (
            math.ceil(math.cbrt(stats.n_items)) if lengths_differ else sqrt_n
        ), 16 + sqrt_n // 2


class ApproximateSparseLayout(IndexLayout):
    """Inverted index over the terms of sparse vectors, using each term's weight as ``reach``.

    This gives estimates rather than upper bounds, so it is only suitable for approximate search.
    """

    _probe_columns = ("reach",)

    def __init__(self, items: DataFrame, stats: ItemStats):
        self.block_rows = stats.block_rows
        self._items = items
        self._list_id = F.col("term").cast("long")
        if _has_string_terms(items):
            n_lists = 1 + stats.n_entries // _ENTRIES_PER_HASHED_LIST
            self._list_id = F.pmod(F.xxhash64("term"), F.lit(n_lists))

    def postings(self) -> DataFrame:
        entries = self._with_reach(_explode_positive_weights(self._items), "item_id")
        columns = dict.fromkeys(["class", *self.measures])
        return entries.select("item_id", self._list_id.alias("list_id"), *columns)

    def probes(self, queries: DataFrame) -> DataFrame:
        entries = self._with_reach(_explode_positive_weights(queries), "query_id")
        query_cols = queries.drop("vector").columns
        return entries.select(
            *query_cols, self._list_id.alias("list_id"), *self._probe_columns
        )

    def _with_reach(self, entries: DataFrame, id_col: str) -> DataFrame:
        return entries.withColumns({"reach": F.col("weight"), "class": F.lit(0)})


class PrefixFilterLayout(ApproximateSparseLayout):
    """Exact sparse layout based on the prefix filter of Bayardo, Ma and Srikant (2007).

    With terms ordered from least to most frequent, a vector's ``reach`` at a term is the norm of
    its suffix starting at that term. Two vectors overlap only in the suffixes starting at their
    rarest shared term, so the product of those suffix norms bounds the score. Suffix norms are
    small in the long posting lists of frequent terms.

    A user profile has dozens of terms, while a movie has only a few to match. To tighten the bound,
    a posting's class is the number of more frequent terms in its item. Those terms, whose norm is
    ``rest``, can at best match the same number of the query's largest weights on more frequent
    terms. The last class also covers all higher term counts.
    """

    measures = ("reach", "weight", "rest", "class")
    _probe_columns = ("reach", "weight", "rests")

    def __init__(self, items: DataFrame, stats: ItemStats):
        super().__init__(items, stats)
        self._frequencies = materialize(
            _explode_positive_weights(items)
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )

    def bound(self) -> Column:
        return F.least(
            super().bound(), F.expr("weight * top_weight + rests[top_class] * top_rest")
        )

    def _with_reach(self, entries: DataFrame, id_col: str) -> DataFrame:
        frequency_window = Window.partitionBy(id_col).orderBy(
            F.desc("frequency"), "term"
        )
        preceding = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
        squared_weight = F.col("weight") * F.col("weight")
        top_squares = (
            F.coalesce(F.get("squares", i), F.lit(0.0)) for i in range(N_CLASSES - 2)
        )
        partial_norms = map(F.sqrt, accumulate(top_squares, initial=F.lit(0.0)))
        suffix_cols = {
            "rest": F.sqrt(
                F.coalesce(F.sum(squared_weight).over(preceding), F.lit(0.0))
            ),
            "class": F.least(F.count("*").over(preceding), F.lit(N_CLASSES - 1)).cast(
                "int"
            ),
            "squares": F.reverse(
                F.sort_array(F.collect_list(squared_weight).over(preceding))
            ),
        }
        return (
            join_lookup_tables(entries, {"term": self._frequencies})
            .withColumns(suffix_cols)
            .withColumns(
                {
                    "reach": F.hypot("weight", "rest"),
                    "rests": F.array(*partial_norms, "rest"),
                }
            )
        )


def is_sparse(items: DataFrame) -> bool:
    return isinstance(items.schema["vector"].dataType, MapType)


def _has_string_terms(items: DataFrame) -> bool:
    return is_sparse(items) and isinstance(
        items.schema["vector"].dataType.keyType, StringType
    )


def _explode_positive_weights(df: DataFrame) -> DataFrame:
    exploded = df.select("*", F.explode("vector").alias("term", "weight"))
    return exploded.filter("weight > 0").drop("vector")
