"""Top-k maximum inner product search of item vectors for each query vector.

Items have ``item_id`` and ``vector``; queries have ``query_id``, ``vector`` and the result count
``k``. Vectors are arrays of finite doubles, or maps from term to a non-negative double. Results
have ``query_id``, ``k``, ``rank``, ``item_id`` and ``score`` (the exact dot product rounded to six
decimals). They are ranked by descending score, with ties broken by ascending item id. A query
returns fewer than ``k`` results only if there are not enough eligible items.

No plan cross joins queries and items. A small item table is broadcast; a large one is sharded.
Within a task, items that cannot improve a query's top k are pruned before scoring.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.operators.search.approximate import ApproximateSearch
from matinee.operators.search.blocks import BlockIndex, BroadcastBlockIndex
from matinee.operators.search.exact import (
    Audience,
    BoundedSearch,
    BroadcastSearch,
    Cuts,
    Search,
)
from matinee.operators.search.layouts import (
    ApproximateDenseLayout,
    ItemStats,
    ApproximateSparseLayout,
    is_sparse,
)
from matinee.runtime import Limit

BROADCAST_ITEMS = Limit("spark.matinee.broadcastItems", 500_000)
_BROADCAST_BYTES_PER_ITEM = 512

SearchFactory = Callable[[DataFrame], Search]


def exact_search(items: DataFrame) -> Search:
    """Build an exact search over ``items``. The input is scanned more than once."""
    stats = ItemStats.of(items)
    return (
        BroadcastSearch(items)
        if _is_broadcastable(items, stats)
        else BoundedSearch(items, stats)
    )


def approximate_search(
    items: DataFrame, recall: float = 0.96, least_promise: float | None = None
) -> Search:
    """Build an approximate search over ``items`` that targets the given ``recall``.

    Pass ``least_promise`` to set the pruning threshold manually. A value of 0 scans all blocks.
    """
    stats = ItemStats.of(items)
    if not stats.n_items:
        return BroadcastSearch(items)
    layout_cls = ApproximateSparseLayout if is_sparse(items) else ApproximateDenseLayout
    index_cls = BroadcastBlockIndex if _is_broadcastable(items, stats) else BlockIndex
    return ApproximateSearch(
        index_cls(items, stats, layout_cls(items, stats)), recall, least_promise
    )


def _is_broadcastable(items: DataFrame, stats: ItemStats) -> bool:
    limit = BROADCAST_ITEMS.of(items.sparkSession)
    return stats.n_items <= limit and stats.n_bytes <= limit * _BROADCAST_BYTES_PER_ITEM


__all__ = [
    "BROADCAST_ITEMS",
    "Audience",
    "Cuts",
    "Search",
    "SearchFactory",
    "approximate_search",
    "exact_search",
]
