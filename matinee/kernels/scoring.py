"""Top-k search over size-bounded blocks of item vectors.

A task emits only each query's top items; the score matrix is computed one small tile at a time.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.scores import SCORE_SCALE
from matinee.kernels.arrays import (
    group_by_key,
    explode_lists,
    iter_tables,
    to_matrix,
    vector_norms,
)
from matinee.kernels.cones import (
    find_candidate_cones,
    distinct_unit_vectors,
    assign_to_cones,
)
from matinee.kernels.leaders import Candidates, to_fixed_point
from matinee.kernels.scorers import DenseScorer, SparseScorer
from matinee.kernels.terms import InvertedIndex

MATCH_SCHEMA = "query_id bigint, k int, rank int, item_id bigint, score double"

# Maps a table of queries to their ranked matches.
Searcher = Callable[[pa.Table], pa.Table]

_QUERIES_AT_ONCE = 1 << 15
_CONE_ROWS = 1 << 10
_LEAST_CONES = 64
_DENSE_BLOCK_ROWS = 1 << 12
_MOST_TILE_CELLS = 1 << 25
_TILE_WIDTH = 256
_CANDIDATES_PER_PLACE = 3


class ItemBlock:
    """A block of items sorted by id, with a scorer for their vectors."""

    def __init__(self, items: pa.Table):
        items = items.sort_by("item_id")
        self.longest = vector_norms(items["vector"]).max()
        self.ids = items["item_id"].to_numpy()
        self.scorer = (SparseScorer if _is_sparse(items) else DenseScorer)(
            items["vector"]
        )


class _TopKAccumulator:
    """Accumulates top-k candidates for a batch of queries across item blocks.

    A query's ``floor`` is a fixed-point lower bound on the scores in its final top k.
    """

    def __init__(self, queries: pa.Table, floor: np.ndarray):
        self.floor = floor
        self._queries = queries
        self._asking = queries.select(["vector", "k", "seen"]).combine_chunks()
        self._reach = (
            vector_norms(queries["vector"]) * (1 + 1e-9) if len(queries) else None
        )
        self._found: list[Candidates] = []
        self._k = queries["k"].to_numpy()
        self._n_found = 0
        self._most_found = _CANDIDATES_PER_PLACE * self._k.sum()

    def hopeful(self, rows: np.ndarray, max_norm: float) -> np.ndarray:
        """Return the query rows whose top k could still include an item of norm ``max_norm``."""
        return rows[to_fixed_point(self._reach[rows] * max_norm) >= self.floor[rows]]

    def visit_if_close(self, block: ItemBlock, rows: np.ndarray) -> None:
        """Score the block, skipping dense queries whose score upper bound is below their floor."""
        if (
            isinstance(block.scorer, DenseScorer)
            and np.isfinite(self.floor[rows]).any()
        ):
            bounds = block.scorer.best_bounds(self._directions[rows], block.longest)
            rows = rows[to_fixed_point(self._reach[rows] * bounds) >= self.floor[rows]]
        if len(rows):
            self.visit(block, rows)

    def visit(self, block: ItemBlock, rows: np.ndarray) -> None:
        queries = self._asking.take(rows)
        k = pc.max(queries["k"]).as_py()
        width = max(1, min(_TILE_WIDTH, _MOST_TILE_CELLS // len(block.ids)))
        seen_by, seen_ids = explode_lists(queries["seen"])
        seen_items = np.searchsorted(block.ids, seen_ids).clip(max=len(block.ids) - 1)
        in_block = block.ids[seen_items] == seen_ids
        seen_by = seen_by[in_block]
        seen_items = seen_items[in_block]
        for index, vectors in enumerate(block.scorer.prepare(queries["vector"], width)):
            start = index * width
            query_rows = rows[start : start + width]
            in_tile = slice(*np.searchsorted(seen_by, [start, start + width]))
            seen = seen_items[in_tile], seen_by[in_tile] - start
            candidates, self.floor[query_rows] = block.scorer.leaders(
                vectors, seen, k, self.floor[query_rows]
            )
            columns, items, scores = candidates
            self._found.append(
                Candidates(query_rows[columns], block.ids[items], scores)
            )
            self._n_found += len(scores)
            if self._n_found > self._most_found:
                self._cut()

    def ranked(self) -> pa.Table:
        """Return each query's top ``k`` candidates, deduplicated and in rank order."""
        return _rank_matches(
            self._queries, Candidates.joined(self._found).reaching(self.floor)
        )

    def _cut(self) -> None:
        """Prune to each query's top ``k``. The k-th score, if present, becomes its new floor."""
        top_k, rank = Candidates.joined(self._found).reaching(self.floor).first(self._k)
        kth = top_k.take(rank == self._k[top_k.queries])
        self.floor[kth.queries] = kth.units
        self._found, self._n_found = [top_k], len(rank)

    @cached_property
    def _directions(self) -> np.ndarray:
        vectors = to_matrix(self._asking["vector"])
        return (vectors / self._reach.clip(min=1e-300)[:, None]).astype(np.float32)


class _ConeIndex:
    """Index of dense vectors with similar norms, grouped by direction into one block per cone."""

    def __init__(self, items: pa.Table):
        items = items.sort_by("item_id")
        sample = items["vector"].take(np.arange(0, len(items), _CONE_ROWS))
        self._centres = distinct_unit_vectors(sample)
        rows_by_cone = assign_to_cones(to_matrix(items["vector"]), self._centres)
        self._blocks = {
            cone: ItemBlock(items.take(rows)) for cone, rows in rows_by_cone.items()
        }

    def search(self, queries: pa.Table) -> pa.Table:
        """Search each query's nearest cone first to get a floor that prunes most other cones."""
        top_k = _TopKAccumulator(queries, np.full(len(queries), -np.inf))
        nearest = assign_to_cones(to_matrix(queries["vector"]), self._centres)
        assignments = [
            (cone, rows) for cone, rows in nearest.items() if cone in self._blocks
        ]
        for cone, rows in assignments:
            top_k.visit(self._blocks[cone], rows)
        max_norm = max(block.longest for block in self._blocks.values())
        min_projection = (top_k.floor - 1) * (1 - 1e-9) / SCORE_SCALE / max_norm
        should_probe = np.zeros((len(self._centres), len(queries)), bool)
        columns = [
            np.arange(len(queries)),
            queries["vector"].combine_chunks(),
            min_projection,
        ]
        query_batch = pa.record_batch(columns, names=["row", "vector", "least_reach"])
        for probes in find_candidate_cones(query_batch, self._centres, most=None):
            should_probe[probes["list_id"].to_numpy(), probes["row"].to_numpy()] = True
        for cone, rows in assignments:
            should_probe[cone, rows] = False
        for cone, block in self._blocks.items():
            top_k.visit_if_close(block, np.flatnonzero(should_probe[cone]))
        return top_k.ranked()


def build_searcher(items: pa.Table) -> Searcher:
    """Build a searcher that indexes items by term, direction or norm, whichever prunes best."""
    if not len(items):
        return partial(search_all, blocks=[])
    if _is_sparse(items):
        index = InvertedIndex(items)
        return lambda queries: _rank_matches(queries, index.leaders(queries))
    norms = vector_norms(items["vector"])
    if (
        len(items) >= _LEAST_CONES * _CONE_ROWS
        and np.median(norms) > 0.99 * norms.max()
    ):
        return _ConeIndex(items).search
    return partial(search_all, blocks=build_blocks_by_norm(items))


def search_in_batches(
    queries: Iterator[pa.RecordBatch], search: Searcher
) -> Iterator[pa.RecordBatch]:
    """Yield matches for a stream of queries, holding a bounded number in memory at a time."""
    for table in iter_tables(queries, _QUERIES_AT_ONCE):
        yield from search(table).to_batches()


def search_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the leading item rows, then yield matches for the ``is_query`` rows that follow."""
    parts = (
        batch.filter(pc.equal(batch["is_query"], is_query))
        for batch in batches
        for is_query in (False, True)
    )
    search = partial(search_all, blocks=[])
    for is_query, group in groupby(
        filter(len, parts), lambda part: part["is_query"][0].as_py()
    ):
        if is_query:
            yield from search_in_batches(group, search)
        else:
            items = (part.select(["item_id", "vector"]) for part in group)
            search = build_searcher(pa.Table.from_batches(items).combine_chunks())


def build_blocks_by_norm(items: pa.Table) -> list[ItemBlock]:
    """Split dense vectors into blocks by descending norm.

    Sparse vectors all have the same norm, so they stay in a single block.
    """
    if _is_sparse(items):
        return [ItemBlock(items)]
    order = np.argsort(-vector_norms(items["vector"]), kind="stable")
    splits = range(_DENSE_BLOCK_ROWS, len(order), _DENSE_BLOCK_ROWS)
    return [ItemBlock(items.take(rows)) for rows in np.split(order, splits)]


def search_all(queries: pa.Table, blocks: list[ItemBlock]) -> pa.Table:
    """Return each query's top ``k`` unseen items, skipping blocks whose max norm is too small."""
    top_k = _TopKAccumulator(queries, np.full(len(queries), -np.inf))
    for block in blocks:
        top_k.visit_if_close(
            block, top_k.hopeful(np.arange(len(queries)), block.longest)
        )
    return top_k.ranked()


def search_shard(queries: pa.Table, items: pa.Table) -> pa.Table:
    """Return each query's top ``k`` unseen items in its ``blocks`` scoring at least ``floor``."""
    top_k = _TopKAccumulator(queries, to_fixed_point(queries["floor"].to_numpy()))
    item_rows = group_by_key(*reversed(explode_lists(items["blocks"])))
    items = items.select(["item_id", "vector"]).combine_chunks()
    query_rows = group_by_key(*reversed(explode_lists(queries["blocks"])))
    norms = vector_norms(items["vector"]) if query_rows else None
    for max_norm, block in sorted(
        ((norms[item_rows[b]].max(), b) for b in query_rows), reverse=True
    ):
        if len(rows := top_k.hopeful(query_rows[block], max_norm)):
            top_k.visit(ItemBlock(items.take(item_rows[block])), rows)
    return top_k.ranked()


def _rank_matches(queries: pa.Table, candidates: Candidates) -> pa.Table:
    k = queries["k"].to_numpy()
    (rows, ids, scores), rank = candidates.first(k)
    return pa.table(
        {
            "query_id": queries["query_id"].to_numpy()[rows].astype(np.int64),
            "k": k[rows].astype(np.int32),
            "rank": rank.astype(np.int32),
            "item_id": ids,
            # Adding zero normalizes -0.0 to 0.0.
            "score": scores / SCORE_SCALE + 0.0,
        }
    )


def _is_sparse(items: pa.Table) -> bool:
    return pa.types.is_map(items["vector"].type)
