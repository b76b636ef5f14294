"""Exact top-k similarity search over a bounded set of sparse vectors, with candidate pruning.

A query first probes the posting lists of its terms, to the depth required by the prefix filter of
Bayardo, Ma and Srikant (2007). A vector's prefix norm (``reach``) at a term is the L2 norm over
that term and all more frequent ones. The product of two prefix norms at the rarest shared term is
an upper bound on the score. Queries that would probe too deep, such as taste profiles, fall back to
a quantized full scan (``_Screen``) using one byte per pair. Neither method prunes items with very
many terms, so those are scored by matrix multiplication.

With a small vocabulary, many queries share each term and scan its posting list as a batch. This
costs about as little per pair as the full scan and skips items that share no term with the queries.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.scores import SCORE_SCALE
from matinee.kernels.arrays import (
    ArrowColumn,
    group_by_key,
    explode_lists,
    explode_maps,
    iter_padded_batches,
    chunk_ranges,
    expand_ranges,
)
from matinee.kernels.leaders import Candidates, to_fixed_point

_TILE_WIDTH = 512
_PAIRS_AT_ONCE = 1 << 16
# Approximate cost of probing one posting, relative to checking one item in a full scan.
_PAIR_COST = 32
# Fraction of the full scan cost that a short query may spend per step to raise its score threshold.
_TRIAL_SHARE = 1 / 4

_SCREEN_CELLS = 1 << 17
# The full scan rounds a term's weights up to one of _GRADES levels and scales a perfect score to
# _TOP_SCORE. With at most _BYTE_TERMS terms, bounds stay below 208 * (1 + sqrt(16) / 32) + 16 = 250.
_GRADES = 32
_TOP_SCORE = 208
_BYTE_TERMS = 16

# A batch scan holds this many query weights, including zeros, and needs enough queries to pay off.
_SWEEP_CELLS = 1 << 22
_LEAST_SWEEP_WIDTH = 1 << 10
# A batch scan scales vectors to this norm and rounds each weight up to an integer. With at most
# _BYTE_TERMS terms, a dot product stays below (250 + sqrt(16))^2, which fits in 16 bits.
_COARSE_LENGTH = 250
_STRETCH_ROWS = 1 << 11
# A query's initial score threshold comes from the top blocks of its most promising posting lists.
_FIRST_LISTS = 3
_FIRST_STRETCHES = 8
_FIRST_WIDTH = 64


class _SparseVectors(NamedTuple):
    """Sparse vectors in a CSR-like layout, with terms ordered by descending frequency.

    ``commoner`` is a 64-bit mask with a bit set for each preceding term in the same vector.
    """

    starts: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    reach: np.ndarray
    commoner: np.ndarray

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return expand_ranges(self.starts[rows], self.sizes[rows])


class InvertedIndex:
    """Index of items sorted by id, with one posting list per term in descending prefix norm order."""

    def __init__(self, items: pa.Table):
        items = items.sort_by("item_id")
        counts = pc.value_counts(explode_maps(items["vector"])[1])
        frequency_order = np.argsort(-counts.field("counts").to_numpy(), kind="stable")
        self.ids = items["item_id"].to_numpy()
        self.vocabulary = counts.field("values").take(frequency_order)
        vectors = self._encoded(items["vector"])
        self._longest = vectors.reach.max(initial=1e-100)
        sort_keys = self._place(vectors.codes, vectors.reach)
        order = np.flatnonzero(np.repeat(vectors.sizes <= _BYTE_TERMS, vectors.sizes))
        order = order[np.argsort(sort_keys[order], kind="stable")]
        self.long_items = np.flatnonzero(vectors.sizes > _BYTE_TERMS)
        self._places = sort_keys[order]
        terms = np.arange(len(self.vocabulary))
        self._heads = np.searchsorted(self._places, self._place(terms, np.inf))
        self._listed = np.repeat(
            np.arange(len(self.ids), dtype=np.int32), vectors.sizes
        )[order]
        self._weights = vectors.weights[order]
        self._commoner = vectors.commoner[order]
        self.vectors = vectors._replace(reach=None, commoner=None)

    def leaders(self, queries: pa.Table) -> Candidates:
        """Return the ids of the top ``k`` unseen items for each row of ``queries``."""
        vectors = self._encoded(queries["vector"])
        k = queries["k"].to_numpy().astype(np.int64)
        seen = queries["seen"].combine_chunks()
        thresholds = np.full(len(k), -np.inf)
        needs_full_scan = np.zeros(len(k), bool)
        results, is_scanned = [], np.zeros(len(k), bool)
        for rows in self._sweeps(vectors):
            tile = _Tile(
                self, vectors, rows, k[rows], seen.take(rows), thresholds[rows]
            )
            _PostingListScanner(
                self._stretches, tile, vectors.reach[tile.cells], self._longest
            ).run()
            is_scanned[rows] = True
            results.append(tile.finished(is_scanned[rows]))
        for rows in _split_into_tiles(np.flatnonzero(~is_scanned)):
            tile = _Tile(
                self, vectors, rows, k[rows], seen.take(rows), thresholds[rows]
            )
            needs_full_scan[rows] = self._follow_lists(tile, vectors)
            thresholds[rows] = tile.floor
            results.append(tile.finished(~needs_full_scan[rows]))
        for rows in _split_into_tiles(np.flatnonzero(needs_full_scan)):
            tile = _Tile(
                self, vectors, rows, k[rows], seen.take(rows), thresholds[rows]
            )
            self._screen.offer_to(tile)
            results.append(tile.finished(needs_full_scan[rows]))
        return Candidates.joined(results)

    @cached_property
    def _screen(self) -> "_Screen":
        return _Screen(self.vectors, len(self.vocabulary), self._longest)

    @cached_property
    def _stretches(self) -> list[list["_Stretch"]]:
        return _build_posting_lists(self.vectors, len(self.vocabulary), self._longest)

    def _sweeps(self, vectors: _SparseVectors) -> list[np.ndarray]:
        """Batch the queries whose posting lists are, in total, no longer than a full scan.

        Long lists are not counted: their terms have such low weights that the prefix filter prunes
        most of their postings.
        """
        lengths = np.diff(self._heads, append=len(self._listed))
        lengths[lengths > len(self.ids) / _PAIR_COST] = 0
        query_idx = np.repeat(np.arange(len(vectors.sizes)), vectors.sizes)
        cost = np.bincount(query_idx, lengths[vectors.codes], len(vectors.sizes))
        rows = np.flatnonzero((cost <= len(self.ids)) & (vectors.sizes > 0))
        width = _SWEEP_CELLS // max(1, len(self.vocabulary))
        if min(width, len(rows)) < _LEAST_SWEEP_WIDTH:
            return []
        return np.array_split(rows, -(-len(rows) // width))

    def _follow_lists(self, tile: "_Tile", vectors: _SparseVectors) -> np.ndarray:
        """Probe posting lists in growing steps and return a mask of queries needing a full scan."""
        columns, width = tile.columns, len(tile.k)
        norms = vectors.reach[tile.cells]
        sizes = np.bincount(columns, minlength=width)
        position = self._heads[tile.codes]
        stride = 1 + 2 * tile.k[columns] // sizes[columns]
        budget = len(self.ids) / _PAIR_COST
        over_budget = np.zeros(width, bool)
        trial_budget = np.inf
        while True:
            cutoffs = tile.least_scores()[columns]
            end = np.searchsorted(
                self._places, self._place(tile.codes, cutoffs / norms), "right"
            )
            remaining = (end - position).clip(min=0)
            steps = np.minimum(remaining, stride)
            is_trial = np.bincount(columns, steps, width) <= trial_budget
            over_budget |= ~is_trial & (np.bincount(columns, remaining, width) > budget)
            steps[over_budget[columns]] = 0
            if not steps.any():
                return over_budget
            required_masks = self._needed_terms(tile, vectors, cutoffs)
            for chunk in chunk_ranges(steps):
                probes, cells = expand_ranges(position[chunk], steps[chunk])
                has_overlap = (
                    self._commoner[cells] & required_masks[chunk][probes]
                ) != 0
                meets_cutoff = (
                    self._weights[cells]
                    >= (cutoffs[chunk] / tile.weights[chunk])[probes]
                )
                candidates = np.flatnonzero(has_overlap | meets_cutoff)
                tile.offer(
                    columns[chunk][probes[candidates]], self._listed[cells[candidates]]
                )
            position, stride = position + steps, 4 * stride
            trial_budget = budget * _TRIAL_SHARE * (sizes <= _BYTE_TERMS)

    def _needed_terms(
        self, tile: "_Tile", vectors: _SparseVectors, cutoffs: np.ndarray
    ) -> np.ndarray:
        """Return, per query term, a bitmask of more frequent terms that a match must overlap.

        The most frequent terms are omitted if together they cannot raise a score to its cutoff.
        """
        masks = vectors.commoner[tile.cells]
        prefix_norms = vectors.reach[tile.cells]
        active = np.arange(len(masks))
        n_preceding = active - np.searchsorted(tile.columns, tile.columns)
        masks[n_preceding <= _BYTE_TERMS] = 0
        for lag in range(1, _BYTE_TERMS + 1):
            active = active[
                (n_preceding[active] >= lag) & (n_preceding[active] <= _BYTE_TERMS)
            ]
            bound = (
                np.hypot(tile.weights[active], prefix_norms[active - lag])
                * self._longest
            )
            active = active[bound >= cutoffs[active]]
            masks[active] |= _to_bitmasks(tile.codes[active - lag])
        return masks

    def _place(self, codes: np.ndarray, reach: np.ndarray | float) -> np.ndarray:
        """Return a sort key that orders by term, then by descending prefix norm."""
        return 4.0 * codes - np.clip(reach / self._longest, 0, 2)

    def _encoded(self, maps: ArrowColumn) -> _SparseVectors:
        rows, terms, weights = explode_maps(maps)
        codes = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        valid = np.flatnonzero((codes >= 0) & (weights > 0))
        valid = valid[
            np.argsort(rows[valid] * len(self.vocabulary) + codes[valid], kind="stable")
        ]
        sizes = np.bincount(rows[valid], minlength=len(maps))
        codes, weights = codes[valid], weights[valid]
        prefix_norms = np.empty(len(valid))
        prefix_bits = np.zeros(len(valid), np.uint64)
        for _, cells, mask in iter_padded_batches(sizes, _PAIRS_AT_ONCE):
            prefix_norms[cells[mask]] = np.sqrt(np.cumsum(weights[cells] ** 2, axis=1))[
                mask
            ]
            bits = _to_bitmasks(codes[cells[:, :-1]])
            prefix_bits[cells[:, 1:][mask[:, 1:]]] = np.bitwise_or.accumulate(bits, 1)[
                mask[:, 1:]
            ]
        return _SparseVectors(
            np.cumsum(sizes) - sizes, sizes, codes, weights, prefix_norms, prefix_bits
        )


class _Tile:
    """A bounded batch of queries, indexed by column, with their running top-k results."""

    def __init__(
        self,
        index: InvertedIndex,
        vectors: _SparseVectors,
        rows: np.ndarray,
        k: np.ndarray,
        seen: ArrowColumn,
        floor: np.ndarray,
    ):
        self.k, self.floor = k, floor
        self.columns, self.cells = vectors.cells(rows)
        self.codes, self.weights = (
            vectors.codes[self.cells],
            vectors.weights[self.cells],
        )
        self._index = index
        self._rows = rows
        self._n_items = len(index.ids)
        query_terms = np.unique(self.codes)
        self._slots = np.zeros(len(index.vocabulary), np.int32)
        self._slots[query_terms] = np.arange(1, len(query_terms) + 1)
        self._dense = np.zeros((len(rows), len(query_terms) + 1))
        self._dense[self.columns, self._slots[self.codes]] = self.weights
        seen_by, seen_ids = explode_lists(seen)
        items = np.searchsorted(index.ids, seen_ids).clip(max=self._n_items - 1)
        self._seen = np.sort(
            (seen_by * self._n_items + items)[index.ids[items] == seen_ids]
        )
        self._best = Candidates.joined([])
        self._last_item = np.full(len(rows), self._n_items)

    def least_scores(self) -> np.ndarray:
        """Return a cutoff per query, safely below any score that rounds to its threshold."""
        return (self.floor - 1).clip(min=0) * (1 - 1e-9) / SCORE_SCALE

    def offer(self, columns: np.ndarray, items: np.ndarray) -> None:
        """Score the given query-item pairs and keep each query's top ``k`` unseen items."""
        self._keep(columns, items, self._units(columns, items))

    def finished(self, selected: np.ndarray) -> Candidates:
        """Return the results for the selected queries, keyed by query row and item id.

        Short result lists are padded with the smallest ids that score 0.
        """
        for items in (
            _split_into_tiles(self._index.long_items) if selected.any() else []
        ):
            self._offer_all(np.flatnonzero(selected), items)
        n_padding = self.k + np.bincount(
            self._seen // self._n_items, minlength=len(self.k)
        )
        n_padding = n_padding.clip(0, self._n_items) * (selected & (self.floor <= 0))
        for chunk in chunk_ranges(n_padding):
            query_idx, items = expand_ranges(np.zeros_like(chunk), n_padding[chunk])
            self.offer(chunk[query_idx], items)
        columns, items, scores = self._best.take(selected[self._best.queries])
        return Candidates(self._rows[columns], self._index.ids[items], scores)

    def _keep(self, columns: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        threshold = self.floor[columns]
        qualifies = (scores > threshold) | (
            (scores == threshold) & (items < self._last_item[columns])
        )
        candidates = Candidates(columns, items, scores).take(np.flatnonzero(qualifies))
        if len(self._seen):
            pairs = candidates.queries * self._n_items + candidates.items
            nearest_seen = self._seen.take(
                np.searchsorted(self._seen, pairs), mode="clip"
            )
            candidates = candidates.take(nearest_seen != pairs)
        if len(candidates.items):
            self._best, rank = Candidates.joined([self._best, candidates]).first(self.k)
            kth = self._best.take(rank == self.k[self._best.queries])
            self.floor[kth.queries], self._last_item[kth.queries] = kth.units, kth.items

    def _offer_all(self, columns: np.ndarray, items: np.ndarray) -> None:
        vectors = self._index.vectors
        item_idx, cells = vectors.cells(items)
        slots, rows = np.unique(self._slots[vectors.codes[cells]], return_inverse=True)
        weights = np.zeros((len(slots), len(items)))
        weights[rows, item_idx] = vectors.weights[cells]
        scores = to_fixed_point(self._dense[np.ix_(columns, slots)] @ weights)
        column, item = np.nonzero(scores >= self.floor[columns, None].clip(min=1))
        self._keep(columns[column], items[item], scores[column, item])

    def _units(self, columns: np.ndarray, items: np.ndarray) -> np.ndarray:
        vectors = self._index.vectors
        scores = np.zeros(len(items))
        for chunk in chunk_ranges(vectors.sizes[items]):
            pairs, cells = vectors.cells(items[chunk])
            offsets = (columns[chunk] * self._dense.shape[1])[pairs]
            query_weights = self._dense.take(
                offsets + self._slots.take(vectors.codes.take(cells))
            )
            scores[chunk] = np.bincount(
                pairs, query_weights * vectors.weights.take(cells)
            )
        return to_fixed_point(scores)


class _Screen:
    """Full scan that bounds a tile's scores using a lookup table of products rounded up to uint8."""

    def __init__(self, items: _SparseVectors, n_terms: int, max_norm: float):
        term_max = np.zeros(n_terms)
        np.maximum.at(term_max, items.codes, items.weights)
        levels = (
            (items.weights / term_max[items.codes] * _GRADES)
            .astype(int)
            .clip(max=_GRADES - 1)
        )
        bin_keys, bins = np.unique(
            items.codes * np.int64(_GRADES) + levels, return_inverse=True
        )
        self._longest = max_norm
        self._weights = np.zeros(len(bin_keys))
        np.maximum.at(self._weights, bins, items.weights)
        self._n_grades = np.bincount(bin_keys // _GRADES, minlength=n_terms)
        self._first_grade = np.cumsum(self._n_grades) - self._n_grades
        by_size = group_by_key(items.sizes, np.arange(len(items.sizes)))
        self._by_size = []
        for size, rows in sorted(by_size.items(), key=lambda group: -len(group[1])):
            if 0 < size <= _BYTE_TERMS:
                item_bins = bins[items.starts[rows] + np.arange(size)[:, None]]
                # Sort within each run so adjacent items share table rows, for cache locality.
                order = np.lexsort(
                    (*item_bins[1::-1], np.frexp(np.arange(len(rows)))[1])
                )
                self._by_size.append((rows[order], item_bins.take(order, axis=1)))

    def offer_to(self, tile: _Tile) -> None:
        """Score every pair that shares a term and whose upper bound meets the query's threshold."""
        width = -(-len(tile.k) // 64) * 64
        norms = np.sqrt(np.bincount(tile.columns, tile.weights**2, width))
        scale = _TOP_SCORE / (norms * self._longest).clip(min=1e-100)
        products, product_rows = self._products(tile, scale)
        step = _SCREEN_CELLS // width
        candidates = []
        n_candidates = 0
        cutoffs = None
        flush_size = min(_PAIRS_AT_ONCE, 2 * tile.k.sum())
        for items, bins in self._by_size:
            for start in range(0, len(items), step):
                if cutoffs is None:
                    cutoffs = np.ceil(
                        np.resize(tile.least_scores(), width) * scale
                    ).clip(1, 255)
                    cutoffs = np.tile(cutoffs.astype(np.uint8), step)
                bounds = _sum_rows(
                    products, product_rows.take(bins[:, start : start + step])
                )
                cells = _sparse_flatnonzero(bounds.ravel() >= cutoffs[: bounds.size])
                candidates.append((cells % width, items[start + cells // width]))
                n_candidates += len(cells)
                if n_candidates >= flush_size:
                    tile.offer(*map(np.concatenate, zip(*candidates)))
                    candidates, n_candidates, cutoffs = [], 0, None
        if n_candidates:
            tile.offer(*map(np.concatenate, zip(*candidates)))

    def _products(
        self, tile: _Tile, scale: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup table and each weight bin's row. Bins no query uses share a zero row."""
        entries, bins = expand_ranges(
            self._first_grade[tile.codes], self._n_grades[tile.codes]
        )
        is_queried = np.bincount(bins, minlength=len(self._weights)) > 0
        rows = np.cumsum(is_queried) * is_queried
        products = np.zeros((is_queried.sum() + 1, len(scale)), np.uint8)
        scaled = (tile.weights * scale[tile.columns])[entries]
        products[rows[bins], tile.columns[entries]] = np.ceil(
            scaled * self._weights[bins]
        )
        return products, rows


class _Stretch(NamedTuple):
    """A posting list block whose items have the same number of more frequent terms.

    Each row holds the list's term followed by those terms. ``reach`` is the maximum row norm,
    ``weight`` the maximum weight of the list's term, and ``rest`` the maximum norm of the others.
    """

    items: np.ndarray
    codes: np.ndarray
    coarse: np.ndarray
    reach: float
    weight: float
    rest: float

    def bounds(self, table: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        """Return the quantized dot products of ``rows`` with each query column of ``table``."""
        weights = self.coarse[rows].astype(np.uint16)
        return np.einsum("it,itq->iq", weights, table.take(self.codes[rows], axis=0))


class _PostingListScanner:
    """Scans each posting list for all of a tile's queries that contain its term, as one batch.

    In the list of a pair's rarest shared term, the quantized dot product bounds the full score.
    """

    def __init__(
        self,
        lists: list[list[_Stretch]],
        tile: _Tile,
        reach: np.ndarray,
        max_norm: float,
    ):
        self._lists = lists
        self._tile = tile
        self._reach = reach
        width = len(tile.k)
        norms = np.sqrt(np.bincount(tile.columns, tile.weights**2, width))
        scale = _COARSE_LENGTH / norms.clip(min=1e-100)
        self._scale = scale * _COARSE_LENGTH / max_norm
        self._coarse = np.zeros((width, len(lists)), np.uint8)
        self._coarse[tile.columns, tile.codes] = np.ceil(
            tile.weights * scale[tile.columns]
        )
        entries, ranks = _top_k_per_group(tile.columns, tile.weights, _BYTE_TERMS - 1)
        squares = np.zeros((_BYTE_TERMS, width))
        squares[ranks + 1, tile.columns[entries]] = tile.weights[entries] ** 2
        self._heaviest = np.sqrt(np.cumsum(squares, axis=0))
        self._least = tile.least_scores()
        self._enough = tile.k.sum() // 2
        self._passing, self._n_passing = [], 0

    def run(self) -> None:
        """Score every pair that shares a term and whose upper bound meets the query's threshold."""
        tile = self._tile
        means = np.array(
            [np.mean([block.weight for block in blocks] or 0) for blocks in self._lists]
        )
        estimated_scores = tile.weights * means[tile.codes]
        seeds, _ = _top_k_per_group(tile.columns, estimated_scores, _FIRST_LISTS)
        for term, columns in group_by_key(
            tile.codes[seeds], tile.columns[seeds]
        ).items():
            for chunk in (
                _split_into_tiles(columns, _FIRST_WIDTH) if self._lists[term] else []
            ):
                self._offer_best(self._lists[term][:_FIRST_STRETCHES], chunk)
        self._flush()
        for term, entries in reversed(
            group_by_key(tile.codes, np.arange(len(tile.codes))).items()
        ):
            self._offer_passing(self._lists[term], entries)
        self._flush()

    def _offer_best(self, blocks: list[_Stretch], columns: np.ndarray) -> None:
        """Seed each query's threshold from the roughly ``k`` items with the largest upper bounds."""
        table = self._table(columns)
        k = self._tile.k[columns]
        items = np.concatenate([block.items for block in blocks])
        bounds = np.concatenate([block.bounds(table) for block in blocks])
        n_groups = min(len(items), 4 * k.max() + 1)
        truncated = bounds[: len(items) // n_groups * n_groups]
        maxima = np.sort(
            truncated.reshape(-1, n_groups, len(columns)).max(axis=0), axis=0
        )
        cutoffs = maxima[(n_groups - 1 - k).clip(min=0), np.arange(len(columns))]
        self._pass(bounds >= cutoffs, items, columns)

    def _offer_passing(self, blocks: list[_Stretch], entries: np.ndarray) -> None:
        queries = self._tile.columns[entries]
        weights = self._tile.weights[entries]
        prefix_norms = self._reach[entries]
        in_table = np.zeros(len(entries), bool)
        for block in blocks:
            residual_norms = self._heaviest[block.codes.shape[1] - 1, queries]
            split_bound = weights * block.weight + residual_norms * block.rest
            is_active = (
                np.minimum(prefix_norms * block.reach, split_bound)
                >= self._least[queries]
            )
            if not is_active.any():
                continue
            # Reusing a table with a few inactive columns is cheaper than rebuilding it.
            if (
                is_active & ~in_table
            ).any() or 4 * is_active.sum() < 3 * in_table.sum():
                in_table, columns = is_active, queries[is_active]
                table = self._table(columns)
                step = 1 + _SCREEN_CELLS // len(columns)
            cutoffs = (
                (self._least[columns] * self._scale[columns])
                .clip(1, 65535)
                .astype(np.uint16)
            )
            for start in range(0, len(block.items), step):
                rows = slice(start, start + step)
                self._pass(
                    block.bounds(table, rows) >= cutoffs, block.items[rows], columns
                )

    def _table(self, columns: np.ndarray) -> np.ndarray:
        return self._coarse[columns].T.astype(np.uint16, order="C")

    def _pass(
        self, is_candidate: np.ndarray, items: np.ndarray, columns: np.ndarray
    ) -> None:
        rows, query_idx = np.divmod(np.flatnonzero(is_candidate), len(columns))
        if len(rows):
            self._passing.append((columns[query_idx], items[rows]))
            self._n_passing += len(rows)
        if self._n_passing >= self._enough:
            self._flush()

    def _flush(self) -> None:
        if self._n_passing:
            columns, items = map(np.concatenate, zip(*self._passing))
            # Sort by query so its weights stay in cache while its pairs are scored.
            pairs = np.sort(columns << 32 | items)
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            self._tile.offer(pairs >> 32, pairs & 0xFFFFFFFF)
            self._passing, self._n_passing, self._least = (
                [],
                0,
                self._tile.least_scores(),
            )


def _build_posting_lists(
    items: _SparseVectors, n_terms: int, max_norm: float
) -> list[list[_Stretch]]:
    """Build each term's blocks by descending prefix norm, skipping items with too many terms."""
    lists = [[] for _ in range(n_terms)]
    for depth in range(_BYTE_TERMS):
        eligible = np.flatnonzero(
            (items.sizes > depth) & (items.sizes <= _BYTE_TERMS)
        ).astype(np.int32)
        for term, postings in group_by_key(
            items.codes[items.starts[eligible] + depth], eligible
        ).items():
            cells = items.starts[postings, None] + np.arange(depth, -1, -1)
            codes = items.codes[cells].astype(np.uint16)
            weights = items.weights[cells]
            quantized = np.ceil(weights * (_COARSE_LENGTH / max_norm)).astype(np.uint8)
            residual_norms = np.linalg.norm(weights[:, 1:], axis=1)
            norms = np.stack(
                [np.hypot(weights[:, 0], residual_norms), weights[:, 0], residual_norms]
            )
            for rows in np.array_split(
                np.argsort(-norms[0]), -(-len(postings) // _STRETCH_ROWS)
            ):
                maxima = norms[:, rows].max(axis=1)
                lists[term].append(
                    _Stretch(postings[rows], codes[rows], quantized[rows], *maxima)
                )
    return [
        sorted(blocks, key=lambda b: (-round(b.reach, 2), -b.rest)) for blocks in lists
    ]


def _top_k_per_group(
    group_ids: np.ndarray, values: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each group's ``count`` largest values.

    ``group_ids`` must be sorted.
    """
    ranks = np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
    return np.lexsort((-values, group_ids))[ranks < count], ranks[ranks < count]


def _to_bitmasks(codes: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (codes % 64).astype(np.uint64)


def _sparse_flatnonzero(flags: np.ndarray) -> np.ndarray:
    """Like ``flatnonzero``, but skips all-false blocks of 64. Length must be a multiple of 64."""
    words = np.flatnonzero(np.packbits(flags).view(np.uint64) != 0)
    cells = np.flatnonzero(flags.reshape(-1, 64).take(words, axis=0))
    return words[cells >> 6] * 64 + (cells & 63)


def _sum_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the rows of a uint8 ``table`` indexed by each column of ``rows``."""
    sums = table.take(rows[0], axis=0)
    for indices in rows[1:]:
        sums += table.take(indices, axis=0)
    return sums


def _split_into_tiles(rows: np.ndarray, width: int | None = None) -> list[np.ndarray]:
    width = width or _TILE_WIDTH
    return [rows[start : start + width] for start in range(0, len(rows), width)]
