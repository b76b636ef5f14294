"""Score a block of item vectors against batches of roughly a hundred query vectors.

``leaders`` returns a small set of unseen candidates per query, including its top ``k`` at or above
its score floor. It also returns the floors, raised where that is safe. Items and queries are
identified by row index.
"""

import numpy as np
import pyarrow.compute as pc

from matinee.functions.scores import SCORE_SCALE
from matinee.kernels.arrays import (
    ArrowColumn,
    explode_maps,
    iter_padded_batches,
    to_matrix,
    vector_norms,
)
from matinee.kernels.leaders import Candidates, select_tile_candidates, to_fixed_point

# Item and query row indices of the pairs to exclude from the results.
SeenPairs = tuple[np.ndarray, np.ndarray]
TopCandidates = tuple[Candidates, np.ndarray]

_GATHER_CELLS = 1 << 17

# The prefilter scales vectors to this norm and rounds each weight up to an integer. A dot product
# over at most _MAX_UINT16_TERMS terms then stays below (224 + sqrt(900))^2, which fits in 16 bits.
_QUANTIZED_NORM = 224
_MAX_UINT16_TERMS = 900
_SCREEN_GROUPS = 128
# Approximate cost of scoring a pair individually, relative to scoring it in a tile.
_PAIR_COST = 12


class DenseScorer:
    def __init__(self, vectors: ArrowColumn):
        self._items = to_matrix(vectors)

    def prepare(self, vectors: ArrowColumn, width: int) -> list[np.ndarray]:
        return np.split(to_matrix(vectors), range(width, len(vectors), width))

    def leaders(
        self, queries: np.ndarray, seen: SeenPairs, k: int, floor: np.ndarray
    ) -> TopCandidates:
        tile = self._items @ queries.T
        tile[seen] = -np.inf
        return select_tile_candidates(tile, k, floor)

    def best_bounds(self, directions: np.ndarray, max_norm: float) -> np.ndarray:
        """Return a tight upper bound on each unit vector's best score, using float32 for speed."""
        items = (self._items / (max_norm or 1)).astype(np.float32)
        chunk_size = 1 + _GATHER_CELLS // len(items)
        chunks = np.split(directions, range(chunk_size, len(directions), chunk_size))
        max_scores = np.concatenate(
            [(chunk @ items.T).max(axis=1) for chunk in chunks]
        ).astype(float)
        return (max_scores + (items.shape[1] + 4) * 2.0**-23) * max_norm


class SparseScorer:
    """Prefilters pairs in 16-bit integers (several times faster), then rescores those that pass."""

    def __init__(self, vectors: ArrowColumn):
        rows, terms, self._weights = explode_maps(vectors)
        encoded = terms.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._sizes = np.bincount(rows, minlength=len(vectors))
        self._scale = _QUANTIZED_NORM / (vector_norms(vectors).max() or 1)
        quantized = np.ceil(self._weights * self._scale)
        self._coarse_batches = [
            (
                items,
                self._codes[cells],
                (quantized[cells] * mask).astype(_accumulator_dtype(cells)),
            )
            for items, cells, mask in iter_padded_batches(
                self._sizes, _GATHER_CELLS // 128
            )
        ]
        # Rounding both vectors' weights up inflates an item's dot product by at most this much.
        max_error = np.bincount(
            rows, quantized, len(vectors)
        ) + _QUANTIZED_NORM * np.sqrt(self._sizes)
        self._group = min(64, 1 + len(vectors) // _SCREEN_GROUPS)
        self._group_excess = np.maximum.reduceat(
            max_error, range(0, len(max_error), self._group)
        )

    def prepare(self, vectors: ArrowColumn, width: int) -> list[tuple[np.ndarray, ...]]:
        rows, terms, weights = explode_maps(vectors)
        codes = pc.index_in(terms, self._vocabulary).fill_null(-1).to_numpy()
        rows, codes, weights = rows[codes >= 0], codes[codes >= 0], weights[codes >= 0]
        splits = np.searchsorted(rows, range(width, len(vectors), width))
        return list(
            zip(
                *(np.split(column, splits) for column in (rows % width, codes, weights))
            )
        )

    def leaders(
        self, queries: tuple, seen: SeenPairs, k: int, floor: np.ndarray
    ) -> TopCandidates:
        columns, codes, weights = queries
        is_query_term = np.bincount(codes, minlength=len(self._vocabulary)) > 0
        term_rows = np.cumsum(is_query_term) * is_query_term
        norms = np.sqrt(np.bincount(columns, weights**2, len(floor)))
        scale = _QUANTIZED_NORM / norms.clip(min=1e-100)
        exact, quantized = (
            np.zeros((is_query_term.sum() + 1, len(floor)), dtype)
            for dtype in ("f8", "u2")
        )
        exact[term_rows[codes], columns] = weights
        quantized[term_rows[codes], columns] = np.ceil(weights * scale[columns])
        unit = scale * self._scale / SCORE_SCALE
        is_candidate, floor = self._screen(quantized, term_rows, seen, k, floor, unit)
        items = np.flatnonzero(is_candidate.any(axis=1))
        if np.count_nonzero(is_candidate) * _PAIR_COST <= len(items) * len(floor):
            return (
                self._score_pairs(exact, term_rows, is_candidate).reaching(floor),
                floor,
            )
        tile = np.where(
            is_candidate[items], self._score_tile(exact, term_rows, items), -np.inf
        )
        candidates, floor = select_tile_candidates(tile, k, floor)
        return candidates._replace(items=items[candidates.items]), floor

    def _screen(
        self,
        quantized: np.ndarray,
        term_rows: np.ndarray,
        seen: SeenPairs,
        k: int,
        floor: np.ndarray,
        unit: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Raise each floor to a lower bound on the k-th score; flag unseen pairs that may reach it.

        ``unit`` is one fixed-point score unit (1e-6) on each query's quantized dot product scale.
        """
        groups = np.zeros((len(self._group_excess), self._group, len(floor)), np.uint16)
        bounds = groups.reshape(-1, len(floor))[: len(self._sizes)]
        for items, codes, weights in self._coarse_batches:
            products = np.einsum(
                "it,itq->iq", weights, quantized.take(term_rows[codes], axis=0)
            )
            bounds[items] = (
                products if weights.dtype == np.uint16 else products.clip(max=65535)
            )
        bounds[seen] = 0
        if len(groups) >= k:
            lower_bound = np.partition(
                groups.max(axis=1) - self._group_excess[:, None], -k, axis=0
            )[-k]
            floor = np.where(
                lower_bound > 0, np.maximum(floor, np.floor(lower_bound / unit)), floor
            )
        is_candidate = bounds >= ((floor - 1) * unit).clip(0, 65535).astype(np.uint16)
        is_candidate[seen] = False
        return is_candidate, floor

    def _score_pairs(
        self, exact: np.ndarray, term_rows: np.ndarray, is_candidate: np.ndarray
    ) -> Candidates:
        items, columns = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        scores = np.zeros(len(items))
        for pairs, cells, mask in iter_padded_batches(
            self._sizes, _GATHER_CELLS, items
        ):
            query_weights = exact[term_rows[self._codes[cells]], columns[pairs, None]]
            scores[pairs] = np.einsum(
                "pt,pt->p", self._weights[cells] * mask, query_weights
            )
        return Candidates(columns, items, to_fixed_point(scores))

    def _score_tile(
        self, exact: np.ndarray, term_rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        tile = np.zeros((len(items), exact.shape[1]))
        for rows, cells, mask in iter_padded_batches(
            self._sizes, _GATHER_CELLS // tile.shape[1], items
        ):
            query_weights = exact.take(term_rows[self._codes[cells]], axis=0)
            tile[rows] = np.einsum(
                "it,itq->iq", self._weights[cells] * mask, query_weights
            )
        return tile


def _accumulator_dtype(cells: np.ndarray) -> type:
    return np.uint16 if cells.shape[1] <= _MAX_UINT16_TERMS else np.int64
