"""Top-k scoring within one tile, restricted to the leaves that each query probes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import group_by_key, explode_lists, to_matrix

MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
SCORES_PER_BATCH = 1 << 22
VISITORS_AT_ONCE = 2048
# Prune to the top k once there are more than this many new candidates per requested result.
CANDIDATES_PER_RESULT = 3


class _Leaf(NamedTuple):
    """A leaf's rows and distinct vectors. Duplicates are scored once so rounding cannot break ties."""

    rows: np.ndarray
    distinct: np.ndarray
    same: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, vectors: np.ndarray) -> "_Leaf":
        as_bytes = vectors[rows].view(f"V{vectors[0].nbytes}").ravel()
        _, first_idx, inverse = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        return cls(rows, vectors[rows[first_idx]], inverse)


def top_k_in_tile(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows in its ``leaves``, excluding self-matches.

    Ties are broken by the smaller id.
    """
    corpus = corpus.sort_by("vec_id")
    matches = [_empty_candidates()]
    if len(queries) and len(corpus):
        ids = corpus["vec_id"].to_numpy()
        vectors = to_matrix(corpus["vector"])
        rows_by_leaf = group_by_key(corpus["leaf"].to_numpy(), np.arange(len(corpus)))
        leaves = {leaf: _Leaf.of(rows, vectors) for leaf, rows in rows_by_leaf.items()}
        max_width = max(k * vectors.shape[1], *map(len, rows_by_leaf.values()))
        batch_size = min(VISITORS_AT_ONCE, max(1, SCORES_PER_BATCH // max_width))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            query_idx, corpus_idx, _ = _top_k_in_leaves(batch, leaves, ids, k)
            scores = (to_matrix(batch["vector"])[query_idx] * vectors[corpus_idx]).sum(
                axis=1
            )
            matches.append((start + query_idx, corpus_idx, scores))
    query_idx, corpus_idx, scores = map(np.concatenate, zip(*matches))
    top_k = (
        corpus.select(["vec_id", "leaf"])
        .take(corpus_idx)
        .append_column("score", pa.array(scores))
    )
    return top_k.add_column(0, "query_id", queries["vec_id"].take(query_idx))


def _top_k_in_leaves(
    queries: pa.Table, leaves: dict[int, _Leaf], ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find each query's top ``k`` rows, using its k-th best score so far as a pruning threshold."""
    query_vectors = to_matrix(queries["vector"])
    query_ids = queries["vec_id"].to_numpy()
    queries_by_leaf = group_by_key(*reversed(explode_lists(queries["leaves"])))
    candidates = [_empty_candidates()]
    n_added = 0
    thresholds = np.full(len(queries), -np.inf)
    for leaf in queries_by_leaf.keys() & leaves.keys():
        query_idx, (rows, distinct, inverse) = queries_by_leaf[leaf], leaves[leaf]
        products = query_vectors[query_idx] @ distinct.T
        has_candidates = (products >= thresholds[query_idx, None]).any(axis=1)
        query_idx = query_idx[has_candidates]
        scores = products[has_candidates][:, inverse]
        scores[
            (scores < thresholds[query_idx, None])
            | (query_ids[query_idx, None] == ids[rows])
        ] = -np.inf
        top_rows, top_cols = _top_k_indices(scores, k)
        candidates.append(
            (query_idx[top_rows], rows[top_cols], scores[top_rows, top_cols])
        )
        n_added += len(top_rows)
        if n_added > CANDIDATES_PER_RESULT * k * len(queries):
            candidates = [_prune_to_top_k(candidates, k, thresholds)]
            n_added = 0
    return _prune_to_top_k(candidates, k, thresholds)


def _empty_candidates() -> tuple[np.ndarray, ...]:
    """Return empty candidate arrays: query row indices, corpus row indices and scores."""
    return np.empty(0, int), np.empty(0, int), np.empty(0)


def _prune_to_top_k(
    candidates: list[tuple], k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep each query's top ``k`` candidates and write its k-th score, if any, to ``thresholds``."""
    query_idx, corpus_idx, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((corpus_idx, -scores, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k, kth = order[rank < k], order[rank == k - 1]
    thresholds[query_idx[kth]] = scores[kth]
    return query_idx[top_k], corpus_idx[top_k], scores[top_k]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top ``k`` scores, taking the leftmost ties."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > thresholds
    tied = (scores == thresholds) & (thresholds > -np.inf)
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
