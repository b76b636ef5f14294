"""Top-k selection from a score tile with one row per item and one column per query.

Scores are compared as fixed-point values, rounded to whole millionths ("units"). Ties are broken
by the lower row index, so rows must be sorted by item id.
"""

from typing import NamedTuple

import numpy as np

from matinee.functions.scores import SCORE_SCALE


class Candidates(NamedTuple):
    queries: np.ndarray
    items: np.ndarray
    units: np.ndarray

    @classmethod
    def joined(cls, parts: list["Candidates"]) -> "Candidates":
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, selection: np.ndarray) -> "Candidates":
        return Candidates(*(column[selection] for column in self))

    def reaching(self, thresholds: np.ndarray) -> "Candidates":
        return self.take(self.units >= thresholds[self.queries])

    def first(self, k: np.ndarray) -> tuple["Candidates", np.ndarray]:
        """Return each query's top ``k`` distinct candidates in order, along with their ranks."""
        ordered = self._in_order()
        counts = np.bincount(ordered.queries)
        rank = (
            np.arange(1, len(ordered.items) + 1)
            - (np.cumsum(counts) - counts)[ordered.queries]
        )
        in_top_k = rank <= k[ordered.queries]
        return ordered.take(in_top_k), rank[in_top_k]

    def _in_order(self) -> "Candidates":
        """Sort by query, descending score and item, then deduplicate (query, item) pairs.

        Uses a single packed sort key when it fits in an int64.
        """
        if not len(self.items):
            return self
        item_span = int(self.items.max()) - int(self.items.min()) + 1
        score_gaps = self.units.max() - self.units
        if (self.queries.max() + 1.0) * (score_gaps.max() + 1) * item_span < 2**62:
            key_prefix = self.queries * (int(score_gaps.max()) + 1) + score_gaps.astype(
                np.int64
            )
            order = np.argsort(
                key_prefix * item_span + (self.items - self.items.min()), kind="stable"
            )
        else:
            order = np.lexsort((self.items, -self.units, self.queries))
        is_new_pair = np.ones(len(order), bool)
        is_new_pair[1:] = (np.diff(self.queries[order]) != 0) | (
            np.diff(self.items[order]) != 0
        )
        return self.take(order[is_new_pair])


def to_fixed_point(scores: np.ndarray) -> np.ndarray:
    """Convert scores to whole millionths, rounding half away from zero."""
    return np.trunc(scores * SCORE_SCALE + np.copysign(0.5, scores))


def select_tile_candidates(
    tile: np.ndarray, k: int, thresholds: np.ndarray
) -> tuple[Candidates, np.ndarray]:
    """Select a small superset of each column's top ``k`` finite scores that meet its threshold.

    Only the ``k`` groups of adjacent rows with the highest maxima, plus any remainder rows, are
    scanned. A fractional offset breaks ties in favor of the earlier group. Also returns the
    thresholds as raised by this tile.
    """
    group_size = max(1, int(np.sqrt(len(tile) / k)))
    tail_start = len(tile) // group_size * group_size
    groups = tile[:tail_start].reshape(-1, group_size, tile.shape[1])
    maxima = (
        to_fixed_point(groups.max(axis=1)) + np.linspace(0.25, 0, len(groups))[:, None]
    )
    cutoffs = (
        thresholds
        if len(groups) < k
        else np.maximum(thresholds, np.partition(maxima, -k, axis=0)[-k])
    )
    group_idx, col_idx = np.nonzero(maxima >= cutoffs)
    group_scores = to_fixed_point(groups[group_idx, :, col_idx])
    tail_scores = to_fixed_point(tile[tail_start:])
    min_scores = np.floor(cutoffs).clip(min=np.finfo(float).min)
    pair_idx, offsets = np.nonzero(group_scores >= min_scores[col_idx, None])
    tail_rows, tail_cols = np.nonzero(tail_scores >= min_scores)
    parts = [
        Candidates(
            col_idx[pair_idx],
            group_idx[pair_idx] * group_size + offsets,
            group_scores[pair_idx, offsets],
        ),
        Candidates(
            tail_cols, tail_start + tail_rows, tail_scores[tail_rows, tail_cols]
        ),
    ]
    return Candidates.joined(parts), np.floor(cutoffs)
