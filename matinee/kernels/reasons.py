"""Explain each recommendation by the liked movie that contributes most to its content score."""

import numpy as np
import pyarrow as pa

from matinee.functions.scores import SCORE_SCALE
from matinee.kernels.arrays import explode_maps, chunk_ranges, expand_ranges
from matinee.kernels.leaders import Candidates, to_fixed_point

EXPLANATION_SCHEMA = (
    "user_id bigint, movie_id bigint, because_movie_id bigint, contribution double"
)


def best_reasons(likes: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each entry's largest positive contribution, if any, breaking ties by smaller id."""
    best = Candidates.joined(
        _find_top_contributors(likes, entries) if len(likes) and len(entries) else []
    )
    return pa.table(
        {
            "user_id": entries["user_id"].take(best.queries),
            "movie_id": entries["movie_id"].take(best.queries),
            "because_movie_id": best.items,
            "contribution": best.units / SCORE_SCALE,
        }
    )


def _find_top_contributors(likes: pa.Table, entries: pa.Table) -> list[Candidates]:
    """Join likes to entries on (user, term) in bounded chunks; keep each entry's top contributor."""
    like_rows, like_terms, like_weights = explode_maps(likes["vector"])
    rows, terms, weights = explode_maps(entries["vector"])
    users = [
        likes["user_id"].to_numpy()[like_rows],
        entries["user_id"].to_numpy()[rows],
    ]
    codes = pa.concat_arrays([like_terms, terms]).dictionary_encode().indices.to_numpy()
    keys = np.unique(np.concatenate(users), return_inverse=True)[1] * len(codes) + codes
    like_keys, keys = np.split(keys, [len(like_rows)])
    order = np.argsort(like_keys)
    starts, ends = (
        np.searchsorted(like_keys[order], keys, side) for side in ("left", "right")
    )
    n_matches = ends - starts
    n_terms = np.bincount(rows, minlength=len(entries))
    term_offsets = np.cumsum(n_terms) - n_terms
    limits = np.ones(len(entries), int)
    liked_ids = likes["movie_id"].to_numpy()
    stars = likes["stars"].to_numpy()
    recommended_ids = entries["movie_id"].to_numpy()
    results = []
    for chunk in chunk_ranges(np.bincount(rows, n_matches)):
        _, cells = expand_ranges(term_offsets[chunk], n_terms[chunk])
        cell_indices, matched = expand_ranges(starts[cells], n_matches[cells])
        cells = cells[cell_indices]
        matched = order[matched]
        pairs, pair = np.unique(
            rows[cells] * len(likes) + like_rows[matched], return_inverse=True
        )
        entry, like = np.divmod(pairs, len(likes))
        scores = to_fixed_point(
            stars[like] * np.bincount(pair, like_weights[matched] * weights[cells])
        )
        is_valid = (scores > 0) & (liked_ids[like] != recommended_ids[entry])
        results.append(
            Candidates(entry, liked_ids[like], scores).take(is_valid).first(limits)[0]
        )
    return results
