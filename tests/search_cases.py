"""Randomly generated search test cases with brute-force expected results."""

import numpy as np
import pyarrow as pa


class SearchCase:
    """A top-k search test case. ``kind`` is 'dense', 'unit', 'buckets' or 'words'.

    A third of the items share one vector, some vectors are zero, and some queries exclude nearly
    all items as already seen. With ``coarse``, components are quantised so that most scores tie.
    """

    def __init__(
        self,
        seed: int,
        kind: str,
        n_items: int,
        n_queries: int,
        coarse: bool = False,
        n_terms: int = 60,
        density: float = 0.04,
    ):
        rng = np.random.default_rng(seed)
        vectors = rng.normal(size=(n_items + n_queries, 4))
        if kind in ("buckets", "words"):
            shape = (len(vectors), n_terms)
            term_mask = (
                rng.random(shape) < density + 0.5 / np.arange(1, n_terms + 1) ** 2
            )
            vectors = rng.random(shape) * term_mask
        if kind != "dense":
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
        vectors = np.round(vectors * 2) / 2 if coarse else vectors
        vectors[: n_items // 3] = vectors[-1]
        vectors[[n_items // 2, n_items]] = 0
        ids = rng.choice(10 * n_items, n_items, replace=False) * 2**33 - 2**35
        seen_fractions = rng.choice(
            [0, 0.01, 0.6, 0.999], n_queries, p=[0.4, 0.4, 0.1, 0.1]
        )
        self.items = pa.table(
            {"item_id": ids, "vector": _to_arrow_array(vectors[:n_items], kind)}
        )
        self.queries = pa.table(
            {
                "query_id": range(n_queries),
                "vector": _to_arrow_array(vectors[n_items:], kind),
                "k": rng.choice([1, 3, 10], n_queries).astype(np.int32),
                "seen": [
                    ids[rng.random(n_items) < fraction] for fraction in seen_fractions
                ],
            }
        )
        self.scores = np.round(vectors[n_items:] @ vectors[:n_items].T, 6) + 0.0

    def best(self) -> list[dict]:
        ids = self.items["item_id"].to_numpy()
        matches = []
        for query, scores in zip(
            self.queries.drop_columns("vector").to_pylist(), self.scores
        ):
            order = np.lexsort((ids, -scores))
            unseen = order[~np.isin(ids[order], query.pop("seen"))]
            matches += [
                query
                | {
                    "rank": rank,
                    "item_id": int(ids[index]),
                    "score": float(scores[index]),
                }
                for rank, index in enumerate(unseen[: query["k"]], start=1)
            ]
        return matches


def _to_arrow_array(vectors: np.ndarray, kind: str) -> pa.Array:
    if kind in ("dense", "unit"):
        return pa.array(list(vectors))
    to_key, key_type = (str, pa.string()) if kind == "words" else (int, pa.int32())
    entries = [
        [(to_key(index), row[index]) for index in np.flatnonzero(row)]
        for row in vectors
    ]
    return pa.array(entries, pa.map_(key_type, pa.float64()))
