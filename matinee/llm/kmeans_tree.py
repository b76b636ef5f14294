"""A hierarchical k-means tree, small enough to broadcast, and its best-bin-first traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """K-means tree numbered depth first from the root (0), so leaves with close ids are nearby.

    A node's ``reach`` estimates how far its members extend beyond the centroid in any given
    direction. It makes nodes at different depths comparable in a single priority queue.
    """

    centroids: np.ndarray
    reach: np.ndarray
    children: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split the sample by k-means until nodes have at most ``leaf_size`` rows or only duplicates."""
        rng = np.random.default_rng(0)
        centroids, reach, children = [], [], []
        stack = [(sample, [])]
        while stack:
            members, siblings = stack.pop()
            siblings.append(len(centroids))
            centroids.append(members.mean(axis=0))
            reach.append(np.sqrt(2 * np.log(len(members)) * members.var(axis=0).mean()))
            children.append([])
            clusters = (
                _k_means(members, branching, rng) if len(members) > leaf_size else []
            )
            if len(clusters) > 1:
                stack += [(cluster, children[-1]) for cluster in clusters]
        return cls(
            np.array(centroids), np.array(reach), [np.array(c, int) for c in children]
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(child_ids := self.children[node]):
                nearest = _nearest(vectors[rows], self.centroids[child_ids])
                stack += [
                    (child_ids[i], rows[nearest == i]) for i in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, expanding the node with the highest estimated inner product first."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            child_ids = self.children[node]
            if not len(child_ids):
                yield node
                continue
            estimated_scores = (
                self.centroids[child_ids] @ query + query_norm * self.reach[child_ids]
            )
            for entry in zip((-estimated_scores).tolist(), child_ids.tolist()):
                heapq.heappush(queue, entry)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    distinct_idx = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )[1]
    centroids = vectors[rng.permutation(distinct_idx)[:k]]
    for _ in range(LLOYD_STEPS):
        labels = _nearest(vectors, centroids)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
