"""Partitioning of dense vectors into cones: clusters of the directions nearest to each centroid."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import group_by_key, to_matrix

_TILE_CELLS = 1 << 20
# Keeps the upper bound conservative when two centroids are nearly identical.
_MARGIN = 1e-6


def distinct_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize and deduplicate the non-zero vectors.

    Returns one arbitrary unit vector if all vectors are zero.
    """
    matrix = to_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1)
    if not norms.any():
        return np.eye(1, matrix.shape[1])
    return np.unique(matrix[norms > 0] / norms[norms > 0, None], axis=0)


def assign_to_cones(
    vectors: np.ndarray, centroids: np.ndarray
) -> dict[int, np.ndarray]:
    """Assign each vector to its nearest centroid; return the row indices for each cone."""
    tile_rows = max(1, _TILE_CELLS // len(centroids))
    tiles = np.split(vectors, range(tile_rows, len(vectors), tile_rows))
    cone_ids = np.concatenate([(tile @ centroids.T).argmax(axis=1) for tile in tiles])
    return group_by_key(cone_ids, np.arange(len(vectors)))


def find_candidate_cones(
    batch: pa.RecordBatch, centroids: np.ndarray, most: int | None, exact: bool = True
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector and cone whose ``reach`` is at least the row's ``least_reach``.

    ``reach`` is an upper bound on the vector's dot product with any unit vector in the cone. Every
    cone but its own lies beyond the hyperplane bisecting that cone's centroid and the nearest one,
    so the component of the vector that points away from that hyperplane cannot contribute.

    If ``most`` is below the number of cones, that many nearest cones are returned instead.
    If ``exact`` is false, ``reach`` is estimated from the angle to the centroid.
    """
    tile_rows = max(1, _TILE_CELLS // len(centroids))
    for start in range(0, len(batch), tile_rows):
        tile = batch.slice(start, tile_rows)
        vectors = to_matrix(tile["vector"])
        similarity = vectors @ centroids.T
        squared_norms = (vectors**2).sum(axis=1, keepdims=True)
        if exact:
            centroid_dist = np.sqrt(
                np.abs(2 - 2 * centroids[similarity.argmax(axis=1)] @ centroids.T)
            )
            plane_dist = (similarity.max(axis=1, keepdims=True) - similarity) / (
                centroid_dist + _MARGIN
            )
            score_bounds = np.sqrt(np.abs(squared_norms - plane_dist**2))
        else:
            score_bounds = np.abs(np.sqrt(squared_norms) + similarity) / 2
        if most is None or most >= len(centroids):
            row_idx, cone_ids = np.nonzero(
                score_bounds >= tile["least_reach"].to_numpy()[:, None]
            )
        else:
            row_idx = np.repeat(np.arange(len(tile)), most)
            cone_ids = np.argpartition(-similarity, most - 1, axis=1)[:, :most].ravel()
        candidates = tile.drop_columns(["vector", "least_reach"]).take(row_idx)
        yield candidates.append_column(
            "list_id", pa.array(cone_ids, pa.int64())
        ).append_column("reach", pa.array(score_bounds[row_idx, cone_ids]))
