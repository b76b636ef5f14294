"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.staging import store
from matinee.operators.skew import join_lookup_tables

EDGE_SCHEMA = "child long, parent long"
BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``child``) to the smallest node in its component (``parent``).

    ``edges`` must point from a larger ``child`` to a smaller ``parent``. Two steps alternate until
    the graph is a star forest: merging edges within each partition, and pointer jumping, which
    redirects each edge to its parent's smallest parent. The number of iterations is logarithmic in
    the length of the longest chain, and a hub's children are never collected in a single task.
    """
    forest = store(_merge_edges(edges))
    while not _is_star_forest(forest):
        grandparents = forest.groupBy(F.col("child").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        compressed = join_lookup_tables(
            forest, {"parent": grandparents}, "left"
        ).select("child", F.coalesce("above", "parent").alias("parent"))
        forest = store(_merge_edges(compressed))
    return forest.distinct()


def reduce_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := root[root], root):
            root = grandparents
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    stars = np.stack([nodes, nodes[root]])
    return stars[:, stars[0] != stars[1]]


def _merge_edges(edges: DataFrame) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over each chunk's last child, since it may have more edges in the next chunk.
        pending = np.empty((2, 0), np.int64)
        for chunk in batched(batches, BATCHES_PER_MERGE):
            chunk_edges = [
                np.stack([batch["child"], batch["parent"]]) for batch in chunk
            ]
            stars = reduce_to_stars(np.hstack([pending, *chunk_edges]))
            pending = stars[:, -1:]
            yield pa.record_batch(list(stars[:, :-1]), ["child", "parent"])
        yield pa.record_batch(list(pending), ["child", "parent"])

    return (
        edges.repartition("child")
        .sortWithinPartitions("child")
        .mapInArrow(merge, EDGE_SCHEMA)
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each parent as its own root."""
    roots = forest.select(F.explode(F.array("child", "parent")).alias("node"), "parent")
    conflicts = roots.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("disputed")
    )
    return conflicts.filter("disputed").count() == 0
