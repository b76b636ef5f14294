"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Queries visit leaves
in best-first order. The number of visits is calibrated once, at index build time, by increasing it
until a sample of probe queries reaches the target recall.

Rows are ignored if the id is null or the vector is null, zero or contains null or non-finite
values. Duplicate ids are deduplicated by keeping the smallest vector. Shorter vectors are
zero-padded. Only ``vec_id`` and ``embedding`` are read, and empty input gives an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.kernels.arrays import group_by_key, to_list_array, to_matrix
from matinee.llm.batches import lengths_to_offsets
from matinee.llm.expressions import large_literal
from matinee.llm.kmeans_tree import KMeansTree
from matinee.llm.leaf_scoring import MATCH_SCHEMA, top_k_in_tile
from matinee.llm.sampling import bounded_sample
from matinee.llm.staging import store
from matinee.operators.ranking import top_within
from matinee.runtime import Limit, parallelism
from matinee.sources.saved_models import ModelParts

TILE_ROWS = Limit("spark.matinee.llm.tileRows", 65_536)
MIN_BLOCK_ROWS = 4096
QUERIES_PER_BATCH = 256
VISIT_GROWTH_FACTOR = 1.05


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and calibrating a vector index.

    The tree is fitted on ``sample_rows`` rows, with up to ``leaf_rows`` of them per leaf. An exact
    search for ``probe_rows`` rows determines how many leaf visits achieve ``recall`` at ``k``.
    """

    k: int = 20
    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 64
    sample_rows: int = 65_536
    probe_rows: int = 400


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index with leaf-assigned ``rows`` and a calibrated number of ``visits``."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    k: int
    visits: int
    probe_recall: float = 1.0

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The columns are ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Self-matches by
        id are excluded, and ties go to the smaller id. A query visits additional leaves until it
        has ``k`` candidates. Its results are independent of the other queries.
        """
        vectors = _pad_vectors(
            _filter_valid_embeddings(queries), self.tree.centroids.shape[1]
        )
        return self._nearest(vectors).select("query_id", "rank", "vec_id", "score")

    def save(self, folder: str) -> None:
        """Save the tree, indexed rows and calibration, overwriting any index in ``folder``."""
        nodes = {
            "node": np.arange(len(self.leaf_sizes)),
            "centroid": to_list_array(self.tree.centroids),
            "reach": self.tree.reach,
            "children": pa.array(self.tree.children, pa.list_(pa.int64())),
            "n_rows": self.leaf_sizes,
        }
        spark = self.rows.sparkSession
        tables = {"nodes": spark.createDataFrame(pa.table(nodes)), "rows": self.rows}
        settings = {
            "k": self.k,
            "visits": self.visits,
            "probe_recall": self.probe_recall,
        }
        ModelParts(tables, settings).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        parts = ModelParts.load(spark, folder)
        nodes = parts.tables["nodes"].toArrow().sort_by("node")
        children = [
            np.array(child_ids, int) for child_ids in nodes["children"].to_pylist()
        ]
        tree = KMeansTree(
            to_matrix(nodes["centroid"]), nodes["reach"].to_numpy(), children
        )
        return cls(
            tree, parts.tables["rows"], nodes["n_rows"].to_numpy(), **parts.settings
        )

    def _nearest(self, queries: DataFrame) -> DataFrame:
        """Group adjacent leaves into blocks, then score their rows and queries in bounded tiles."""
        spark, k = self.rows.sparkSession, self.k
        tile_rows = TILE_ROWS.of(spark)
        rows_per_task = self.leaf_sizes.sum() // parallelism(spark)
        block_rows = min(tile_rows, max(MIN_BLOCK_ROWS, rows_per_task))
        leaf_to_block = np.unique(
            lengths_to_offsets(self.leaf_sizes)[:-1] // block_rows, return_inverse=True
        )[1]
        index_splits = np.maximum(
            np.bincount(leaf_to_block, self.leaf_sizes).astype(int) // block_rows, 1
        )
        routed_queries = store(self._visitors(queries, leaf_to_block))
        query_splits = np.ones_like(index_splits)
        for block, count in routed_queries.groupBy("block").count().collect():
            query_splits[block] = math.ceil(count / tile_rows)

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            n_splits = {
                "part": _lookup_by_position(index_splits, "block"),
                "lane": _lookup_by_position(query_splits, "block"),
            }
            salt = F.pmod(F.hash("vec_id"), n_splits[salt_col])
            replica_id = F.explode(F.sequence(F.lit(0), n_splits[replica_col] - 1))
            return df.withColumn(salt_col, salt).withColumn(replica_col, replica_id)

        indexed_rows = self.rows.withColumn(
            "block", _lookup_by_position(leaf_to_block, "leaf")
        )
        candidates = (
            assign_tiles(routed_queries, "lane", "part")
            .groupBy("block", "part", "lane")
            .cogroup(
                assign_tiles(indexed_rows, "part", "lane").groupBy(
                    "block", "part", "lane"
                )
            )
            .applyInArrow(
                lambda query_tile, index_tile: top_k_in_tile(query_tile, index_tile, k),
                MATCH_SCHEMA,
            )
        )
        return top_within(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    def _visitors(self, queries: DataFrame, leaf_to_block: np.ndarray) -> DataFrame:
        """Return one row per query and block, listing the ``leaves`` to search in that block."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes.tolist()
        k = self.k
        visits = self.visits

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_BATCH):
                    chunk = batch.slice(start, QUERIES_PER_BATCH)
                    query_leaves = [
                        _select_leaves(tree, leaf_sizes, q, visits, k)
                        for q in to_matrix(chunk["vector"])
                    ]
                    leaves = np.concatenate(query_leaves)
                    query_indices = np.repeat(
                        np.arange(len(chunk)),
                        [len(leaf_ids) for leaf_ids in query_leaves],
                    )
                    offsets = np.unique(
                        query_indices * len(leaf_sizes) + leaf_to_block[leaves],
                        return_index=True,
                    )[1]
                    leaf_lists = pa.ListArray.from_arrays(
                        np.append(offsets, len(leaves)), leaves
                    )
                    blocks = pa.array(leaf_to_block[leaves[offsets]], pa.int32())
                    rows = chunk.take(query_indices[offsets]).append_column(
                        "block", blocks
                    )
                    yield rows.append_column("leaves", leaf_lists)

        schema = "vec_id long, vector array<double>, block int, leaves array<int>"
        repartitioned = queries.repartition(parallelism(queries.sparkSession), "vec_id")
        return repartitioned.mapInArrow(route_queries, schema)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Fit the tree, assign valid rows to leaves, and calibrate leaf visits against exact search."""
    valid_embeddings = store(_filter_valid_embeddings(embeddings))
    dimensions = valid_embeddings.agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = _pad_vectors(valid_embeddings, dimensions)
    sample = bounded_sample(vectors, settings.sample_rows, "tree", "vec_id").toArrow()
    points = (
        to_matrix(sample.sort_by("vec_id")["vector"])
        if len(sample)
        else np.zeros((1, dimensions))
    )
    tree = KMeansTree.fit(points, settings.branching, settings.leaf_rows)

    @F.arrow_udf("int")
    def assign_leaf(vector_batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_matrix(vector_batch)))

    indexed_rows = store(vectors.withColumn("leaf", assign_leaf("vector")))
    leaf_sizes = np.zeros(len(tree.centroids), int)
    for leaf, count in indexed_rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count
    return _calibrate_index(
        VectorIndex(tree, indexed_rows, leaf_sizes, settings.k, len(leaf_sizes)),
        settings,
    )


def _calibrate_index(exact_index: VectorIndex, settings: IndexSettings) -> VectorIndex:
    """Increase leaf visits until mean probe recall minus its standard error reaches the target."""
    probes = bounded_sample(
        exact_index.rows.drop("leaf"), settings.probe_rows, "probes", "vec_id"
    )
    ground_truth = exact_index._nearest(probes).select("query_id", "leaf").toArrow()
    if not len(ground_truth):
        return exact_index
    neighbour_leaves = group_by_key(
        ground_truth["query_id"].to_numpy(), ground_truth["leaf"].to_numpy()
    )
    required_visits = []
    for probe in probes.collect():
        leaf_order = exact_index.tree.best_bins(np.array(probe.vector))
        leaf_ranks = {leaf: rank for rank, leaf in enumerate(leaf_order, 1)}
        required_visits.append(
            [leaf_ranks[leaf] for leaf in neighbour_leaves[probe.vec_id]]
        )
    visits = 1
    while True:
        recalls = (np.array(required_visits) <= visits).mean(axis=1)
        if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= min(
            settings.recall, 1
        ):
            return replace(
                exact_index, visits=visits, probe_recall=float(recalls.mean())
            )
        visits = math.ceil(visits * VISIT_GROWTH_FACTOR)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _pad_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0.0), dimensions - F.size("vector"))
    return vectors.withColumn(
        "vector", F.slice(F.concat("vector", zeros), 1, dimensions)
    )


def _lookup_by_position(values: np.ndarray, position_col: str) -> Column:
    return large_literal(values.tolist(), "array<int>")[F.col(position_col)]


def _select_leaves(
    tree: KMeansTree, leaf_sizes: list[int], query: np.ndarray, visits: int, k: int
) -> np.ndarray:
    leaves, n_candidates = [], 0
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        n_candidates += leaf_sizes[leaf]
        if len(leaves) >= visits and n_candidates > k:
            break
    return np.sort(np.array(leaves, np.int32))
