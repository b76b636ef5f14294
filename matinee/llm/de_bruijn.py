"""Compaction of the repeated, nonbranching paths of a De Bruijn graph.

Input edges are grouped into *segments*: consecutive edges of one document in the same bucket. An
edge always maps to the same bucket, so the task processing a bucket can count its edges and split
its segments into nonbranching *unitigs*. A join then merges unitigs from different buckets into
paths. (Chikhi, Limasset and Medvedev, "Compacting de Bruijn graphs from sequencing data quickly
and in low memory", 2016.)

A path extends from one edge to the next if that is its only successor and is no more frequent.
Any document that enters a path therefore follows it to its end.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import get_bytes_and_offsets, rebatch_by_key
from matinee.llm.expressions import let
from matinee.llm.staging import store
from matinee.operators.skew import hot_keys, salted_join

EDGE_BYTES = 8
# Sentinel for an edge that ends a text or has multiple successors.
NO_SUCCESSOR = 0
UNITIG_SCHEMA = (
    "edge long, n_edges int, successor long, count long, "
    "places array<struct<segment: long, offset: int>>"
)


def find_repeated_paths(segments: DataFrame) -> DataFrame:
    """Return each ``document`` with the ``paths`` it shares with another doc id, as edge ranges.

    ``segments`` has the columns ``document``, ``position`` (within the document), ``bucket``,
    ``edges`` (edge hashes packed as bytes) and ``successor`` (hash of the last edge's successor).
    """
    segments = store(segments.withColumn("segment", F.xxhash64("edges")))
    unitigs = store(_stretches(segments))
    successors = unitigs.select(F.col("successor").alias("edge"), "count").distinct()
    linked = unitigs.join(
        successors.withColumn("goes_on", F.lit(True)), ["edge", "count"], "left"
    )
    occurrences = linked.select(
        F.inline("places"), "n_edges", F.isnull("goes_on").alias("opens")
    )
    start = F.col("position") + F.col("offset")
    edge_range = F.struct(
        start.alias("start"), (start + F.col("n_edges")).alias("end"), "opens"
    )

    def is_boundary(left: Column, right: Column) -> Column:
        return right["opens"] | (right["start"] > left["end"])

    return (
        salted_join(
            segments, occurrences, ["segment"], "inner", hot_keys(segments, ["segment"])
        )
        .groupBy("document")
        .agg(merge_ranges(F.collect_set(edge_range), is_boundary).alias("paths"))
    )


def merge_ranges(
    ranges: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Sort ranges and merge consecutive ones unless ``is_boundary`` is true for the pair.

    Range ends must increase with their starts.
    """

    def make_range(first: Column, last: Column) -> Column:
        return F.struct(first["start"].alias("start"), last["end"].alias("end"))

    def merge_sorted(ordered: Column) -> Column:
        last_idx = F.size(ordered) - 1
        opening = F.filter(
            ordered, lambda x, i: (i == 0) | is_boundary(ordered[i - 1], x)
        )
        closing = F.filter(
            ordered, lambda x, i: (i == last_idx) | is_boundary(x, ordered[i + 1])
        )
        return F.zip_with(opening, closing, make_range)

    return let(F.sort_array(ranges), merge_sorted)


def _stretches(segments: DataFrame) -> DataFrame:
    """Return one row per repeated unitig, keyed by first ``edge``, with occurrences in ``places``.

    Identical segments are combined before the shuffle. A unitig has no more occurrences than its
    bucket has edges.
    """

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_split_at_branches, rebatch_by_key(batches, "bucket"))

    doc_hash = F.xxhash64("document.doc_id")
    unique_successor = F.when(
        F.min("successor") == F.max("successor"), F.min("successor")
    )
    return (
        segments.groupBy("bucket", "edges")
        .agg(
            F.count("*").alias("count"),
            unique_successor.otherwise(NO_SUCCESSOR).alias("successor"),
            F.min(doc_hash).alias("first_holder"),
            F.max(doc_hash).alias("last_holder"),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .withColumn("segment", F.xxhash64("edges"))
        .mapInArrow(split_segments, UNITIG_SCHEMA)
    )


def _split_at_branches(segments: pa.RecordBatch) -> pa.RecordBatch:
    data, byte_offsets = get_bytes_and_offsets(segments["edges"])
    edges = data.view(np.int64)
    offsets = byte_offsets // EDGE_BYTES
    row_idx = np.repeat(np.arange(len(segments)), np.diff(offsets))
    segment_ends = offsets[1:] - 1
    _, first_idx, inverse = np.unique(edges, return_index=True, return_inverse=True)

    def expand_column(name: str) -> np.ndarray:
        return segments[name].to_numpy()[row_idx]

    def sum_by_edge(values: np.ndarray) -> np.ndarray:
        return np.bincount(inverse, values).astype(np.int64)[inverse]

    successors = np.roll(edges, -1)
    docs = expand_column("first_holder")
    successors[segment_ends] = segments["successor"].to_numpy()
    counts = sum_by_edge(expand_column("count"))
    is_branch = sum_by_edge(successors != successors[first_idx][inverse]) > 0
    shared = sum_by_edge(
        (docs != docs[first_idx][inverse]) | (docs != expand_column("last_holder"))
    )

    is_end = is_branch | (counts != np.roll(counts, -1))
    is_end[segment_ends] = True
    first = np.flatnonzero(np.roll(is_end, 1))
    last = np.flatnonzero(is_end)
    repeated = np.flatnonzero(shared[first])
    order = repeated[np.argsort(edges[first[repeated]])]
    first, last = first[order], last[order]
    positions = (first - offsets[row_idx[first]]).astype(np.int32)
    occurrences = pa.StructArray.from_arrays(
        [expand_column("segment")[first], positions], ["segment", "offset"]
    )
    unitig_ids, unique_idx = np.unique(edges[first], return_index=True)
    return pa.record_batch(
        {
            "edge": unitig_ids,
            "n_edges": (last - first + 1)[unique_idx].astype(np.int32),
            "successor": np.where(is_branch, NO_SUCCESSOR, successors)[
                last[unique_idx]
            ],
            "count": counts[first[unique_idx]],
            "places": pa.ListArray.from_arrays(
                np.append(unique_idx, len(first)), occurrences
            ),
        }
    )
