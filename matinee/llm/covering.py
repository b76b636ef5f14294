"""Hamming distance similarity join on 64-bit fingerprints using anchor points.

Anchors are the codewords of a covering code, so every fingerprint has a home anchor within the
covering radius. By the triangle inequality, all its neighbours lie within that radius plus the
distance threshold of that anchor. Each fingerprint therefore probes every anchor within this
distance, and each anchor compares its members (``residents``) with its probes (``visitors``).
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014.)
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import explode_lists
from matinee.llm.batches import lengths_to_offsets, chunk_by_size, concat_ranges
from matinee.llm.components import EDGE_SCHEMA, reduce_to_stars
from matinee.runtime import Limit

# The perfect binary Golay code: length, dimension, covering radius and generator exponents.
GOLAY_BITS = 23
GOLAY_DIMENSION = 12
GOLAY_RADIUS = 3
GOLAY_GENERATOR = (0, 2, 4, 5, 6, 10, 11)

MAX_ANCHOR_PROBES = Limit("spark.matinee.llm.anchorVisitors", 1 << 19)
MAX_ANCHOR_MEMBERS = Limit("spark.matinee.llm.anchorResidents", 1 << 13)
MAX_SHORT_CODE_ROWS = Limit("spark.matinee.llm.shortCodeRows", 150_000_000)
FINGERPRINTS_PER_BATCH = 4096
COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CoveringCode:
    """One or two Golay code blocks covering the lowest 23 or 46 bits of a fingerprint.

    The distance on those bits never exceeds the full 64-bit distance, so no pair is missed. At a
    threshold of 3, a fingerprint probes 71 of 4,096 anchors with one block, and about 340 of
    16.8 million with two.
    """

    blocks: int

    @property
    def radius(self) -> int:
        return GOLAY_RADIUS * self.blocks

    def visits(self, fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, ...]:
        """Return (row, anchor, is_home) arrays for all anchors within ``radius`` of a fingerprint."""
        messages = np.arange(1 << GOLAY_DIMENSION, dtype=np.uint32)
        codewords = np.bitwise_xor.reduce(
            [messages << power for power in GOLAY_GENERATOR]
        )
        row = np.arange(len(fingerprints))
        anchor, budget, is_home = (
            np.zeros_like(row),
            np.full_like(row, radius),
            np.ones(len(row), bool),
        )
        for block in range(self.blocks):
            bits = (fingerprints >> GOLAY_BITS * block) & ((1 << GOLAY_BITS) - 1)
            distances = np.stack(
                [np.bitwise_count(codewords ^ value) for value in bits.tolist()]
            )
            fingerprint_idx, word = np.nonzero(distances <= radius)
            sort_keys = (
                fingerprint_idx * (radius + 1) + distances[fingerprint_idx, word]
            )
            order = np.argsort(sort_keys)
            bounds = [row * (radius + 1), row * (radius + 1) + budget + 1]
            start, end = np.searchsorted(sort_keys[order], bounds)
            word = word[order[concat_ranges(start, end - start)]]
            row, anchor, budget, is_home = (
                np.repeat(v, end - start) for v in (row, anchor, budget, is_home)
            )
            anchor = anchor << GOLAY_DIMENSION | word
            budget = budget - distances[row, word]
            is_home &= distances[row, word] <= GOLAY_RADIUS
        return row, anchor, is_home


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting exactly the fingerprints linked by hops of at most ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each anchor
    reduces its matches to a star forest, so a dense cluster yields no more edges than nodes.
    """
    spark = fingerprints.sparkSession
    code = CoveringCode(
        1 if fingerprints.count() <= MAX_SHORT_CODE_ROWS.of(spark) else 2
    )

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), FINGERPRINTS_PER_BATCH):
                yield _build_probe_lists(
                    values[start : start + FINGERPRINTS_PER_BATCH], code, max_distance
                )

    def match_tile(tile: pa.Table) -> pa.Table:
        members, probes = (
            explode_lists(tile[side])[1] for side in ("residents", "visitors")
        )
        return pa.table(
            list(_match_fingerprints(members, probes, max_distance)),
            ["child", "parent"],
        )

    probe_lists = fingerprints.select("fingerprint").mapInArrow(
        replicate, "anchor long, residents array<long>, visitors array<long>"
    )
    tiles, tile_key = _tile_skewed_anchors(probe_lists)
    return tiles.groupBy(*tile_key).applyInArrow(match_tile, EDGE_SCHEMA)


def _build_probe_lists(
    values: np.ndarray, code: CoveringCode, max_distance: int
) -> pa.RecordBatch:
    row, anchor, is_home = code.visits(values, code.radius + max_distance)
    order = np.argsort(anchor)
    anchors, sizes = np.unique(anchor, return_counts=True)
    probes = values[row[order]]
    is_home = is_home[order]
    offsets = lengths_to_offsets(sizes)
    return pa.record_batch(
        {
            "anchor": anchors,
            "residents": pa.ListArray.from_arrays(
                lengths_to_offsets(is_home)[offsets], probes[is_home]
            ),
            "visitors": pa.ListArray.from_arrays(offsets, probes),
        }
    )


def _tile_skewed_anchors(probe_lists: DataFrame) -> tuple[DataFrame, list[str]]:
    """Hash-partition each skewed anchor's members and probes, with one tile per partition pair.

    The table of skewed anchors is broadcast; it has at most one row per codeword.
    """
    spark = probe_lists.sparkSession
    limits = {
        "residents": MAX_ANCHOR_MEMBERS.of(spark),
        "visitors": MAX_ANCHOR_PROBES.of(spark),
    }
    n_splits = [
        F.greatest(F.ceil(F.sum(F.size(side)) / limit), F.lit(1)).alias(f"{side}_ways")
        for side, limit in limits.items()
    ]
    skewed = (
        probe_lists.groupBy("anchor")
        .agg(*n_splits)
        .filter("residents_ways * visitors_ways > 1")
    )
    collected = skewed.toArrow()
    if not len(collected):
        return probe_lists, ["anchor"]
    tiles = probe_lists.join(
        F.broadcast(spark.createDataFrame(collected)), "anchor", "left"
    ).fillna(1)
    for side in limits:
        filter_expr = (
            f"filter({side}, value -> pmod(xxhash64(value), {side}_ways) = {side}_part)"
        )
        tiles = tiles.withColumn(
            f"{side}_part", F.expr(f"explode(sequence(0L, {side}_ways - 1))")
        )
        tiles = tiles.withColumn(side, F.expr(filter_expr))
    return tiles, ["anchor", "residents_part", "visitors_part"]


def _match_fingerprints(
    members: np.ndarray, probes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a star forest connecting the member-probe pairs within ``max_distance``.

    By the pigeonhole principle, such pairs agree on one of ``max_distance + 1`` disjoint bit bands.
    """
    stars = np.empty((2, 0), np.int64)
    for band in range(max_distance + 1):
        mask = np.uint64(
            sum(1 << bit for bit in range(band, 64, max_distance + 1))
        ).view(np.int64)
        sorted_probes = probes[np.argsort(probes & mask)]
        starts = np.searchsorted(sorted_probes & mask, members & mask, "left")
        n_candidates = (
            np.searchsorted(sorted_probes & mask, members & mask, "right") - starts
        )
        for rows in chunk_by_size(n_candidates, COMPARISONS_PER_BATCH):
            left = np.repeat(members[rows], n_candidates[rows])
            right = sorted_probes[concat_ranges(starts[rows], n_candidates[rows])]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distance > 0) & (distance <= max_distance)
            if is_match.any():
                stars = reduce_to_stars(
                    np.hstack([stars, [left[is_match], right[is_match]]])
                )
    return stars
