"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the
child's path. The lowest score is selected, with probability proportional to the child's weight.
Sibling scores are independent, so changing weights only moves rows into or out of the affected
subtrees. (Weil et al., "CRUSH", 2006.)

A shard can be marked vacant to reserve capacity. It receives no rows, and activating it takes an
even share from all other shards without moving rows between them. The same holds for a new region.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.expressions import large_literal
from matinee.llm.staging import store
from matinee.operators.ranking import with_group_row_number

LEVELS = ("region", "rack", "shard")
# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shard weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    vacant: bool = False


def even_layout(
    n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
) -> list[Shard]:
    """Return equal-weight shards 0 to ``n_shards`` - 1, padding the last region with vacant ones."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            shard_id // shards_per_region,
            shard_id // shards_per_rack,
            shard_id,
            vacant=shard_id >= n_shards,
        )
        for shard_id in range(n_shards + -n_shards % shards_per_region)
    ]


def locate_shard(key: Column, layout: Sequence[Shard]) -> Column:
    """Return a struct of the key's ``region``, ``rack`` and ``shard``. Null is a valid key."""
    if all(leaf.vacant for leaf in layout) or min(leaf.weight for leaf in layout) <= 0:
        raise ValueError(
            "a layout needs positive weights and a shard that is not vacant"
        )
    if len({leaf.shard for leaf in layout}) < len(layout):
        raise ValueError("a shard is listed twice")

    @F.arrow_udf("int")
    def get_leaf_indices(hashes: pa.Array) -> pa.Array:
        leaf_indices, _ = _select_leaf(
            hashes.to_numpy().view(np.uint64), dict(enumerate(layout))
        )
        return pa.array(leaf_indices, pa.int32())

    fields = ", ".join(f"{level} int" for level in LEVELS)
    locations = large_literal(
        [asdict(leaf) for leaf in layout], f"array<struct<{fields}>>"
    )
    return locations[get_leaf_indices(F.xxhash64(key))]


def assign_shards(docs: DataFrame, layout: Sequence[Shard]) -> DataFrame:
    """Add or replace the ``region``, ``rack``, ``shard`` and ``slot`` columns.

    The shard depends only on ``doc_id`` and the layout, so rows with the same id, including null,
    share a shard. Slots start at 0 in each shard, ordered by id with nulls first; duplicate ids get
    consecutive slots in arbitrary order. Row numbering for a large shard is split across tasks.
    """
    doc_id = F.col("doc_id").cast("long")
    sharded_docs = store(
        docs.select(
            doc_id,
            locate_shard(doc_id, layout).alias("place"),
            F.struct("*").alias("row"),
        ).select("doc_id", "place.*", "row")
    )
    row = F.col("row")
    for level in LEVELS:
        row = row.withField(level, F.col(level))
    row = row.withField("slot", F.col("position") - 1)
    return (
        with_group_row_number(sharded_docs, "shard", ["doc_id"])
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(docs: DataFrame, layout: Sequence[Shard], folder: str) -> None:
    """Write ``docs`` to a new folder, partitioned by region, rack and shard, using one shuffle."""
    location = locate_shard(F.col("doc_id").cast("long"), layout)
    sharded_docs = docs.withColumns({level: location[level] for level in LEVELS})
    sorted_docs = sharded_docs.repartitionByRange(
        *LEVELS, "doc_id"
    ).sortWithinPartitions(*LEVELS, "doc_id")
    sorted_docs.write.partitionBy(*LEVELS).parquet(folder)


def _select_leaf(
    keys: np.ndarray, leaves: dict[int, Shard], depth: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's leaf in a subtree and the subtree's score penalty for vacant shards.

    The exponential distribution is memoryless, so adding the penalty is equivalent to weighting the
    subtree by its active shards only. Subtrees without vacant shards are traversed only if selected.
    """
    if depth == len(LEVELS):
        ((leaf_index, leaf),) = leaves.items()
        return np.full(len(keys), leaf_index), np.full(
            len(keys), np.inf if leaf.vacant else 0.0
        )
    children = defaultdict(dict)
    for leaf_index, leaf in leaves.items():
        children[(leaf.region, leaf.rack, leaf.shard)[: depth + 1]][leaf_index] = leaf
    weights = [
        sum(leaf.weight for leaf in child.values()) for child in children.values()
    ]
    scores = np.stack(
        [
            _exponential_hash(keys, path) / weight
            for path, weight in zip(children, weights)
        ]
    )
    unpenalized_min = scores.min(axis=0)
    for child_scores, child in zip(scores, children.values()):
        if any(leaf.vacant for leaf in child.values()):
            child_scores += _select_leaf(keys, child, depth + 1)[1]
    selected_children = scores.argmin(axis=0)
    selected_leaves = np.empty(len(keys), int)
    for child_index, child in enumerate(children.values()):
        if (mask := selected_children == child_index).any():
            selected_leaves[mask] = _select_leaf(keys[mask], child, depth + 1)[0]
    return selected_leaves, scores.min(axis=0) - unpenalized_min


def _exponential_hash(keys: np.ndarray, path: tuple[int, ...]) -> np.ndarray:
    mixed = keys ^ np.uint64(xxhash.xxh64_intdigest("/".join(map(str, path)).encode()))
    for shift, multiplier in _MIXING_STEPS:
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(multiplier)
    return -np.log(((mixed >> np.uint64(12)) + 0.5) / 2**52)
