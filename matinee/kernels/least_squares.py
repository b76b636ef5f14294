"""Per-block kernels for one alternating least squares (ALS) step.

A block stores the ratings of a subset of entities (users or movies) as a single row of packed
arrays. It receives messages with the factor vectors of their partners (movies or users), solves
one ridge regression per entity, and builds messages with the results for the partners' blocks.
Several models can be trained at once, in which case their vectors are concatenated.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    group_by_key,
    iter_padded_batches,
    iter_tables,
    to_list_array,
    to_matrix,
)

# Blocks and messages share one row format: a block number and a list of raw numpy arrays.
PACKED_SCHEMA = "block int, arrays array<binary>"
SOLUTION_SCHEMA = (
    "id bigint, n_ratings bigint, features array<double>, explained array<double>, "
    "unfinished array<double>"
)

_PACKED_FIELDS = pa.schema({"block": pa.int32(), "arrays": pa.list_(pa.binary())})
_GATHER_CELLS = 1 << 13
_BUNDLED_AT_ONCE = 1 << 18


class RidgeProblem(NamedTuple):
    ranks: tuple[int, ...]
    penalties: tuple[float, ...]


class _Block(NamedTuple):
    """A block's arrays, ordered so that each stays memory-aligned when they are concatenated."""

    ids: np.ndarray
    route_blocks: np.ndarray
    route_entities: np.ndarray
    degrees: np.ndarray
    partner_ids: np.ndarray
    pair_counts: np.ndarray
    pair_totals: np.ndarray
    pair_partners: np.ndarray
    is_split: np.ndarray


_BLOCK_TYPES = _Block("i8", "i4", "i4", "i8", "i8", "f8", "f8", "i4", "bool")
# Routing vectors needs only this many of a block's leading arrays, and none of its ratings.
N_ROUTING_ARRAYS = 3
_PARCEL_TYPES = ("i8", "f8")
_BUNDLE_COLUMNS = (
    "id",
    "partner_id",
    "n_ratings",
    "total",
    "partner_block",
    "is_split",
)
_BUNDLE_TYPES = ("i8", "i8", "i8", "f8", "i4", "bool")


def bundle_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundle each block's rated pairs into a few rows to reduce shuffle and sort cost."""
    for pairs in iter_tables(batches, _BUNDLED_AT_ONCE):
        columns = [pairs[name].to_numpy() for name in _BUNDLE_COLUMNS]
        for block, rows in group_by_key(
            pairs["block"].to_numpy(), np.arange(len(pairs))
        ).items():
            bundle = [column[rows] for column in columns]
            yield from _pack_rows({block: bundle}, _BUNDLE_TYPES).to_batches()


def pack_bundles(bundles: pa.Table) -> pa.Table:
    """Concatenate one block's bundled pairs and pack them with :func:`pack_block`."""
    arrays = map(np.concatenate, zip(*_unpack_rows(bundles, _BUNDLE_TYPES)))
    pairs = pa.table(dict(zip(_BUNDLE_COLUMNS, arrays)))
    return pack_block(
        pairs.append_column("block", pa.repeat(bundles["block"][0], len(pairs)))
    )


def pack_block(pairs: pa.Table) -> pa.Table:
    """Pack a block's rated pairs, sorted by entity, with each entity's destination blocks."""
    columns = {name: pairs[name].to_numpy() for name in pairs.column_names}
    ids, entities, degrees = np.unique(
        columns["id"], return_inverse=True, return_counts=True
    )
    partner_ids, partners = np.unique(columns["partner_id"], return_inverse=True)
    order = np.argsort(entities * len(partner_ids) + partners)
    routes = np.sort(columns["partner_block"].astype(np.int64) * len(ids) + entities)
    routes = routes[np.diff(routes, prepend=-1) > 0]
    block = _Block(
        ids=ids,
        degrees=degrees,
        is_split=columns["is_split"][order[np.cumsum(degrees) - degrees]],
        partner_ids=partner_ids,
        pair_partners=partners[order],
        pair_counts=columns["n_ratings"][order],
        pair_totals=columns["total"][order],
        route_blocks=routes // len(ids),
        route_entities=routes % len(ids),
    )
    return _pack_rows({columns["block"][0]: block}, _BLOCK_TYPES)


def send_vectors(packed: pa.Table, factors: pa.Table) -> pa.Table:
    """Build outgoing messages from the given factor vectors of the block's entities."""
    if not len(packed):
        return _pack_rows({}, _PARCEL_TYPES)
    ((ids, *routes),) = _unpack_rows(packed, _BLOCK_TYPES[:N_ROUTING_ARRAYS])
    rows = _find_positions(ids, factors["id"].to_numpy())
    return _build_messages(to_matrix(factors["features"])[rows], ids, *routes)


def apply_with_shared_messages(
    batches: Iterator[pa.RecordBatch], step: Callable[[pa.Table, pa.Table], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Run ``step`` on the ``is_block`` row and the messages, filtered to the vectors it needs.

    The block row is expected first, so that each message can be filtered as soon as it arrives.
    """
    rows = (
        pa.table(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    )
    buffered = []
    for row in rows:
        if not row["is_block"][0].as_py():
            buffered.append(row)
            continue
        partner_ids = _block(row).partner_ids
        messages = pa.concat_tables(
            _filter_message(msg, partner_ids) for msg in chain(buffered, rows)
        )
        yield from step(row, messages).to_batches()


def solve_block(
    packed: pa.Table, messages: pa.Table, problem: RidgeProblem
) -> pa.Table:
    """Return one solution row per entity, including partial normal equations for split entities."""
    if not len(packed):
        no_ids = np.empty(0, np.int64)
        no_rows = np.empty((0, 1))
        return _build_solution_table(
            no_ids, no_ids, no_rows, no_rows, to_list_array(no_rows)
        )
    block = _block(packed)
    n_ratings, vectors, explained, partial_sums = _solve_all_models(
        block, messages, problem
    )
    split_index = pa.array(np.cumsum(block.is_split) - 1, mask=~block.is_split)
    unfinished = to_list_array(partial_sums).take(split_index)
    return _build_solution_table(block.ids, n_ratings, vectors, explained, unfinished)


def solve_and_send(
    packed: pa.Table, messages: pa.Table, problem: RidgeProblem
) -> pa.Table:
    """Solve a block without split entities and build its outgoing messages in one step."""
    if not len(packed):
        return _pack_rows({}, _PARCEL_TYPES)
    block = _block(packed)
    _, vectors, _, _ = _solve_all_models(block, messages, problem)
    return _build_messages(vectors, *block[:N_ROUTING_ARRAYS])


def finalize_and_route(
    packed: pa.Table, rows: pa.Table, problem: RidgeProblem, n_blocks: int
) -> pa.Table:
    """Build messages from a block's solutions. Split entities are solved and sent to all blocks."""
    is_partial = rows["unfinished"].is_valid()
    messages = [_pack_rows({}, _PARCEL_TYPES)]
    if len(unsplit := rows.filter(pc.invert(is_partial))):
        block = _block(packed)
        ids = unsplit["id"].to_numpy()
        vectors = to_matrix(unsplit["features"])
        route_mask = ~block.is_split[block.route_entities]
        senders = _find_positions(block.ids[block.route_entities[route_mask]], ids)
        routes = group_by_key(block.route_blocks[route_mask], senders).items()
        messages.append(
            _pack_rows(
                {dest: (ids[idx], vectors[idx]) for dest, idx in routes}, _PARCEL_TYPES
            )
        )
    if len(
        split := solve_split_entities(
            rows.filter(is_partial).drop_columns("block"), problem
        )
    ):
        message = split["id"].to_numpy(), to_matrix(split["features"])
        messages.append(
            _pack_rows(dict.fromkeys(range(n_blocks), message), _PARCEL_TYPES)
        )
    return pa.concat_tables(messages)


def solve_split_entities(solutions: pa.Table, problem: RidgeProblem) -> pa.Table:
    """Sum and solve each split entity's partial normal equations; pass other rows through."""
    partials = solutions.filter(solutions["unfinished"].is_valid()).sort_by("id")
    if not len(partials):
        return solutions
    ranks, penalties = problem
    ids, starts = np.unique(partials["id"].to_numpy(), return_index=True)
    n_ratings = np.add.reduceat(partials["n_ratings"].to_numpy(), starts)
    sums = np.add.reduceat(to_matrix(partials["unfinished"]), starts)
    by_model = np.split(
        sums, np.cumsum([rank * (rank + 1) for rank in ranks])[:-1], axis=1
    )
    vectors, explained = zip(
        *(
            _ridge(model.reshape(-1, rank, rank + 1), n_ratings * penalty)
            for rank, penalty, model in zip(ranks, penalties, by_model)
        )
    )
    unfinished = pa.nulls(len(ids), partials["unfinished"].type)
    solved = _build_solution_table(
        ids, n_ratings, np.hstack(vectors), np.column_stack(explained), unfinished
    )
    unsplit = solutions.filter(solutions["unfinished"].is_null())
    return pa.concat_tables([unsplit, solved.cast(unsplit.schema)])


def _solve_all_models(
    block: _Block, messages: pa.Table, problem: RidgeProblem
) -> tuple[np.ndarray, ...]:
    ranks, penalties = problem
    sender_ids, received = map(
        np.concatenate, zip(*_unpack_rows(messages, _PARCEL_TYPES))
    )
    by_model = np.split(
        received.reshape(len(sender_ids), -1), np.cumsum(ranks)[:-1], axis=1
    )
    partners = _find_positions(block.partner_ids, sender_ids)[block.pair_partners]
    n_ratings = np.add.reduceat(
        block.pair_counts, np.cumsum(block.degrees) - block.degrees
    )
    vectors, explained, partial_sums = zip(
        *(
            _solve_model(
                block, np.ascontiguousarray(model), partners, n_ratings * penalty
            )
            for penalty, model in zip(penalties, by_model)
        )
    )
    return (
        n_ratings,
        np.hstack(vectors),
        np.column_stack(explained),
        np.hstack(partial_sums),
    )


def _solve_model(
    block: _Block,
    partner_factors: np.ndarray,
    partners: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, ...]:
    rank = partner_factors.shape[1]
    split_index = np.cumsum(block.is_split) - 1
    vectors = np.empty((len(block.ids), rank))
    explained = np.empty(len(block.ids))
    partial_sums = np.empty((block.is_split.sum(), rank, rank + 1))
    for entities, cells, mask in iter_padded_batches(block.degrees, _GATHER_CELLS):
        factors = partner_factors.take(partners[cells], axis=0)
        is_split = block.is_split[entities]
        if cells.shape[1] < rank and not is_split.any():
            pairs = (
                factors,
                block.pair_counts[cells] * mask,
                block.pair_totals[cells] * mask,
            )
            vectors[entities], explained[entities] = _solve_dual_ridge(
                *pairs, penalties[entities]
            )
            continue
        weighted = np.empty((*cells.shape, rank + 1))
        np.multiply(
            factors,
            (block.pair_counts[cells] * mask)[..., None],
            out=weighted[..., :rank],
        )
        weighted[..., rank] = block.pair_totals[cells] * mask
        sums = factors.transpose(0, 2, 1) @ weighted
        partial_sums[split_index[entities[is_split]]] = sums[is_split]
        vectors[entities], explained[entities] = _ridge(sums, penalties[entities])
    return vectors, explained, partial_sums.reshape(-1, rank * (rank + 1))


def _ridge(sums: np.ndarray, penalties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve stacked normal equations ``[Y^T Y | Y^T r]`` with L2 regularization.

    Also returns each solution's explained sum of squares: the sum of squared ratings minus the
    squared error.
    """
    gram = sums[..., :-1].copy()
    targets = sums[..., -1]
    np.einsum("eii->ei", gram)[:] += penalties[:, None]
    vectors = np.linalg.solve(gram, targets[..., None])[..., 0]
    return vectors, (vectors * (targets + penalties[:, None] * vectors)).sum(axis=1)


def _solve_dual_ridge(
    factors: np.ndarray, counts: np.ndarray, totals: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the dual form of :func:`_ridge`, for entities with fewer pairs than the rank.

    The solution is a linear combination of the partners' vectors, so only the coefficients are
    unknown, giving one equation per pair.
    """
    system = counts[..., None] * (factors @ factors.transpose(0, 2, 1).copy())
    np.einsum("eii->ei", system)[:] += penalties[:, None]
    dual_coefs = np.linalg.solve(system, totals[..., None])[..., 0]
    vectors, targets = (np.stack([dual_coefs, totals], axis=1) @ factors).transpose(
        1, 0, 2
    )
    return vectors, (vectors * (targets + penalties[:, None] * vectors)).sum(axis=1)


def _build_solution_table(
    ids: np.ndarray,
    n_ratings: np.ndarray,
    vectors: np.ndarray,
    explained: np.ndarray,
    unfinished: pa.Array,
) -> pa.Table:
    return pa.table(
        {
            "id": ids,
            "n_ratings": n_ratings.astype(np.int64),
            "features": to_list_array(vectors),
            "explained": to_list_array(explained),
            "unfinished": unfinished,
        }
    )


def _build_messages(
    vectors: np.ndarray,
    ids: np.ndarray,
    route_blocks: np.ndarray,
    route_entities: np.ndarray,
) -> pa.Table:
    return pa.concat_tables(
        _pack_rows(
            {dest: (ids[entities], vectors.take(entities, axis=0))}, _PARCEL_TYPES
        )
        for dest, entities in group_by_key(route_blocks, route_entities).items()
    )


def _filter_message(message: pa.Table, target_ids: np.ndarray) -> pa.Table:
    """Filter a message to the vectors of ``target_ids``, which must be sorted."""
    ((ids, vectors),) = _unpack_rows(message, _PARCEL_TYPES)
    matched = np.flatnonzero(
        target_ids.take(np.searchsorted(target_ids, ids), mode="clip") == ids
    )
    payload = ids[matched], vectors.reshape(len(ids), -1).take(matched, axis=0)
    return _pack_rows({message["block"][0]: payload}, _PARCEL_TYPES)


def _find_positions(target_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    positions = order.take(np.searchsorted(ids[order], target_ids), mode="clip")
    if not np.array_equal(ids[positions], target_ids):
        raise ValueError("a rated user or movie has no vector")
    return positions


def _block(packed: pa.Table) -> _Block:
    return _Block(*_unpack_rows(packed, _BLOCK_TYPES)[0])


def _pack_rows(
    rows: dict[int, Sequence[np.ndarray]], dtypes: Sequence[str]
) -> pa.Table:
    """Serialize one batch per row, so neither Python nor Spark needs one buffer for all rows."""
    batches = []
    for block, row in rows.items():
        raw = [
            np.asarray(array, dtype).ravel().view(np.uint8)
            for array, dtype in zip(row, dtypes)
        ]
        offsets = pa.array(np.cumsum([0, *map(len, raw)]), pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.concatenate(raw))]
        values = pa.Array.from_buffers(pa.binary(), len(raw), buffers)
        arrays = pa.ListArray.from_arrays([0, len(raw)], values)
        batches.append(pa.record_batch([[block], arrays], _PACKED_FIELDS))
    return pa.Table.from_batches(batches, _PACKED_FIELDS)


def _unpack_rows(table: pa.Table, dtypes: Sequence[str]) -> list[list[np.ndarray]]:
    """Deserialize each row's arrays, using zero-copy views wherever the memory is aligned."""
    rows = []
    for row in table["arrays"]:
        _, offsets, data = row.values.buffers()
        bounds = np.frombuffer(
            offsets, "i4", len(row) + 1, 4 * row.values.offset
        ).tolist()
        views = map(
            np.frombuffer, (data[start:end] for start, end in pairwise(bounds)), dtypes
        )
        rows.append([np.require(view, requirements="A") for view in views])
    return rows
