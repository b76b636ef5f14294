"""Test the per-block least squares solver against the normal equations."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.kernels import least_squares
from matinee.kernels.least_squares import (
    RidgeProblem,
    pack_block,
    send_vectors,
    solve_block,
)

COUNTS = np.array([1, 3, 1])
TOTALS = np.array([4.0, 7.0, -2.5])
MOVIE_FACTORS = np.random.default_rng(0).normal(size=(3, 8))


def make_block(ids, partner_ids, partner_blocks=(0, 0, 0)):
    rating_cols = {
        "id": ids,
        "partner_id": partner_ids,
        "n_ratings": COUNTS,
        "total": TOTALS,
    }
    routing_cols = {
        "block": [0] * 3,
        "partner_block": partner_blocks,
        "is_split": [False] * 3,
    }
    return pack_block(pa.table(rating_cols | routing_cols))


def send_vectors_to_blocks(*blocks):
    factors = pa.table({"id": [1, 2, 3], "features": list(MOVIE_FACTORS)})
    return send_vectors(make_block([1, 2, 3], [7] * 3, blocks), factors)


def test_reduced_system_matches_normal_equations_with_fewer_pairs_than_rank(
    monkeypatch,
):
    expected = np.linalg.solve(
        MOVIE_FACTORS.T * COUNTS @ MOVIE_FACTORS + 0.5 * np.eye(8),
        TOTALS @ MOVIE_FACTORS,
    )
    predicted = MOVIE_FACTORS @ expected
    monkeypatch.delattr(least_squares, "_ridge")
    solution = solve_block(
        make_block([7] * 3, [1, 2, 3]),
        send_vectors_to_blocks(0, 0, 0),
        RidgeProblem((8,), (0.1,)),
    )
    (user,) = solution.to_pylist()
    assert user["features"] == pytest.approx(expected, abs=1e-12)
    assert user["explained"] == pytest.approx(
        [2 * TOTALS @ predicted - COUNTS @ predicted**2]
    )


def test_send_vectors_emits_one_record_batch_per_message():
    assert [len(batch) for batch in send_vectors_to_blocks(0, 1, 2).to_batches()] == [
        1,
        1,
        1,
    ]


def test_bundling_pairs_emits_one_row_per_block_and_matches_direct_packing():
    n = np.random.default_rng(1).permutation(600)
    rating_cols = {
        "id": n % 20,
        "partner_id": n // 20,
        "n_ratings": 1 + n % 3,
        "total": n / 2,
    }
    pairs = pa.table(
        rating_cols
        | {"block": n % 2, "partner_block": n // 200, "is_split": n % 20 == 3}
    )
    bundles = pa.Table.from_batches(least_squares.bundle_pairs(pairs.to_batches(100)))
    assert bundles["block"].to_pylist() == [0, 1]
    assert least_squares.pack_bundles(bundles[1:]) == pack_block(
        pairs.filter(n % 2 == 1)
    )


def test_unpacking_messages_is_zero_copy():
    messages = send_vectors_to_blocks(0, 1, 2).combine_chunks()[1:]
    buffer = np.frombuffer(messages["arrays"].chunk(0).buffers()[-1], np.uint8)
    unpacked = least_squares._unpack_rows(messages, ("i8", "f8"))
    assert np.array_equal([vectors for _, vectors in unpacked], MOVIE_FACTORS[1:])
    assert all(np.shares_memory(vectors, buffer) for _, vectors in unpacked)
