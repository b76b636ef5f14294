"""Hilbert curve sort key that clusters texts with similar words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.llm.batches import get_bytes_and_offsets, chunk_texts

BUCKET_BITS = 10
KEY_BITS = 60
CHUNK_BYTES = 1 << 19


def curve_key(text: Column, dimensions: int = 4, seed: int = 0) -> Column:
    """Return the Hilbert index of a random projection of a non-null text's hashed word vector."""

    @F.arrow_udf("long")
    def compute_keys(texts: pa.Array) -> pa.Array:
        rng = np.random.default_rng(seed)
        byte_codes = rng.integers(1 << 32, size=256, dtype=np.uint32)
        byte_codes[: ord(" ") + 1] = 0
        projection = rng.integers(-1024, 1025, (1 << BUCKET_BITS, dimensions)) / 1024
        points = [np.empty((0, dimensions))]
        for rows in chunk_texts(texts, CHUNK_BYTES):
            # Integer weights keep the sums exact, so a retried task produces identical keys.
            weights = np.rint(
                16 * np.sqrt(_count_words_by_bucket(texts[rows], byte_codes))
            )
            norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
            points.append(weights @ projection / np.maximum(norms, 1)[:, None])
        bits = KEY_BITS // dimensions
        coords = (np.tanh(np.concatenate(points)) + 1) * 2.0 ** (bits - 1)
        return pa.array(
            hilbert_index(np.minimum(coords.astype(np.int64), 2**bits - 1), bits)
        )

    return compute_keys(text)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates in [0, 2^bits).

    Based on Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _count_words_by_bucket(texts: pa.Array, byte_codes: np.ndarray) -> np.ndarray:
    """Count each text's words by bucket. A word's hash is the sum of its bytes' random codes."""
    data, offsets = get_bytes_and_offsets(texts)
    after_boundary = np.concatenate([[True], data <= ord(" ")])
    after_boundary[offsets] = True
    word_starts = np.flatnonzero(after_boundary[:-1] & (data > ord(" ")))
    buckets = (
        np.add.reduceat(byte_codes.take(data), word_starts, dtype=np.uint32)
        >> 32 - BUCKET_BITS
    )
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, offsets))
    )
    counts = np.bincount(
        text_idx << BUCKET_BITS | buckets, minlength=len(texts) << BUCKET_BITS
    )
    return counts.reshape(len(texts), -1)
