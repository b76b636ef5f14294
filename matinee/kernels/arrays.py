"""Conversions between Arrow columns and NumPy arrays, and batching of variable-length rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

_CHUNK_LENGTH = 1 << 16


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def iter_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of roughly ``target_rows`` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_contiguous(vectors).flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def explode_lists(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lists = to_contiguous(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def explode_maps(maps: ArrowColumn) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row index, key and value of every entry in a map column."""
    maps = to_contiguous(maps)
    offsets = maps.offsets.to_numpy()
    entry_slice = slice(int(offsets[0]), int(offsets[-1]))
    row_idx = np.repeat(np.arange(len(maps)), np.diff(offsets))
    return row_idx, maps.keys[entry_slice], maps.items[entry_slice].to_numpy()


def vector_norms(vectors: ArrowColumn) -> np.ndarray:
    """Return the L2 norm of every list or map in a non-empty column."""
    if pa.types.is_map(vectors.type):
        row_idx, _, weights = explode_maps(vectors)
        return np.sqrt(np.bincount(row_idx, weights**2, len(vectors)))
    return np.linalg.norm(to_matrix(vectors), axis=1)


def group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving their order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and value of every element in the given ranges."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, (starts - np.cumsum(lengths) + lengths)[range_idx] + np.arange(
        len(range_idx)
    )


def chunk_ranges(lengths: np.ndarray) -> list[np.ndarray]:
    """Split the indices of non-empty ranges into chunks of bounded total length."""
    non_empty = np.flatnonzero(lengths)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths[non_empty]) // _CHUNK_LENGTH)) + 1
    )
    return np.split(non_empty, split_points) if len(non_empty) else []


def iter_padded_batches(
    lengths: np.ndarray, max_cells: int, selection: np.ndarray | slice = slice(None)
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket the consecutive segments of a flat array by length and yield padded batches.

    Each batch consists of its segment indices (relative to ``selection``), each cell's index in the
    flat array, and a mask that is false for padding. Empty segments are skipped.
    """
    starts = (np.cumsum(lengths) - lengths)[selection]
    lengths = lengths[selection]
    non_empty = np.flatnonzero(lengths)
    length_buckets = np.ceil(3 * np.log2(lengths[non_empty])).astype(int)
    for segments in group_by_key(length_buckets, non_empty).values():
        offsets = np.arange(lengths[segments].max())
        batch_size = max(1, max_cells // len(offsets))
        for batch_start in range(0, len(segments), batch_size):
            batch = segments[batch_start : batch_start + batch_size]
            valid_mask = offsets < lengths[batch, None]
            yield batch, (starts[batch, None] + offsets) * valid_mask, valid_mask
