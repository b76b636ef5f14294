"""Deduplicate redelivered events within each record batch of a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def one_copy_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["event_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
