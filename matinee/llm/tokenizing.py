"""Encode a corpus as one ordered stream of token ids using a given tokenizer file."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matinee.llm.batches import to_binary_array, chunk_texts
from matinee.llm.encoder import CachingEncoder
from matinee.llm.expressions import text_or_empty
from matinee.operators.ranking import with_row_offsets
from matinee.runtime import broadcast_scoped

CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer from the ``tokenizers`` library and its end-of-document token id."""

    definition: str
    end_id: int
    id_type: str

    @classmethod
    def load(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        tokenizer = Tokenizer.from_file(
            str(Path(directory or os.environ["TOKENIZER_DIR"], file_name))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(tokenizer.to_str(), end_id, "<u2" if max_id < 1 << 16 else "<u4")


def encode_in_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sort_cols: list[str],
    as_bytes: bool = False,
) -> DataFrame:
    """Range-partition and sort ``docs`` by ``sort_cols`` (as longs), then tokenize each full ``text``.

    Returns the sort columns, ``part`` (the partition id), ``part_start`` (the token offset within
    the partition), ``n_tokens`` and ``tokens`` (a list, or bytes of the vocabulary's id type).
    Ties are broken by text hash, and large groups of identical rows are split across partitions.
    Write the result before calling :func:`with_start_offsets`, as each run resamples range bounds.
    """
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    encoder_state = broadcast_scoped(
        docs.sparkSession, {"definition": vocabulary.definition}
    )
    end_id = vocabulary.end_id
    id_type = vocabulary.id_type

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_state.value:
            encoder_state.value["encoder"] = CachingEncoder(
                encoder_state.value["definition"]
            )
        token_offset = 0
        for batch in batches:
            for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
                ids, offsets = encoder_state.value["encoder"].encode(
                    batch["text"][chunk], end_id
                )
                columns = {name: batch[name][chunk] for name in [*sort_cols, "part"]}
                columns |= {
                    "part_start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                if as_bytes:
                    columns["tokens"] = to_binary_array(ids.astype(id_type), offsets)
                else:
                    columns["tokens"] = pa.ListArray.from_arrays(offsets, ids)
                token_offset += len(ids)
                yield pa.record_batch(columns)
        pa.default_memory_pool().release_unused()

    fields = [f"{name} long" for name in sort_cols] + [
        "part int",
        "part_start long",
        "n_tokens long",
    ]
    fields.append("tokens binary" if as_bytes else "tokens array<int>")
    return (
        docs.select(
            *(F.col(name).cast("long") for name in sort_cols),
            text_or_empty().alias("text"),
        )
        .withColumns({"text_hash": F.xxhash64("text"), "split": F.spark_partition_id()})
        .repartitionByRange(*sort_cols, "text_hash", "split")
        .sortWithinPartitions(*sort_cols, "text_hash")
        .select(*sort_cols, F.spark_partition_id().alias("part"), "text")
        .mapInArrow(encode_batches, ", ".join(fields))
    )


def with_start_offsets(encoded: DataFrame) -> DataFrame:
    """Add ``start``, each document's offset in the global token stream.

    Broadcasts one token count per partition and does not read the ``tokens`` column.
    """
    partition_totals = encoded.groupBy("part").agg(
        F.sum("n_tokens").alias("group_size")
    )
    return encoded.join(with_row_offsets(partition_totals, "part"), "part").select(
        *encoded.columns, (F.col("_rows_before") + F.col("part_start")).alias("start")
    )
