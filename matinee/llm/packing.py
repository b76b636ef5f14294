"""Pack documents into training sequences, keeping similar documents adjacent."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    chunk_texts,
)
from matinee.llm.expressions import text_or_empty
from matinee.llm.hilbert import curve_key
from matinee.llm.staging import store
from matinee.llm.tokenizing import Vocabulary, encode_in_order, with_start_offsets

PIECE_SCHEMA = (
    "doc_id long, curve_key long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
CHUNK_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Documents are range-sorted by the Hilbert key of their projected word vectors. Their token ids
    are concatenated, with an end-of-document token after each document, and split every
    ``sequence_length`` tokens, so only the last sequence can be incomplete. A piece has ``length``
    tokens from ``start`` in its document, at ``offset`` in its sequence; ``ids`` holds them as
    little-endian unsigned 32-bit integers. The result does not depend on the partitioning.

    Null or empty text yields only the end-of-document token, and long text spans multiple
    sequences. Ties are broken by ``doc_id``, nulls first. Duplicate rows are each packed, and
    only ``doc_id`` and ``text`` are read.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    id_type = vocabulary.id_type

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_texts(batch["tokens"], CHUNK_BYTES):
                yield _pieces(batch[row_slice], id_type, sequence_length)

    sort_key = curve_key(text_or_empty(), dimensions).alias("curve_key")
    keyed_docs = docs.select("doc_id", "text", sort_key)
    tokenized_docs = store(
        encode_in_order(keyed_docs, vocabulary, ["curve_key", "doc_id"], as_bytes=True)
    )
    return with_start_offsets(tokenized_docs).mapInArrow(
        split_into_pieces, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's padded ``ids``, unpadded ``n_tokens``, document ids and offsets."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(
                concatenated_ids,
                4 * sequence_length,
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
        )
    )


def _pieces(docs: pa.RecordBatch, id_type: str, sequence_length: int) -> pa.RecordBatch:
    doc_starts = docs["start"].to_numpy()
    doc_lengths = docs["n_tokens"].to_numpy()
    first_sequence = doc_starts // sequence_length
    n_pieces = (doc_starts + doc_lengths - 1) // sequence_length - first_sequence + 1
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    sequence_ids = concat_ranges(first_sequence, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_ends = np.minimum(
        (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * sequence_length
    )
    token_ids = get_bytes_and_offsets(docs["tokens"])[0].view(id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "curve_key": docs["curve_key"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(piece_ends - piece_starts)
            ),
        }
    )
