"""Parquet storage for token ids, optimised for document lookups and metadata-only reads.

Files and their rows are sorted by ``doc_id``, so row group statistics and the page index prune a
filter on it down to a few small pages. Token ids are stored in a list column, which metadata-only
queries never read.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.tokenizing import Vocabulary, encode_in_order, with_start_offsets

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings. Columns are delta-encoded, except token ids if ``dictionary`` is set."""

    dictionary: bool = True
    row_group_bytes: int = 32 << 20
    page_bytes: int = 1 << 20
    page_documents: int = 64
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#tokens.list.element": self.dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each text in full, append the end id, and write to a new directory at ``path``.

    A null or empty text yields only the end id. Null ids sort first, duplicate rows are retained,
    and rows with the same id are ordered by text hash. Other columns are not read.
    """
    encoded = encode_in_order(docs, vocabulary, ["doc_id"])
    encoded.write.options(**layout.writer_options()).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``tokens``.

    Supports column pruning and predicate pushdown on ``doc_id``.
    """
    encoded = with_start_offsets(spark.read.schema(FILE_SCHEMA).parquet(path))
    return encoded.select("doc_id", "start", "n_tokens", "tokens")


def ids_checksum(tokens: Column) -> Column:
    """Compute the CRC-32 of a list of token ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(token_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )

    return checksums(tokens)
