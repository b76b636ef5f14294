"""Near-duplicate detection by matching SimHash fingerprints within a small Hamming distance.

Null, empty and blank texts have fingerprint 0 and are matched like any other. Fingerprints are
deduplicated before the search, so exact duplicates add no search cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import iter_row_bytes
from matinee.llm.components import connected_components
from matinee.llm.covering import find_hamming_edges
from matinee.llm.expressions import document_key, text_or_empty
from matinee.llm.staging import store
from matinee.operators.skew import select_hot_keys, join_lookup_tables, salted_join

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest non-null id in the connected component, or null if there is
    none. Rows with null ids can still connect other rows. Duplicate rows are preserved in the
    result, and only ``doc_id`` and ``text`` are read.
    """
    fingerprinted_docs = _fingerprint_documents(docs, shingle_words)
    fingerprints = _distinct_fingerprints(fingerprinted_docs)
    members = store(_with_component_roots(fingerprints, max_distance))
    component_ids = members.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    groups = join_lookup_tables(members, {"root": component_ids}).select(
        "fingerprint", "component_id"
    )
    hot_keys = select_hot_keys(fingerprints.select("fingerprint", "group_size"))
    return salted_join(
        fingerprinted_docs, groups, ["fingerprint"], "inner", hot_keys
    ).select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by text hash, then by row hash.
    """
    members = _with_component_roots(
        _distinct_fingerprints(_fingerprint_documents(docs, shingle_words)),
        max_distance,
    )
    canonical_keys = store(
        members.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select(F.struct("first.doc_id", "first.text_hash").alias("document"))
    )
    # Match the join key types exactly so that the join reuses the groupBy partitioning.
    join_key = document_key().cast(canonical_keys.schema["document"].dataType)
    return (
        docs.select(join_key.alias("document"), F.struct("*").alias("row"))
        .groupBy("document")
        .agg(
            F.min_by(
                "row", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
            ).alias("row")
        )
        .join(canonical_keys, "document")
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute a text's fingerprint, setting each bit that is set in over half its shingle hashes.

    ASCII letters are lowercased first. Text with fewer than ``shingle_words`` words is one shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [_fingerprint(text, shingle_words) for text in iter_row_bytes(texts)]
        return pa.array(values, pa.int64())

    return compute_fingerprints(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words)
    return store(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )


def _distinct_fingerprints(fingerprinted_docs: DataFrame) -> DataFrame:
    """Return each fingerprint with its row count and ``first`` document key (null ids last)."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document.*")
    first_doc = F.min(sort_key).alias("first")
    group_size = F.count("*").alias("group_size")
    return store(fingerprinted_docs.groupBy("fingerprint").agg(first_doc, group_size))


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    roots = connected_components(find_hamming_edges(fingerprints, max_distance))
    return fingerprints.join(
        roots, F.col("fingerprint") == F.col("child"), "left"
    ).select("fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root"))
