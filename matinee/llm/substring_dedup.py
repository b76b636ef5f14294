"""Substring deduplication across documents using a De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. Its minimiser is
the smallest hash of any ``SEED_WORDS`` consecutive words in it. Equal windows have equal
minimisers, and about twenty consecutive windows share one.

1. Use minimisers to filter out most windows unique to one document, with no false negatives.
2. Bucket the remaining edges by minimiser. Edges of a hot minimiser are bucketed by edge hash.
3. Compact the repeated, nonbranching paths of these edges; see :mod:`matinee.llm.de_bruijn`.
4. Verify each occurrence of a path against its source text. Only spans with identical words count
   as duplicates, so an edge hash collision cannot cause text to be removed.

Texts are shuffled once, into a bucketed table. Intermediate results are then joined to that table.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm.batches import iter_row_bytes, concat_ranges, chunk_texts
from matinee.llm.de_bruijn import NO_SUCCESSOR, merge_ranges, find_repeated_paths
from matinee.llm.expressions import WORD_PATTERN, let, split_words
from matinee.llm.staging import store, materialize_by_document, join_by_document
from matinee.operators.skew import select_hot_keys, salted_join
from matinee.runtime import Limit

BUCKET_EDGES = Limit("spark.matinee.llm.bucketEdges", 1 << 19)
SEED_WORDS = 12
SPACED_WORD = WORD_PATTERN + r"[\x20\x09-\x0D]*"
SPANS_TYPE = "array<struct<start: int, end: int>>"
PORTION_BYTES = 1 << 20


def remove_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller ``doc_id``.

    All rows are returned, and windows are matched against the original input. Retained words keep
    their trailing whitespace, and texts without duplicates are unchanged, including nulls. Adds or
    replaces ``removed_spans``, which lists the removed word ranges as ``[start, end)``.

    Duplicates within a document, or between rows with the same id, are retained. Rows with a null
    id are excluded from matching.
    """
    texts = materialize_by_document(docs)
    spans = F.collect_set(F.struct("start", "end"))
    merged = merge_ranges(
        spans, lambda previous, current: current["start"] > previous["end"]
    )
    spans_by_doc = (
        find_repeated_spans(texts, window_words)
        .groupBy("document")
        .agg(merged.alias("spans"))
    )
    text = F.col("row.text")
    removed_spans = F.col("spans")
    spaced_words = F.regexp_extract_all(text, F.lit(SPACED_WORD), 0)
    deduped_text = let(
        spaced_words, lambda words: _text_outside_spans(words, removed_spans)
    )
    row = (
        F.col("row")
        .withField("text", F.when(removed_spans.isNull(), text).otherwise(deduped_text))
        .withField(
            "removed_spans", F.coalesce(removed_spans, F.array().cast(SPANS_TYPE))
        )
    )
    return (
        join_by_document(texts, store(spans_by_doc), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_spans(texts: DataFrame, window_words: int) -> DataFrame:
    """Return verified duplicates as ``document``, word ``start`` and ``end``, and ``first_doc_id``.

    ``texts`` must come from :func:`matinee.llm.staging.materialize_by_document`.
    """
    texts = texts.where(F.isnotnull("document.doc_id") & F.isnotnull("row.text"))
    candidates = join_by_document(texts, _find_shared_runs(texts, window_words))
    paths = find_repeated_paths(_build_segments(candidates, window_words))
    spans = let(
        split_words(F.col("row.text")),
        lambda words: _paths_to_spans(words, window_words),
    )
    hashed_spans = store(
        join_by_document(texts, paths).select("document", F.inline(spans))
    )
    first_occurrences = store(
        hashed_spans.groupBy("digest").agg(
            F.min("document.doc_id").alias("first_doc_id"),
            F.count("*").alias("group_size"),
        )
    )
    return (
        salted_join(
            hashed_spans,
            first_occurrences,
            ["digest"],
            "inner",
            select_hot_keys(first_occurrences),
        )
        .where(F.col("document.doc_id") > F.col("first_doc_id"))
        .select("document", "start", "end", "first_doc_id")
    )


def _find_shared_runs(texts: DataFrame, window_words: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose minimiser also occurs under another id.

    Each run is encoded as three integers: start, length, and a flag that is 1 for a hot minimiser.
    """

    def find_minimiser_runs(word_hashes: np.ndarray) -> list[np.ndarray]:
        seeds = _minimisers(word_hashes, window_words)
        starts = np.flatnonzero(np.diff(seeds, prepend=~seeds[:1]))
        return [seeds[starts], starts, np.diff(starts, append=len(seeds))]

    runs = store(
        _flat_map_texts(texts, find_minimiser_runs, "seed long, start int, length int")
    )
    shared_seeds = store(
        runs.groupBy("seed")
        .agg(
            F.count("*").alias("group_size"),
            (F.sum("length") > BUCKET_EDGES.of(texts.sparkSession))
            .cast("int")
            .alias("crowded"),
            (F.min("document.doc_id") != F.max("document.doc_id")).alias("shared"),
        )
        .where("shared")
    )
    return (
        salted_join(
            runs,
            shared_seeds.select("seed", "crowded"),
            ["seed"],
            "inner",
            select_hot_keys(shared_seeds),
        )
        .groupBy("document")
        .agg(
            F.flatten(F.collect_set(F.array("start", "length", "crowded"))).alias(
                "runs"
            )
        )
    )


def _build_segments(candidates: DataFrame, window_words: int) -> DataFrame:
    """Build one edge segment per shared run, or one per window if the run's minimiser is hot."""

    def split_into_segments(
        word_hashes: np.ndarray, runs: pa.ListScalar
    ) -> list[np.ndarray]:
        edges = _window_hashes(word_hashes, window_words)
        seeds = _minimisers(word_hashes, window_words)
        starts, lengths, hot_flags = runs.values.to_numpy().reshape(-1, 3).T
        is_cold = hot_flags == 0
        hot_positions = concat_ranges(starts[~is_cold], lengths[~is_cold])
        buckets = np.append(seeds[starts[is_cold]], edges[hot_positions])
        ends = np.append((starts + lengths)[is_cold], hot_positions + 1)
        starts = np.append(starts[is_cold], hot_positions)
        hashes = [
            edges[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return [
            starts,
            buckets,
            np.array(hashes, object),
            np.append(edges, NO_SUCCESSOR)[ends],
        ]

    return _flat_map_texts(
        candidates,
        split_into_segments,
        "position int, bucket long, edges binary, successor long",
        "runs",
    )


def _flat_map_texts(
    texts: DataFrame,
    map_fn: Callable[..., list[np.ndarray]],
    fields_ddl: str,
    *extra_cols: str
) -> DataFrame:
    """Flat-map each text to rows by calling ``map_fn`` with its word hashes and ``extra_cols``."""
    schema = StructType([texts.schema["document"], *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], PORTION_BYTES):
                word_hashes = map(_word_hashes, iter_row_bytes(batch["text"][chunk]))
                results = list(
                    map(
                        map_fn,
                        word_hashes,
                        *(batch[name][chunk] for name in extra_cols)
                    )
                )
                doc_indices = np.repeat(
                    np.arange(len(results)), [len(result[0]) for result in results]
                )
                columns = [
                    batch["document"][chunk].take(doc_indices),
                    *map(np.concatenate, zip(*results)),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return texts.select("document", "row.text", *extra_cols).mapInArrow(
        map_batches, schema
    )


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash, modulo 2^64, of each window of ``width`` consecutive words."""
    if len(word_hashes) < width:
        return np.empty(0, np.int64)
    powers = np.cumprod(np.full(width, 0x9E3779B97F4A7C15, np.uint64))
    return np.correlate(word_hashes, powers).view(np.int64)


def _minimisers(word_hashes: np.ndarray, window_words: int) -> np.ndarray:
    seed_words = min(SEED_WORDS, window_words)
    return _sliding_minimum(
        _window_hashes(word_hashes, seed_words), window_words - seed_words + 1
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _paths_to_spans(words: Column, window_words: int) -> Column:
    """Convert each of a document's ``paths`` to a word span with a ``digest`` of its words."""

    def path_to_span(path: Column) -> Column:
        start = path["start"]
        end = path["end"] + window_words - 1
        digest = F.unhex(
            F.sha2(F.concat_ws(" ", F.slice(words, start + 1, end - start)), 256)
        )
        return F.struct(start.alias("start"), end.alias("end"), digest.alias("digest"))

    return F.filter(
        F.transform("paths", path_to_span), lambda span: span["end"] <= F.size(words)
    )


def _text_outside_spans(spaced_words: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(spaced_words))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.slice(spaced_words, start + 1, end - start)
    )
    return F.concat_ws("", F.flatten(gaps))
