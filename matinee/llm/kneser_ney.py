"""Two class-conditional Kneser-Ney bigram models that back off to shared counts.

For class c, with discount D:

    P_c(w | v) = max(count_c(v, w) - D, 0) / count_c(v) + backoff_c(v) * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / contexts_c + backoff_c * P_shared(w)

``contexts`` are continuation counts: the number of distinct tokens seen before w. An n-gram keeps
class-specific counts only if it is significantly more frequent in the marked class. All other
counts and the discounted mass go to the shared distribution, so a rare word seen in one class by
chance is not treated as evidence. This also bounds the model size regardless of corpus size.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import to_list_array, to_matrix
from matinee.llm.batches import lengths_to_offsets, chunk_texts
from matinee.llm.staging import store

CLASSES = ("ordinary", "marked")
# Long words are split into pieces so that words with the same stem share their first token.
TOKEN_PATTERN = re.compile(r"\w{1,5}")
BOUNDARY_ID = 0
SHARED_BUCKETS = 1 << 20
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class SmoothingSettings:
    """The Kneser-Ney discount and the thresholds for keeping class-specific n-gram counts.

    The likelihood-ratio statistic against the null hypothesis "at most ``min_ratio`` times as
    frequent in the marked class" must reach ``min_evidence``. A bigram must also follow at least
    ``min_contexts`` distinct tokens, which filters out quoted passages. The top
    ``most_expressions`` n-grams of each order are kept, ranked by the statistic.
    """

    discount: float = 0.75
    min_ratio: float = 4.0
    min_evidence: float = 10.0
    min_contexts: int = 5
    most_expressions: int = 100_000


@dataclass(frozen=True)
class ClassTable:
    """Lookup table that maps sorted keys to one value per class."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        result = np.full((len(keys), len(CLASSES)), default)
        if len(self.keys):
            positions = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            matched = np.flatnonzero(self.keys[positions] == keys)
            result[matched] = self.values[positions[matched]]
        return result


@dataclass(frozen=True)
class KneserNey:
    bigram_shares: ClassTable
    context_backoff: ClassTable
    token_shares: ClassTable
    shared: np.ndarray

    def mean_log_likelihoods(self, texts: Iterable[str]) -> np.ndarray:
        """Return the log-likelihood per token for each text and class, counting the end token."""
        stream, lengths = _build_token_stream(texts)
        log_probs = np.log(self.probabilities(stream[:-1], stream[1:]))
        return (
            np.add.reduceat(log_probs, lengths_to_offsets(lengths)[:-1])
            / lengths[:, None]
        )

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        shared = self.shared[tokens % SHARED_BUCKETS, None]
        unigram_probs = (
            self.token_shares.get(tokens, 0.0)
            + (1 - self.token_shares.values.sum(0)) * shared
        )
        bigram_probs = self.bigram_shares.get(contexts << 32 | tokens, 0.0)
        return bigram_probs + self.context_backoff.get(contexts, 1.0) * unigram_probs

    def to_tables(self) -> dict[str, pa.Table]:
        class_tables = {
            name: pa.table([level.keys, *level.values.T], ["key", *CLASSES])
            for name, level in vars(self).items()
            if isinstance(level, ClassTable)
        }
        return class_tables | {
            "shared": pa.table({"shares": to_list_array(self.shared[None])})
        }

    @classmethod
    def from_tables(cls, shared: pa.Table, **class_tables: pa.Table) -> "KneserNey":
        sorted_tables = {
            name: table.sort_by("key") for name, table in class_tables.items()
        }
        levels = {
            name: ClassTable(
                table["key"].to_numpy(), _columns_to_matrix(table, CLASSES)
            )
            for name, table in sorted_tables.items()
        }
        return cls(shared=to_matrix(shared["shares"])[0], **levels)


def hash_tokens(text: str) -> np.ndarray:
    """Return the 31-bit hashes of a text's lowercased tokens, followed by ``BOUNDARY_ID``."""
    tokens = " ".join(TOKEN_PATTERN.findall(text.lower())).encode().split()
    return np.append(np.fromiter(map(zlib.crc32, tokens), np.int64) >> 1, BOUNDARY_ID)


def fit_kneser_ney(
    examples: DataFrame, smoothing: SmoothingSettings = SmoothingSettings()
) -> KneserNey:
    """Fit both models on rows with a non-null ``text`` and a boolean ``marked`` label."""
    bigrams = store(_count_bigrams(examples))
    tokens = store(
        bigrams.groupBy(F.col("key").bitwiseAND(0xFFFFFFFF).alias("key")).agg(
            *(F.count_if(F.col(name) > 0).alias(name) for name in CLASSES),
            *(F.sum(name).alias(f"{name}_uses") for name in CLASSES),
        )
    )
    frequency_cols = [f"{name}_uses" for name in CLASSES]
    totals = tokens.agg(*(F.sum(name) for name in [*CLASSES, *frequency_cols])).first()
    n_contexts, n_occurrences = np.array([total or 0 for total in totals]).reshape(
        2, -1
    )

    selected_tokens = (
        _select_distinctive_ngrams(tokens, n_contexts, smoothing)
        .toArrow()
        .sort_by("key")
    )
    token_keys = selected_tokens["key"].to_numpy()
    token_counts = np.maximum(
        _columns_to_matrix(selected_tokens, CLASSES) - smoothing.discount, 0
    )

    candidate_bigrams = bigrams.filter(F.col("n_contexts") >= smoothing.min_contexts)
    selected_bigrams = (
        F.broadcast(
            _select_distinctive_ngrams(candidate_bigrams, n_occurrences, smoothing)
        )
        .join(
            tokens.select(F.col("key").alias("context"), *frequency_cols),
            F.expr("context = key >> 32"),
        )
        .toArrow()
        .sort_by("key")
    )
    bigram_counts = np.maximum(
        _columns_to_matrix(selected_bigrams, CLASSES) - smoothing.discount, 0
    )
    bigram_probs = bigram_counts / np.maximum(
        _columns_to_matrix(selected_bigrams, frequency_cols), 1
    )
    contexts, group_starts = np.unique(
        selected_bigrams["context"].to_numpy(), return_index=True
    )

    return KneserNey(
        bigram_shares=ClassTable(selected_bigrams["key"].to_numpy(), bigram_probs),
        context_backoff=ClassTable(
            contexts, 1 - np.add.reduceat(bigram_probs, group_starts)
        ),
        token_shares=ClassTable(token_keys, token_counts / np.maximum(n_contexts, 1)),
        shared=_build_shared_backoff(tokens, token_keys, token_counts.sum(axis=1)),
    )


def _build_token_stream(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [hash_tokens(text) for text in texts]
    return np.concatenate([[BOUNDARY_ID], *ids_per_text]), np.array(
        [len(ids) for ids in ids_per_text]
    )


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count each bigram per class, along with its distinct preceding tokens in marked texts.

    The distinct count is approximate: preceding tokens are hashed into 32 buckets.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_texts(batch["text"], CHUNK_BYTES):
                stream, lengths = _build_token_stream(batch["text"][rows].to_pylist())
                marked = np.repeat(np.array(batch["marked"][rows], np.int64), lengths)
                preceding_mask = marked << (
                    np.roll(stream[:-1], 1) % 32 * (stream[:-1] != BOUNDARY_ID)
                )
                keys = stream[:-1] << 32 | stream[1:]
                order = np.argsort(keys)
                group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
                yield pa.record_batch(
                    {
                        "key": keys[order[group_starts]],
                        "ordinary": np.add.reduceat(1 - marked[order], group_starts),
                        "marked": np.add.reduceat(marked[order], group_starts),
                        "preceding": np.bitwise_or.reduceat(
                            preceding_mask[order], group_starts
                        ),
                    }
                )

    return (
        examples.select("text", "marked")
        .mapInArrow(
            count_partition, "key long, ordinary long, marked long, preceding long"
        )
        .groupBy("key")
        .agg(
            *(F.sum(name).alias(name) for name in CLASSES),
            F.bit_count(F.bit_or("preceding")).alias("n_contexts"),
        )
    )


def _select_distinctive_ngrams(
    counts: DataFrame, totals: np.ndarray, smoothing: SmoothingSettings
) -> DataFrame:
    if not totals.all():
        return counts.limit(0)
    odds = smoothing.min_ratio * float(totals[1] / totals[0])
    expected_share = odds / (1 + odds)
    total_count = F.col("ordinary") + F.col("marked")

    def g_test_term(name: str, share: float) -> Column:
        count = F.col(name)
        return F.when(
            count > 0, 2 * count * F.log(count / (total_count * share))
        ).otherwise(0)

    g_stat = g_test_term("marked", expected_share) + g_test_term(
        "ordinary", 1 - expected_share
    )
    return (
        counts.filter(
            (F.col("marked") > total_count * expected_share)
            & (g_stat >= smoothing.min_evidence)
        )
        .orderBy(g_stat.desc(), "key")
        .limit(smoothing.most_expressions)
    )


def _build_shared_backoff(
    tokens: DataFrame, selected_keys: np.ndarray, selected_counts: np.ndarray
) -> np.ndarray:
    """Build the shared backoff distribution over hash buckets, with additive smoothing.

    Uses the continuation counts that remain after subtracting the class-specific counts.
    """
    pooled = (
        tokens.groupBy((F.col("key") % SHARED_BUCKETS).alias("bucket"))
        .agg(F.sum(F.col("ordinary") + F.col("marked")).alias("count"))
        .toArrow()
    )
    counts = np.zeros(SHARED_BUCKETS)
    counts[pooled["bucket"].to_numpy()] = pooled["count"].to_numpy()
    np.subtract.at(counts, selected_keys % SHARED_BUCKETS, selected_counts)
    counts += max(len(pooled), 1) / SHARED_BUCKETS
    return (counts / counts.sum()).astype(np.float32)


def _columns_to_matrix(table: pa.Table, columns: Iterable[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])
