"""A naive Bayes classifier of text domains, fitted and applied using only built-in functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.expressions import large_literal, let, text_or_empty, split_words
from matinee.llm.sampling import bounded_sample

N_BUCKETS = 2048
# Smooth each domain towards the pooled distribution. Additive smoothing would favour large domains.
POOLED_WEIGHT = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with a log prior and hashed-word log-probabilities for each domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_shares: tuple[list[float], ...]

    def classify(self, text: Column) -> Column:
        """Return a struct of the text's word count (``n_tokens``) and ``posteriors`` by domain.

        Words are far from independent, so log scores are divided by the square root of the word
        count. This preserves the most likely domain while letting a mixed text keep probability in
        several domains. A text without words gets the priors.
        """

        def log_score(
            buckets: Column, log_prior: float, log_probs: list[float]
        ) -> Column:
            table = large_literal(log_probs, "array<double>")
            log_likelihood = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + table[bucket]
            )
            return (log_prior + log_likelihood) / F.sqrt(
                F.greatest(F.size(buckets), F.lit(1))
            )

        def predict(buckets: Column) -> Column:
            scores = [
                log_score(buckets, *model)
                for model in zip(self.log_priors, self.log_shares)
            ]
            probs = let(F.array(*scores).cast("array<double>"), _softmax)
            posteriors = F.map_from_arrays(
                large_literal(list(self.domains), "array<string>"), probs
            )
            n_tokens = F.size(buckets).cast("long")
            return F.struct(n_tokens.alias("n_tokens"), posteriors.alias("posteriors"))

        return let(F.transform(split_words(text), _hash_bucket), predict)


def fit_domain_classifier(
    labelled: DataFrame, label_col: str, domains: Sequence[str], most_rows: int = 20_000
) -> DomainClassifier:
    """Fit on a hash-based sample of at most ``most_rows`` rows whose label is in ``domains``.

    Other labels, including null, are ignored. Domains with no training words are omitted.
    """
    in_domain = labelled.filter(F.col(label_col).isin(list(domains)))
    bucket_counts = (
        bounded_sample(in_domain, most_rows, "domains", "doc_id")
        .select(
            F.col(label_col).alias("domain"),
            F.explode(split_words(text_or_empty())).alias("word"),
        )
        .groupBy("domain", _hash_bucket(F.col("word")))
        .count()
    )
    counts = {domain: [0] * N_BUCKETS for domain in domains}
    for domain, bucket, count in bucket_counts.collect():
        counts[domain][bucket] = count
    totals = {domain: sum(row) for domain, row in counts.items() if any(row)}
    n_words = sum(totals.values())
    pooled = [
        (1 + sum(column)) / (n_words + N_BUCKETS) for column in zip(*counts.values())
    ]

    def compute_log_probs(domain: str) -> list[float]:
        weighted_probs = (
            (1 - POOLED_WEIGHT) * count / totals[domain] for count in counts[domain]
        )
        return [
            round(math.log(p + POOLED_WEIGHT * q), 3)
            for p, q in zip(weighted_probs, pooled)
        ]

    log_priors = tuple(math.log(total / n_words) for total in totals.values())
    return DomainClassifier(
        tuple(totals), log_priors, tuple(map(compute_log_probs, totals))
    )


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(N_BUCKETS - 1)


def _softmax(scores: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, value: acc + value)
        return F.transform(exp_scores, lambda value: value / total)

    return let(
        F.transform(scores, lambda score: F.exp(score - F.array_max(scores))), normalise
    )
