"""Toxicity scoring based on the likelihood ratio of a toxic and a non-toxic language model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.batches import chunk_texts
from matinee.llm.expressions import let, text_or_empty, split_words
from matinee.llm.kneser_ney import (
    CHUNK_BYTES,
    KneserNey,
    SmoothingSettings,
    fit_kneser_ney,
)
from matinee.llm.sampling import bounded_sample
from matinee.llm.staging import store
from matinee.sources.saved_models import ModelParts

CALIBRATION_PENALTY = 0.01
CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and a logistic calibration from log-likelihood ratio to probability."""

    language_models: KneserNey
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``log_ratio`` and ``score`` columns.

        ``log_ratio`` is the toxic minus the non-toxic per-token log-likelihood of the full text,
        and ``score`` is the probability that it is toxic. Reads only the text and needs no shuffle.
        A null or empty text scores like one with no discriminative n-grams.
        """
        log_ratio = _log_likelihood_ratio(self.language_models, text_or_empty())
        log_odds = F.col("log_ratio") * self.slope + self.intercept
        docs_with_ratio = docs.withColumn("log_ratio", log_ratio)
        return docs_with_ratio.withColumn("score", (1 + F.tanh(log_odds / 2)) / 2)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet tables, overwriting any model at ``path``."""
        levels = self.language_models.to_tables()
        tables = {name: spark.createDataFrame(table) for name, table in levels.items()}
        ModelParts(tables, {"slope": self.slope, "intercept": self.intercept}).save(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        parts = ModelParts.load(spark, path)
        levels = {name: df.toArrow() for name, df in parts.tables.items()}
        return cls(KneserNey.from_tables(**levels), **parts.settings)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 100_000,
    smoothing: SmoothingSettings = SmoothingSettings(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Samples at most ``rows_per_class`` ids per class by hash. Labels with a null id or value are
    ignored, and conflicting labels resolve to toxic. Exact duplicates and most near-duplicates
    count once. Without examples of both classes all texts get the same score, which is below 0.5
    unless there are only toxic examples.
    """
    doc_labels = store(
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("marked"))
    )
    toxic, non_toxic = (
        bounded_sample(
            doc_labels.filter(F.col("marked") == is_toxic),
            rows_per_class,
            "labels",
            "doc_id",
        )
        for is_toxic in (True, False)
    )
    examples = store(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(toxic.union(non_toxic)), "doc_id")
        .groupBy("marked", _minhash(F.col("text")).alias("signature"))
        .agg(F.min("text").alias("text"))
    )
    models = fit_kneser_ney(examples, smoothing)
    calibration_set = (
        bounded_sample(examples, 2 * rows_per_class, "calibration", "signature")
        .select(
            _log_likelihood_ratio(models, F.col("text")).alias("log_ratio"), "marked"
        )
        .toArrow()
        .sort_by([("log_ratio", "ascending"), ("marked", "ascending")])
    )
    coefficients = _fit_logistic_regression(
        calibration_set["log_ratio"].to_numpy(), calibration_set["marked"].to_numpy()
    )
    return ToxicityModel(models, *coefficients)


def _log_likelihood_ratio(models: KneserNey, text: Column) -> Column:
    @F.arrow_udf("double")
    def log_ratios(texts: pa.Array) -> pa.Array:
        ratios = np.empty(len(texts))
        for chunk in chunk_texts(texts, CHUNK_BYTES):
            non_toxic, toxic = models.mean_log_likelihoods(texts[chunk].to_pylist()).T
            ratios[chunk] = toxic - non_toxic
        return pa.array(ratios)

    return log_ratios(text)


def _minhash(text: Column) -> Column:
    """Compute a single MinHash over three-word shingles. Near-duplicates usually share it."""

    def min_shingle_hash(words: Column) -> Column:
        def shingle_hash(word: Column, index: Column) -> Column:
            return F.xxhash64(word, F.get(words, index + 1), F.get(words, index + 2))

        return F.array_min(F.transform(words, shingle_hash))

    return let(split_words(text), min_shingle_hash)


def _fit_logistic_regression(
    values: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, with one non-toxic example at 0 as a prior."""
    values = np.append(values, 0.0)
    is_toxic = np.append(is_toxic, False)
    scale = values.std() or 1.0
    design = np.column_stack([values / scale, np.ones(len(values))])
    weights = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - is_toxic) + CALIBRATION_PENALTY * weights
        hessian = design.T * (
            probs * (1 - probs)
        ) @ design + CALIBRATION_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max() / 2)
    return float(weights[0] / scale), float(weights[1])
