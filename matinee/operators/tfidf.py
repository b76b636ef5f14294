"""TF-IDF vectors for the movie catalog, using feature hashing or an explicit vocabulary."""

import json
import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.text import feature_text, extract_keywords, tokenize
from matinee.functions.vectors import collect_map, normalize_map
from matinee.operators.frames import create_literal_table
from matinee.operators.skew import join_lookup_tables

N_BUCKETS = 512


@dataclass(frozen=True)
class BucketWeights:
    """Fitted IDF statistics: the movie count and the document frequency of each hash bucket."""

    n_movies: int
    doc_freq: tuple[int, ...]

    @classmethod
    def fit(cls, catalog: DataFrame, n_buckets: int = N_BUCKETS) -> "BucketWeights":
        # Add a sentinel bucket to every movie so the same aggregation also yields the movie count.
        bucket_col = F.explode(F.array_append(F.map_keys("counts"), n_buckets)).alias(
            "bucket"
        )
        bucket_counts = (
            _hash_tokens(with_tokens(catalog), n_buckets)
            .select(bucket_col)
            .groupBy("bucket")
            .count()
        )
        count_by_bucket = dict(bucket_counts.collect())
        doc_freq = tuple(count_by_bucket.get(bucket, 0) for bucket in range(n_buckets))
        return cls(count_by_bucket.get(n_buckets, 0), doc_freq)

    @classmethod
    def from_table(cls, table: DataFrame) -> "BucketWeights":
        rows = sorted(table.select("bucket", "doc_freq", "n_movies").collect())
        return cls(rows[0].n_movies, tuple(row.doc_freq for row in rows))

    @property
    def idf(self) -> list[float]:
        return [math.log((self.n_movies + 1) / (freq + 1)) for freq in self.doc_freq]

    def to_table(self, spark: SparkSession) -> DataFrame:
        buckets = range(len(self.doc_freq))
        return create_literal_table(
            spark, bucket=buckets, doc_freq=self.doc_freq, idf=self.idf
        ).select(
            F.col("bucket").cast("int"),
            "doc_freq",
            "idf",
            F.lit(self.n_movies).cast("long").alias("n_movies"),
        )

    def vectorise(self, catalog: DataFrame) -> DataFrame:
        """Return ``movie_id``, ``title`` and an L2-normalized ``vector``, without a shuffle."""
        idf = F.from_json(F.lit(json.dumps(self.idf)), "array<double>")
        weights = F.transform_values(
            "counts", lambda bucket, count: count * idf[bucket]
        )
        return (
            _hash_tokens(with_tokens(catalog), len(self.doc_freq))
            .withColumn("weights", weights)
            .select(
                F.col("movie_id").cast("long"),
                "title",
                normalize_map("weights").alias("vector"),
            )
        )


def with_tokens(catalog: DataFrame) -> DataFrame:
    with_text = catalog.withColumn("feature_text", feature_text())
    return with_text.withColumn("tokens", tokenize(F.col("feature_text")))


def bucket_collisions(catalog: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Return the document frequency, distinct token count and IDF of each hash bucket."""
    vocabulary = (
        with_tokens(catalog).select(F.explode("tokens").alias("token")).distinct()
    )
    tokens_per_bucket = (
        _hash_tokens(vocabulary.select(F.array("token").alias("tokens")), n_buckets)
        .groupBy(F.map_keys("counts")[0].alias("bucket"))
        .agg(F.count("*").alias("n_distinct_tokens"))
    )
    return (
        BucketWeights.fit(catalog, n_buckets)
        .to_table(catalog.sparkSession)
        .join(tokens_per_bucket, "bucket", "left")
        .select("bucket", "doc_freq", "n_distinct_tokens", "idf")
        .fillna({"n_distinct_tokens": 0})
    )


def keyword_vectors(catalog: DataFrame) -> DataFrame:
    """Return an L2-normalized TF-IDF ``vector`` for each movie that has keywords.

    The ``evidence`` column maps each keyword to its term count and document frequency.
    """
    occurrences = catalog.select(
        "movie_id", F.explode(extract_keywords()).alias("keyword")
    )
    term_counts = occurrences.groupBy("movie_id", "keyword").agg(
        F.count("*").cast("int").alias("term_count")
    )
    doc_freq = (
        catalog.select(F.explode(F.array_distinct(extract_keywords())).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count("*").alias("doc_freq"))
    )
    n_movies = catalog.agg(F.count("*")).scalar()
    weight = F.col("term_count") * F.log((n_movies + 1) / (F.col("doc_freq") + 1))
    return (
        join_lookup_tables(term_counts, {"keyword": doc_freq}, costly=True)
        .withColumns({"weight": weight, "evidence": F.struct("term_count", "doc_freq")})
        .groupBy("movie_id")
        .agg(
            collect_map("keyword", "weight").alias("weights"),
            collect_map("keyword", "evidence").alias("evidence"),
        )
        .select("movie_id", normalize_map("weights").alias("vector"), "evidence")
    )


def keyword_weights(catalog: DataFrame) -> DataFrame:
    """Flatten the keyword vectors into one row per movie and keyword."""
    entries = F.arrays_zip(
        F.map_keys("vector").alias("keyword"),
        F.map_values("evidence").alias("evidence"),
        F.map_values("vector").alias("weight"),
    )
    exploded = keyword_vectors(catalog).select("movie_id", F.inline(entries))
    return exploded.select("movie_id", "keyword", "evidence.*", "weight")


def explode_buckets(vectors: DataFrame, id_col: str) -> DataFrame:
    """Explode sparse vectors into one row per ID and bucket."""
    return vectors.select(id_col, F.explode("vector").alias("bucket", "weight"))


def _hash_tokens(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``counts``, a map from bucket to the number of ``tokens`` that hash to it."""
    hashing_tf = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=n_buckets)
    sparse_vector = F.unwrap_udt("counts")
    return hashing_tf.transform(df).withColumn(
        "counts", F.map_from_arrays(sparse_vector["indices"], sparse_vector["values"])
    )
