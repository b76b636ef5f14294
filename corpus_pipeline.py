"""Pipeline that filters, cleans, deduplicates, mixes and packs documents for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.domains import fit_domain_classifier
from matinee.llm.line_dedup import drop_common_lines
from matinee.llm.mixing import MixtureSettings, mix_documents
from matinee.llm.packing import pack_documents
from matinee.llm.quality import filter_by_quality
from matinee.llm.queries import (
    LANGUAGE_WEIGHTS,
    SOURCE_EXPONENT,
    load_packing_vocabulary,
    read_table,
)
from matinee.llm.simhash import drop_near_duplicates
from matinee.llm.staging import store

RECIPE = MixtureSettings(
    LANGUAGE_WEIGHTS, source_exponent=SOURCE_EXPONENT, budget=0.5, max_rate=1
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the text quality rules."""
    return filter_by_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents and recompute ``n_chars``."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing sources and applying the language weights.

    Sampling is without replacement, as repeats would undo the deduplication stage. The token
    budget is small enough to reach the target weights by downsampling alone.
    """
    return mix_documents(
        docs, fit_domain_classifier(docs, "lang", list(LANGUAGE_WEIGHTS)), RECIPE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 1,024-token sequences, with token ids and their checksum."""
    return pack_documents(docs, load_packing_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
