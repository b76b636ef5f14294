"""Reports that run each corpus operator with production settings on ``<data_dir>/*.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.domains import fit_domain_classifier
from matinee.llm.expressions import text_or_empty, split_words
from matinee.llm.line_dedup import drop_common_lines
from matinee.llm.mixing import MixtureSettings, build_mixing_plan
from matinee.llm.neighbours import IndexSettings, build_index
from matinee.llm.packing import pack_documents
from matinee.llm.quality import with_quality
from matinee.llm.sharding import assign_shards, even_layout, locate_shard
from matinee.llm.simhash import find_near_duplicate_groups
from matinee.llm.substring_dedup import remove_repeated_spans
from matinee.llm.token_files import ids_checksum, read_token_files, write_token_files
from matinee.llm.tokenizing import Vocabulary
from matinee.llm.toxicity import fit_toxicity
from matinee.runtime import new_folder

N_SHARDS = 40
N_FOLDS = 5
QUERY_SPACING = 20
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
SOURCE_EXPONENT = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in 1,024-token sequences."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), load_packing_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its assignment if one more shard were added."""
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    rebalanced_shard = locate_shard(
        F.col("doc_id").cast("long"), even_layout(N_SHARDS + 1)
    )["shard"]
    return assign_shards(entries, even_layout(N_SHARDS)).select(
        *entries.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = new_folder(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_checksum(F.col("tokens")).alias("ids_crc32")
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by 10+ documents; return line counts and a hash of each cleaned text."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents"), with_counts=True
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling rates that keep corpus size, rebalance sources and match language weights."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_domain_classifier(docs, "lang", list(LANGUAGE_WEIGHTS))
    plan = build_mixing_plan(
        docs,
        classifier,
        MixtureSettings(LANGUAGE_WEIGHTS, source_exponent=SOURCE_EXPONENT),
    )
    posteriors = {
        f"posterior_{name}": F.col("posteriors")[name] for name in LANGUAGE_WEIGHTS
    }
    return plan.withColumns(posteriors).fillna(0.0, list(posteriors)).drop("posteriors")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 50-word spans; return word counts and a hash of each cleaned text."""
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        split_words(text_or_empty()).alias("kept"),
        n_removed.alias("n_removed"),
    )
    return cleaned.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and rule results. ``base_failed`` flags short or repetitive text."""
    quality_results = with_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_share"])
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return quality_results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each row whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings, IndexSettings(k=20))
    return index.search(embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
