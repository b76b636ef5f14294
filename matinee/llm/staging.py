"""Materialize intermediate results to shared storage."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.filesystem import get_qualified_uri
from matinee.llm.expressions import document_key
from matinee.runtime import (
    materialize,
    session_settings,
    get_shuffle_partition_count,
    new_staging_folder,
)

BUCKET_BYTES = 32 << 20

_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage, clean up their shuffle files, and return the stored table.

    If an executor is lost afterwards, only the step in progress needs to be recomputed.
    """
    with session_settings(rows.sparkSession, _LOW_DISK_SETTINGS):
        return materialize(rows)


def materialize_by_document(docs: DataFrame) -> DataFrame:
    """Materialize each ``row`` bucketed by ``document``, so joins on that key do not shuffle text.

    Spark reads bucketing metadata only from its catalog, so the table is registered temporarily
    and dropped once the DataFrame has been created.
    """
    spark = docs.sparkSession
    table_name = f"documents_{uuid.uuid4().hex}"
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(
        max(get_shuffle_partition_count(spark), n_bytes // BUCKET_BYTES), max_buckets
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    writer = keyed_docs.repartition(n_buckets, "document").write.bucketBy(
        n_buckets, "document"
    )
    try:
        with session_settings(spark, _LOW_DISK_SETTINGS):
            # Qualify the URI: the catalog resolves relative paths against the warehouse directory.
            writer.saveAsTable(
                table_name,
                "parquet",
                path=get_qualified_uri(spark, new_staging_folder(spark)),
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def join_by_document(
    bucketed_docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``results`` (one row per ``document``) without shuffling or sorting ``bucketed_docs``."""
    return bucketed_docs.join(results.hint("shuffle_hash"), "document", how)
