"""Incremental file ingestion with Structured Streaming."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from matinee.runtime import Limit

BATCH_BYTES = Limit("spark.matinee.batchBytes", 64 << 30)


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that processes files of any age in size-limited micro-batches.

    By default, Spark skips new files with a timestamp more than a week before the newest file's.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=BATCH_BYTES.of(spark), maxFileAge="36500d"
    )
