"""Run streaming queries with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from matinee.runtime import parallelism, scratch_scope, session_settings
from matinee.sources.tables import KeyedTable, Table

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Starting a stream temporarily overrides the session config, so starts must be serialized.
_stream_start_lock = threading.Lock()


def run_stream(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and a label for its writes.

    On restart Spark replays the last batch under the same label, so ``process_batch`` must be
    idempotent: either write the same result again or skip tables that already have that label.
    The checkpoint is stored inside the main ``table`` so that the two cannot be separated.
    """
    spark = stream_df.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Materialize the batch even if it is skipped, or its state would not be committed.
            batch_df.count()
            with scratch_scope(spark):
                process_batch(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{table.folder.path}/_checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # State grows with the number of events, so default to RocksDB to keep it on disk, off the heap.
    settings = {
        _PROVIDER_KEY: spark.conf.get(_PROVIDER_KEY, _ROCKSDB),
        "spark.sql.shuffle.partitions": parallelism(spark),
    }
    with _stream_start_lock, session_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    output: str,
    name: str,
    key: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into table ``name``, and return it."""
    table = KeyedTable(aggregate_df.sparkSession, f"{output}/{name}", [key])
    run_stream(aggregate_df, table, table.upsert, interval)
    return table.read_or_empty(aggregate_df.schema)
