"""Spark session utilities for configuration, parallelism and shared intermediate storage."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matinee.filesystem import resolve_hadoop_path

SHARED_FOLDER_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# None of these is required for correctness; they reduce overhead or disk usage.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    SHUFFLE_CLEANUP_KEY: "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_MODE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.showConsoleProgress": "false",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_broadcasts: ContextVar[list[Broadcast] | None] = ContextVar("broadcasts", default=None)

_writers_lock = threading.Lock()
_active_writer_counts: Counter[SparkSession] = Counter()
_writers_settings: dict[SparkSession, ExitStack] = {}


@dataclass(frozen=True)
class Limit:
    """A size limit with a default, which a deployment may override in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


def session_builder(
    app_name: str, local_cores: int | None = None
) -> SparkSession.Builder:
    """Return a builder with the recommended settings, in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if local_cores is None:
        return builder
    settings = LOCAL_MODE_SETTINGS | {"spark.sql.shuffle.partitions": local_cores}
    return builder.master(f"local[{local_cores}]").config(map=settings)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone only."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a CPU-bound stage.

    A cluster may still be scaling up, so its shuffle partition count serves as a lower bound.
    """
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_shuffle_partition_count(spark)
    )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_folder or _get_app_temp_folder(spark))
    return configured_folder or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    parent = _scratch_folder.get() or get_shared_folder(spark)
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_staging_folder(spark: SparkSession) -> str:
    """Return a unique staging path for an intermediate table.

    It is deleted when the enclosing :func:`scratch_scope` exits, or else on application exit.
    """
    staging_folder = new_folder(spark, "stage")
    if _scratch_folder.get() is None:
        filesystem, staging_path = resolve_hadoop_path(spark, staging_folder)
        filesystem.mkdirs(staging_path)
        filesystem.deleteOnExit(staging_path)
    return f"{staging_folder}/rows"


def materialize(rows: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read the result back.

    This truncates the lineage in a way that survives executor loss, and gives the optimiser
    accurate size statistics. Spark deletes the upstream shuffle files, which are no longer needed.
    If ``into`` is given, the table is read in that session.
    """
    spark = into or rows.sparkSession
    return _write_and_read_back(rows, new_staging_folder(spark), spark)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate tables."""
    folder = new_staging_folder(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build(), folder, spark)


@contextmanager
def rolling_store(
    spark: SparkSession, keep: int = 1
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materialises loop state, retaining only the latest ``keep`` tables.

    The function accepts ``partition_by`` and writer options. Remaining tables are deleted on exit.
    """
    staging_folders: deque[str] = deque()

    def evict_oldest(max_retained: int) -> None:
        while len(staging_folders) > max_retained:
            filesystem, staging_path = resolve_hadoop_path(
                spark, staging_folders.popleft()
            )
            filesystem.delete(staging_path, True)

    def materialize_state(rows: DataFrame, **options: Any) -> DataFrame:
        staging_folders.append(new_staging_folder(spark))
        materialized = _write_and_read_back(rows, staging_folders[-1], spark, **options)
        evict_oldest(keep)
        return materialized

    try:
        yield materialize_state
    finally:
        evict_oldest(0)


def broadcast_scoped(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` and unpersist it when the enclosing scratch scope exits.

    The caller is responsible for checking its size.
    """
    broadcast = spark.sparkContext.broadcast(value)
    if (scoped_broadcasts := _broadcasts.get()) is not None:
        scoped_broadcasts.append(broadcast)
    return broadcast


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so their jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each thread gets its own copy of the caller's job properties and scratch scope.
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialised in the block and unpersist its scoped broadcasts."""
    scratch_folder = new_folder(spark, "scratch")
    broadcasts = []
    folder_token = _scratch_folder.set(scratch_folder)
    broadcasts_token = _broadcasts.set(broadcasts)
    try:
        yield
    finally:
        _scratch_folder.reset(folder_token)
        _broadcasts.reset(broadcasts_token)
        for broadcast in broadcasts:
            broadcast.unpersist()
        filesystem, path = resolve_hadoop_path(spark, scratch_folder)
        filesystem.delete(path, True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply Spark settings inside the block, and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session until the last thread exits this context."""
    with _writers_lock:
        if not _active_writer_counts[spark]:
            exit_stack = _writers_settings[spark] = ExitStack()
            exit_stack.enter_context(
                session_settings(spark, {SHUFFLE_CLEANUP_KEY: True})
            )
        _active_writer_counts[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _active_writer_counts[spark] -= 1
            if not _active_writer_counts[spark]:
                del _active_writer_counts[spark]
                _writers_settings.pop(spark).close()


def _write_and_read_back(
    rows: DataFrame,
    folder: str,
    read_session: SparkSession,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    with dropping_shuffles(rows.sparkSession):
        rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return read_session.read.schema(rows.schema).parquet(folder)


def _get_app_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="matinee-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder
