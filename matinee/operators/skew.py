"""Hot key detection and skew-aware joins, aggregation and partitioning."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from matinee.runtime import Limit, materialize, parallelism, get_shuffle_partition_count

HOT_KEY_ROWS = Limit("spark.matinee.hotKeyRows", 100_000)
TASK_ROWS = Limit("spark.matinee.taskRows", 1_000_000)
SPLITS_PER_TASK = 16
_HASH_JOIN_BYTES_PER_TASK = 64 << 20

Key = str | tuple[str, ...]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the auto-broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def hot_keys(
    rows: DataFrame, key: Sequence[str], tolerated: int = 0
) -> DataFrame | None:
    """Return the hot keys and their ``group_size``, or None if there are none.

    Rows are always counted: duplicates compress so well that file size is not a reliable proxy.
    """
    return select_hot_keys(
        rows.groupBy(*key).agg(F.count("*").alias("group_size")), tolerated
    )


def select_hot_keys(key_counts: DataFrame, tolerated: int = 0) -> DataFrame | None:
    """Return the hot keys in ``key_counts`` with a broadcast hint, or None if there are none.

    A key is hot if its ``group_size`` exceeds both ``HOT_KEY_ROWS`` and ``tolerated``. If too many
    keys qualify, the threshold is raised to the average rows per shuffle partition divided by
    ``SPLITS_PER_TASK``. Few keys can exceed that, and no key below it can skew a partition.
    """
    spark = key_counts.sparkSession
    max_hot_keys = SPLITS_PER_TASK * get_shuffle_partition_count(spark)
    candidates = key_counts.where(
        F.col("group_size") > max(tolerated, HOT_KEY_ROWS.of(spark))
    )
    hot_key_counts = (
        candidates.orderBy(F.desc("group_size")).limit(max_hot_keys + 1).toArrow()
    )
    if len(hot_key_counts) > max_hot_keys:
        threshold = key_counts.agg(F.sum("group_size")).first()[0] // max_hot_keys
        hot_key_counts = key_counts.where(F.col("group_size") > threshold).toArrow()
    return (
        F.broadcast(spark.createDataFrame(hot_key_counts))
        if len(hot_key_counts)
        else None
    )


def ensure_parallelism(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input, which has few splits, so expensive per-row work uses all cores."""
    return (
        rows.repartition(parallelism(rows.sparkSession), *key)
        if fits_broadcast(rows)
        else rows
    )


def repartition_by_key(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition ``n_rows`` rows by ``key``, targeting at most ``TASK_ROWS`` rows per partition.

    Spark sizes partitions by shuffle bytes, a poor proxy for sort or aggregation memory usage.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(n_rows / TASK_ROWS.of(spark))
    if n_partitions <= 1:
        return rows.repartition(*key)
    return rows.repartition(max(n_partitions, parallelism(spark)), *key)


def aggregate_per_key(
    rows: DataFrame,
    key: str,
    hot_key_counts: DataFrame | None,
    aggregate: Callable[[DataFrame], DataFrame],
    n_rows: int,
) -> DataFrame:
    """Apply a multi-step ``aggregate``, whose groupings all include ``key``, to ``n_rows`` rows.

    Non-hot keys are repartitioned up front, so that no step needs a shuffle. Hot keys stay
    distributed, and each step partially aggregates them before shuffling. For large inputs, their
    few results are then co-partitioned with the rest, so that a later join on ``key`` does not
    reshuffle the whole output.
    """
    if hot_key_counts is None:
        return aggregate(repartition_by_key(rows, n_rows, key))
    non_hot_agg = aggregate(
        repartition_by_key(rows.join(hot_key_counts, key, "left_anti"), n_rows, key)
    )
    hot_agg = aggregate(rows.join(hot_key_counts, key, "left_semi"))
    is_large = n_rows > TASK_ROWS.of(rows.sparkSession)
    return non_hot_agg.unionByName(
        repartition_by_key(hot_agg, n_rows, key) if is_large else hot_agg
    )


def cogroup_bounded(
    rows: DataFrame, small_df: DataFrame, key: str, salt_col: str
) -> PandasCogroupedOps:
    """Cogroup materialized ``rows`` with ``small_df`` by key, in groups of about ``HOT_KEY_ROWS``.

    Hot keys are salted by ``salt_col``, and their ``small_df`` rows are replicated for each salt.
    """
    spark = rows.sparkSession
    n_rows = 1 + rows.count() + small_df.count()
    group_rows = HOT_KEY_ROWS.of(spark)
    n_tasks = max(parallelism(spark), math.ceil(n_rows / TASK_ROWS.of(spark)))
    n_groups = max(n_tasks, math.ceil(n_rows / group_rows))
    hot_key_counts = hot_keys(rows, [key])

    def salt_and_group(df: DataFrame, salt_expr: str) -> GroupedData:
        if hot_key_counts is None:
            df = df.withColumn("_ways", F.lit(1))
        else:
            salt_counts = hot_key_counts.select(
                key, F.ceil(F.col("group_size") / group_rows).alias("_ways")
            )
            df = df.join(salt_counts, key, "left").fillna({"_ways": 1})
        group_id = F.expr(
            f"int((pmod(xxhash64({key}), {n_groups}) + _part) % {n_groups})"
        )
        salted = df.withColumn("_part", F.expr(salt_expr)).withColumn(
            "_group", group_id
        )
        return (
            salted.drop("_ways", "_part")
            .repartitionById(n_tasks, "_group")
            .groupBy("_group")
        )

    hashed_salt = f"pmod(xxhash64({salt_col}), _ways)"
    all_salts = "explode(sequence(0L, _ways - 1))"
    return salt_and_group(rows, hashed_salt).cogroup(
        salt_and_group(small_df, all_salts)
    )


def join_lookup_tables(
    rows: DataFrame,
    tables: Mapping[Key, DataFrame],
    how: str = "inner",
    costly: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to lookup tables with one row per key, handling key skew in ``rows``.

    ``tables`` maps each join key to its lookup table. Spark automatically broadcasts tables under
    the session's threshold. For larger tables, the hot keys of ``rows`` are detected and salted.
    Set ``costly`` to materialize ``rows`` instead of recomputing it for hot key detection.
    Set ``hashed`` for materialized vector tables to prefer a shuffle hash join, which avoids
    sorting wide rows.
    """
    shuffle_keys = [key for key, table in tables.items() if not fits_broadcast(table)]
    if shuffle_keys and costly:
        rows = materialize(rows)
    joined = rows
    for key, table in tables.items():
        join_cols = [key] if isinstance(key, str) else list(key)
        hot_key_counts = hot_keys(rows, join_cols) if key in shuffle_keys else None
        joined = salted_join(
            joined,
            table,
            join_cols,
            how,
            hot_key_counts,
            hashed and key in shuffle_keys,
        )
    return joined


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str,
    hot_key_counts: DataFrame | None,
    hashed: bool = False,
) -> DataFrame:
    """Join with hot keys (including null) salted, replicating their ``table`` rows for each salt.

    The salt is derived from a row's integer columns and its input partition id, so it is stable
    across retries and also spreads out identical rows.
    """
    spark = rows.sparkSession
    # A hash table cannot spill, so each partition of the build side must be known to be small.
    hashed = hashed and _estimated_bytes(
        table
    ) <= _HASH_JOIN_BYTES_PER_TASK * _get_join_partition_count(spark)
    if hot_key_counts is None:
        return rows.join(table.hint("shuffle_hash") if hashed else table, key, how)
    n_salts = F.least(
        F.ceil(F.col("group_size") / HOT_KEY_ROWS.of(spark)),
        F.lit(4 * parallelism(spark)),
    )
    salt_counts = hot_key_counts.select(
        F.struct(*key).alias("_hot_key"), n_salts.alias("_ways")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(salt_counts, F.struct(*key) == F.col("_hot_key"), "left").fillna(
            {"_ways": 1}
        )

    integer_cols = [name for name, dtype in rows.dtypes if dtype in ("int", "bigint")]
    salt = F.pmod(
        F.hash(F.lit(0), *integer_cols).cast("long") + F.spark_partition_id(), "_ways"
    )
    salted = with_salt_count(rows).withColumn("_salt", salt)
    replicated = with_salt_count(table).withColumn(
        "_salt", F.expr("explode(sequence(0L, _ways - 1))")
    )
    replicated = replicated.hint("shuffle_hash") if hashed else replicated
    return salted.join(replicated, [*key, "_salt"], how).drop(
        "_hot_key", "_ways", "_salt"
    )


def _estimated_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_join_partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
