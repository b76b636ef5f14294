"""Row numbering and top-N selection that avoid processing a large group in a single task."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.skew import HOT_KEY_ROWS, repartition_by_key, hot_keys
from matinee.runtime import materialize, parallelism, get_shuffle_partition_count

SortOrder = Sequence[Column | str]


def with_global_row_number(
    rows: DataFrame, order: SortOrder, n_rows: int | None = None
) -> DataFrame:
    """Add a 1-based global row number as ``position``. Pass ``n_rows`` if it is already known.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    count of the preceding partitions. The input partition ID is the last range key, so that even
    a large number of identical rows is split across partitions.
    """
    # Set an explicit partition count: identical rows take so few bytes that Spark would otherwise
    # coalesce their partitions.
    spark = rows.sparkSession
    required_partitions = (
        rows.count() if n_rows is None else n_rows
    ) // HOT_KEY_ROWS.of(spark)
    n_partitions = max(
        parallelism(spark), min(required_partitions, get_shuffle_partition_count(spark))
    )
    partitioned = materialize(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(n_partitions, *order, "_source")
        .sortWithinPartitions(*order)
        .select(
            *rows.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("group_size"), F.min("_serial").alias("_first_serial")
    )
    position = F.expr("_rows_before + _serial - _first_serial + 1")
    return partitioned.join(
        with_row_offsets(partition_stats, "_range").drop("group_size"), "_range"
    ).select(*rows.columns, position.alias("position"))


def with_group_row_number(rows: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Add a 1-based ``position`` and the ``group_size`` per ``key``, which must be non-null.

    Hot keys are numbered with a distributed sort, and all other keys with a window function.
    """
    hot_key_counts = hot_keys(rows, [key])
    n_rows = rows.count()
    if hot_key_counts is None:
        return _number_by_window(repartition_by_key(rows, n_rows, key), key, order)
    n_hot_rows = sum(row.group_size for row in hot_key_counts.collect())
    hot_rows = (
        with_global_row_number(
            rows.join(hot_key_counts, key, "left_semi"), [key, *order], n_hot_rows
        )
        .join(with_row_offsets(hot_key_counts, key), key)
        .withColumn("position", F.expr("position - _rows_before"))
        .drop("_rows_before")
    )
    non_hot_rows = repartition_by_key(
        rows.join(hot_key_counts, key, "left_anti"), n_rows - n_hot_rows, key
    )
    return _number_by_window(non_hot_rows, key, order).unionByName(hot_rows)


def top_within(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    count: int | Column,
    place: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with their rank in the column named by ``place``.

    With a constant ``count``, Spark limits each group before the shuffle, so large groups are safe.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn(place, F.row_number().over(window)).filter(
        F.col(place) <= count
    )


def global_top_n(
    rows: DataFrame, sort_key: Column, count: int, place: str
) -> DataFrame:
    """Return the ``count`` rows with the smallest ``sort_key``, ranked in column ``place``."""
    entry = F.struct(sort_key.alias("sort_key"), F.struct(*rows.columns).alias("row"))
    return (
        rows.orderBy(sort_key)
        .limit(count)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias(place), "col.row.*")
    )


def with_row_offsets(group_sizes: DataFrame, key: str) -> DataFrame:
    """Add ``_rows_before``, the total ``group_size`` of all preceding partitions or hot keys."""
    table = group_sizes.toArrow().sort_by(key)
    offsets = pc.subtract(pc.cumulative_sum(table["group_size"]), table["group_size"])
    table = table.append_column(pa.field("_rows_before", pa.int64()), offsets)
    return F.broadcast(group_sizes.sparkSession.createDataFrame(table))


def _number_by_window(rows: DataFrame, key: str, order: SortOrder) -> DataFrame:
    ordered_window = Window.partitionBy(key).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        F.row_number().over(ordered_window).cast("long").alias("position"),
        F.count("*").over(unbounded_window).alias("group_size"),
    )
