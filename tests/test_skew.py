"""Test that hot keys, even with identical rows, are split across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matinee.operators.ranking import with_global_row_number, with_group_row_number
from matinee.operators.skew import (
    SPLITS_PER_TASK,
    fits_broadcast,
    hot_keys,
    join_lookup_tables,
)
from matinee.runtime import materialize, session_settings, get_shuffle_partition_count
from tests.support import assert_same_rows, rows_of

N_ROWS = 3000


@pytest.fixture
def rows(spark, as_if_large):
    """Yield skewed data: 1,000 identical rows for key 7, ~300 distinct for 8, few for the rest."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 24}):
        yield spark.range(0, N_ROWS, 1, 12).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN 8 ELSE 10 + id % 499 END AS key",
            "IF(id % 3 = 0, 0, hash(id)) AS value",
        )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_returns_only_keys_above_threshold(rows):
    assert [row["key"] for row in rows_of(hot_keys(rows, ["key"]))] == [7, 8]
    assert hot_keys(rows.filter("key >= 10"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, rows, how):
    rows = rows.withColumn("key", F.nullif("key", F.lit(8)))
    lookup = spark.range(300).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        join_lookup_tables(rows, {"key": lookup}, how), rows.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, rows, hot_key):
    rows = rows.withColumn(
        "key", F.when(F.col("key") == 7, hot_key).otherwise(F.col("key"))
    )
    lookup = spark.range(600).selectExpr("id AS key", "-id AS found")
    assert get_max_partition_size(rows.join(lookup, "key", "left")) >= N_ROWS / 3
    assert (
        get_max_partition_size(join_lookup_tables(rows, {"key": lookup}, "left"))
        < N_ROWS / 6
    )


def test_hot_key_threshold_adapts_when_many_keys_are_large(spark, as_if_large):
    n_keys = 2 * SPLITS_PER_TASK * get_shuffle_partition_count(spark)
    uniform = spark.range(30 * n_keys).selectExpr(f"id % {n_keys} AS key")
    assert hot_keys(uniform, ["key"]) is None
    skewed = uniform.union(spark.range(400).selectExpr("id % 2 AS key"))
    assert sorted(row["key"] for row in rows_of(hot_keys(skewed, ["key"]))) == [0, 1]


def test_hot_key_in_highly_compressed_file_is_split_across_tasks(spark):
    n_rows = 2_000_000
    df = materialize(
        spark.range(0, n_rows, 1, 1).selectExpr("7 AS key", "id % 50 AS value")
    )
    assert fits_broadcast(df)
    numbered = with_group_row_number(df, "key", ["value"])
    assert len(set(numbered.inputFiles()) - set(df.inputFiles())) >= 3
    summary = numbered.selectExpr(
        "sum(position)",
        f"bool_and((position - 1) div {n_rows // 50} = value)",
        "min(group_size)",
    )
    assert tuple(summary.first()) == (n_rows * (n_rows + 1) // 2, True, n_rows)


def test_group_row_number_matches_window_function(rows):
    window = Window.partitionBy("key")
    expected = rows.select(
        "*",
        F.row_number().over(window.orderBy(F.desc("value"))).alias("position"),
        F.count("*").over(window).alias("group_size"),
    )
    assert_same_rows(with_group_row_number(rows, "key", [F.desc("value")]), expected)


def test_global_row_number_splits_identical_rows_across_tasks(rows):
    numbered = with_global_row_number(rows.filter("key = 7"), ["value"])
    assert sorted(row["position"] for row in rows_of(numbered)) == list(range(1, 1001))
    assert len(numbered.inputFiles()) >= 6
