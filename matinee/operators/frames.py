"""Small helpers for combining DataFrames and assembling reports from them."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Prevent Spark from collapsing a union of single-partition DataFrames into one partition.
SEPARATE_TASKS_CONF = {"spark.sql.unionOutputPartitioning": False}


def create_literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame of literals, such as report labels to include even with a count of 0."""
    return spark.createDataFrame(pa.table(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def one_partition_per_group(groups: Iterable[Sequence[DataFrame]]) -> DataFrame:
    """Coalesce each group of materialized DataFrames into its own partition.

    Requires a session with ``SEPARATE_TASKS_CONF``. Tasks read their inputs directly from storage,
    so a shared DataFrame is stored on disk once, whereas a shuffle would write one copy per task.
    """
    return union_all(union_all(dfs).coalesce(1) for dfs in groups)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_all(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short hash of the DataFrames' contents, independent of row order."""
    hashes = union_all(df.select(F.xxhash64(*df.columns).alias("hash")) for df in dfs)
    hash_sum = hashes.agg(F.sum(F.col("hash").cast("decimal(38, 0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def rows_to_report(
    section: str, df: DataFrame, label_col: str, amount_col: str
) -> DataFrame:
    """Map each row to the report schema: ``section``, ``label`` and ``amount``."""
    return df.select(
        F.lit(section).alias("section"),
        F.col(label_col).cast("string").alias("label"),
        F.col(amount_col).cast("double").alias("amount"),
    )


def unpivot_to_report(
    section: str, df: DataFrame, id_col: str | None = None
) -> DataFrame:
    """Unpivot columns into report rows. ``id_col`` values prefix the labels, as in '20/rmse'."""
    keys = [id_col] if id_col else []
    value_cols = [F.col(name).cast("double") for name in df.columns if name != id_col]
    unpivoted = df.unpivot(keys, value_cols, "column", "amount")
    labelled = unpivoted.withColumn("label", F.concat_ws("/", *keys, "column"))
    return rows_to_report(section, labelled, "label", "amount")
