"""Hash bucketing with one bucket per file, so that key lookups avoid a full table scan."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.runtime import Limit, parallelism

BUCKET_ROWS = Limit("spark.matinee.bucketRows", 1_000_000)

_TASK_NUMBER = re.compile(r"/part-(\d+)[^/]*$")


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec. Task ``i`` writes bucket ``i``, so part file names carry the bucket id."""

    key: Sequence[str]
    count: int

    @classmethod
    def sized_for(cls, df: DataFrame, key: Sequence[str]) -> "Buckets":
        spark = df.sparkSession
        return cls(
            key, max(parallelism(spark), math.ceil(df.count() / BUCKET_ROWS.of(spark)))
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, self._number())

    def holding(self, keys: DataFrame) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in keys.select(self._number()).distinct().collect()
        }

    def _number(self) -> Column:
        key_strings = (F.col(name).cast("string") for name in self.key)
        return F.pmod(F.hash(*key_strings), F.lit(self.count))


def prune_buckets(df: DataFrame, bucket_ids: set[int]) -> DataFrame:
    """Read only the given buckets of a Parquet table partitioned by :meth:`Buckets.arrange`."""
    files = [
        file
        for file in df.inputFiles()
        if int(_TASK_NUMBER.search(file)[1]) in bucket_ids
    ]
    if not files:
        return df.filter("false")
    return df.sparkSession.read.schema(df.schema).parquet(*map(unquote, files))
