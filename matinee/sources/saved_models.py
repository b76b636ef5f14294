"""Model persistence: a set of Parquet tables and their settings, replaced atomically."""

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.filesystem import create_text_file, read_text
from matinee.runtime import run_concurrently
from matinee.sources.versions import MARKER, SNAPSHOT, VersionedFolder

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ModelParts:
    tables: dict[str, DataFrame]
    settings: dict[str, object]

    def __or__(self, other: "ModelParts") -> "ModelParts":
        return ModelParts(self.tables | other.tables, self.settings | other.settings)

    def save(self, folder: str) -> None:
        spark = next(iter(self.tables.values())).sparkSession
        path = VersionedFolder(spark, folder).next_write(SNAPSHOT).path
        tables = self.tables.items()
        write_tasks = (
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables
        )
        run_concurrently(spark, *write_tasks)
        schemas = {name: df.schema.jsonValue() for name, df in tables}
        manifest = {"settings": self.settings, "schemas": schemas}
        create_text_file(spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=2))
        create_text_file(spark, f"{path}/{MARKER}", "")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelParts":
        path = VersionedFolder(spark, folder).live_writes()[0].path
        manifest = json.loads(read_text(spark, f"{path}/{_MANIFEST}"))
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in manifest["schemas"].items()
        }
        return cls(tables, manifest["settings"])
