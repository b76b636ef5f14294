"""Plain Parquet or JSON output tables with atomic overwrite, append and upsert."""

import json
import uuid
from collections.abc import Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.filesystem import (
    create_text_file,
    glob_paths,
    resolve_hadoop_path,
    read_text,
)
from matinee.runtime import run_concurrently, dropping_shuffles
from matinee.sources.buckets import Buckets, prune_buckets
from matinee.sources.versions import MARKER, SNAPSHOT, VersionedFolder, VersionEntry

APPENDS_PER_MERGE = 16
_SCHEMA_FILE = "_schema.json"


def write_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite table ``name`` under ``output`` with ``rows`` and return the stored data."""
    return Table(rows.sparkSession, f"{output}/{name}").replace(rows)


def write_tables(output: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several tables concurrently with :func:`write_table`."""
    write_tasks = (
        partial(write_table, df, output, name) for name, df in tables.items()
    )
    return run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks)


def route_to_tables(
    rows: DataFrame, output: str, target_table: Column, **columns: Sequence[str]
) -> list[DataFrame]:
    """Overwrite several tables in one pass, routing each row by its ``target_table`` value.

    ``columns`` lists each table's columns. Columns that belong only to other tables are written
    to its files as nulls.
    """
    spark = rows.sparkSession
    staging_dir = f"{output}/_dividing-{uuid.uuid4().hex}"
    tables_by_column = {
        c: [name for name in columns if c in columns[name]] for c in rows.columns
    }
    masked_cols = [
        F.when(target_table.isin(names), F.col(c)).alias(c)
        for c, names in tables_by_column.items()
        if names
    ]
    try:
        rows.select(*masked_cols, target_table.alias("_table")).write.parquet(
            staging_dir, partitionBy="_table"
        )
        tables = {name: Table(spark, f"{output}/{name}") for name in columns}
        return [
            tables[name]._adopt(
                f"{staging_dir}/_table={name}", rows.select(*table_columns)
            )
            for name, table_columns in columns.items()
        ]
    finally:
        filesystem, path = resolve_hadoop_path(spark, staging_dir)
        filesystem.delete(path, True)


class Table:
    """A versioned table that supports full overwrites and appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self._declared_schema = schema
        self._written_schema: StructType | None = None
        self._file_format = file_format

    def exists(self) -> bool:
        return bool(self.folder.finished_writes())

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label is committed, so that a replay can skip it."""
        return bool(self.folder.finished_writes(label))

    def read(self) -> DataFrame:
        return self._load(self.folder.live_writes())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        return self._load([self._write(rows, SNAPSHOT)])

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` idempotently, skipping the write if ``label`` is already committed.

        Every ``APPENDS_PER_MERGE`` versions at one level are compacted into one at the next level.
        This keeps both the number of folders read and the rewrites per row logarithmic.
        """
        if not self.has_write(label):
            self._write(rows, label)
        while len(versions := self._latest_peers()) >= APPENDS_PER_MERGE:
            self._write(
                self._load(versions),
                f"merged-{versions[0].level + 1}-{versions[0].replaces_from}",
            )

    def _latest_peers(self) -> list[VersionEntry]:
        appends = [
            version
            for version in self.folder.live_writes()
            if version.label != SNAPSHOT
        ]
        return sorted(
            takewhile(lambda v: v.level == appends[-1].level, reversed(appends))
        )

    def _adopt(self, staged_path: str, template_df: DataFrame) -> DataFrame:
        """Commit a partition staged by :func:`route_to_tables` as a snapshot (empty if missing)."""
        filesystem, source = resolve_hadoop_path(self.spark, staged_path)
        if not filesystem.exists(source):
            return self.replace(template_df.limit(0))
        version = self.folder.next_write(SNAPSHOT)
        _, target = resolve_hadoop_path(self.spark, version.path)
        if not (
            filesystem.mkdirs(target.getParent()) and filesystem.rename(source, target)
        ):
            raise OSError(f"could not move {staged_path} to {version.path}")
        create_text_file(
            self.spark, f"{version.path}/{_SCHEMA_FILE}", template_df.schema.json()
        )
        create_text_file(self.spark, f"{version.path}/{MARKER}", "")
        return self._load([version])

    def _write(self, rows: DataFrame, label: str) -> VersionEntry:
        version = self.folder.next_write(label)
        with dropping_shuffles(rows.sparkSession):
            (
                rows.write.format(self._file_format)
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
                .option("ignoreNullFields", False)
                .save(version.path)
            )
        self._written_schema = rows.schema
        return version

    def _load(self, versions: Sequence[VersionEntry]) -> DataFrame:
        return self.spark.read.load(
            [version.path for version in versions],
            format=self._file_format,
            schema=self._declared_schema
            or self._written_schema
            or self._noted_schema(versions[0]),
        )

    def _noted_schema(self, version: VersionEntry) -> StructType | None:
        paths = glob_paths(self.spark, f"{version.path}/{_SCHEMA_FILE}")
        return (
            StructType.fromJson(json.loads(read_text(self.spark, paths[0])))
            if paths
            else None
        )


class KeyedTable(Table):
    """A merge-on-read table with upserts by key. A key may have a few rows, such as a user's list.

    An upsert writes only the changed keys, and reads merge these deltas with the snapshot. Each
    key resolves to its latest write or, if ``precedence`` names columns, to the rows with the
    largest values in them, regardless of write order. After ``most_changes`` upserts the table is
    compacted into a new snapshot.

    With ``n_buckets``, every write is hash-bucketed by key, and :meth:`read_keys` scans only the
    files that can contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        most_changes: int = 32,
        n_buckets: int = 0,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._precedence = precedence
        self._most_changes = most_changes
        self._buckets = Buckets(self.key, n_buckets)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored key, precedence and bucket count."""
        latest = VersionedFolder(spark, path).live_writes()[-1]
        return cls(
            spark, path, **spark.read.parquet(latest.path).schema["_present"].metadata
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        return super().replace(self._as_present(rows)).drop("_present")

    def upsert(
        self, rows: DataFrame, label: str = "changes", keys: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows for each key in ``rows``.

        If ``keys`` is given, it must be distinct. Exactly those keys are replaced, and any with no
        match in ``rows`` are deleted.
        """
        changes = self._as_present(rows)
        if keys is not None:
            changes = keys.select(*self.key).join(changes, self.key, "left")
        self._write(changes.select(*rows.columns, "_present"), label)
        if len(self.folder.live_writes()) > self._most_changes:
            self.replace(self.read())

    def read(self) -> DataFrame:
        return self._current(buckets=None)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given ``keys``."""
        buckets = self._buckets.holding(keys) if self._buckets.count else None
        return self._current(buckets).join(keys.select(*self.key).distinct(), self.key)

    def _write(self, rows: DataFrame, label: str) -> VersionEntry:
        return super()._write(
            self._buckets.arrange(rows) if self._buckets.count else rows, label
        )

    def _current(self, buckets: set[int] | None) -> DataFrame:
        base, *deltas = self.folder.live_writes()
        if base.label != SNAPSHOT:
            df = self._winners(self._with_origin([base, *deltas], buckets))
        elif not deltas:
            df = self._with_origin([base], buckets)
        else:
            snapshot, candidates = (
                self._with_origin(versions, buckets) for versions in ([base], deltas)
            )
            changed_keys = candidates.select(*self.key)
            if self._precedence:
                matched = snapshot.join(changed_keys, self.key, "left_semi")
                candidates = candidates.unionByName(matched)
            unchanged = snapshot.join(changed_keys, self.key, "left_anti")
            df = self._winners(candidates).unionByName(unchanged)
        return df.drop("_present", "_origin")

    def _as_present(self, rows: DataFrame) -> DataFrame:
        """Flag rows as live rather than tombstones. The flag's metadata stores table settings."""
        metadata = {"key": self.key, "precedence": list(self._precedence)}
        metadata["n_buckets"] = self._buckets.count
        return rows.select("*", F.lit(True).alias("_present", metadata=metadata))

    def _with_origin(
        self, versions: Sequence[VersionEntry], buckets: set[int] | None
    ) -> DataFrame:
        df = (
            self._load(versions)
            if buckets is None
            else prune_buckets(self._load(versions), buckets)
        )
        return df.withColumn(
            "_origin", F.element_at(F.split("_metadata.file_path", "/"), -2)
        )

    def _winners(self, candidates: DataFrame) -> DataFrame:
        order = [F.desc(name) for name in (*self._precedence, "_origin")]
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(*order))
        ranked = candidates.withColumn("_standing", rank)
        return ranked.filter("_standing = 1 AND _present").drop("_standing")
