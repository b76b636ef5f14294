"""Test replace, append and upsert on output tables, including recovery from failed writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matinee import KeyedTable, Table
from matinee.sources import tables
from tests.support import rows_of


@pytest.fixture
def frame(spark):
    def make_df(*rows):
        return spark.sql(
            f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t (key, value)"
        )

    return make_df


def read_sorted_rows(table):
    return sorted(tuple(row.values()) for row in rows_of(table.read()))


def test_failed_write_leaves_table_unchanged(spark, frame, output):
    Table(spark, output).replace(frame((1, 10)))
    with pytest.raises(Exception, match="made to fail"):
        Table(spark, output).replace(
            spark.range(3).filter(F.raise_error("made to fail").isNull())
        )
    assert read_sorted_rows(Table(spark, output)) == [(1, 10)]
    Table(spark, output).replace(frame((2, 20)))
    assert read_sorted_rows(Table(spark, output)) == [(2, 20)]


def test_replace_marks_old_snapshot_obsolete_without_deleting_files(
    spark, frame, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    old_snapshot = table.replace(frame((1, 10)))
    table.replace(frame((2, 20)))
    assert old_snapshot.count() == 1 and (tmp_path / "notes.txt").exists()
    assert [Path(path).name for path in table.folder.obsolete_paths()] == [
        "00000001-snapshot"
    ]


def test_append_is_idempotent_per_label(spark, frame, output):
    for label, row in (
        ("batch-1", (1, 10)),
        ("batch-11", (2, 20)),
        ("batch-1", (1, 10)),
    ):
        Table(spark, output).append(frame(row), label)
    assert read_sorted_rows(Table(spark, output)) == [(1, 10), (2, 20)]


def test_appends_are_compacted_by_level(spark, frame, output, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_MERGE", 2)
    table = Table(spark, output)
    for batch in (0, 1, 2, 3, 3, 4, 5):
        table.append(frame((batch, 0)), f"batch-{batch}")
    assert read_sorted_rows(Table(spark, output)) == [(batch, 0) for batch in range(6)]
    assert [write.level for write in table.folder.live_writes()] == [2, 1]
    obsolete = table.folder.obsolete_paths()
    retained = [
        write.label
        for write in table.folder.finished_writes()
        if write.path not in obsolete
    ]
    assert retained == ["merged-2-1", "batch-5", "merged-1-8"]


def test_rows_are_routed_to_tables_in_one_pass(spark, frame, tmp_path):
    target_table = F.when(F.col("key") == 1, "ones").otherwise("others")
    columns = {"ones": ["value"], "others": ["value", "key"], "none": ["key"]}
    tables.route_to_tables(
        frame((1, 10), (2, 20)), str(tmp_path), target_table, **columns
    )
    actual = {
        path.name: read_sorted_rows(Table(spark, str(path)))
        for path in tmp_path.iterdir()
    }
    assert actual == {"ones": [(10,)], "others": [(20, 2)], "none": []}


def test_reading_missing_table_raises_or_returns_empty(spark, output):
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()
    assert Table(spark, output).read_or_empty("key int").count() == 0


@pytest.mark.parametrize("most_changes", [1, 32])
def test_upsert_replaces_all_rows_for_matching_keys(spark, frame, output, most_changes):
    def make_table():
        return KeyedTable(spark, output, ["key"], most_changes=most_changes)

    make_table().replace(frame((1, 10), (1, 11), (2, 20), (3, 30)))
    make_table().upsert(frame((1, 12), (4, 40), (4, 41)))
    make_table().upsert(frame((4, 42)), keys=frame((2, 0), (4, 0)))
    assert read_sorted_rows(KeyedTable.open(spark, output)) == [
        (1, 12),
        (3, 30),
        (4, 42),
    ]
    assert len(make_table().folder.live_writes()) == (1 if most_changes == 1 else 3)


def test_upsert_with_precedence_ignores_stale_updates(spark, frame, output):
    table = KeyedTable(spark, output, ["key"], precedence=["value"])
    table.replace(frame((1, 10), (2, 20)))
    table.upsert(frame((1, 5), (2, 25)))
    table.upsert(frame((2, 25), (3, 30)))
    assert read_sorted_rows(KeyedTable.open(spark, output)) == [
        (1, 10),
        (2, 25),
        (3, 30),
    ]
