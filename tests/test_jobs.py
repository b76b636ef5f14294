"""Test the output and idempotency of the batch jobs."""

import gzip
import re

import pytest

from matinee import Table, Warehouse
from matinee.jobs import ingest, merge
from matinee.runtime import session_settings
from tests.made_up import INVALID_RATING_LINES, VALID_RATING_LINES, make_catalog_line
from tests.support import assert_same_rows, rows_of


def test_every_rating_line_is_loaded_or_quarantined_with_its_reason(
    spark, tmp_path, output
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "bad + worse.tsv").write_bytes(
        "\r\n".join(INVALID_RATING_LINES).encode()
    )
    (raw_dir / "good.tsv.gz").write_bytes(
        gzip.compress("\n".join(VALID_RATING_LINES).encode())
    )
    for _ in range(2):
        ingest.ingest_ratings(spark, str(raw_dir), output)

    assert Table(spark, f"{output}/ratings").read().count() == len(VALID_RATING_LINES)
    assert_same_rows(
        Table(spark, f"{output}/rejected_rating_lines").read(),
        [
            {"file_name": "bad + worse.tsv", "raw_line": line, "reason": reason}
            for line, reason in INVALID_RATING_LINES.items()
        ],
    )


def test_catalog_ingest_keeps_last_line_per_id_across_input_splits(
    spark, tmp_path, output
):
    lines = [make_catalog_line(number % 3, f"Amélie {number}") for number in range(300)]
    (tmp_path / "movies.txt").write_bytes(b"\n".join([*lines, b"2|Cut"]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        catalog = ingest.ingest_catalog(spark, str(tmp_path / "movies.txt"), output)

    titles = sorted(row["title"] for row in rows_of(catalog))
    assert titles == ["Amélie 297", "Amélie 298", "Amélie 299"]
    assert rows_of(Table(spark, f"{output}/rejected_catalog_lines").read()) == [
        {"file_name": "movies.txt", "raw_line": "2|Cut", "reason": "wrong_field_count"}
    ]


@pytest.mark.parametrize(
    ("job", "files", "next_action"),
    [
        (merge.merge_ratings, Warehouse.rating_files, "kept"),
        (merge.merge_catalog, Warehouse.catalog_files, "unchanged"),
    ],
)
def test_merge_is_idempotent(spark, odd_dir, output, job, files, next_action):
    input_files = files(Warehouse(spark, odd_dir))
    first, second = (rows_of(job(spark, input_files, output)) for _ in range(2))
    assert {row.pop("action") for row in first} == {"inserted"}
    assert {row.pop("action") for row in second} == {next_action}
    assert_same_rows(second, first)
