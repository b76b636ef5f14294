"""Test that streaming output is independent of micro-batch boundaries and restarts.

The recovery tests deliver their input in three shuffled parts and restart the job for each part.
During the second, a failure is injected after the job writes but before Spark commits the batch.
"""

import os
import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matinee import ContentRecommender, KeyedTable, Table, Warehouse
from matinee.functions.ratings import is_valid
from matinee.operators.tfidf import explode_buckets
from matinee.plans import streams_sql
from matinee.plans.models import content_model, load_saved_hybrid, saved_model
from matinee.runtime import session_settings
from matinee.sources.arrivals import BATCH_BYTES
from matinee.sources.line_archive import restore_rating_files
from matinee.streaming import feed, files, serving
from tests.made_up import INVALID_RATING_LINES, FILE_NAMES, VALID_RATING_LINES
from tests.support import assert_same_rows, rows_of, run_sql


def follow_ratings(data, output):
    return feed.maintain_latest_ratings(
        data.stream("rating_feed"), data.ratings(), output
    )


def follow_movie_stats(data, output):
    return feed.maintain_movie_stats(data.stream("rating_feed"), output)


def follow_daily_chart(data, output):
    return feed.maintain_daily_top_movies(
        data.stream("rating_feed"), data.catalog(), output
    )


def follow_profiles(data, output):
    events = data.stream("rating_feed")
    profiles = feed.maintain_profiles(
        events, data.ratings(), content_model(data), output
    )
    return explode_buckets(profiles, "user_id").filter("weight > 0")


def follow_model_error(data, output):
    return feed.maintain_model_error(
        data.stream("rating_feed"), saved_model(data), output
    )


def serve_requests(data, output):
    return serving.serve_requests(
        data.stream("api_requests"), load_saved_hybrid(data), output
    )


def fail_after_first_batch_write(run_job):
    original_write = Table._write

    def write_and_fail(table, rows, label):
        original_write(table, rows, label)
        raise InterruptedError("made to fail")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_and_fail)
        with pytest.raises(StreamingQueryException, match="made to fail"):
            run_job()


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (follow_ratings, "rating_feed", streams_sql.STREAM_UPSERT_RATINGS),
        (follow_movie_stats, "rating_feed", streams_sql.STREAM_MOVIE_RATING_STATS),
        (follow_daily_chart, "rating_feed", streams_sql.STREAM_DAILY_TOP_MOVIES),
        (follow_profiles, "rating_feed", streams_sql.STREAM_USER_PROFILES),
        (follow_model_error, "rating_feed", streams_sql.STREAM_MODEL_ERROR),
        (serve_requests, "api_requests", streams_sql.STREAM_ANSWER_REQUESTS),
    ],
    ids=[
        "ratings",
        "movie_stats",
        "daily_chart",
        "profiles",
        "model_error",
        "requests",
    ],
)
def test_stream_matches_batch_sql_after_crash_recovery(
    spark, odd_dir, tmp_path, job, source, sql
):
    name = f"{source}.parquet"
    output = str(tmp_path / "output")
    folder = shutil.copytree(
        odd_dir, tmp_path / "warehouse", ignore=shutil.ignore_patterns(name)
    )
    (folder / name).mkdir()
    data = Warehouse(spark, str(folder))
    rows = pq.read_table(Path(odd_dir, name))
    parts = np.array_split(np.random.default_rng(1).permutation(len(rows)), 3)
    for part_id, row_indices in enumerate(parts):
        pq.write_table(
            rows.take(row_indices), folder / name / f"part-{part_id}.parquet"
        )
        if part_id == 1:
            fail_after_first_batch_write(lambda: job(data, output))
        else:
            result = job(data, output)
    assert_same_rows(result, run_sql(odd_dir, sql))


def test_most_duplicate_events_are_dropped_before_shuffle(spark, odd_dir, tmp_path):
    event = (
        Warehouse(spark, odd_dir)
        .table("rating_feed")
        .filter(is_valid())
        .limit(1)
        .toArrow()
    )
    pq.write_table(event.take([0] * 50_000), tmp_path / "rating_feed.parquet")
    events = feed.deduplicate_valid_events(
        Warehouse(spark, str(tmp_path)).stream("rating_feed")
    )
    writer = events.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_arriving_files_are_ingested_exactly_once(spark, tmp_path, output):
    landing = tmp_path / "landing"
    landing.mkdir()

    def ingest():
        with session_settings(spark, {BATCH_BYTES.key: 1}):
            return files.ingest_arriving_files(spark, str(landing), output)

    def write_landing_file(name, modified_at):
        (landing / name).write_bytes(
            "\n".join([*VALID_RATING_LINES, *INVALID_RATING_LINES]).encode()
        )
        os.utime(landing / name, (modified_at, modified_at))

    assert ingest().count() == 0
    write_landing_file("first.tsv", modified_at=1_700_000_000)
    write_landing_file("second.tsv", modified_at=1_700_000_001)
    fail_after_first_batch_write(ingest)
    write_landing_file("years-late.tsv", modified_at=1_600_000_000)
    report = rows_of(ingest().orderBy("file_name"))

    n_valid = len(VALID_RATING_LINES)
    n_invalid = len(INVALID_RATING_LINES)
    assert [tuple(row.values()) for row in report] == [
        (name, n_valid + n_invalid, n_valid, n_invalid, -86401, 1)
        for name in ("first.tsv", "second.tsv", "years-late.tsv")
    ]
    assert Table(spark, f"{output}/ratings").read().count() == 3 * n_valid
    assert (
        Table(spark, f"{output}/rejected_rating_lines").read().count() == 3 * n_invalid
    )


def test_restored_archive_preserves_file_names_and_quarantined_lines(
    spark, tmp_path, output
):
    bom_lines = [
        line
        for line in INVALID_RATING_LINES
        if line[:1] == "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    lines = [
        {"file_name": name, "raw_line": line}
        for line, name in product(
            [*bom_lines, *INVALID_RATING_LINES, *bom_lines], FILE_NAMES
        )
    ]
    line_ids = pa.array(range(0, 30_000 * len(lines), 30_000))
    archive = spark.createDataFrame(
        pa.Table.from_pylist(lines).append_column("line_id", line_ids)
    )
    restore_rating_files(archive, str(tmp_path / "landing"))

    report = rows_of(
        files.ingest_arriving_files(spark, str(tmp_path / "landing"), output)
    )
    assert sorted(row["file_name"] for row in report) == sorted(FILE_NAMES)
    assert_same_rows(
        Table(spark, f"{output}/rejected_rating_lines").read().drop("reason"), lines
    )


def test_single_user_batch_reads_one_profile_bucket(
    spark, odd_dir, output, monkeypatch
):
    data = Warehouse(spark, odd_dir)
    original_read_keys = KeyedTable.read_keys
    files_read = []

    def spy_read_keys(table, keys):
        df = original_read_keys(table, keys)
        files_read.extend(file for file in df.inputFiles() if "/profiles/" in file)
        return df

    monkeypatch.setattr(KeyedTable, "read_keys", spy_read_keys)
    events = data.stream("rating_feed").filter("user_id = 7")
    feed.maintain_profiles(events, data.ratings(), content_model(data), output)
    assert (
        len(files_read)
        == 1
        < len(list(Path(output).glob("profiles/*-snapshot/part-*")))
    )


def test_single_user_request_reads_one_bucket_after_warm_up(
    spark, odd_dir, monkeypatch
):
    model = load_saved_hybrid(Warehouse(spark, odd_dir))
    original_recommend = ContentRecommender.recommend
    files_read = []

    def spy_recommend(content, history, n, users, seen, profiles, titles):
        files_read.extend([seen.inputFiles(), profiles.inputFiles()])
        return original_recommend(content, history, n, users, seen, profiles, titles)

    cold_recs = rows_of(model.recommend(users=[7]))
    monkeypatch.setattr(ContentRecommender, "recommend", spy_recommend)
    warm_recs = model.warm_up().recommend(users=[7])
    assert_same_rows(warm_recs, cold_recs)
    assert list(map(len, files_read)) == [1, 1]
    assert not any(
        "ratings" in file or "user_factors" in file for file in warm_recs.inputFiles()
    )
