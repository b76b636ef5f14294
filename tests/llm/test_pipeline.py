import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from matinee.llm.queries import read_table
from matinee.llm.staging import store
from matinee.runtime import SHARED_FOLDER_KEY
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_table,
    make_documents_df,
    prose,
)
from tests.support import assert_same_rows, rows_of

BANNER = "Subscribe to the made-up newsletter"
CLEAN = [(i, prose(100 + i)) for i in range(100)]
WITH_BANNER = [(100 + i, f"{BANNER}\n{prose(300 + i)}") for i in range(12)]
# The second document becomes a duplicate only after its banner is removed.
DUPLICATE_DOCUMENTS = [(200, prose(100).capitalize()), (201, f"{prose(101)}\n{BANNER}")]
DOCUMENTS = CLEAN + WITH_BANNER + DUPLICATE_DOCUMENTS + EDGE_CASE_DOCUMENTS


def test_each_stage_processes_previous_stage_output(spark):
    docs = make_documents_df(spark, DOCUMENTS)
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, ""))
        results.append(rows_of(docs))
    filtered, cleaned, deduplicated, mixed, pieces = results

    assert (
        len(filtered)
        == len(cleaned)
        == len(CLEAN + WITH_BANNER + DUPLICATE_DOCUMENTS) + 7
    )
    assert not any(
        BANNER in row["text"] or row["n_chars"] != len(row["text"]) for row in cleaned
    )
    ids = [row["doc_id"] for row in deduplicated]
    assert (
        set(ids) == {*range(112), 1009, 2000, -(2**63), None} and ids.count(2000) == 2
    )
    assert all(row in deduplicated and mixed.count(row) == 1 for row in mixed)
    assert 0 < len(mixed) < len(deduplicated)
    packed_doc_ids = [piece["doc_id"] for piece in pieces if piece["start"] == 0]
    assert sorted(packed_doc_ids, key=str) == sorted(
        (row["doc_id"] for row in mixed), key=str
    )


def test_pipeline_fills_all_sequences_except_last(spark, sample_dir):
    pieces = corpus_pipeline.run(spark, sample_dir)
    lengths = (
        pieces.groupBy("sequence_id").sum("length").orderBy("sequence_id").collect()
    )
    assert [tuple(row) for row in lengths[:-1]] == [
        (i, 1024) for i in range(len(lengths) - 1)
    ]
    assert len(lengths) > 20


def test_near_dedup_tolerates_shuffle_file_loss_after_each_write(
    spark, sample_dir, monkeypatch
):
    docs = read_table(spark, sample_dir, "documents")
    original_write = DataFrameWriter.parquet
    written_paths = []
    expected = rows_of(corpus_pipeline.remove_near_duplicates(spark, docs, sample_dir))

    def write_and_drop_shuffle_outputs(writer, path):
        original_write(writer, path)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_outputs)
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, docs, sample_dir), expected
    )
    assert written_paths and all(
        path.startswith(spark.conf.get(SHARED_FOLDER_KEY)) for path in written_paths
    )


def test_low_quality_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        make_documents_table([(1, None), (2, "too short")]),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
