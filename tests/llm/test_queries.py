"""Test that reports match their reference SQL and preserve their schemas on empty input."""

import pytest

from matinee.llm import queries, queries_sql
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows, rows_of

EXPECTED_SCHEMAS = {
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "simhash_components": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "packed_pieces": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    "shard_manifest": (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    "token_file_index": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "line_dedup_report": "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    "mixing_rates": (
        "doc_id:bigint,source:string,n_tokens:bigint,rate:double,copies:int,posterior_en:double"
    ),
    "substring_dedup_report": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "quality_report": (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    "nearest_embeddings": "query_id:bigint,rank:int,vec_id:bigint,score:double",
}


@pytest.mark.parametrize(
    "name", ["line_dedup_report", "substring_dedup_report", "quality_report"]
)
def test_report_matches_reference_sql(spark, corpus_dir, name):
    expected = run_sql(corpus_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_report_with_expected_schema(
    spark, empty_corpus_dir, name
):
    report = getattr(queries, name)(spark, empty_corpus_dir)
    assert report.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
    assert rows_of(report) == []
