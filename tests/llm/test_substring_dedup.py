import random
from collections import Counter

import pyarrow as pa
import pytest

from matinee.llm import substring_dedup
from matinee.llm.batches import rebatch_by_key
from matinee.llm.staging import materialize_by_document
from matinee.llm.substring_dedup import (
    BUCKET_EDGES,
    remove_repeated_spans,
    find_repeated_spans,
)
from matinee.runtime import session_settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
    prose,
    split_words,
)
from tests.support import rows_of


def brute_force_substring_dedup(docs, width):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (d for d in docs if d[0] is not None), key=lambda d: -d[0]
    ):
        min_doc_ids.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in docs:
        ngrams = [] if doc_id is None else extract_ngrams(text)
        starts = [
            start for start, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, tuple(remaining_words), tuple(sorted(removed_positions))


def outcome(row):
    removed_positions = (
        i for span in row["removed_spans"] for i in range(span["start"], span["end"])
    )
    return row["doc_id"], tuple(split_words(row["text"])), tuple(removed_positions)


def generate_two_word_vocab_texts():
    """Generate texts from a two-word vocabulary so the graph has many branches, merges and cycles."""
    rng = random.Random(5)
    return [" ".join(rng.choices("ab", [4, 1], k=rng.randrange(40))) for _ in range(60)]


def generate_overlapping_texts():
    """Generate overlapping excerpts of one text, each ending with the same passage."""
    rng = random.Random(6)
    source_words = split_words(prose(10, 400))
    excerpts = (
        source_words[(start := rng.randrange(340)) : start + 45 + i] for i in range(40)
    )
    return [
        " ".join([*excerpt, prose(100 + i, 9), prose(11, 52)])
        for i, excerpt in enumerate(excerpts)
    ]


@pytest.mark.parametrize(
    "texts, width",
    [(generate_two_word_vocab_texts(), 14), (generate_overlapping_texts(), 50)],
)
def test_remove_repeated_spans_matches_brute_force(spark, as_if_large, texts, width):
    docs = (
        list(enumerate(texts))
        + EDGE_CASE_DOCUMENTS
        + [(None, texts[0]), (3000, "again " * 70)]
    )
    small_bucket_conf = {
        BUCKET_EDGES.key: 100,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    with session_settings(spark, small_bucket_conf):
        cleaned = rows_of(remove_repeated_spans(make_documents_df(spark, docs), width))
    assert Counter(map(outcome, cleaned)) == Counter(
        brute_force_substring_dedup(docs, width)
    )
    unchanged = {
        (row["doc_id"], row["text"]) for row in cleaned if not row["removed_spans"]
    }
    assert unchanged <= set(docs)
    assert_extra_columns_kept(cleaned)


def test_long_duplicate_is_merged_into_single_span(spark):
    docs = [
        (1, f"first {prose(1, 2000)}"),
        (2, f"and then {prose(1, 2000)} more"),
        (3, prose(2)),
    ]
    (span,) = rows_of(
        find_repeated_spans(materialize_by_document(make_documents_df(spark, docs)), 50)
    )
    assert (span["document"]["doc_id"], span["start"], span["end"]) == (2, 2, 2002)


def test_bucketed_join_shuffles_only_spans_and_leaves_no_persistent_tables(
    spark, as_if_large
):
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, [(1, prose(1)), (2, prose(1))])
    )
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Bucketed: true" in plan and plan.count("Exchange") == 1 and "Sort" not in plan
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())
    assert {row["doc_id"]: row["text"] for row in rows_of(cleaned_df)} == {
        1: prose(1),
        2: "",
    }


def test_rebatch_does_not_split_keys_across_batches():
    batch_keys = [[1, 1], [], [1, 2, 3], [3, 3], [4], [4, 5]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1, 2], [3, 3, 3, 4, 4], [5]]


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    original_word_hashes = substring_dedup._word_hashes
    monkeypatch.setattr(
        substring_dedup, "_word_hashes", lambda text: original_word_hashes(text.lower())
    )
    docs = [(1, "a b c d"), (2, "A B C D"), (3, "x\ty\na b c d  z\n")]
    cleaned = rows_of(
        remove_repeated_spans(make_documents_df(spark, docs), 3).orderBy("doc_id")
    )
    assert [row["text"] for row in cleaned] == ["a b c d", "A B C D", "x\ty\nz\n"]
