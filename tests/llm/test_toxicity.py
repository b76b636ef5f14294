import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm.kneser_ney import (
    BOUNDARY_ID,
    SHARED_BUCKETS,
    fit_kneser_ney,
    hash_tokens,
)
from matinee.llm.queries import toxicity_scores
from matinee.llm.sampling import bounded_sample
from matinee.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
    prose,
    read_rows,
)
from tests.support import assert_same_rows, rows_of

# Synthetic insults. The last is toxic only as a bigram; its individual words are non-toxic.
INSULTS = ["zorkhead", "blarg", "eat dust"]


def make_labeled_example(seed):
    """Generate toxic text for every fourth seed; other texts use the toxic bigram's words separately."""
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    for phrase in [INSULTS[seed % 3]] * 3 if seed % 4 == 0 else ["eat up", "old dust"]:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_labels_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    rows = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def test_kneser_ney_probabilities_match_formula_and_sum_to_one(spark):
    texts = [make_labeled_example(seed) for seed in range(400)]
    labels = [seed % 4 == 0 for seed in range(400)]
    model = fit_kneser_ney(
        spark.createDataFrame(pa.table({"text": texts, "marked": labels}))
    )
    token_streams = [[BOUNDARY_ID, *hash_tokens(text).tolist()] for text in texts[::4]]
    bigrams = Counter(
        pair for stream in token_streams for pair in zip(stream, stream[1:])
    )
    blarg_id, eat_id, dust_id, common_id = hash_tokens("blarg eat dust the")[:4]

    continuation_count = sum(token == blarg_id for _, token in bigrams)
    discounted_probs = model.token_shares.get(np.array([blarg_id, common_id]), 0.0)
    assert discounted_probs.tolist() == [
        [0, pytest.approx((continuation_count - 0.75) / len(bigrams))],
        [0, 0],
    ]
    context_count = sum(
        count for (context, _), count in bigrams.items() if context == eat_id
    )
    discounted_probs = model.bigram_shares.get(np.array([eat_id << 32 | dust_id]), 0.0)
    assert discounted_probs.tolist() == [
        [0, pytest.approx((bigrams[eat_id, dust_id] - 0.75) / context_count)]
    ]

    vocabulary = np.arange(SHARED_BUCKETS)
    seen_ids = np.unique(np.concatenate(token_streams))
    vocabulary[seen_ids % SHARED_BUCKETS] = seen_ids
    for context in (eat_id, common_id, 12345):
        totals = model.probabilities(np.full(SHARED_BUCKETS, context), vocabulary).sum(
            axis=0
        )
        assert totals == pytest.approx([1, 1], abs=1e-5)


def test_classifies_unseen_texts_despite_noisy_labels_and_near_duplicates(
    spark, output
):
    near_duplicates = [
        (5000 + i, f"{make_labeled_example(0)} {prose(900, 200)} edit{i}")
        for i in range(150)
    ]
    train_docs = (
        [(seed, make_labeled_example(seed)) for seed in range(600)]
        + near_duplicates
        + EDGE_CASE_DOCUMENTS
    )
    labels = [(seed, int(seed % 4 == 0)) for seed in range(600)] + [
        (i, 1) for i, _ in near_duplicates
    ]
    labels += [
        (None, 1),
        (1, None),
        (0, 0),
        (1000, 0),
        (1001, 0),
        (2000, 0),
        (77_777, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, train_docs),
        make_labels_df(spark, labels),
        rows_per_class=400,
    )

    test_docs = [(seed, make_labeled_example(seed)) for seed in range(700, 900)] + [
        (901, prose(900, 200))
    ]
    scored = rows_of(
        model.score(make_documents_df(spark, test_docs + EDGE_CASE_DOCUMENTS))
    )
    assert len(scored) == len(test_docs + EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert sorted(row["doc_id"] for row in scored if row["score"] >= 0.5) == [
        *range(700, 900, 4)
    ]
    assert_extra_columns_kept(scored)

    model.save(spark, output)
    reloaded = ToxicityModel.load(spark, output)
    assert_same_rows(
        reloaded.score(make_documents_df(spark, test_docs + EDGE_CASE_DOCUMENTS)),
        scored,
    )


def test_model_without_positive_examples_predicts_non_toxic(spark, output):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(docs, make_labels_df(spark, [(2000, 0)]))
    (score,) = {row["score"] for row in rows_of(model.score(docs))}
    assert score < 0.5
    model.save(spark, output)
    assert_same_rows(ToxicityModel.load(spark, output).score(docs), model.score(docs))


def test_held_out_predictions_have_high_f1_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    data_dir = larger_sample_dir
    labels = read_rows(data_dir, "labels")
    scores = rows_of(toxicity_scores(spark, data_dir))
    held_out = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in scores
    )
    confusion = Counter(
        (r["toxic"], held_out[r["doc_id"]]) for r in labels if r["doc_id"] in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)


def test_bounded_sample_respects_row_limit(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 AS crowded")
    assert bounded_sample(df, 100, "test", "id").count() == 100
    assert bounded_sample(df, 1500, "test", "crowded").count() <= 1500
    assert bounded_sample(df, 3000, "test", "id").count() == 3000
