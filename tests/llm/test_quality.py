import pytest

from matinee.llm.quality import QualityRule, filter_by_quality, with_quality
from matinee.llm.queries import quality_report
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
    prose,
    read_rows,
)
from tests.support import rows_of

CLEAN_TEXT = prose(7, 120)
# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "n_words": prose(7, 49),
    "repeat_word_share": " ".join(prose(7, 40).split() * 2),
    "mean_word_length": CLEAN_TEXT + " " + "z" * 2000,
    "symbols_per_word": CLEAN_TEXT + " " + "#" * 13,
    "stop_word_share": " ".join(f"word{i}" for i in range(60)),
    "capital_share": CLEAN_TEXT.upper(),
    "dup_line_share": "\n".join(
        f"{line}\nmenu\nhome" for line in CLEAN_TEXT.split("\n")
    ),
    "words_per_line": CLEAN_TEXT.replace(" ", "\n"),
}


def get_quality_results(spark, texts):
    rows = rows_of(
        with_quality(make_documents_df(spark, list(enumerate(texts)))).orderBy("doc_id")
    )
    return [row["quality"] for row in rows]


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    results = get_quality_results(
        spark, [CLEAN_TEXT, prose(7, 50), *LOW_QUALITY_TEXTS.values()]
    )
    assert [result["failed_rules"] for result in results] == [
        [],
        [],
        *([name] for name in LOW_QUALITY_TEXTS),
    ]
    assert [result["kept"] for result in results] == [True, True] + [False] * len(
        LOW_QUALITY_TEXTS
    )


def test_quality_metrics_match_hand_computed_values(spark):
    metrics, null_metrics = get_quality_results(
        spark, ["a b c\n \nthe É|😀\na b c\n \na b c ", None]
    )
    names = "n_words word_chars n_symbols n_capitals n_stop_words n_lines n_dup_lines".split()
    assert [metrics[name] for name in names] == [11, 15, 1, 1, 4, 4, 1]
    assert metrics["repeat_word_share"] == pytest.approx(9 / 11)
    assert not any(
        value for name, value in null_metrics.items() if name != "failed_rules"
    )


def test_filter_handles_edge_cases_and_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    filtered = rows_of(filter_by_quality(docs))
    assert [row["doc_id"] for row in filtered] == [
        1009,
        None,
        -(2**63),
        2**63 - 1,
        2000,
        2000,
        2000,
    ]
    assert_extra_columns_kept(filtered)
    assert filter_by_quality(docs, []).count() == len(EDGE_CASE_DOCUMENTS)
    assert filter_by_quality(docs, [QualityRule("n_words", at_most=0)]).count() == 4


def test_quality_report_matches_labels_without_shuffles_or_udfs(spark, sample_dir):
    report = quality_report(spark, sample_dir)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )
    rows_by_doc_id = {row["doc_id"]: row for row in rows_of(report)}
    for label in read_rows(sample_dir, "labels"):
        row = rows_by_doc_id[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])
