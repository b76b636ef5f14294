from collections import Counter

from matinee.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
    prose,
)
from tests.support import rows_of


def brute_force_line_dedup(docs, min_documents):
    def normalize_lines(text):
        return [line.encode().strip().lower() for line in (text or "").split("\n")]

    doc_frequency = Counter(
        key for _, text in set(docs) for key in set(normalize_lines(text))
    )
    for doc_id, text in docs:
        lines = zip((text or "").split("\n"), normalize_lines(text))
        retained_lines = [
            line for line, key in lines if not key or doc_frequency[key] < min_documents
        ]
        n_lines = len(normalize_lines(text))
        yield doc_id, text and "\n".join(retained_lines), n_lines, n_lines - len(
            retained_lines
        )


def test_drops_lines_common_across_documents(spark):
    docs = [(1, "Menu\nÉté\n\nmenu\nown"), (2, " MENU\t\nété\n"), (3, "menu\r")]
    docs.append((4, "x\nx\nx\nété"))
    cleaned = rows_of(
        drop_common_lines(make_documents_df(spark, docs), min_documents=3).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in cleaned] == [
        "Été\n\nown",
        "été\n",
        "",
        "x\nx\nx\nété",
    ]


def test_edge_cases_and_skewed_line_match_brute_force(spark, as_if_large):
    docs = [
        (i, f"Accept all\n{prose(100 + i % 25, 30)}\n  accept ALL ") for i in range(60)
    ]
    docs += (
        EDGE_CASE_DOCUMENTS
        + [(2000, prose(4))] * 3
        + [(3000, "accept all\nmine\n" * 20_000)]
    )
    cleaned = rows_of(
        drop_common_lines(
            make_documents_df(spark, docs), min_documents=3, with_counts=True
        )
    )
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
        for row in cleaned
    ]
    assert Counter(actual) == Counter(brute_force_line_dedup(docs, 3))
    assert_extra_columns_kept(cleaned)
