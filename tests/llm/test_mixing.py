import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.domains import fit_domain_classifier
from matinee.llm.mixing import MixtureSettings, mix_documents, build_mixing_plan
from matinee.llm.queries import LANGUAGE_WEIGHTS, mixing_rates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
)
from tests.support import rows_of

DOMAINS = ["law", "sport"]


@pytest.fixture(scope="module")
def docs(spark):
    """Generate law, sport and unlabelled mixed-topic documents, skewed towards one source."""
    rng, rows = random.Random(1), []
    for doc_id in range(900):
        topic = rng.choices([*DOMAINS, None], [6, 2, 2])[0]
        words = [f"{topic or rng.choice(DOMAINS)}{rng.randrange(30)}" for _ in range(6)]
        words += [f"plain{rng.randrange(30)}" for _ in range(rng.randrange(10, 60))]
        source = rng.choices(["web", "books", "mail", None], [6, 2, 1, 1])[0]
        rows.append(
            {
                "doc_id": doc_id,
                "text": " ".join(words),
                "topic": topic,
                "source": source,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(docs, "topic", [*DOMAINS, "absent"], most_rows=300)


def plan_to_arrays(plan):
    rows = rows_of(plan.orderBy("doc_id"))
    tokens, rates = (
        np.array([row[name] for row in rows]) for name in ("n_tokens", "rate")
    )
    posteriors = np.array(
        [[dict(row["posteriors"])[name] for name in DOMAINS] for row in rows]
    )
    return rows, tokens, rates, posteriors


def tokens_by_source(rows):
    available, sampled = Counter(), Counter()
    for row in rows:
        available[row["source"]] += row["n_tokens"]
        sampled[row["source"]] += row["n_tokens"] * row["rate"]
    return available, sampled


def test_expected_tokens_match_domain_and_source_weights(docs, classifier):
    source_weights = {"web": 1, "books": 3, "gone": 1}
    settings = MixtureSettings(
        {"law": 1, "sport": 1, "absent": 5}, source_weights, budget=0.8
    )
    rows, tokens, rates, posteriors = plan_to_arrays(
        build_mixing_plan(docs, classifier, settings)
    )
    topics = np.array([row["topic"] for row in rows_of(docs.orderBy("doc_id"))])
    assert (posteriors[topics == "law", 0] > 0.5).all()
    assert (posteriors[topics == "sport", 1] > 0.5).all()
    assert (posteriors.max(axis=1) < 0.8).sum() > 50

    assert (tokens * rates) @ posteriors / tokens.sum() == pytest.approx(
        [0.4, 0.4], rel=0.01
    )
    available, sampled = tokens_by_source(rows)
    assert sampled["books"] / sampled["web"] == pytest.approx(3, rel=0.02)
    unweighted_rate = (sampled["mail"] + sampled[None]) / (
        available["mail"] + available[None]
    )
    assert unweighted_rate == pytest.approx(0.8, rel=0.01)

    copies = np.array([row["copies"] for row in rows])
    assert rates.min() >= 0 and np.abs(copies - rates).max() < 1
    assert copies @ tokens == pytest.approx(rates @ tokens, rel=0.06)
    doc_counts = Counter(
        row["doc_id"] for row in rows_of(mix_documents(docs, classifier, settings))
    )
    assert [doc_counts[row["doc_id"]] for row in rows] == copies.tolist()


def test_rates_for_infeasible_targets_match_projected_gradient_descent(
    docs, classifier
):
    settings = MixtureSettings({"law": 1, "sport": 9}, max_rate=1.5, max_steps=8)
    _, tokens, rates, posteriors = plan_to_arrays(
        build_mixing_plan(docs, classifier, settings)
    )
    expected = np.ones(len(tokens))
    for _ in range(8):
        residual = (tokens * expected) @ posteriors - np.array(
            [0.1, 0.9]
        ) * tokens.sum()
        expected = np.clip(
            expected - posteriors @ (residual / (tokens @ posteriors)), 0, 1.5
        )
    assert rates == pytest.approx(expected, abs=1e-6)
    assert rates.max() == 1.5


def test_temperature_sampling_applies_to_thousands_of_small_sources(
    spark, as_if_large, classifier
):
    # Synthetic hosts with one document each, plus one source that holds a third of the rows.
    texts = [(f"host{i}", "law1 " * (1 + i % 5) ** 2) for i in range(3000)]
    texts += [("web", "law1")] * 1500 + [(None, "law1"), ("silent", "")]
    rows = [
        {"doc_id": i, "source": source, "text": text}
        for i, (source, text) in enumerate(texts)
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows))
    plan = rows_of(
        build_mixing_plan(docs, classifier, MixtureSettings(source_exponent=0.5))
    )
    assert len(plan) == len(rows)
    available, sampled = tokens_by_source(plan)
    assert sampled.pop(None) == available.pop(None)
    scale = available.total() / sum(size**0.5 for size in available.values())
    assert sampled == pytest.approx(
        {name: scale * size**0.5 for name, size in available.items()}
    )


@pytest.mark.parametrize("languages", [["en"], ["none of them"]])
def test_edge_case_rows_are_upsampled_unchanged(spark, languages):
    edge_cases = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    settings = MixtureSettings({"en": 1}, source_exponent=0, budget=2)
    mixed = rows_of(
        mix_documents(
            edge_cases, fit_domain_classifier(edge_cases, "lang", languages), settings
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in mixed) == Counter(
        EDGE_CASE_DOCUMENTS * 2
    )
    assert_extra_columns_kept(mixed)


def test_mixing_rates_match_language_weights_and_rebalance_sources(spark, corpus_dir):
    rows = rows_of(mixing_rates(spark, corpus_dir))
    available, sampled = tokens_by_source(rows)
    for name, weight in LANGUAGE_WEIGHTS.items():
        tokens = sum(
            row["n_tokens"] * row["rate"] * row[f"posterior_{name}"] for row in rows
        )
        assert tokens == pytest.approx(weight * available.total(), rel=0.01)
    assert sampled.pop(None) == pytest.approx(available.pop(None), rel=0.02)
    scale = available.total() / sum(size**0.5 for size in available.values())
    capped_targets = {
        name: min(scale * size**0.5, 4 * size) for name, size in available.items()
    }
    assert sampled == pytest.approx(capped_targets, rel=0.02)


@pytest.mark.parametrize(
    "wrong",
    [
        {"budget": 0},
        {"max_rate": -1},
        {"source_weights": {"a": -1}},
        {"own_target_share": 0},
    ],
)
def test_rejects_invalid_mixture_settings(wrong):
    with pytest.raises(ValueError):
        MixtureSettings(**wrong)
