"""Corpus resampling to match target token shares by source and text domain.

A document has membership 1 in its source, and its posterior as membership in each domain. With
membership m and t tokens, a sampling rate r adds r * t * m to a group's expected tokens. The rates
minimise

    sum over groups of (expected tokens - target tokens)^2 / the group's input tokens

subject to 0 <= r <= max_rate, using projected gradient descent. Each document has its own rate.
Each step runs one aggregation over the stored memberships and collects only per-group totals. Rates
are never materialised: they are recomputed from the previous steps, which are a few numbers each.

Only built-in functions run on the executors. Text is not shuffled unless temperature sampling
involves too many sources to broadcast their names.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.domains import DomainClassifier
from matinee.llm.expressions import large_literal, text_or_empty, uniform_hash
from matinee.llm.staging import store
from matinee.operators.skew import join_lookup_tables

# Sizes within a class differ by less than this factor, so 64-bit sizes need under 4,400 classes.
SIZE_CLASS_RATIO = 1.01

# Two lists: one value per domain, and one value per source group.
GroupValues = Sequence[list[float]]


@dataclass(frozen=True)
class MixtureSettings:
    """Target composition and optimiser settings for the data mixture.

    Weights are relative. Unweighted groups, such as the null source, keep their combined input
    share, and weights for groups with no tokens are ignored. As an alternative to
    ``source_weights``, ``source_exponent`` weights each source by its token count raised to that
    power (temperature sampling). A source with at least ``own_target_share`` of the tokens then
    gets its own target. Smaller sources within 1% of each other in size share a combined target,
    so any number of sources is supported.

    ``budget`` is the target token count as a multiple of the input's. Infeasible targets are met as
    closely as the rate bounds allow. Gradient descent stops when every rate update is smaller than
    ``tolerance`` times the budget.
    """

    domain_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    source_exponent: float | None = None
    own_target_share: float = 0.001
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 0.001
    max_steps: int = 50
    seed: int = 0

    def __post_init__(self):
        weights = [*self.domain_weights.values(), *self.source_weights.values()]
        if min(self.budget, self.max_rate) <= 0 or min(weights, default=0) < 0:
            raise ValueError(
                "budget and max_rate must be positive, and no weight negative"
            )
        if not 0 < self.own_target_share <= 1:
            raise ValueError("own_target_share must be above 0 and at most 1")
        if self.source_weights and self.source_exponent is not None:
            raise ValueError("give source_weights or source_exponent, not both")


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, recipe: MixtureSettings
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`build_mixing_plan`, keeping all columns."""
    plan = _with_sampling_plan(docs, F.struct("*"), classifier, recipe)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies"))))


def build_mixing_plan(
    docs: DataFrame, classifier: DomainClassifier, recipe: MixtureSettings
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``copies`` is the rate after unbiased stochastic rounding, based on a hash of the id and text.
    Duplicate rows therefore get the same copy count, and null ids are safe. A null or empty text
    has no tokens and gets its source's rate under the domain priors. Other columns are not read.
    """
    plan = _with_sampling_plan(docs, F.struct("doc_id", "source"), classifier, recipe)
    return plan.select("row.*", "n_tokens", "posteriors", "rate", "copies")


def _with_sampling_plan(
    docs: DataFrame, row: Column, classifier: DomainClassifier, recipe: MixtureSettings
) -> DataFrame:
    members = store(
        docs.select(
            row.alias("row"),
            "source",
            uniform_hash("mixing", F.lit(recipe.seed), "doc_id", "text").alias("draw"),
            classifier.classify(text_or_empty()).alias("classified"),
        ).select("row", "source", "draw", "classified.*")
    )
    index_sources = (
        _index_weighted_sources
        if recipe.source_exponent is None
        else _index_tempered_sources
    )
    members, source_weights = index_sources(members, recipe)
    memberships = store(members.select("source_number", "posteriors", "n_tokens"))
    rate = _fit_sampling_rate(memberships, classifier.domains, source_weights, recipe)
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("int")
    return members.withColumn("rate", rate).withColumn("copies", copies.cast("int"))


def _index_weighted_sources(
    members: DataFrame, recipe: MixtureSettings
) -> tuple[DataFrame, list[float]]:
    """Add ``source_number``: a 1-based index into the returned weights, or 0 if unweighted."""
    source_names = large_literal(list(recipe.source_weights), "array<string>")
    source_idx = F.coalesce(
        F.array_position(source_names, F.col("source")), F.lit(0)
    ).cast("int")
    return members.withColumn("source_number", source_idx), list(
        recipe.source_weights.values()
    )


def _index_tempered_sources(
    members: DataFrame, recipe: MixtureSettings
) -> tuple[DataFrame, list[float]]:
    """Like :func:`_index_weighted_sources`, with an index per large source and per size class."""
    sizes = (
        members.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("size"))
    )
    sizes = store(sizes.filter("size > 0"))
    is_large = F.col("size") >= recipe.own_target_share * (
        sizes.agg(F.sum("size")).first()[0] or 0
    )
    size_class = F.floor(F.log(SIZE_CLASS_RATIO, "size"))
    source_groups = sizes.withColumn(
        "group", F.xxhash64(size_class, F.when(is_large, F.col("source")))
    )
    weight = F.sum(F.pow("size", recipe.source_exponent))
    weights = dict(sorted(source_groups.groupBy("group").agg(weight).collect()))
    source_idx = F.array_position(
        large_literal(list(weights), "array<long>"), F.col("group")
    ).cast("int")
    source_lookup = source_groups.select("source", source_idx.alias("source_number"))
    indexed = join_lookup_tables(members, {"source": source_lookup}, "left").fillna(
        {"source_number": 0}
    )
    return indexed, list(weights.values())


def _fit_sampling_rate(
    members: DataFrame,
    domains: tuple[str, ...],
    source_weights: list[float],
    recipe: MixtureSettings,
) -> Column:
    def compute_expected_tokens(rate: Column) -> GroupValues:
        source_rows = (
            members.select(
                "source_number", "posteriors", (rate * F.col("n_tokens")).alias("mass")
            )
            .groupBy("source_number")
            .agg(
                F.sum("mass"),
                *(F.sum(F.col("mass") * _posterior(name)) for name in domains)
            )
            .collect()
        )
        source_totals = Counter({row[0]: row[1] for row in source_rows})
        domain_totals = [
            sum(row[2 + i] for row in source_rows) for i in range(len(domains))
        ]
        return domain_totals, [source_totals[i] for i in range(1 + len(source_weights))]

    input_totals = compute_expected_tokens(F.lit(1.0))
    weights = (
        [recipe.domain_weights.get(name) for name in domains],
        [None, *source_weights],
    )
    targets = [
        _compute_token_targets(w, counts, recipe.budget)
        for w, counts in zip(weights, input_totals)
    ]
    # Curvature is at most 1 per group type with targets, so this step size always reduces the loss.
    is_weighted = (bool(recipe.domain_weights), bool(source_weights))
    step_sizes = [
        2 / (1 + sum(is_weighted)) * has_targets for has_targets in is_weighted
    ]
    steps = []
    while len(steps) < recipe.max_steps:
        totals = compute_expected_tokens(_rate_after_steps(steps, domains, recipe))
        step = [
            [
                round(step_size * (current - target) / max(n_input, 1), 9)
                for current, target, n_input in zip(*groups)
            ]
            for step_size, *groups in zip(step_sizes, totals, targets, input_totals)
        ]
        if (
            max(abs(delta) for deltas in step for delta in deltas)
            < recipe.tolerance * recipe.budget
        ):
            break
        steps.append(step)
    return _rate_after_steps(steps, domains, recipe)


def _compute_token_targets(
    weights: list[float | None], token_counts: list[float], budget: float
) -> list[float]:
    """Redistribute the weighted groups' tokens by weight, then scale all groups by the budget."""
    weighted_idx = {
        i
        for i, weight in enumerate(weights)
        if weight is not None and token_counts[i] >= 1
    }
    per_weight = sum(token_counts[i] for i in weighted_idx) / (
        sum(weights[i] for i in weighted_idx) or 1
    )
    return [
        budget * (weights[i] * per_weight if i in weighted_idx else count)
        for i, count in enumerate(token_counts)
    ]


def _rate_after_steps(
    steps: list[GroupValues], domains: tuple[str, ...], recipe: MixtureSettings
) -> Column:
    def apply_step(rate: Column, step: Column) -> Column:
        domain_deltas = (
            step[0][i] * _posterior(name) for i, name in enumerate(domains)
        )
        updated_rate = rate - sum(domain_deltas, step[1][F.col("source_number")])
        return F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(recipe.max_rate))
        )

    initial_rate = F.lit(float(min(recipe.budget, recipe.max_rate)))
    return F.aggregate(
        large_literal(steps, "array<array<array<double>>>"), initial_rate, apply_step
    )


def _posterior(domain: str) -> Column:
    return F.col("posteriors")[domain]
