"""Hyperparameter sweeps for the rank, regularisation, iteration count and blend weight."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import LIKE_THRESHOLD, USER_MOVIE_KEY
from matinee.functions.vectors import dot, squared_norm
from matinee.operators.als import AlsSettings, Penalties, Solution, ALSTrainer, training
from matinee.operators.blend import blend, hybrid_score
from matinee.operators.frames import create_literal_table, union_all
from matinee.operators.metrics import compare_ranking_metrics, relevant_pairs
from matinee.operators.preparation import Split
from matinee.operators.ranking import top_within
from matinee.operators.skew import (
    repartition_by_key,
    join_lookup_tables,
    ensure_parallelism,
)
from matinee.recommenders.base import DEFAULT_TOP_N
from matinee.runtime import run_concurrently, materialize, parallelism, scratch_scope

RANKS = (5, 10, 15, 20, 30)
PENALTIES = (0.01, 0.05, 0.1, 0.2, 0.5)
ALS_WEIGHTS = (0.1, 0.2, 0.4, 0.6, 0.8, 0.9)
SWEEP_ITERATIONS = 10
SWEEP_SETTINGS = AlsSettings(iterations=SWEEP_ITERATIONS)


class _Yardstick(NamedTuple):
    """Evaluation data, computed once and shared by all models in an experiment.

    ``test`` holds the deduplicated test rows, with their occurrence counts in ``copies``.
    """

    test: DataFrame
    squared_ratings: Column

    @classmethod
    def of(cls, split: Split) -> "_Yardstick":
        deduped = split.test.groupBy(*USER_MOVIE_KEY, "rating").agg(
            F.count("*").alias("copies")
        )
        sum_of_squares = split.train.selectExpr("sum(double(rating) * rating)").first()[
            0
        ]
        return cls(materialize(deduped), F.lit(sum_of_squares).cast("double"))


def sweep_ranks(
    split: Split, ranks: Sequence[int] = RANKS, settings: AlsSettings = SWEEP_SETTINGS
) -> DataFrame:
    """Compute train and test RMSE per rank. The models are independent but share rating blocks."""
    errors = _evaluate_model_grid(
        split, settings, ranks, settings.regularisation, factor_rank=ranks
    )
    return errors.withColumn("factor_rank", F.col("factor_rank").cast("int"))


def sweep_penalties(
    split: Split,
    penalties: Sequence[float] = PENALTIES,
    settings: AlsSettings = SWEEP_SETTINGS,
) -> DataFrame:
    """Compute train and test RMSE per regularisation value. The models share rating blocks."""
    ranks = [settings.rank] * len(penalties)
    return _evaluate_model_grid(split, settings, ranks, penalties, reg_param=penalties)


def training_curve(split: Split, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Compute the regularised training loss and test RMSE after each iteration of one run."""
    with training(split.train, [settings.rank], settings.regularisation) as trainer:
        initial_factors = trainer.random_start(settings.seed)
        eval_data, reports, offset = _Yardstick.of(split), [], 0
        for solutions in trainer.each_iteration(initial_factors, settings.iterations):
            with scratch_scope(split.rows.sparkSession):
                reports.append(
                    _materialize_report(
                        _evaluate_iterations(eval_data, settings, solutions, offset)
                    )
                )
            offset += len(solutions)
    return union_all(reports)


def sweep_weights(
    pool: DataFrame,
    test: DataFrame,
    eval_users: DataFrame | None = None,
    weights: Sequence[float] = ALS_WEIGHTS,
    k: int = DEFAULT_TOP_N,
    liked_from: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Compute ranking metrics for each blend weight from a single candidate pool."""
    pool = materialize(pool.select(*USER_MOVIE_KEY, "als_scaled", "content_scaled"))
    pool = repartition_by_key(pool, pool.count() * len(weights), "user_id")
    per_weight = pool.withColumn("als_weight", F.explode(F.lit(list(weights))))
    recs = blend(per_weight, F.col("als_weight"), k, per=["user_id", "als_weight"])
    relevant = relevant_pairs(test, liked_from)
    return compare_ranking_metrics(recs, "als_weight", weights, relevant, k, eval_users)


def compare_recommenders(
    pool: DataFrame,
    als_weight: float,
    test: DataFrame,
    eval_users: DataFrame | None = None,
    k: int = DEFAULT_TOP_N,
    liked_from: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Compute ranking metrics for each model and their blend from a single candidate pool."""
    scores = {
        "als": F.col("als_raw"),
        "content": F.col("content_raw"),
        "hybrid": hybrid_score(als_weight),
    }
    score_structs = (
        F.struct(F.lit(name).alias("recommender"), score.alias("score"))
        for name, score in scores.items()
    )
    scored = pool.select(
        "user_id", "movie_id", F.inline(F.array(*score_structs))
    ).dropna()
    order = [F.desc("score"), "movie_id"]
    top_k = top_within(scored, ["user_id", "recommender"], order, k, "rec_rank")
    # Materialising the top-k rows frees the pool's shuffle files before the hits are looked up.
    recs = materialize(top_k.select(*USER_MOVIE_KEY, "recommender"))
    relevant = relevant_pairs(test, liked_from)
    return compare_ranking_metrics(
        recs, "recommender", list(scores), relevant, k, eval_users
    )


def _evaluate_model_grid(
    split: Split,
    settings: AlsSettings,
    ranks: Sequence[int],
    penalties: Penalties,
    **labels: Sequence[float],
) -> DataFrame:
    eval_data, reports, offset = _Yardstick.of(split), [], 0
    with training(split.train, ranks, penalties) as trainer:
        for batch in trainer.in_turns():
            batch_labels = {
                name: values[offset : offset + len(batch.ranks)]
                for name, values in labels.items()
            }
            with scratch_scope(split.rows.sparkSession):
                reports.append(
                    _materialize_report(
                        _evaluate_model_batch(
                            eval_data, settings, batch, **batch_labels
                        )
                    )
                )
            offset += len(batch.ranks)
    return union_all(reports)


def _evaluate_model_batch(
    eval_data: _Yardstick,
    settings: AlsSettings,
    trainer: ALSTrainer,
    **labels: Sequence[float],
) -> DataFrame:
    ranks = trainer.ranks
    solution = trainer.iterate(trainer.random_start(settings.seed), settings.iterations)
    starts = accumulate(ranks, initial=1)
    padded = (
        F.concat(
            F.slice("features", start, rank),
            F.array_repeat(F.lit(0.0), max(ranks) - rank),
        )
        for start, rank in zip(starts, ranks)
    )
    per_model = F.array(*padded)
    users, movies = (
        factors.select("id", per_model.alias("models"))
        for factors in (solution.users, solution.movies)
    )
    squared_error = F.greatest(eval_data.squared_ratings - F.sum("col"), F.lit(0.0))
    train_errors = (
        solution.movies.select("n_ratings", F.posexplode("explained"))
        .groupBy(F.col("pos").alias("model"))
        .agg(F.sqrt(squared_error / F.sum("n_ratings")).alias("train_rmse"))
    )
    return (
        _test_errors(eval_data.test, users, movies, max(ranks), **labels)
        .join(train_errors, "model", "left")
        .select(*labels, "n_scored", "train_rmse", "test_rmse")
    )


def _evaluate_iterations(
    eval_data: _Yardstick, settings: AlsSettings, solutions: list[Solution], offset: int
) -> DataFrame:
    users, movies = run_concurrently(
        eval_data.test.sparkSession,
        lambda: _combine_states_by_entity([solution.users for solution in solutions]),
        lambda: _combine_states_by_entity([solution.movies for solution in solutions]),
    )
    states = union_all([movies, users.drop("explained")]).select(
        "n_ratings", "explained", F.posexplode("models").alias("model", "features")
    )
    penalty = settings.regularisation * F.col("n_ratings") * squared_norm("features")
    loss = (
        eval_data.squared_ratings - F.sum(F.get("explained", "model")) + F.sum(penalty)
    )
    losses = states.groupBy("model").agg(loss.alias("loss"))
    iterations = range(offset + 1, offset + len(solutions) + 1)
    return (
        _test_errors(eval_data.test, users, movies, settings.rank, iteration=iterations)
        .join(losses, "model", "left")
        .select(F.col("iteration").cast("int"), "loss", "n_scored", "test_rmse")
        .fillna({"loss": 0})
    )


def _materialize_report(report: DataFrame) -> DataFrame:
    """Eagerly collect a report (one row per model) so that the models' tables can be deleted."""
    return report.sparkSession.createDataFrame(
        materialize(report).toArrow(), report.schema
    )


def _combine_states_by_entity(states: list[DataFrame]) -> DataFrame:
    """Return one materialised row per entity, with ``models`` and ``explained`` in state order."""
    if len(states) == 1:
        return states[0].selectExpr(
            "id", "n_ratings", "array(features) AS models", "explained"
        )
    indexed = union_all(
        state.withColumn("model", F.lit(i)) for i, state in enumerate(states)
    )
    ordered = F.sort_array(F.collect_list(F.struct("model", "features", "explained")))
    combined = (
        indexed.coalesce(parallelism(indexed.sparkSession))
        .groupBy("id", "n_ratings")
        .agg(
            ordered.features.alias("models"),
            F.flatten(ordered.explained).alias("explained"),
        )
    )
    return materialize(combined)


def _test_errors(
    test: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    rank: int,
    **labels: Sequence[float],
) -> DataFrame:
    """Compute test RMSE, returning one labelled row per ``model``.

    In ``users`` and ``movies``, ``models`` holds one factor vector of length ``rank`` per model.
    """
    factor_lookups = {
        "user_id": users.selectExpr("id AS user_id", "models AS tastes"),
        "movie_id": movies.selectExpr("id AS movie_id", "models AS appeals"),
    }
    rmse = F.expr("sqrt(sum(copies * pow(rating - prediction, 2)) / sum(copies))")
    errors = (
        join_lookup_tables(
            ensure_parallelism(test, *USER_MOVIE_KEY), factor_lookups, hashed=True
        )
        .select(
            "rating",
            "copies",
            "appeals",
            F.posexplode("tastes").alias("model", "taste"),
        )
        .withColumn("appeal", F.get("appeals", "model"))
        .withColumn("prediction", dot("taste", "appeal", rank))
        .groupBy("model")
        .agg(F.sum("copies").alias("n_scored"), rmse.alias("test_rmse"))
    )
    (label_values,) = labels.values()
    models = create_literal_table(
        test.sparkSession, model=range(len(label_values)), **labels
    )
    return models.join(errors, "model", "left").fillna({"n_scored": 0})
