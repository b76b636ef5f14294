"""End-to-end study job: explore, prepare, train, compare, tune and recommend."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.explore import build_exploration_report
from matinee.jobs.prepare import prepare
from matinee.jobs.train import train_hybrid
from matinee.operators.als import AlsSettings
from matinee.operators.frames import unpivot_to_report, union_all
from matinee.recommenders.base import DEFAULT_TOP_N
from matinee.recommenders.hybrid import ALS_WEIGHT
from matinee.recommenders.tuning import (
    SWEEP_ITERATIONS,
    compare_recommenders,
    sweep_ranks,
    sweep_weights,
)
from matinee.runtime import materialize_and_clean_up, scratch_scope
from matinee.sources.tables import write_table

# The key column of each experiment table, and the score column of each recommendation table.
_EXPERIMENTS = {
    "rating_errors": "predictor",
    "comparison": "recommender",
    "rank_sweep": "factor_rank",
    "weight_sweep": "als_weight",
}
_LIST_SCORE_COLUMNS = {
    "recommendations": "hybrid_score",
    "similar_movies": "content_score",
}


def run_study(
    spark: SparkSession,
    rating_files: str,
    catalog_files: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    als_weight: float = ALS_WEIGHT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write every step's table and the model; return ``study_report`` with all their metrics.

    The comparison and the weight sweep share one candidate pool, built from the training set only.
    The final recommendations use each user's full rating history.
    """
    with scratch_scope(spark):
        data = prepare(spark, rating_files, catalog_files, output)
    train, test = data.split.train, data.split.test
    model = train_hybrid(data, output, settings, als_weight)
    eval_model = model.with_history(train)
    sweep_settings = replace(settings, iterations=SWEEP_ITERATIONS)
    tables = _write_sequentially(
        spark,
        output,
        exploration_report=lambda: build_exploration_report(data.ratings, data.catalog),
        rating_errors=lambda: eval_model.rating_errors(test),
        rank_sweep=lambda: sweep_ranks(data.split, settings=sweep_settings),
    )
    with scratch_scope(spark):
        pool = materialize_and_clean_up(spark, lambda: eval_model.candidate_pool(n))
        tables |= _write_sequentially(
            spark,
            output,
            comparison=lambda: compare_recommenders(pool, als_weight, test, train, n),
            weight_sweep=lambda: sweep_weights(pool, test, train, k=n),
        )
    tables |= _write_sequentially(
        spark,
        output,
        recommendations=lambda: model.recommend(n),
        similar_movies=lambda: model.similar_movies(n),
    )
    sections = [
        tables["exploration_report"],
        unpivot_to_report("summary", data.summary),
        *(
            unpivot_to_report(name, tables[name], key_col)
            for name, key_col in _EXPERIMENTS.items()
        ),
        *(
            unpivot_to_report(name, _reach(tables[name], score_col))
            for name, score_col in _LIST_SCORE_COLUMNS.items()
        ),
    ]
    return write_table(union_all(sections), output, "study_report")


def _write_sequentially(
    spark: SparkSession, output: str, **steps: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Write each step's table, freeing its scratch space before the next step starts."""
    tables = {}
    for name, step in steps.items():
        with scratch_scope(spark):
            tables[name] = write_table(step(), output, name)
    return tables


def _reach(recs: DataFrame, score_col: str) -> DataFrame:
    return recs.agg(
        F.count_if(F.col("rec_rank") == 1).alias("n_lists"),
        F.count_distinct("movie_id").alias("n_listed_movies"),
        F.avg(score_col).alias(f"mean_{score_col}"),
    )
