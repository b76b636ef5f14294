"""Jobs that update a factor model: resume training, fold in new users or movies, or retrain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.scores import rmse
from matinee.jobs.ingest import ingest_ratings_and_catalog
from matinee.operators.als import AlsSettings
from matinee.operators.frames import combine_summaries
from matinee.operators.skew import join_lookup_tables
from matinee.recommenders import CollaborativeRecommender
from matinee.runtime import materialize
from matinee.sources.tables import write_table

RESUME_ITERATIONS = 10


def resume_training(
    model: CollaborativeRecommender,
    history: DataFrame,
    output: str,
    iterations: int = RESUME_ITERATIONS,
) -> DataFrame:
    """Resume training from a model's movie vectors and save ``factor_model``; return its vectors.

    When rerun with the same ``output``, an interrupted job resumes from its ``progress`` checkpoint.
    """
    model.resume(history, iterations, f"{output}/progress").save(
        f"{output}/factor_model"
    )
    return model.factors.stacked()


def fold_in_users(
    model: CollaborativeRecommender, new_ratings: DataFrame, output: str
) -> DataFrame:
    """Fold in new users and save the result as ``factor_model``; return the new vectors."""
    new_user_vectors = model.fold_in(new_ratings)
    model.save(f"{output}/factor_model")
    return new_user_vectors


def fold_in_movies(
    model: CollaborativeRecommender,
    rating_files: str,
    catalog_files: str,
    new_ratings: DataFrame,
    output: str,
) -> DataFrame:
    """Fold in a batch's new movies and save the result as ``factor_model``; return the new vectors.

    The vectors are fitted to the ratings in both ``rating_files`` and ``new_ratings``.
    """
    spark = new_ratings.sparkSession
    incoming, catalog = ingest_ratings_and_catalog(
        spark, rating_files, catalog_files, f"{output}/last_delivery"
    )
    lookups = {"movie_id": catalog.select("movie_id")}
    new_movie_vectors = model.fold_in_movies(
        join_lookup_tables(incoming.unionByName(new_ratings), lookups, "left_semi")
    )
    model.save(f"{output}/factor_model")
    return new_movie_vectors


def retrain_and_promote(
    model: CollaborativeRecommender,
    history: DataFrame,
    new_ratings: DataFrame,
    output: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Publish a retrained model as ``factor_model`` if its RMSE is lower, else publish ``model``.

    Both are evaluated on the ``new_ratings`` that both can score, which are held out of retraining.
    Writes and returns ``promotion_report``, including the published model's RMSE after reloading.
    """
    candidate = CollaborativeRecommender(settings).fit(history)
    scored = new_ratings
    for name, recommender in (("saved", model), ("candidate", candidate)):
        predictions = recommender.predict(scored, cold_start="keep").drop("coverage")
        scored = materialize(predictions.withColumnRenamed("prediction", name))
    scored_by_both = scored.dropna(subset=["saved", "candidate"])
    metrics = materialize(
        scored_by_both.agg(
            F.count("*").alias("n_compared"),
            rmse("saved").alias("saved_rmse"),
            rmse("candidate").alias("candidate_rmse"),
            (rmse("candidate") < rmse("saved")).eqNullSafe(True).alias("promoted"),
        )
    )

    model_path = f"{output}/factor_model"
    (candidate if metrics.first()["promoted"] else model).save(model_path)
    published = CollaborativeRecommender.load(history.sparkSession, model_path)
    coverage = scored.agg(
        F.count("*").alias("n_events"),
        F.count("saved").alias("n_saved_scored"),
        F.count("candidate").alias("n_candidate_scored"),
    )
    published_rmse = published.predict(scored_by_both).agg(
        rmse().alias("published_rmse")
    )
    return write_table(
        combine_summaries(coverage, metrics, published_rmse), output, "promotion_report"
    )
