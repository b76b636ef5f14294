"""Inference, evaluation and updates for the saved production ALS model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs import update
from matinee.operators import metrics
from matinee.operators.blend import with_titles
from matinee.operators.preparation import split_by_time
from matinee.operators.search import approximate_search
from matinee.plans.models import saved_model
from matinee.recommenders.base import DEFAULT_TOP_N
from matinee.runtime import run_concurrently, materialize, new_folder
from matinee.sources.tables import write_table
from matinee.sources.warehouse import Warehouse


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the saved model's prediction, or the reason it cannot be scored."""
    warehouse = Warehouse(spark, data_dir)
    return saved_model(warehouse).predict(warehouse.ratings(), cold_start="keep")


def saved_model_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 10 recommendations for each user in the saved model to a table."""
    recommendations = saved_model(Warehouse(spark, data_dir)).recommend()
    return write_table(
        recommendations, new_folder(spark, "saved-model"), "recommendations"
    )


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10 movies, searching only the best candidate blocks."""
    return saved_model(Warehouse(spark, data_dir), approximate_search).recommend()


def saved_model_unseen_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 catalog movies, excluding those they have already rated."""
    warehouse = Warehouse(spark, data_dir)
    recommendations = (
        saved_model(warehouse)
        .limited_to(warehouse.catalog())
        .recommend(seen=warehouse.ratings())
    )
    return with_titles(recommendations, warehouse.catalog())


def factor_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbors by cosine similarity of their latent factors."""
    return saved_model(Warehouse(spark, data_dir)).similar_movies()


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE, precision@10, recall@10 and F1@10 on the test set."""
    warehouse = Warehouse(spark, data_dir)
    return saved_model(warehouse).evaluate(
        materialize(split_by_time(warehouse.ratings()).test)
    )


def saved_model_user_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user ranking metrics to show where the saved model performs poorly."""
    warehouse = Warehouse(spark, data_dir)
    relevant = materialize(
        metrics.relevant_pairs(split_by_time(warehouse.ratings()).test)
    )
    return metrics.per_user_ranking_metrics(
        saved_model(warehouse).recommend(users=relevant), relevant, DEFAULT_TOP_N
    )


def als_resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model for 10 resumable iterations, warm-started from the saved movie factors."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "resumed")
    factors = update.resume_training(
        saved_model(warehouse), warehouse.ratings(), output_dir
    )
    return _explode_dimensions(factors).select("side", "entity_id", "dim", "factor")


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed's new users into the saved model without retraining; return their factors."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "fold-in")
    new_user_factors = update.fold_in_users(
        saved_model(warehouse), warehouse.feed_ratings(), output_dir
    )
    return _explode_dimensions(new_user_factors).select(
        "user_id", "dim", "n_ratings", "factor"
    )


def als_fold_in_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold new movies into the saved model using their initial ratings; return their factors."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "fold-in")
    files = run_concurrently(spark, warehouse.rating_files, warehouse.catalog_files)
    new_movie_factors = update.fold_in_movies(
        saved_model(warehouse), *files, warehouse.feed_ratings(), output_dir
    )
    return _explode_dimensions(new_movie_factors).select(
        "movie_id", "dim", "n_ratings", "factor"
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a retrained model against the saved one on the feed and promote the better one."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark, "promotion")
    history = warehouse.ratings()
    events = warehouse.feed_ratings()
    return update.retrain_and_promote(
        saved_model(warehouse), history, events, output_dir
    )


def _explode_dimensions(vectors: DataFrame) -> DataFrame:
    components = vectors.select("*", F.posexplode("features").alias("index", "factor"))
    return components.withColumn("dim", F.col("index") + 1)
