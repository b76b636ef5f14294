"""Training jobs that produce saved models, metrics and recommendations from raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.jobs.ingest import ingest_ratings_and_catalog, ingest_ratings
from matinee.jobs.prepare import PreparedData, prepare
from matinee.operators.als import AlsSettings
from matinee.operators.blend import collaborative_top_n
from matinee.operators.frames import union_all
from matinee.operators.preparation import split_by_time
from matinee.recommenders import (
    CollaborativeRecommender,
    ContentRecommender,
    HybridRecommender,
)
from matinee.recommenders.base import DEFAULT_TOP_N
from matinee.recommenders.hybrid import ALS_WEIGHT
from matinee.runtime import materialize
from matinee.sources.tables import write_table, write_tables


def run_collaborative(
    spark: SparkSession,
    rating_files: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Train ALS; write ``factor_model``, ``recommendations`` and the returned ``metrics``."""
    split = split_by_time(ingest_ratings(spark, rating_files, output)).stored()
    model = CollaborativeRecommender(settings).fit(split.train)
    model.save(f"{output}/factor_model")
    recs = write_table(model.recommend(n), output, "recommendations")
    return write_table(model.evaluate(split.test, n, lists=recs), output, "metrics")


def run_content(
    spark: SparkSession,
    rating_files: str,
    catalog_files: str,
    output: str,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Index the catalog; write ``content_model``, ``similar_movies`` and ``recommendations``.

    Returns the union of both tables, with a ``kind`` column identifying each row's source.
    """
    ratings, catalog = ingest_ratings_and_catalog(
        spark, rating_files, catalog_files, output
    )
    model = ContentRecommender().fit(catalog)
    model.save(f"{output}/content_model")
    similar_movies, user_recs = write_tables(
        output,
        similar_movies=model.similar_movies(n),
        recommendations=model.recommend(ratings, n),
    )
    recs_by_kind = {
        "similar": similar_movies.withColumnRenamed("seed_movie_id", "subject_id"),
        "for_user": user_recs.withColumnRenamed("user_id", "subject_id"),
    }
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in recs_by_kind.items()
    )


def run_hybrid(
    spark: SparkSession,
    rating_files: str,
    catalog_files: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    als_weight: float = ALS_WEIGHT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Prepare data and train both models; write ``model``, ``metrics`` and ``recommendations``."""
    data = prepare(spark, rating_files, catalog_files, output)
    model = train_hybrid(data, output, settings, als_weight)
    pool = materialize(model.candidate_pool(n))
    metrics = model.collaborative.evaluate(
        data.split.test, n, lists=collaborative_top_n(pool, n)
    )
    recs, _ = write_tables(
        output, recommendations=model.lists_from(pool, n), metrics=metrics
    )
    return recs


def train_hybrid(
    data: PreparedData, output: str, settings: AlsSettings, als_weight: float
) -> HybridRecommender:
    """Fit factors on the training set, build user profiles from all ratings, and save ``model``."""
    model = HybridRecommender(CollaborativeRecommender(settings), als_weight=als_weight)
    model.fit(data.split.train, data.ratings, data.catalog)
    model.save(f"{output}/model")
    return model
