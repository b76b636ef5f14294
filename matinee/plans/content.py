"""Content model queries: tokens, vectors, user profiles, similar movies and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ratings import USER_MOVIE_KEY, is_valid
from matinee.operators import tfidf
from matinee.operators.search import approximate_search
from matinee.plans.models import content_model
from matinee.recommenders.content import ContentRecommender, similar_by_keywords
from matinee.runtime import new_folder
from matinee.sources.catalog_files import accepted_movies, read_catalog_files
from matinee.sources.tables import write_table
from matinee.sources.warehouse import Warehouse


def movie_feature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature text and tokens derived from each movie's genres and title."""
    tokenized = tfidf.with_tokens(Warehouse(spark, data_dir).catalog())
    return tokenized.selectExpr(
        "movie_id", "feature_text", "tokens", "size(tokens) AS n_tokens"
    )


def content_bucket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDF and distinct token count for each of the 512 hash buckets."""
    return tfidf.bucket_collisions(Warehouse(spark, data_dir).catalog())


def movie_content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each movie's L2-normalized TF-IDF vector to a table and return its bucket weights."""
    catalog = Warehouse(spark, data_dir).catalog()
    vectors = tfidf.BucketWeights.fit(catalog).vectorise(catalog)
    index = write_table(vectors, new_folder(spark, "content"), "movie_vectors")
    return tfidf.explode_buckets(index, "movie_id")


def content_index_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the content index, then vectorize the incoming catalog with its weights."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = new_folder(spark, "content-model")
    content_model(warehouse).save(model_dir)
    weights = ContentRecommender.load(spark, model_dir).weights
    return tfidf.explode_buckets(
        weights.vectorise(_read_incoming_movies(warehouse)), "movie_id"
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each catalog movie by content similarity."""
    return content_model(Warehouse(spark, data_dir)).similar_movies()


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbors of each movie.

    Only a few blocks for the movie's highest-weighted terms are searched.
    """
    model = content_model(Warehouse(spark, data_dir), approximate_search)
    return model.similar_movies(titles=False)


def new_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 existing movies most similar to each new (cold-start) movie."""
    warehouse = Warehouse(spark, data_dir)
    new_movies = _read_incoming_movies(warehouse).join(
        warehouse.catalog(), "movie_id", "left_anti"
    )
    return content_model(warehouse).neighbours_of(new_movies)


def user_content_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile: the normalized, rating-weighted mean of liked movie vectors."""
    warehouse = Warehouse(spark, data_dir)
    profiles = content_model(warehouse).profiles(warehouse.ratings())
    return tfidf.explode_buckets(profiles, "user_id").filter(F.col("weight") > 0)


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 unrated movies most similar to each user's profile."""
    warehouse = Warehouse(spark, data_dir)
    return content_model(warehouse).recommend(warehouse.ratings())


def approx_content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 unrated movies per user without scoring the full catalog."""
    warehouse = Warehouse(spark, data_dir)
    return content_model(warehouse, approximate_search).recommend(
        warehouse.ratings(), titles=False
    )


def content_recommendations_given_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content-based recommendations for users in the rating feed.

    Movies rated in the feed are excluded as already seen, but do not update user profiles.
    """
    warehouse = Warehouse(spark, data_dir)
    ratings = warehouse.ratings()
    feed_pairs = (
        warehouse.table("rating_feed").filter(is_valid()).select(*USER_MOVIE_KEY)
    )
    seen = ratings.select(*USER_MOVIE_KEY).union(feed_pairs)
    return content_model(warehouse).recommend(ratings, users=feed_pairs, seen=seen)


def movie_keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF weights for each movie's genres and title words, without hash collisions."""
    return tfidf.keyword_weights(Warehouse(spark, data_dir).catalog())


def similar_movies_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10 neighbors per movie by TF-IDF similarity of genres and title words."""
    return similar_by_keywords(Warehouse(spark, data_dir).catalog())


def _read_incoming_movies(warehouse: Warehouse) -> DataFrame:
    return accepted_movies(
        read_catalog_files(warehouse.spark, warehouse.catalog_files())
    )
