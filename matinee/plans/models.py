"""Recommender factory functions shared by multiple queries."""

from matinee.operators.als import AlsSettings
from matinee.operators.preparation import Split
from matinee.operators.search import SearchFactory, exact_search
from matinee.recommenders import (
    CollaborativeRecommender,
    ContentRecommender,
    HybridRecommender,
)
from matinee.sources.warehouse import SAVED_MODEL_RANK, Warehouse


def saved_model(
    data: Warehouse, search: SearchFactory = exact_search
) -> CollaborativeRecommender:
    """Load the production ALS model from the warehouse without retraining."""
    user_factors = data.table("saved_user_factors")
    movie_factors = data.table("saved_movie_factors")
    return CollaborativeRecommender(search=search).adopt(
        user_factors, movie_factors, SAVED_MODEL_RANK
    )


def content_model(
    data: Warehouse, search: SearchFactory = exact_search
) -> ContentRecommender:
    return ContentRecommender(search=search).fit(data.catalog())


def load_saved_hybrid(data: Warehouse) -> HybridRecommender:
    """Combine the production ALS model with a content model that uses the full rating history."""
    return HybridRecommender(saved_model(data), content_model(data), data.ratings())


def fit_hybrid_on_train(
    data: Warehouse, split: Split, settings: AlsSettings = AlsSettings()
) -> HybridRecommender:
    """Fit a new hybrid recommender on the training set only."""
    model = HybridRecommender(CollaborativeRecommender(settings))
    return model.fit(split.train, split.train, data.catalog())
