"""Collaborative, content-based and hybrid recommenders.

Each serves any number of users in one batch and returns DataFrames.
"""

from matinee.recommenders.base import NotFittedError
from matinee.recommenders.collaborative import CollaborativeRecommender, Factors
from matinee.recommenders.content import ContentRecommender
from matinee.recommenders.hybrid import HybridRecommender

__all__ = [
    "CollaborativeRecommender",
    "ContentRecommender",
    "Factors",
    "HybridRecommender",
    "NotFittedError",
]
