"""Rating analytics and movie recommendation on Spark."""

from matinee.operators.als import AlsSettings
from matinee.operators.preparation import Split, center_ratings, split_by_time
from matinee.operators.search import approximate_search, exact_search
from matinee.recommenders import (
    CollaborativeRecommender,
    ContentRecommender,
    HybridRecommender,
    NotFittedError,
)
from matinee.runtime import scratch_scope
from matinee.sources.tables import KeyedTable, Table
from matinee.sources.warehouse import Warehouse

__all__ = [
    "AlsSettings",
    "CollaborativeRecommender",
    "ContentRecommender",
    "HybridRecommender",
    "KeyedTable",
    "NotFittedError",
    "Split",
    "Table",
    "Warehouse",
    "approximate_search",
    "center_ratings",
    "exact_search",
    "scratch_scope",
    "split_by_time",
]
