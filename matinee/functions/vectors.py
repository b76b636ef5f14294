"""Vector arithmetic. Dense vectors are arrays; sparse ones are maps from term to weight."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: str, rank: int) -> Column:
    """The array holds exactly ``rank`` finite numbers."""
    is_finite = "x IS NOT NULL AND abs(x) < double('Infinity')"
    return F.expr(f"size({vector}) = {rank} AND forall({vector}, x -> {is_finite})")


def dot(left: str, right: str, rank: int) -> Column:
    """The dot product of two arrays, written out so that it stays in generated code."""
    return F.expr(
        _balanced_sum([f"{left}[{dim}] * {right}[{dim}]" for dim in range(rank)])
    )


def squared_norm(vector: str) -> Column:
    return F.expr(f"aggregate({vector}, 0D, (total, x) -> total + x * x)")


def normalize_array(vector: str) -> Column:
    """The array scaled to length 1. A zero vector stays zero."""
    return _with_squared_norm(vector, f"transform({vector}, x -> {_NORMALIZE_EXPR})")


def normalize_map(vector: str) -> Column:
    """The map scaled to length 1. A zero vector stays zero."""
    scaled = f"transform_values({vector}, (term, x) -> {_NORMALIZE_EXPR})"
    return _with_squared_norm(f"map_values({vector})", scaled)


def collect_map(term: str, weight: str) -> Column:
    """Aggregate one row per term into a map with its terms in order. Null terms are skipped."""
    entry = F.when(F.isnotnull(term), F.struct(term, weight))
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))


_NORMALIZE_EXPR = "IF(squares > 0, x / sqrt(squares), 0D)"


def _with_squared_norm(values: str, result: str) -> Column:
    """Binds the sum of squares once; a plain column would be inlined and redone per element."""
    return F.expr(
        f"aggregate({values}, 0D, (total, x) -> total + x * x, squares -> {result})"
    )


def _balanced_sum(terms: list[str]) -> str:
    """A sum whose expression tree stays shallow at any rank."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
