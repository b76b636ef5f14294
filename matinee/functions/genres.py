"""The genre vocabulary and conversion of genre flags to labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre labels, in the order of their flags in a catalog file.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
UNKNOWN_GENRE, *NAMED_GENRES = GENRES
GENRE_FLAG_COLUMNS = tuple(
    "g_" + label.lower().replace("'", "").replace("-", "_") for label in GENRES
)


def genre_labels(flag_conditions: Iterable[str]) -> Column:
    """Return the labels whose flag is set, given one SQL condition per genre in flag order."""
    literals = ("'" + label.replace("'", r"\'") + "'" for label in GENRES)
    label_exprs = (
        f"IF({cond}, {literal}, NULL)"
        for cond, literal in zip(flag_conditions, literals, strict=True)
    )
    return F.array_compact(F.expr(f"array({', '.join(label_exprs)})"))


def genre_string() -> Column:
    return F.array_join("genres", "|")


def known_genres() -> Column:
    """Return a movie's genres without the 'unknown' placeholder, which reports exclude."""
    return F.array_remove("genres", UNKNOWN_GENRE)
