"""Text feature extraction from movie genres and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to strip from a lowercased title.
_TITLE_STRIP_PATTERN = "[^a-z0-9 ]"


def clean_title() -> Column:
    return F.regexp_replace(F.lower("title"), _TITLE_STRIP_PATTERN, "")


def feature_text() -> Column:
    """Concatenate the genre string and cleaned title with a space, skipping a null title."""
    return F.concat_ws(" ", "genre_string", clean_title())


def tokenize(text: Column) -> Column:
    """Split like MLlib's ``Tokenizer``: empty tokens are kept, except trailing ones.

    A genre combination such as ``action|sci-fi`` contains no spaces, so it stays one token.
    """
    trimmed = F.rtrim(F.lower(text))
    only_spaces = (trimmed == "") & (text != "")
    return F.when(only_spaces, F.array()).otherwise(F.split(trimmed, " "))


def extract_keywords() -> Column:
    """Return individual genre labels and non-empty title words in lowercase, keeping duplicates."""
    title_words = F.array_remove(F.split(F.coalesce(clean_title(), F.lit("")), " "), "")
    return F.concat(F.transform("genres", lambda label: F.lower(label)), title_words)
