"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Identical rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def uniform_hash(salt: str, *values: Column | str) -> Column:
    """Hash ``values`` to a deterministic uniform value in [0, 1), independent for each ``salt``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *values), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal column by passing it to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
