"""Shared helpers for parsing delimited text files.

Files are read as lines and split here, because Spark's CSV reader skips blank lines and pads short
ones, whereas every line has to end up either in a table or in quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_SCHEMA = "raw_line string"
QUARANTINE_COLUMNS = ("file_name", "raw_line", "reason")


def matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strict_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long. Return null on overflow or other text."""
    return F.when(matches(text, "[+-]?[0-9]+"), text.try_cast("long"))


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so the optimiser cannot inline and recompute it in downstream filters."""
    return F.explode(F.array(expr))


def is_accepted() -> Column:
    return F.col("reason").isNull()


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its source file and first failed validation."""
    return parsed.filter(~is_accepted()).select(*QUARANTINE_COLUMNS)
