"""Read pipe-delimited, unquoted ISO-8859-1 catalog files with 24 columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.genres import GENRE_FLAG_COLUMNS, genre_labels, genre_string
from matinee.sources.lines import (
    LINE_SCHEMA,
    prevent_inlining,
    is_accepted,
    parse_strict_long,
)

ENCODING = "ISO-8859-1"
SEPARATOR = r"\|"
FIELDS = (
    "movie_id",
    "title",
    "release_date",
    "video_release_date",
    "page_url",
    *GENRE_FLAG_COLUMNS,
)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` and parse them with :func:`parse_catalog_lines`.

    The text source preserves each line's raw bytes, so they can be decoded after reading.
    ``line_order`` sorts by file path and then by position within the file.
    """
    lines = spark.read.schema(LINE_SCHEMA).text(path, recursiveFileLookup=True)
    line_order = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return parse_catalog_lines(
        lines.select(
            "_metadata.file_name",
            F.decode(F.col("raw_line").cast("binary"), ENCODING).alias("raw_line"),
            line_order.alias("line_order"),
        )
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into movie columns, adding a rejection ``reason`` for invalid lines."""
    genre_predicates = (
        f"get(fields, {FIELDS.index(flag)}) = '1'" for flag in GENRE_FLAG_COLUMNS
    )
    movie_cols = {
        "movie_id": parse_strict_long(F.get("fields", FIELDS.index("movie_id"))),
        "title": F.nullif(F.get("fields", FIELDS.index("title")), F.lit("")),
        "release_date": F.nullif(
            F.get("fields", FIELDS.index("release_date")), F.lit("")
        ),
        "genres": genre_labels(genre_predicates),
    }
    reason = (
        F.when(F.col("raw_line") == "", "blank_line")
        .when(F.size("fields") != len(FIELDS), "wrong_field_count")
        .when(F.isnull("movie_id"), "bad_movie_id")
    )
    return (
        lines.withColumn("fields", prevent_inlining(F.split("raw_line", SEPARATOR)))
        .withColumns(movie_cols)
        .withColumn("reason", reason)
        .drop("fields")
    )


def accepted_movies(parsed: DataFrame) -> DataFrame:
    """Return valid movies deduplicated by ``movie_id``, keeping the last line for each id."""
    attributes = F.struct("title", "release_date", "genres")
    return (
        parsed.filter(is_accepted())
        .groupBy("movie_id")
        .agg(F.max_by(attributes, "line_order").alias("last"))
        .select("movie_id", "last.*")
        .withColumn("genre_string", genre_string())
    )
