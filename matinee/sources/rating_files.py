"""Read headerless, tab-delimited, unquoted files of user, movie, rating and epoch seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.filesystem import glob_paths
from matinee.functions.ratings import RATING_COLUMNS
from matinee.operators.skew import join_lookup_tables
from matinee.sources.arrivals import file_stream_reader
from matinee.sources.lines import (
    LINE_SCHEMA,
    prevent_inlining,
    is_accepted,
    matches,
    parse_strict_long,
)

SEPARATOR = "\t"
FIELD_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "float",
    "rated_at": "bigint",
}

# A file too large for one writer arrives as a folder of parts, parts_of=<SHA-256 of its name>. A
# Parquet lookup table beside those folders, written before them, maps each digest to its file name.
PARTS_FOLDER = "parts_of"
NAMES_TABLE = "_delivery/file_names"

_DECIMAL = r"[0-9]+(\.[0-9]+)?"
# Validate the range on the raw string, since 5.00000001 would round to 5.0 as a float.
_VALID_RATING_PATTERN = r"0*([1-4](\.[0-9]+)?|5(\.0+)?)"


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` and parse them with :func:`parse_rating_lines`."""
    lines = spark.read.schema(LINE_SCHEMA).text(path, recursiveFileLookup=True)
    return parse_rating_lines(with_original_file_names(_with_origin(lines), path))


def stream_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving in ``folder``, parsed as in :func:`read_rating_files`.

    Name mappings arrive with the files, so apply :func:`with_original_file_names` per micro-batch.
    """
    lines = file_stream_reader(spark, LINE_SCHEMA).text(
        folder, recursiveFileLookup=True
    )
    return parse_rating_lines(_with_origin(lines))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into four typed columns, adding a rejection ``reason`` if invalid."""
    raw_cols = {name: F.get("fields", index) for index, name in enumerate(FIELD_TYPES)}
    typed_cols = {
        name: (
            parse_strict_long(raw_cols[name])
            if dtype == "bigint"
            else raw_cols[name].try_cast(dtype)
        )
        for name, dtype in FIELD_TYPES.items()
    }
    reason = (
        F.when(F.col("raw_line") == "", "blank_line")
        .when(F.size("fields") != len(FIELD_TYPES), "wrong_field_count")
        .when(F.isnull("user_id"), "bad_user_id")
        .when(F.isnull("movie_id"), "bad_movie_id")
        .when(~matches(raw_cols["rating"], _DECIMAL), "bad_rating")
        .when(~matches(raw_cols["rating"], _VALID_RATING_PATTERN), "rating_off_scale")
        .when(F.isnull("rated_at"), "bad_rated_at")
    )
    return (
        lines.withColumn("fields", prevent_inlining(F.split("raw_line", SEPARATOR)))
        .withColumns(typed_cols)
        .withColumn("reason", prevent_inlining(reason))
        .drop("fields")
    )


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_accepted()).select(*RATING_COLUMNS)


def with_original_file_names(lines: DataFrame, folder: str) -> DataFrame:
    """Restore the original ``file_name`` for lines that were delivered in part files."""
    spark = lines.sparkSession
    if table_paths := glob_paths(spark, f"{folder}/{NAMES_TABLE}"):
        mappings = spark.read.schema(
            f"file_name string, {PARTS_FOLDER} string"
        ).parquet(*table_paths)
        name_lookup = mappings.distinct().withColumnRenamed("file_name", "whole_file")
        joined = join_lookup_tables(lines, {PARTS_FOLDER: name_lookup}, "left")
        lines = joined.withColumn("file_name", F.coalesce("whole_file", "file_name"))
    return lines.drop(PARTS_FOLDER, "whole_file")


def _with_origin(lines: DataFrame) -> DataFrame:
    digest = F.regexp_extract(
        "_metadata.file_path", f"/{PARTS_FOLDER}=([0-9a-f]{{64}})/", 1
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.withColumns({"file_name": file_name, PARTS_FOLDER: digest})
