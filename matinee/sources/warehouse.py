"""The input tables: a folder with one Parquet file or Parquet folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.genres import GENRE_FLAG_COLUMNS, genre_labels, genre_string
from matinee.functions.ratings import RATING_COLUMNS, is_valid
from matinee.runtime import new_folder
from matinee.sources.arrivals import file_stream_reader
from matinee.sources.line_archive import restore_catalog_file, restore_rating_lines

_RATING_FIELDS = "user_id bigint, movie_id bigint, rating float, rated_at bigint"

SCHEMAS = {
    "ratings": _RATING_FIELDS,
    "movies": (
        "movie_id bigint, title string, release_date string, video_release_date string, "
        "page_url string, " + ", ".join(f"{flag} int" for flag in GENRE_FLAG_COLUMNS)
    ),
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "movie_lines": "line_id bigint, raw_line binary",
    "rating_feed": f"event_id bigint, {_RATING_FIELDS}, received_at timestamp_ntz",
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, user_id bigint, "
        "movie_id bigint, top_n int, page_no int, page_size int"
    ),
    "saved_user_factors": "user_id bigint, features array<float>",
    "saved_movie_factors": "movie_id bigint, features array<float>",
}
SAVED_MODEL_RANK = 10


@dataclass(frozen=True)
class Warehouse:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up new files in its folder."""
        reader = file_stream_reader(self.spark, SCHEMAS[name])
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def ratings(self) -> DataFrame:
        """Return the valid rows of the rating history, without deduplication."""
        return self.table("ratings").filter(is_valid())

    def feed_events(self) -> DataFrame:
        """Return the valid feed events, deduplicated by ``event_id``."""
        return self.table("rating_feed").filter(is_valid()).dropDuplicates(["event_id"])

    def feed_ratings(self) -> DataFrame:
        return self.feed_events().select(*RATING_COLUMNS)

    def catalog(self) -> DataFrame:
        """Return the movies, with a genre label for each genre flag that equals 1."""
        genres = genre_labels(f"{flag} = 1" for flag in GENRE_FLAG_COLUMNS)
        return (
            self.table("movies")
            .select("movie_id", "title", "release_date", genres.alias("genres"))
            .withColumn("genre_string", genre_string())
        )

    def rating_files(self) -> str:
        """Restore the archived rating lines as text files, and return their folder."""
        folder = new_folder(self.spark, "rating-files")
        restore_rating_lines(self.table("rating_lines"), folder)
        return folder

    def catalog_files(self) -> str:
        """Restore the archived catalog file, and return its folder."""
        folder = new_folder(self.spark, "catalog-files")
        restore_catalog_file(self.table("movie_lines"), folder)
        return folder
