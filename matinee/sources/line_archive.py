"""Restore raw files from an archive table that stores one row per line."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from matinee.sources.rating_files import NAMES_TABLE, PARTS_FOLDER

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LINES_PER_PART = 1_000_000


def restore_rating_lines(lines: DataFrame, folder: str) -> None:
    """Write the lines as text files, for jobs that do not need source file names or line order."""
    _build_line_writer(lines, _is_first_row_in_partition()).text(folder)


def restore_rating_files(lines: DataFrame, folder: str) -> None:
    """Write each archived file as a folder of parts, so large files are written in parallel."""
    partition_cols = {
        PARTS_FOLDER: F.sha2("file_name", 256),
        "part": F.expr(f"line_id div {_LINES_PER_PART}"),
    }
    keyed_lines = lines.withColumns(partition_cols)
    names = (
        lines.select("file_name")
        .distinct()
        .withColumn(PARTS_FOLDER, partition_cols[PARTS_FOLDER])
    )
    names.write.parquet(f"{folder}/{NAMES_TABLE}", mode="append")
    is_first_line = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_id")) == 1
    )
    _build_line_writer(keyed_lines, is_first_line, *partition_cols).mode("append").text(
        folder
    )


def restore_catalog_file(lines: DataFrame, folder: str) -> None:
    """Write the lines' raw bytes as numbered part files, ordered by ``line_id``."""
    _build_line_writer(lines.orderBy("line_id"), _is_first_row_in_partition()).text(
        folder
    )


def _is_first_row_in_partition() -> Column:
    return F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )


def _build_line_writer(
    lines: DataFrame, is_first_line: Column, *partition_cols: str
) -> DataFrameWriter:
    """Build a writer that doubles a file's leading byte order mark, since readers strip one."""
    line = F.col("raw_line").cast("string")
    extra_bom = F.when(
        F.col("opens_file") & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    text = F.concat(extra_bom.otherwise(""), line)
    output = lines.withColumn("opens_file", is_first_line).select(text, *partition_cols)
    return output.write.option("maxRecordsPerFile", 0).partitionBy(*partition_cols)
