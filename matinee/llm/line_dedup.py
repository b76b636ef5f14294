"""Line-level deduplication to remove boilerplate such as menus, banners and licence notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.expressions import WHITESPACE, document_key, let, text_or_empty
from matinee.llm.staging import store
from matinee.operators.skew import select_hot_keys, salted_join


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = False,
) -> DataFrame:
    """Remove common lines from ``text``, keeping every row of ``docs``.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least ``min_length`` characters that appears in at least ``min_documents``
    documents is removed from all of them. ``with_counts`` adds ``n_lines`` and ``n_dropped``,
    overwriting any existing columns with those names. Other columns are unchanged.

    A null text counts as one empty line and stays null. A text with all lines removed becomes
    empty. Rows with the same ``doc_id`` (including null) and ``text`` count as one document, but
    are not deduplicated.

    Only line digests and positions are aggregated and joined. Texts are shuffled at most once, for
    the join with their dropped line positions.
    """
    lines = store(_hash_lines(docs, min_length))
    common_lines = store(
        lines.groupBy("digest")
        .agg(
            F.count_distinct("document").alias("n_documents"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    dropped_positions = (
        salted_join(
            lines,
            common_lines.select("digest"),
            ["digest"],
            "inner",
            select_hot_keys(common_lines),
        )
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )

    text = F.col("row.text")
    cleaned_text = let(
        F.split(text, "\n"),
        lambda text_lines: _join_lines_excluding(text_lines, F.col("dropped")),
    )
    row = F.col("row").withField(
        "text", F.when(F.isnull("dropped"), text).otherwise(cleaned_text)
    )
    if with_counts:
        n_lines = F.coalesce(F.array_size(F.split(text, "\n")), F.lit(1))
        n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
        row = row.withField("n_lines", n_lines.cast("long"))
        row = row.withField("n_dropped", n_dropped.cast("long"))
    return (
        docs.select(document_key().alias("document"), F.struct("*").alias("row"))
        .join(dropped_positions, "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    is_ascii = F.octet_length(line) == F.length(line)
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        docs.select(document_key().alias("document"), text_or_empty().alias("text"))
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .select("document", "position", F.unhex(F.md5(lowercased)).alias("digest"))
    )


def _join_lines_excluding(lines: Column, positions: Column) -> Column:
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(
        F.transform(F.sort_array(kept_positions), lambda position: lines[position]),
        "\n",
    )
