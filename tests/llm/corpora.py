"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
FUNCTION_WORDS = "the of and to in".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document position digest dropped spans fingerprint root place part start tokens rate "
    "copies group_size marked vector leaf a.b"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if i % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "\n\nÉCOLE école İstanbul ΟΔΟΣ 你好 😀 é \x00 nul \x85 　end\r\n",
    "<|endoftext|> it's 1,234.50... #$% a.b,c  ,d .e\n \n  x",
    "x" * 3000,
    "again " * 120,
    prose(1, 30_000),
]
EDGE_CASE_DOCUMENTS: list[Document] = [
    *((1000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    (None, prose(2)),
    (None, None),
    (-(2**63), prose(3)),
    (2**63 - 1, prose(3)),
    (2000, prose(4)),
    (2000, prose(4)),
    (2000, prose(5)),
]


def make_documents_table(rows: list[Document]) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.array(
                [["en", "de", None][i % 3] for i in range(len(rows))], pa.string()
            ),
            "source": pa.array(
                [["web", None][i % 2] for i in range(len(rows))], pa.string()
            ),
            "n_chars": pa.array(
                [len(text) if text else None for _, text in rows], pa.int64()
            ),
        }
    )


def make_documents_df(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(spark.createDataFrame(make_documents_table(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_kept(rows: list[dict]) -> None:
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table().to_pylist()
