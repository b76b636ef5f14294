import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_table

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a folder of the sample tables, with edge-case documents appended under new IDs."""
    folder = tmp_path_factory.mktemp("corpus")
    tables = {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in TABLES}
    edge_cases = make_documents_table(list(enumerate(EDGE_CASE_TEXTS, 10**6))).cast(
        tables["documents"].schema
    )
    tables["documents"] = pa.concat_tables([tables["documents"], edge_cases])
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
