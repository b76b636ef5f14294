import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm.queries import shard_manifest
from matinee.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    locate_shard,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
    read_rows,
)
from tests.support import assert_same_rows, rows_of

N_KEYS = 100_000


def compute_shard_assignments(spark, *layouts):
    columns = [
        locate_shard(F.col("id"), layout)["shard"].alias(str(i))
        for i, layout in enumerate(layouts)
    ]
    return [
        column.to_numpy()
        for column in spark.range(N_KEYS).select(*columns).toArrow().columns
    ]


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard(spark):
    shard_counts = [1, 2, *range(39, 47)]
    assignments = dict(
        zip(
            shard_counts,
            compute_shard_assignments(spark, *map(even_layout, shard_counts)),
        )
    )
    for n_shards, shards in assignments.items():
        assert np.bincount(shards) == pytest.approx(
            [N_KEYS / n_shards] * n_shards, rel=0.1
        )
        if n_shards + 1 in assignments:
            resharded = assignments[n_shards + 1]
            assert set(resharded[resharded != shards]) == {n_shards}


def test_increasing_shard_weight_moves_keys_only_into_its_subtrees(spark):
    layout = even_layout(40)
    reweighted_layout = [
        replace(leaf, weight=4.0) if leaf.shard == 12 else leaf for leaf in layout
    ]
    before, after = compute_shard_assignments(spark, layout, reweighted_layout)
    weights = np.array([leaf.weight for leaf in reweighted_layout])
    assert np.bincount(after) == pytest.approx(
        N_KEYS * weights / weights.sum(), rel=0.1
    )
    moved = before != after
    assert set(after[moved] // 10) == {1}
    assert set(after[moved & (before // 10 == 1)] // 5) == {2}
    assert set(after[moved & (before // 5 == 2)]) == {12}


@pytest.mark.parametrize(
    "layout",
    [[], [Shard(0, 0, 0, vacant=True)], [Shard(0, 0, 0, 0.0)], [Shard(0, 0, 0)] * 2],
)
def test_invalid_layout_raises_value_error(spark, layout):
    with pytest.raises(ValueError):
        locate_shard(F.col("id"), layout)


def test_manifest_describes_every_document(spark, corpus_dir):
    manifest = rows_of(shard_manifest(spark, corpus_dir))
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_rows(corpus_dir)
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert all(
        row["shard"] < 40 and row["grown_shard"] in (row["shard"], 40)
        for row in manifest
    )
    assert_contiguous_positions(manifest)


def test_assigns_and_writes_shards_with_edge_cases_and_hot_key(
    spark, as_if_large, output
):
    docs = EDGE_CASE_DOCUMENTS + [(5, "copy")] * 60 + [(i, "other") for i in range(100)]
    assigned_df = assign_shards(
        make_documents_df(spark, docs).withColumn("slot", F.lit("old")), even_layout(7)
    )
    rows = rows_of(assigned_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(docs)
    assert_contiguous_positions(rows)
    assert_extra_columns_kept(rows)
    write_shards(make_documents_df(spark, docs), even_layout(7), output)
    columns = ["doc_id", "text", "region", "rack", "shard"]
    assert_same_rows(
        spark.read.parquet(output).select(columns), assigned_df.select(columns)
    )
