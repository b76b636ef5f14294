from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from matinee.llm.components import connected_components
from matinee.llm.covering import CoveringCode, find_hamming_edges
from matinee.llm.queries import simhash_components
from matinee.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from matinee.runtime import session_settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_kept,
    make_documents_df,
    prose,
    read_rows,
)
from tests.support import rows_of

NEAR_DUPLICATES = [(i, f"{prose(9, 900)} {'edit' * (i % 15)}") for i in range(45)]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def brute_force_simhash_components(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    components = group_by_hamming_distance({fp for _, fp in doc_fingerprints})
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def generate_random_walk_fingerprints(n_walks, n_steps):
    """Generate unique fingerprints from random walks that flip up to five bits per step."""
    rng = np.random.default_rng(3)
    fingerprints = []
    for fp in rng.integers(2**64, size=n_walks, dtype=np.uint64).tolist():
        bit_width = rng.choice([23, 46, 64])
        for _ in range(n_steps):
            for bit in rng.integers(bit_width, size=rng.integers(1, 6)).tolist():
                fp ^= 1 << bit
            fingerprints.append(fp)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_simhash_components_match_brute_force(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir)]
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_simhash_components(docs)
    ]
    actual = [
        tuple(row.values()) for row in rows_of(simhash_components(spark, corpus_dir))
    ]
    assert sorted(actual) == sorted(expected)
    assert any(doc_id != component_id for doc_id, _, component_id in actual)


def test_duplicate_groups_match_brute_force_with_edge_cases_and_skew(
    spark, as_if_large
):
    docs = (
        EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES + [(500 + i, prose(8)) for i in range(40)]
    )
    groups = rows_of(find_near_duplicate_groups(make_documents_df(spark, docs)))
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in groups
    ]
    assert Counter(actual) == Counter(brute_force_simhash_components(docs))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    deduplicated = rows_of(drop_near_duplicates(make_documents_df(spark, docs)))
    expected = {
        (doc_id, fp)
        for doc_id, fp, component_id in brute_force_simhash_components(docs)
        if doc_id == component_id
    }
    actual = [(row["doc_id"], reference_simhash(row["text"])) for row in deduplicated]
    assert Counter(actual) == Counter(expected)
    assert_extra_columns_kept(deduplicated)


@pytest.mark.parametrize("blocks", [1, 2])
def test_each_fingerprint_has_one_home_bucket_probed_by_all_neighbours(blocks):
    code = CoveringCode(blocks)
    fingerprints = generate_random_walk_fingerprints(10, 20)
    row_indices, buckets, is_home = code.visits(fingerprints, code.radius + 3)
    assert row_indices[is_home].tolist() == list(range(len(fingerprints)))
    probes = set(zip(row_indices.tolist(), buckets.tolist()))
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert all(
        (i, buckets[is_home][j]) in probes for i, j in np.argwhere(distances <= 3)
    )


@pytest.mark.parametrize(
    "distance, limits",
    [
        (4, {}),
        (1, {"shortCodeRows": 0}),
        (3, {"anchorVisitors": 25, "anchorResidents": 2}),
    ],
    ids=["plain", "long code", "crowded anchors"],
)
def test_hamming_edges_produce_same_components_as_brute_force(spark, distance, limits):
    fingerprints = generate_random_walk_fingerprints(15, 20).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with session_settings(
        spark, {f"spark.matinee.llm.{k}": v for k, v in limits.items()}
    ):
        edges = [
            tuple(row.values())
            for row in rows_of(find_hamming_edges(fingerprints_df, distance))
        ]
    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(fingerprints, distance)


def test_connected_components_on_long_chain_and_star_graph(spark, as_if_large):
    chain = np.random.default_rng(0).permutation(150).tolist()
    pairs = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 400) if leaf != 300),
    ]
    edges = pa.table({"child": list(map(max, pairs)), "parent": list(map(min, pairs))})
    components = rows_of(connected_components(spark.createDataFrame(edges)))
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in range(201, 400)
    ]
    assert sorted(tuple(row.values()) for row in components) == expected
