"""Encoding, token files and packing, against the tokenizer applied to whole texts."""

import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from matinee.llm.encoder import CachingEncoder
from matinee.llm.hilbert import hilbert_index
from matinee.llm.packing import assemble_sequences, pack_documents
from matinee.llm.queries import packed_pieces, token_file_index
from matinee.llm.token_files import FileLayout, read_token_files, write_token_files
from matinee.llm.tokenizing import Vocabulary
from matinee.runtime import session_settings
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, prose, read_rows
from tests.support import assert_same_rows, rows_of

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t.,'aZsé1- \u0085 　 \x1ćΣ你😀", "  ", "'ll", "<|endoftext|>"]
FRAGMENTS += [*"Üßÿ×÷\r\x7f", ".\n", "\n\n", " the"]


def make_reference_encoder(file_name, end_id):
    tokenizer = Tokenizer.from_str(Vocabulary.load(file_name, end_id).definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        end_id
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("file_name", [BYTE_BPE, WORD_BPE])
def test_encoding_word_by_word_equals_encoding_whole_texts(file_name):
    encoder = CachingEncoder(Vocabulary.load(file_name, 7).definition)
    plain = make_reference_encoder(file_name, 7)
    assert encoder.by_words

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
        assert [one.tolist() for one in np.split(ids, offsets[1:-1])] == list(
            map(plain, texts)
        )

    check()


def test_a_tokenizer_that_looks_across_words_gets_whole_texts():
    tokenizer = Tokenizer.from_str(Vocabulary.load(BYTE_BPE, 0).definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["Well, yes."]), 0)
    assert ids.tolist() == tokenizer.encode("Well, yes.").ids + [0]


def test_a_word_added_to_the_vocabulary_keeps_its_id():
    tokenizer = Tokenizer.from_str(Vocabulary.load(BYTE_BPE, 0).definition)
    tokenizer.add_tokens(["zork"])
    texts = ["a zork", "", "unzorked"]
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(texts), 0)
    assert ids.tolist() == [
        i for text in texts for i in [*tokenizer.encode(text).ids, 0]
    ]


@pytest.mark.parametrize("name, value", [("REMEMBERED_PIECES", 100), ("hash", len)])
def test_a_full_memory_or_colliding_hashes_change_no_id(monkeypatch, name, value):
    monkeypatch.setattr(f"matinee.llm.encoder.{name}", value, raising=False)
    encoder = CachingEncoder(Vocabulary.load(WORD_BPE, 1).definition)
    plain = make_reference_encoder(WORD_BPE, 1)
    for text in map(prose, [1, 2, 3, 4, 1, 4]):
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == plain(text)


def test_the_file_index_describes_the_stream_of_ids(spark, corpus_dir):
    encode = make_reference_encoder(WORD_BPE, 1)
    expected = []
    start = 0
    for row in sorted(read_rows(corpus_dir), key=lambda row: row["doc_id"]):
        ids = encode(row["text"])
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    found = rows_of(token_file_index(spark, corpus_dir))
    assert sorted(tuple(row.values()) for row in found) == expected


@pytest.mark.parametrize(
    "dictionary, encoding", [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")]
)
def test_token_files_round_trip_in_their_layout(
    spark, as_if_large, output, dictionary, encoding
):
    docs = EDGE_CASE_DOCUMENTS + [(i, prose(i, 300)) for i in range(200)]
    layout = FileLayout(dictionary, row_group_bytes=16_384, page_documents=8)
    write_token_files(
        make_documents_df(spark, docs), Vocabulary.load(WORD_BPE, 1), output, layout
    )

    stored = read_token_files(spark, output)
    encode = make_reference_encoder(WORD_BPE, 1)
    rows = rows_of(stored.orderBy("start"))
    assert Counter((row["doc_id"], *row["tokens"]) for row in rows) == Counter(
        (doc_id, *encode(text)) for doc_id, text in docs
    )
    assert [row["start"] for row in rows] == [
        0,
        *np.cumsum([r["n_tokens"] for r in rows[:-1]]),
    ]
    ids = [row["doc_id"] for row in rows]
    assert ids == [None, None, *sorted(ids[2:])]

    files = [pq.read_metadata(path) for path in Path(output).glob("*.parquet")]
    groups = [file.row_group(i) for file in files for i in range(file.num_row_groups)]
    assert len(groups) > len(files) > 1
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index for g in groups
    )
    assert any(encoding in group.column(4).encodings for group in groups)
    lookup = stored.filter("doc_id = 7").select("start", "n_tokens")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "tokens:array" not in plan


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_hilbert_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_cover_every_document_and_fill_every_sequence(spark, corpus_dir):
    encode = make_reference_encoder(BYTE_BPE, 0)
    ids = {row["doc_id"]: encode(row["text"]) for row in read_rows(corpus_dir)}
    pieces = rows_of(packed_pieces(spark, corpus_dir).orderBy("sequence_id", "offset"))
    placed, taken = 0, defaultdict(int)
    for piece in pieces:
        whole, start, length = ids[piece["doc_id"]], piece["start"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(placed, 1024)
        assert 0 < length <= 1024 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (taken[piece["doc_id"]], len(whole))
        assert piece["ids_crc32"] == checksum(whole[start : start + length])
        placed += length
        taken[piece["doc_id"]] += length
    assert taken == {doc_id: len(whole) for doc_id, whole in ids.items()}
    assert [p["curve_key"] for p in pieces] == sorted(p["curve_key"] for p in pieces)


def test_sequences_of_odd_rows_round_trip_however_they_are_partitioned(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    vocabulary = Vocabulary.load(BYTE_BPE, 70_000)
    pieces = pack_documents(docs, vocabulary, 100)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_same_rows(pack_documents(docs.repartition(5), vocabulary, 100), pieces)
    sequences = rows_of(
        assemble_sequences(pieces, 100, pad_id=9).orderBy("sequence_id")
    )
    stream = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4")
    *found, padding = np.split(stream, np.flatnonzero(stream == 70_000) + 1)
    encode = make_reference_encoder(BYTE_BPE, 70_000)
    assert sorted(one.tolist() for one in found) == sorted(
        encode(t) for _, t in EDGE_CASE_DOCUMENTS
    )
    assert padding.tolist() == [9] * (100 - sequences[-1]["n_tokens"])


def test_documents_on_one_topic_become_neighbours(spark):
    topics = [prose(topic, 40).split() for topic in range(6)]
    random = np.random.default_rng(0)
    docs = [(i, " ".join(random.choice(topics[i % 6], 300))) for i in range(120)]
    pieces = pack_documents(
        make_documents_df(spark, docs), Vocabulary.load(BYTE_BPE, 0)
    )
    order = rows_of(pieces.filter("start = 0").orderBy("sequence_id", "offset"))
    assert np.mean(np.diff([row["doc_id"] % 6 for row in order]) == 0) > 0.8
