"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from panelflow.llm import batches, bpe, packets, queries
from panelflow.sources.tables import create_literal_df
from tests.helpers import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs

TEXTS = st.text(max_size=30) | st.text("aer't 1.é漢\n\t\x1c\x85\xa0 ", max_size=60)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    return brute_force.tiktoken_encoding().encode_ordinary


@given(TEXTS)
def test_splitting_and_merging_match_tiktoken(vocabulary, ids_of, text):
    words = map(str.encode, regex.findall(vocabulary.pattern, text))
    assert [
        token_id for word in words for token_id in vocabulary.encode_word(word)
    ] == ids_of(text)


@pytest.mark.parametrize("block_bytes", [2**25, 40_000])
def test_edge_case_rows_round_trip(odd_docs, vocabulary, ids_of, block_bytes, two_hops):
    decoded_df = bpe.decode(bpe.encode(odd_docs, vocabulary, block_bytes), vocabulary)
    expected = [
        (doc_id, ids_of(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)


def test_encode_handles_empty_input_and_null_text(spark, no_docs, vocabulary):
    assert bpe.encode(no_docs, vocabulary).isEmpty()
    assert collect_sorted_rows(
        bpe.encode(make_docs(spark, [(1, None)]), vocabulary)
    ) == [(1, [])]


def test_rejects_lossy_vocabularies():
    ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="capturing groups"):
        bpe.Vocabulary(ranks, r"'(s|t)|\w+|\W")
    with pytest.raises(ValueError, match="share an id"):
        bpe.Vocabulary(ranks | {b"ab": 0})


def test_merges_respect_custom_split_pattern(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"t'": 256, b"'s": 257}
    custom_vocab = bpe.Vocabulary(ranks, r"'(?:s|t)|\w+|\W")
    decoded_df = bpe.decode(
        bpe.encode(make_docs(spark, [(1, "it's")]), custom_vocab), custom_vocab
    )
    assert collect_sorted_rows(decoded_df) == [(1, [*b"it", 257], b"it's")]


def test_bucket_encoding_avoids_per_word_python_lists(vocabulary, ids_of):
    words = [f" {10**9 + i}" for i in range(30_000)]
    buckets = packets.Buckets(1)
    zeros = np.zeros(len(words), np.int32)
    columns = {
        "home": zeros,
        "block": zeros,
        "slot": zeros,
        "word": pa.array(words, pa.binary()),
    }
    packet_batch = buckets.send(pa.record_batch(columns), zeros, 0)
    bucket = pa.record_batch(
        {"route": [0], "words": [packet_batch["packet"].to_pylist()]}
    )
    tracemalloc.start()
    try:
        (encoded_batch,) = bpe._encode_word_packets([bucket], vocabulary, buckets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert packets.unpack(encoded_batch["packet"])["ids"].to_pylist() == list(
        map(ids_of, words)
    )
    assert peak_bytes < 70 * len(words)


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(batches, "release_memory", lambda: events.append("released"))
    for batch in batches.with_memory_release(iter)(["first", "last"]):
        events.append(batch)
    assert events == ["released", "first", "last", "released"]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [
        ([vocabulary.ranks[b"\xff"]],),
        ([],),
        (None,),
        ([None],),
        ([-1],),
        ([10**6],),
    ]
    decoded_df = bpe.decode(
        create_literal_df(spark, rows, "ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_query_matches_tiktoken_and_reuses_exchange(
    spark, small_tables, sample_rows, ids_of
):
    digests_df = queries.bpe_digests(spark, small_tables)
    expected = []
    for doc_id, text in sample_rows:
        joined_ids = ",".join(map(str, ids_of(text)))
        expected.append(
            (doc_id, len(ids_of(text)), *map(brute_force.sha256, (joined_ids, text)))
        )
    assert collect_sorted_rows(digests_df) == sort_rows(expected)
    assert "ReusedExchange" in get_physical_plan(digests_df)
