"""Round-trip tests for the entropy coder and token files."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelflow.llm import arrays, queries, rans
from panelflow.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from panelflow.llm.tokenization import BatchTokenizer
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS

TEXT_FRAGMENTS = [*"ab  \n\n.,'sé×漢1\t\xa0 ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(queries.resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500)
@given(TEXTS)
def test_batch_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    batched, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        arrays.to_list_array(*batched.encode(pa.array(texts))).to_pylist() == expected
    )


@settings(max_examples=30)
@given(st.integers(1, 3000), st.sampled_from([1, 2, 70_000]), st.integers(50, 2000))
def test_segments_decode_independently(size, alphabet_size, segment_size):
    symbols = np.random.default_rng(size).zipf(1.3, size) % alphabet_size
    coder = rans.Coder(rans.normalise(np.bincount(symbols)))
    decoded = [
        coder.decode(segment)
        for segment in reversed(coder.encode(symbols, segment_size))
    ]
    assert np.array_equal(np.concatenate(decoded[::-1]), symbols)


def test_encoded_size_is_near_entropy_and_corruption_is_detected():
    symbols = np.random.default_rng(1).zipf(1.2, 200_000) % 50_000
    counts = np.bincount(symbols)
    coder = rans.Coder(rans.normalise(counts))
    (segment,) = coder.encode(symbols, 2**18)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert entropy_bytes < len(segment.states + segment.words) < 1.02 * entropy_bytes

    # Simulate corruption with a bit flip, truncation and a bad checksum.
    flipped = bytearray(segment.words)
    flipped[1000] ^= 1
    for corruption in (
        {"words": bytes(flipped)},
        {"words": segment.words[:-4]},
        {"checksum": 0},
    ):
        with pytest.raises(ValueError, match="damaged"):
            coder.decode(segment._replace(**corruption))


def test_edge_case_rows_round_trip_in_id_order(
    spark, odd_docs, tokenizer_file, ids_of, tmp_path
):
    path = str(tmp_path)
    write_token_files(
        odd_docs, path, tokenizer_file, block_tokens=500, segment_tokens=20_000
    )
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in sort_rows(EDGE_CASE_ROWS)
    ]
    expected = sort_rows((doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS)
    assert sort_rows((row.doc_id, row.ids) for row in rows) == expected

    token_stream = [token_id for row in rows for token_id in row.ids]
    range_rows = collect_sorted_rows(read_token_range(spark, path, 15_000, 45_000))
    assert range_rows[0][0] == 15_000
    assert [token_id for _, ids in range_rows for token_id in ids] == token_stream[
        15_000:45_000
    ]

    shards = sorted(
        tmp_path.glob("blocks/*/*.parquet"), key=lambda file: int(file.parent.name[6:])
    )
    blocks = [
        block for file in shards for block in pq.ParquetFile(file).read().to_pylist()
    ]
    assert all(
        previous["stop"] == current["start"] for previous, current in pairwise(blocks)
    )


def test_empty_table_writes_empty_token_files(spark, no_docs, tokenizer_file, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_file)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_file_index_matches_sample_corpus(
    spark, small_tables, sample_rows, ids_of
):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sorted(sample_rows)
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert (
        collect_sorted_rows(queries.token_file_index(spark, small_tables)) == expected
    )
