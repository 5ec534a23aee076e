"""Tests for column-wise suffix sorting and exact substring deduplication against brute force."""

import io
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelflow.llm import arrays, bwt, queries
from panelflow.llm.exact_substrings import remove_repeated_bytes
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_docs, make_text

STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=12).map(bytes)


@given(st.lists(STRINGS, min_size=1, max_size=8))
def test_index_matches_naive_suffix_sort(strings):
    data, offsets = arrays.flatten_bytes(pa.array(strings))
    index = bwt.build_index(data, offsets, io.BytesIO())
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    bwt_bytes, lcp, suffix_array = (column[len(strings) :].tolist() for column in index)
    ordered_suffixes = [suffixes[start] for start in suffix_array]
    assert ordered_suffixes == sorted(suffixes) and len(set(suffix_array)) == len(data)
    pairs = zip([b"", *ordered_suffixes], ordered_suffixes, strict=False)
    assert lcp == [len(os.path.commonprefix(pair)) for pair in pairs]
    assert bwt_bytes == [data[start - 1] for start in suffix_array]


@pytest.mark.parametrize("hot_count", [4096, 2])
def test_matches_brute_force_with_and_without_hot_minimizers(spark, hot_count):
    substring = "".join(random.Random(1).choices("abcdefgh", k=50))
    boilerplate = "a line that is in many of the texts here"
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{substring}>"),
        (21, substring),
        (22, f"({substring[:49]}) ({substring[1:]})"),
        (23, f"é{substring}{substring}é{substring}"),
        (24, substring[:25]),
        (25, substring[25:]),
        (26, "z" * 70),
        *(
            (30 + n, f"{make_text(n % 5, 9)} {boilerplate} {make_text(n % 7, 9)}")
            for n in range(30)
        ),
    ]
    deduped_df = remove_repeated_bytes(
        make_docs(spark, rows, CONFLICTING_COLUMNS), hot_count=hot_count
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "spans", "kept") == sort_rows(
        brute_force.remove_duplicate_substrings(rows)
    )


def test_matches_brute_force_for_short_windows_on_two_letter_alphabet(spark, two_hops):
    rng = random.Random(2)
    rows = [
        (n // 2, "".join(rng.choices("ab", [4, 1], k=rng.randrange(150))))
        for n in range(80)
    ]
    deduped_df = remove_repeated_bytes(make_docs(spark, rows), length=20, hot_count=30)
    assert collect_sorted_rows(deduped_df, "doc_id", "spans", "kept") == sort_rows(
        brute_force.remove_duplicate_substrings(rows, 20)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_bytes(no_docs).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables, sample_rows):
    expected = []
    for doc_id, spans, retained in brute_force.remove_duplicate_substrings(sample_rows):
        num_removed = sum(stop - start for start, stop in spans)
        digest = brute_force.sha256(retained)
        expected.append(
            (doc_id, len(retained) + num_removed, num_removed, len(spans), digest)
        )
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, small_tables)
    ) == sort_rows(expected)
