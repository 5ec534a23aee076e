"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import pyarrow.parquet as pq
import pytest

from panelflow.llm import queries, queries_sql
from panelflow.llm.decontamination import find_contamination
from panelflow.sources.tables import create_literal_df
from tests.helpers import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    make_docs,
    make_text,
    words,
)

QUESTION = words("question", 25)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:20])),
    (9, "Two words"),
    (3, "A"),
    (4, "la " * 12),
    (5, "..."),
    (6, None),
    (None, SHARED_TEXT[-120:]),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"{make_text(3, 61)} {', '.join(QUESTION[3:16]).title()}! two-WORDS"),
    (21, " ".join(QUESTION[:9])),
    (22, " ".join(QUESTION[9:18])),
    (23, " ".join(QUESTION[:4] + ["other"] + QUESTION[5:10])),
]


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("table_bytes", [2**20, 1000])
def test_finds_all_matches_in_single_or_multiple_passes(spark, table_bytes):
    docs_df = make_docs(spark, ROWS, CONFLICTING_COLUMNS).coalesce(1)
    benchmark_df = make_benchmark(spark, BENCHMARK_ITEMS)
    result_df = find_contamination(docs_df, benchmark_df, table_bytes=table_bytes)
    expected = [
        (doc_id, *brute_force.contamination(text, BENCHMARK_ITEMS), "own")
        for doc_id, text in ROWS
    ]
    columns = ("doc_id", "n_words", "hit_words", "item_ids", "hits")
    assert collect_sorted_rows(result_df, *columns) == sort_rows(expected)


def test_empty_inputs_produce_no_matches(spark, odd_docs, no_docs):
    result_df = find_contamination(odd_docs, make_benchmark(spark, []))
    assert collect_sorted_rows(result_df, "contaminated") == [(False,)] * len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, make_benchmark(spark, BENCHMARK_ITEMS)).isEmpty()


def test_plan_evaluates_udf_once_without_shuffle(spark, odd_docs):
    plan = get_physical_plan(
        find_contamination(odd_docs, make_benchmark(spark, BENCHMARK_ITEMS)).filter(
            "contaminated"
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_query_matches_brute_force_and_sql_on_sample_corpus(
    spark, small_tables, sample_rows
):
    benchmark_rows = pq.read_table(f"{small_tables}/benchmark.parquet").to_pylist()
    items = [(item["item_id"], item["text"]) for item in benchmark_rows]
    expected = []
    for doc_id, text in sample_rows:
        num_words, hits, item_ids = brute_force.contamination(text, items)
        digest = brute_force.sha256(",".join(item_ids))
        expected.append(
            (doc_id, num_words, len(hits), len(item_ids), digest, bool(hits))
        )
    overlap_df = queries.benchmark_overlap(spark, small_tables)
    assert collect_sorted_rows(overlap_df) == sort_rows(expected)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, small_tables)
    assert any(row[-1] for row in expected)
