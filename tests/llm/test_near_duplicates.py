"""Tests for the MinHash similarity join against a brute-force pairwise comparison."""

import pytest

from panelflow.llm import queries
from panelflow.llm.minhash import choose_banding
from panelflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_docs, words


@pytest.mark.parametrize(("threshold", "recall"), [(0.8, 0.999), (0.5, 0.9), (1, 0.99)])
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    banding = choose_banding(threshold, recall, 144)
    assert banding.recall(threshold) >= recall and banding.bands * banding.rows <= 144
    assert banding._replace(bands=banding.bands - 1).recall(threshold) < recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_clusters_and_link_counts_match_brute_force_for_any_block_size(
    spark, block_rows
):
    base_words = words("base", 100)
    long_doc_words = words("long", 200)
    variants = [
        base_words[:n] + ["changed"] + base_words[n + 1 :] for n in range(0, 100, 3)
    ]
    windows = [long_doc_words[start : start + 100] for start in range(0, 100, 10)]
    at_threshold = [words("edge", size) for size in (54, 44, 43)]
    texts = map(
        " ".join, [*variants, *variants[:5], *windows, *at_threshold, ["Hi!"], ["hi"]]
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    docs_df = make_docs(spark, rows, CONFLICTING_COLUMNS)
    config = SimilarityConfig(block_rows=block_rows)
    expected = sort_rows(brute_force.cluster_by_jaccard(rows))
    assert collect_sorted_rows(jaccard_classes(docs_df, config)) == expected
    deduped_df = drop_near_duplicates(docs_df, config)
    assert {row.doc_id for row in deduped_df.collect()} == {
        cluster_id for _, cluster_id, _ in expected
    }


def test_retains_exactly_one_row_per_cluster(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    dropped_indices = (6, 8, 10, 14, 16)
    assert deduped_df.columns == odd_docs.columns
    expected = sort_rows(
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped_indices
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
    assert drop_near_duplicates(no_docs).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables, sample_rows):
    expected = sort_rows(brute_force.cluster_by_jaccard(sample_rows))
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, small_tables))
        == expected
    )
