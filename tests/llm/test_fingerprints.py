"""Tests for multiset hash properties: equality, incremental updates and similarity."""

import pytest
from pyspark.sql.functions import col

from panelflow.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update,
)
from panelflow.sources.tables import create_literal_df
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_docs, make_text

LINES = [make_text(seed, 30) for seed in range(40)]


def paragraphs(text):
    return tuple(sorted(filter(None, (text or "").split("\n"))))


def test_fingerprints_match_iff_paragraph_multisets_match(spark, no_docs):
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a b",
        "A\nb",
        "x\n" * 5000 + "y",
        "y" + "\nx" * 5000,
    ]
    docs_df = make_docs(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts)], CONFLICTING_COLUMNS
    )
    rows = fingerprint_documents(docs_df).collect()
    pairs = {(paragraphs(row.text), row.fingerprint) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})
    assert dict(pairs)[()] == bytes(1024)
    assert fingerprint_documents(no_docs).isEmpty()


def test_incremental_update_matches_recomputed_fingerprint(spark):
    changes = [
        ("a\nb\nb", "c", "b", "c\nb\na"),
        ("a", None, "a", ""),
        (None, "a\nb", None, "b\na"),
        ("a", "absent", "absent", "a"),
    ]
    df = create_literal_df(
        spark, changes, "old string, inserted string, deleted string, new string"
    )
    *update_args, expected = (fingerprint(col(name)) for name in df.columns)
    assert df.select(update(*update_args) == expected).collect() == [(True,)] * len(
        changes
    )


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        ("\n".join(LINES[:20]), "\n".join(LINES[n : n + 20])) for n in (0, 5, 10, 20)
    ]
    df = create_literal_df(
        spark, [*pairs, (None, ""), (None, "a")], "one string, other string"
    )
    rows = df.select(
        fingerprint_similarity(fingerprint(df.one), fingerprint(df.other))
    ).collect()
    assert [value for (value,) in rows] == pytest.approx(
        [1, 0.75, 0.5, 0, 1, 0], abs=0.15
    )
    assert rows[0][0] == 1
