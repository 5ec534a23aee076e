"""Tests for language identification on held-out and edge-case texts."""

import pytest
from pyspark.sql.functions import avg, col, when

from panelflow.llm import queries
from panelflow.llm.language import fit_languages, identify_language
from panelflow.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_numbered_docs

ENGLISH = (
    "the weather was pleasant and everybody walked through their gardens yesterday"
)
GERMAN = "das Wetter war angenehm und alle spazierten gestern durch ihre schönen Gärten"


def fit(spark, rows):
    return fit_languages(
        create_literal_df(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(3, GERMAN, None), (4, None, "fr"), (5, "?", "es")]
    return fit(
        spark,
        [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (None, GERMAN, "de"), *invalid_rows],
    )


def test_selects_best_compressing_language_and_rejects_low_margin(spark, model):
    texts = [
        ENGLISH[12:],
        GERMAN.upper(),
        "1 " * 100_000 + GERMAN,
        "漢字",
        "12 + 3",
        "",
        None,
    ]
    rows = (
        identify_language(make_numbered_docs(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.best_language for row in rows] == [
        "en",
        "de",
        "de",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [row.language for row in rows] == [
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [round(row.confidence, 2) for row in rows] == [1, 1, 1, 0.5, 0, 0, 0]


def test_handles_edge_case_rows_and_empty_input(spark, model, odd_docs, no_docs):
    assert list(model.dictionaries) == ["de", "en"]
    rows = identify_language(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert identify_language(no_docs, model).isEmpty()
    assert set(
        collect_sorted_rows(identify_language(odd_docs, fit(spark, [])), "language")
    ) == {("und",)}


def test_held_out_accuracy(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = queries.document_languages(spark, medium_tables).filter("held_out")
    correct = (col("lang") == col("lang_pred")).cast("int")
    accepted_correct = when(~col("rejected"), correct)
    accuracy, accepted_accuracy = (
        held_out_df.join(labels_df, "doc_id")
        .agg(avg(correct), avg(accepted_correct))
        .first()
    )
    assert accuracy >= 0.98 and accepted_accuracy >= 0.995
