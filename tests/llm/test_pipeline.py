"""Tests for the corpus pipeline on injected cases. The texts and the insult are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from panelflow.llm.documents import stored
from panelflow.sources.tables import create_literal_df
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    replace_every_nth_word,
    make_docs,
    make_labels,
    make_text,
)

PASSAGE = make_text("passage", 60)
QUESTION = make_text("question", 15)
CLEAN_DOCS = {100 + i: make_text(f"clean {i}", 40) for i in range(40)}
TOXIC_DOCS = {200 + i: f"{make_text(f'toxic {i}', 40)} dimwit" for i in range(10)}
INJECTED_DOCS = {
    300: f"dimwit {make_text('copied', 200)}",
    301: make_text("copied", 200),
    302: make_text("copied", 200),
    303: replace_every_nth_word(make_text("copied", 200), every=90),
    304: f"{make_text('one', 80)}\n{PASSAGE}",
    305: f"{PASSAGE}\n{make_text('other', 80)}",
    306: f"{make_text('leak', 80)} {QUESTION}",
}
EXPECTED_RETAINED_DOCS = {
    301: INJECTED_DOCS[301],
    304: INJECTED_DOCS[304],
    305: make_text("other", 80),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_docs(
        spark,
        [*EDGE_CASE_ROWS, *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()],
        CONFLICTING_COLUMNS,
    )
    input_dfs = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("bigint")),
        "labels": make_labels(
            spark, "toxic", ((n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS)
        ),
        "benchmark": create_literal_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in input_dfs.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def survivors():
    unchanged_rows = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (6, 8, 10, 11, 14, 16)
    ]
    return [
        *unchanged_rows,
        (8, dict(EDGE_CASE_ROWS)[8].removesuffix(SHARED_TEXT)),
        *(CLEAN_DOCS | EXPECTED_RETAINED_DOCS).items(),
    ]


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, tables, survivors
):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining_ids = set(TOXIC_DOCS | INJECTED_DOCS)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tables))
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
        assert docs_df.dtypes == input_dtypes
    assert dropped_by_stage == [{*TOXIC_DOCS, 300}, {302, 303}, set(), {306}]
    extra_values = ["own"] * len(CONFLICTING_COLUMNS)
    expected = (
        (doc_id, text, *extra_values, None if text is None else len(text))
        for doc_id, text in survivors
    )
    assert collect_sorted_rows(docs_df) == sort_rows(expected)


def test_full_pipeline_tokenizes_retained_documents(spark, tables, survivors):
    encode = brute_force.tiktoken_encoding().encode_ordinary
    expected = (
        (doc_id, encode(text or ""), len(encode(text or "")))
        for doc_id, text in survivors
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, tables)) == sort_rows(
        expected
    )


def test_every_stage_handles_empty_input(spark, tables, no_docs):
    assert all(
        stage(spark, no_docs, tables).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
