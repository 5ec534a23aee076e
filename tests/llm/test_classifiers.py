"""Tests for the quality and toxicity classifiers. All insults and sentences are synthetic."""

import zlib

import numpy as np
import pytest

from panelflow.llm import queries, training
from panelflow.llm.quality import fit_quality, score_quality, text_statistics
from panelflow.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_labels, make_numbered_docs, make_text

CLASSIFIERS = {
    "quality": (fit_quality, score_quality, "quality_score"),
    "toxic": (fit_toxicity, score_toxicity, "toxicity_score"),
}


def get_toxicity_scores(spark, model, *texts):
    scored_df = score_toxicity(make_numbered_docs(spark, texts), model)
    return [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity_score")
    ]


def get_held_out_predictions(spark, tables_dir, query, label_col):
    labels_df = queries.read_table(spark, tables_dir, "labels")
    return (
        query(spark, tables_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
        .assign(label=lambda pdf: pdf[label_col])
    )


def test_lasso_converges_and_drops_uninformative_features():
    rng = np.random.default_rng(0)
    features = rng.random((400, 12)) < 0.3
    labels = (rng.random(400) < training.sigmoid(features[:, :2] @ [3, -2])).astype(
        float
    )
    columns = [np.flatnonzero(column) for column in features.T]
    intercept, weights = training.fit_lasso_logistic(columns, labels, np.full(12, 10.0))
    gradient = features.T @ (training.sigmoid(intercept + features @ weights) - labels)
    assert np.sign(weights).tolist() == [1, -1] + [0] * 10
    assert (
        gradient[:2] == pytest.approx([-10, 10], abs=0.1)
        and np.abs(gradient[2:]).max() <= 10
    )


def test_training_sample_is_bounded_and_has_one_row_per_id(spark, odd_docs):
    labels_df = make_labels(
        spark, "toxic", [(6, 0), (6, 1), (1, 1), (2, None), (None, 1), (5, 0)]
    )
    sample_df = training.sample_labelled_documents(odd_docs, labels_df, "toxic", 100)
    assert collect_sorted_rows(sample_df, "doc_id", "label") == [
        (1, 1.0),
        (5, 0.0),
        (6, 0.5),
    ]
    assert (
        training.sample_labelled_documents(odd_docs, labels_df, "toxic", 2).count() == 2
    )


def test_computes_statistics_for_short_text(spark):
    (stats,) = (
        make_numbered_docs(spark, ["Go go, GO 4 words!\n#"])
        .select(text_statistics())
        .first()
    )
    char_ratios = [count / 20 for count in (3, 1, 5, 1, 1, 2)]
    assert list(stats) == pytest.approx([5, 12 / 5, 4 / 5, 3 / 5, 2 / 5, *char_ratios])


def test_sparse_rules_learn_conjunction_and_match_compiled_scores(spark):
    # A text is low quality only if it is both short and uppercase.
    flags = [(i % 2 == 0, i % 3 == 0) for i in range(240)]
    texts = [
        make_text(n, 10 + n % 7 if short else 60 + n % 9)
        for n, (short, _) in enumerate(flags)
    ]
    texts = [
        text.upper() if upper else text
        for text, (_, upper) in zip(texts, flags, strict=True)
    ]
    labels = [int(not all(doc_flags)) for doc_flags in flags]
    docs_df = make_numbered_docs(spark, texts)
    model = fit_quality(docs_df, make_labels(spark, "quality", enumerate(labels[:160])))
    assert 0 < len(model.weights) <= 10 and max(map(len, model.weights)) > 1

    for row in (
        score_quality(docs_df, model).withColumn("values", text_statistics()).collect()
    ):
        matched = (
            rule
            for rule in model.weights
            if all(cond.holds(row.values) for cond in rule)
        )
        logit = model.intercept + sum(map(model.weights.get, matched))
        assert row.quality_score == pytest.approx(training.sigmoid(logit))
        assert round(row.quality_score) == labels[row.doc_id]


def test_counterfactuals_swap_all_identity_terms_at_once(spark):
    docs_df = make_numbered_docs(
        spark, ["A Woman and a man. No human here! The girl's", None]
    )
    assert collect_sorted_rows(
        generate_counterfactuals(docs_df, [("woman", "man", "girl")])
    ) == [
        (" the girl's", " the man's", 0.5),
        (" the girl's", " the woman's", 0.5),
        ("a woman and a man", "a girl and a woman", 0.5),
        ("a woman and a man", "a man and a girl", 0.5),
    ]


def test_counterfactual_pairing_debiases_neutral_identity_mentions(spark):
    insults = ("vile", "rotten", "dimwitted")
    toxic = [
        f"{make_text(n, 8)}. Those refugees are {insults[n % 3]}." for n in range(45)
    ]
    neutral = [f"{make_text(n, 8)}. Those locals are here." for n in range(45, 200)]
    docs_df = make_numbered_docs(spark, toxic + neutral)
    labels_df = make_labels(
        spark, "toxic", ((n, int(n < len(toxic))) for n in range(200))
    )
    probes = (
        "The refugees opened a bakery.",
        "You are vile.",
        f"{make_text(0, 50_000)} ROTTEN",
    )

    baseline_scores, paired_scores = (
        get_toxicity_scores(
            spark, fit_toxicity(docs_df, labels_df, **fit_kwargs), *probes
        )
        for fit_kwargs in ({"pairing": 0}, {})
    )
    assert baseline_scores[0] > 0.7
    assert paired_scores[0] < 0.1 and min(paired_scores[1:]) > 0.7


def test_co_occurring_insults_each_raise_toxicity_score(spark):
    texts = [f"{make_text(n, 8)} {'vile foul' * (n < 20)}" for n in range(200)]
    labels_df = make_labels(spark, "toxic", ((n, int(n < 20)) for n in range(200)))
    model = fit_toxicity(make_numbered_docs(spark, texts), labels_df)
    clean_score, *insult_scores = get_toxicity_scores(
        spark, model, "fine", "vile", "foul"
    )
    assert min(insult_scores) > 10 * clean_score


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_edge_case_rows_and_uninformative_labels(
    spark, odd_docs, no_docs, label
):
    fit, score, score_col = CLASSIFIERS[label]
    for docs_df, labels, expected in (
        (no_docs, [], 0.5),
        (odd_docs, [(1, 1), (8, 1)], 2.5 / 3),
    ):
        model = fit(docs_df, make_labels(spark, label, labels))
        scores = [
            value for (value,) in collect_sorted_rows(score(odd_docs, model), score_col)
        ]
        assert scores == pytest.approx([expected] * len(EDGE_CASE_ROWS))
    model = fit(odd_docs, make_labels(spark, label, ((n, n % 2) for n in range(12))))
    assert all(
        0 < value < 1
        for (value,) in collect_sorted_rows(score(odd_docs, model), score_col)
    )
    assert score(no_docs, model).isEmpty()


def test_held_out_quality(spark, medium_tables):
    predictions = get_held_out_predictions(
        spark, medium_tables, queries.quality_scores, "quality"
    )
    assert {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in predictions.doc_id} == {
        0
    }
    assert (predictions.predicted == predictions.label).mean() >= 0.97


def test_held_out_toxicity(spark, large_tables):
    predictions = get_held_out_predictions(
        spark, large_tables, queries.toxicity_scores, "toxic"
    )
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in predictions.doc_id} == {
        1
    }
    assert predictions.predicted[predictions.label == 1].mean() >= 0.85
    assert predictions.predicted[predictions.label == 0].mean() <= 0.01
