"""Training utilities shared by both classifiers: bounded sampling and lasso logistic regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from panelflow.llm.documents import valid_text

_MAX_SWEEPS = 300
_SWEEPS_PER_FULL_SWEEP = 20
_TOLERANCE = 1e-3


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled documents by hash, returning `doc_id`, `label` and `text`.

    Labels with a null value or id are ignored, and multiple labels for one id are averaged.
    Documents with the same id are deduplicated by keeping the lexicographically smallest text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    # Prefilter by hash, or the limit would send each partition's top `max_rows` to a single task.
    bucket = pmod(xxhash64("doc_id"), lit(max(mean_labels.count(), 1)))
    sampled = (
        mean_labels.filter(bucket < 2 * max_rows)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", valid_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_lasso_logistic(
    features: Sequence[np.ndarray],
    labels: np.ndarray,
    penalties: np.ndarray,
    coupling: np.ndarray | None = None,
    least_weight: float = -np.inf,
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights w to minimise log loss + penalties @ |w| + w @ coupling @ w / 2.

    Features are binary, each given as the indices of the rows where it is set. Uses coordinate
    descent with damped Newton steps; most sweeps update only the active set of non-zero weights.
    """
    intercept = log_odds(labels)
    weights = np.zeros(len(features))
    logits = np.full(len(labels), intercept)
    converged = False
    for sweep in range(_MAX_SWEEPS if features else 0):
        is_full_sweep = converged or sweep % _SWEEPS_PER_FULL_SWEEP == 0
        previous_weights = weights.copy()
        for index in range(len(features)) if is_full_sweep else np.flatnonzero(weights):
            rows = features[index]
            gradient, curvature = _log_loss_derivatives(logits[rows], labels[rows])
            if coupling is not None:
                gradient += coupling[index] @ weights
                curvature += coupling[index, index]
            target = weights[index] - gradient / curvature
            target = np.sign(target) * max(
                abs(target) - penalties[index] / curvature, 0
            )
            step = min(max(max(target, least_weight) - weights[index], -1), 1)
            weights[index] += step
            logits[rows] += step
        step = np.clip(-np.divide(*_log_loss_derivatives(logits, labels)), -1, 1)
        intercept += step
        logits += step
        converged = (
            max(np.abs(weights - previous_weights).max(), abs(step)) < _TOLERANCE
        )
        if converged and is_full_sweep:
            break
    return float(intercept), weights


def _log_loss_derivatives(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    probabilities = sigmoid(logits)
    return (probabilities - labels).sum(), (
        probabilities * (1 - probabilities)
    ).sum() + 1e-6
