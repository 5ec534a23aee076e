"""A random forest of regression trees per series (Breiman, 2001).

MLlib distributes one large model across the cluster. This workload has many tiny models, so it is
parallelised by series instead. Each forest predicts a few query points known in advance and is then
discarded, so only the branches those points follow are grown, vectorised across all trees.
"""

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from panelflow.models.search import compute_scale_factors

_POOL_PER_TREE = 25


def forest_predictions(
    features: Column,
    target: Column,
    queries: Column,
    trees: int = 200,
    depth: int = 4,
    seed: int = 42,
) -> Column:
    """Fit a forest on `features` and `target`, and return an array of predictions for `queries`.

    `features` and `queries` hold one array of doubles per feature.
    """

    def predict_batch(
        features: pa.Array, targets: pa.Array, queries: pa.Array
    ) -> pa.Array:
        return predict_rows(features, targets, queries, trees, depth, seed)

    # The UDF is deterministic; the flag only stops the optimiser from duplicating it in filters.
    udf = arrow_udf(predict_batch, "array<double>").asNondeterministic()
    return udf(features, target, queries)


def predict_rows(
    features: pa.Array,
    targets: pa.Array,
    queries: pa.Array,
    trees: int,
    depth: int,
    seed: int,
) -> pa.Array:
    """Return predictions for a batch, converting only one row at a time to Python objects."""
    bootstrap_cache = {}
    predictions = array("d")
    offsets = array("i", [0])
    for row in zip(features, targets, queries, strict=True):
        x, y, x_query = (np.array(cell.as_py(), dtype=float) for cell in row)
        if x.shape not in bootstrap_cache:
            bootstrap_cache[x.shape] = draw_bootstrap_samples(
                *x.shape, trees, depth, seed
            )
        with np.errstate(all="ignore"):
            predictions.extend(predict(x, y, x_query, *bootstrap_cache[x.shape]))
        offsets.append(len(predictions))
    return pa.ListArray.from_arrays(np.array(offsets), np.array(predictions))


def draw_bootstrap_samples(
    num_features: int, num_rows: int, trees: int, depth: int, seed: int
) -> tuple:
    """Return bootstrap counts per row and tree, and random tie-breaking factors just above 1.

    Forecasts depend most on the latest rows, so resamples are selected by systematic sampling from
    a larger pool sorted by those rows' counts. This helps a small forest approximate an infinite one.

    In a small node, several features often give the same split but route new points differently,
    so always choosing the first feature would bias the forest towards it.
    """
    rng = np.random.default_rng([seed, num_rows])
    pool = rng.multinomial(
        num_rows, np.full(num_rows, 1 / num_rows), trees * _POOL_PER_TREE
    ).T
    selected = np.lexsort(pool)[rng.integers(_POOL_PER_TREE) :: _POOL_PER_TREE]
    weights = pool[:, selected].astype(float, order="C")
    feature_jitter = 1e-7 * rng.random((depth, trees, num_features, 1))
    position_jitter = 1e-9 * rng.random((depth, trees, num_features, num_rows))
    return weights, (1 + feature_jitter + position_jitter).reshape(depth, trees, -1)


def predict(
    x: np.ndarray,
    y: np.ndarray,
    x_query: np.ndarray,
    weights: np.ndarray,
    tiebreaks: np.ndarray,
) -> np.ndarray:
    """Predict each column of `x_query` by averaging its leaf values across all trees.

    Each active node is a column of `weights` (its training rows) and of `query_mask` (the query
    points that reach it).
    """
    num_rows, num_trees = weights.shape
    y_min = y.min()
    y_max = y.max()
    scale = compute_scale_factors(y)
    y = y / scale
    # Candidate split (feature, row) uses that row's value as the threshold; values <= it go left.
    left_masks = (x.T[:, :, None] <= x).reshape(num_rows, -1).astype(float)
    tree_ids = np.arange(num_trees)
    query_mask = np.ones((x_query.shape[1], num_trees), dtype=bool)
    for tiebreak in tiebreaks:
        node_size = weights.sum(axis=0)
        left_size = weights.T @ left_masks
        left_residual = (
            weights * (y[:, None] - y @ weights / node_size)
        ).T @ left_masks
        size_product = np.maximum(left_size * (node_size[:, None] - left_size), 1.0)
        split = (
            left_residual * left_residual / size_product * tiebreak[tree_ids]
        ).argmax(axis=1)

        left_weights = weights * left_masks.take(split, axis=1)
        right_weights = weights - left_weights
        train_values = x.T.take(split // num_rows, axis=1)
        query_values = x_query.T.take(split // num_rows, axis=1)
        left_max = np.where(left_weights > 0, train_values, -np.inf).max(axis=0)
        right_min = np.where(right_weights > 0, train_values, np.inf).min(axis=0)
        goes_left = query_values <= left_max / 2 + right_min / 2

        query_mask = np.concatenate(
            [query_mask & goes_left, query_mask & ~goes_left], axis=1
        )
        active = np.flatnonzero(query_mask.any(axis=0))
        weights = np.concatenate([left_weights, right_weights], axis=1).take(
            active, axis=1
        )
        tree_ids = tree_ids[active % len(tree_ids)]
        query_mask = query_mask.take(active, axis=1)
    leaf_values = y @ weights / weights.sum(axis=0)
    return np.clip(query_mask @ leaf_values / num_trees * scale, y_min, y_max)
