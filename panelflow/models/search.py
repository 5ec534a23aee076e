"""Vectorised fitting of a two-parameter model to every series in a batch.

Series are the columns of a matrix. All arithmetic is element-wise, so each result is independent
of the other series in the batch.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SEARCH_DIRECTIONS = np.array(
    [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]
).T[:, :, None]
_INITIAL_STEP_SIZE = 0.05
_NUM_REFINEMENTS = 12
# Process blocks of about this many elements so that they fit in the CPU cache.
_BLOCK_SIZE = 16_000


def minimise(
    loss: Callable, series: np.ndarray, grid: np.ndarray, clip_params: Callable
) -> np.ndarray:
    """Return each series' best two parameters, as two rows. Series should be scaled to about 1.

    Losses on short series have several local minima, so a full grid search runs first. A compass
    search then refines the best point, halving its step whenever the loss does not improve, and
    `clip_params` keeps candidates in the feasible region. Losses are only compared, so single
    precision is sufficient and twice as fast.
    """

    def float32_loss(values: np.ndarray, params: np.ndarray) -> np.ndarray:
        return loss(values.astype(np.float32), *params.astype(np.float32))

    num_series = series.shape[1]
    block_width = max(1, _BLOCK_SIZE // grid.shape[1])
    blocks = (
        series[:, start : start + block_width, None]
        for start in range(0, num_series, block_width)
    )
    best_params = grid[
        :,
        np.concatenate([float32_loss(block, grid).argmin(axis=1) for block in blocks]),
    ]
    best_loss = float32_loss(series, best_params)
    step = np.full(num_series, _INITIAL_STEP_SIZE)
    series_idx = np.arange(num_series)
    for _ in range(_NUM_REFINEMENTS):
        candidates = clip_params(best_params[:, None] + _SEARCH_DIRECTIONS * step)
        losses = float32_loss(series, candidates)
        best_idx = losses.argmin(axis=0)
        improved = losses[best_idx, series_idx] < best_loss
        best_params = np.where(
            improved, candidates[:, best_idx, series_idx], best_params
        )
        best_loss = np.where(improved, losses[best_idx, series_idx], best_loss)
        step = np.where(improved, step, step / 2)
    return best_params


def compute_scale_factors(series: np.ndarray) -> np.ndarray:
    """Return a power of two near each series' maximum absolute value.

    Dividing by it prevents overflow when squaring.
    """
    return np.ldexp(0.5, np.frexp(np.abs(series).max(axis=0))[1])


def build_fit_column(
    history: Column, fit: Callable, fields: Sequence[str], steps: int
) -> Column:
    """Apply `fit` to an array column, returning null for a null history.

    `fit` takes series of equal length and returns one row per field, then one per forecast step.
    The result is a struct of the fields and `path`, the array of forecasts.
    """
    field_names = [*fields, "path"]

    def fit_batch(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().fill_null(0).to_numpy()
        results = np.zeros((len(fields) + steps, len(lengths)))
        for length in np.unique(lengths[lengths > 0]):
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows,
                1 + same_length_rows.size * _SEARCH_DIRECTIONS.shape[1] // _BLOCK_SIZE,
            ):
                values = histories.take(rows).flatten().to_numpy(zero_copy_only=False)
                with np.errstate(all="ignore"):
                    results[:, rows] = fit(values.reshape(-1, length).T.copy(), steps)
        offsets = np.arange(len(lengths) + 1, dtype=np.int32) * steps
        path = pa.ListArray.from_arrays(offsets, results[len(fields) :].T.ravel())
        columns = [*map(pa.array, results[: len(fields)]), path]
        return pa.StructArray.from_arrays(
            columns, field_names, mask=pa.array(lengths == 0)
        )

    schema = ", ".join([*(f"{name} double" for name in fields), "path array<double>"])
    # The UDF is deterministic; the flag only stops the optimiser from duplicating it in filters.
    return arrow_udf(fit_batch, schema).asNondeterministic()(history)
