"""ARIMA(1,1,1) without a constant, fitted by exact Gaussian maximum likelihood."""

import numpy as np
from pyspark.sql import Column

from panelflow.models.search import build_fit_column, compute_scale_factors, minimise

PARAMETERS = ("phi", "theta")

# The grid uses steps of 0.1, plus points near the bounds, where short series often have an optimum.
_PARAMETER_BOUND = 0.999
_GRID_AXIS = np.array(
    [-_PARAMETER_BOUND, *np.arange(-9, 10) / 10, 0.97, _PARAMETER_BOUND]
)
_GRID = np.array([(phi, theta) for phi in _GRID_AXIS for theta in _GRID_AXIS]).T.copy()


def fit_arima(history: Column, steps: int) -> Column:
    """Fit each series and return a struct of `phi`, `theta`, `loglik` and the forecast `path`.

    `path` holds the next `steps` values, with no floor applied. A constant series gets a constant
    forecast; its likelihood is unbounded, so `loglik` is infinite.
    """
    return build_fit_column(history, fit, (*PARAMETERS, "loglik"), steps)


def fit(values: np.ndarray, steps: int) -> np.ndarray:
    diffs = np.diff(values, axis=0)
    scale = compute_scale_factors(diffs)
    diffs = diffs / scale
    best_params = minimise(
        _loss,
        diffs,
        _GRID,
        lambda params: params.clip(-_PARAMETER_BOUND, _PARAMETER_BOUND),
    )
    phi, theta = np.where(diffs.any(axis=0), best_params, 0.0)
    loss, next_diff = _innovations_filter(diffs, phi, theta)
    num_obs = len(diffs)
    loglik = (
        -num_obs / 2 * (np.log(2 * np.pi * np.e * loss / num_obs) + 2 * np.log(scale))
    )
    forecast_diffs = np.cumprod([next_diff * scale] + [phi] * (steps - 1), axis=0)
    return np.vstack([phi, theta, loglik, values[-1] + forecast_diffs.cumsum(axis=0)])


def _innovations_filter(diffs: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple:
    """Return a loss that decreases as the likelihood increases, and the predicted next difference.

    Uses the innovations recursion (Brockwell and Davis, 1991) with the noise variance profiled
    out. `variance_ratio` is the prediction error variance divided by the noise variance.
    """
    theta_squared = theta * theta
    variance_ratio = (1 + 2 * phi * theta + theta_squared) / (1 - phi * phi)
    prediction = 0.0
    weighted_sse = 0.0
    determinant = 1.0
    for diff in diffs:
        error = diff - prediction
        precision = 1 / variance_ratio
        weighted_error = error * precision
        weighted_sse += error * weighted_error
        prediction = phi * diff + theta * weighted_error
        determinant *= variance_ratio
        variance_ratio = 1 + theta_squared - theta_squared * precision
    return weighted_sse * determinant ** (1 / len(diffs)), prediction


def _loss(diffs: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    return _innovations_filter(diffs, phi, theta)[0]
