"""Holt's additive, undamped trend, with least-squares smoothing parameters and initial state."""

import numpy as np
from pyspark.sql import Column

from panelflow.models.search import build_fit_column, compute_scale_factors, minimise

PARAMETERS = ("alpha", "beta", "level0", "trend0")

_GRID = (
    np.array(
        [(alpha, beta) for alpha in range(11) for beta in range(alpha + 1)]
    ).T.copy()
    / 10
)


def fit_holt(history: Column, steps: int) -> Column:
    """Return a struct of the four fitted parameters, `sse` and the unfloored forecast `path`."""
    return build_fit_column(history, fit, (*PARAMETERS, "sse"), steps)


def fit(values: np.ndarray, steps: int) -> np.ndarray:
    """Fit and forecast each series, detrending first as the initial state absorbs linear trends."""
    slope = (values[-1] - values[0]) / (len(values) - 1)
    detrended = values - values[0] - slope * np.arange(len(values))[:, None]
    scale = compute_scale_factors(detrended)
    detrended = detrended / scale
    alpha, beta = minimise(_loss, detrended, _GRID, _clip_parameters)
    _, level0, trend0 = _fit_initial_state(detrended, alpha, beta)
    level0 = values[0] - slope + level0 * scale
    trend0 = slope + trend0 * scale
    states = list(_smooth(values, alpha, beta, level0, trend0))
    sse = sum(error * error for error, _, _ in states)
    _, level, trend = states[-1]
    path = level + np.arange(1, steps + 1)[:, None] * trend
    return np.vstack([alpha, beta, level0, trend0, sse, path])


def _smooth(values, alpha, beta, level, trend):
    """Yield the one-step prediction error and the updated level and trend for each value."""
    trend_gain = alpha * beta
    for value in values:
        prediction = level + trend
        error = value - prediction
        level = prediction + alpha * error
        trend = trend + trend_gain * error
        yield error, level, trend


def _fit_initial_state(
    values: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple:
    """Return the minimum SSE for `alpha` and `beta`, with the optimal initial level and trend.

    Errors are linear in the initial state, so there is a closed-form solution: regress the errors
    from a zero initial state (e) on those caused by a unit level (u) and a unit trend (v).
    """
    zeros = [0.0] * len(values)
    ee = eu = ev = uu = uv = vv = 0.0
    for (e, _, _), (u, _, _), (v, _, _) in zip(
        _smooth(values, alpha, beta, 0.0, 0.0),
        _smooth(zeros, alpha, beta, 1.0, 0.0),
        _smooth(zeros, alpha, beta, 0.0, 1.0),
        strict=True,
    ):
        ee, eu, ev = ee + e * e, eu + e * u, ev + e * v
        uu, uv, vv = uu + u * u, uv + u * v, vv + v * v
    determinant = uu * vv - uv * uv
    level = (ev * uv - eu * vv) / determinant
    trend = (eu * uv - ev * uu) / determinant
    return ee + level * eu + trend * ev, level, trend


def _loss(values: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return _fit_initial_state(values, alpha, beta)[0]


def _clip_parameters(params: np.ndarray) -> np.ndarray:
    """Clip the parameters so that 0 <= beta <= alpha <= 1."""
    alpha = params[0].clip(0, 1)
    return np.stack([alpha, params[1].clip(0, alpha)])
