"""Tests for the numerical kernels against brute-force reference implementations."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from panelflow.models import arima, forest, holt
from tests import brute_force

pytestmark = pytest.mark.filterwarnings("ignore:divide by zero")


@st.composite
def histories(draw):
    noise = draw(
        st.lists(st.integers(0, 3) | st.integers(-1000, 1000), min_size=4, max_size=17)
    )
    level = draw(st.sampled_from([0, 10**9]))
    slope = draw(st.sampled_from([0, 1, -(10**6)]))
    return level + slope * np.arange(len(noise)) + np.array(noise, dtype=float)


def fit_single_series(model, values, steps=5):
    return model.fit(np.array(values, dtype=float)[:, None], steps)[:, 0]


@settings(max_examples=60)
@given(histories())
def test_arima_maximises_exact_likelihood(values):
    assume(np.ptp(values))
    phi, theta, loglik, *forecast = fit_single_series(arima, values)
    assert abs(phi) < 1 and abs(theta) < 1
    assert loglik == pytest.approx(
        brute_force.arima_loglik(values, phi, theta), abs=1e-6
    )
    assert loglik >= brute_force.best_arima_loglik(values) - 0.005
    assert forecast == pytest.approx(
        brute_force.forecast_arima(values, phi, theta, 5), abs=1e-6
    )


@settings(max_examples=60)
@given(histories())
def test_holt_minimises_squared_error(values):
    alpha, beta, level0, trend0, sse, *forecast = fit_single_series(holt, values)
    errors, expected = brute_force.run_holt(values, alpha, beta, level0, trend0, 5)
    assert 0 <= beta <= alpha <= 1
    assert sse == pytest.approx(errors @ errors, rel=1e-5, abs=1e-9)
    assert sse <= 1.001 * brute_force.best_holt_sse(values) + 1e-9
    assert forecast == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("level", [0.0, 0.1, 7e300])
def test_constant_series_is_forecast_exactly(level):
    assert fit_single_series(arima, [level] * 6).tolist() == [
        0,
        0,
        np.inf,
        *[level] * 5,
    ]
    assert fit_single_series(holt, [level] * 6)[4:].tolist() == [0, *[level] * 5]


@pytest.mark.parametrize("model", [arima, holt])
def test_batch_fit_matches_individual_fits(model):
    batch = np.random.default_rng(0).poisson(2, size=(12, 101)).astype(float)
    individual_fits = np.column_stack(
        [fit_single_series(model, values) for values in batch.T]
    )
    assert np.array_equal(model.fit(batch, 5), individual_fits)


@pytest.mark.parametrize("rows", [5, 11, 17])
def test_random_forest_matches_recursive_reference(rows):
    rng = np.random.default_rng(rows)
    random_walk = rng.normal(size=rows).cumsum()
    discrete_feature = rng.integers(4, size=rows)
    x = np.array([np.arange(rows), random_walk, discrete_feature])
    y = 100 + 5 * x[0] + 20 * rng.normal(size=rows)
    x_test = rng.uniform(x.min(axis=1), x.max(axis=1) + 1, size=(6, 3)).T
    predicted = forest.predict(
        x,
        y,
        x_test,
        *forest.draw_bootstrap_samples(3, rows, trees=4000, depth=4, seed=42)
    )
    assert predicted == pytest.approx(
        brute_force.predict_forest(x.T, y, x_test.T, 600), abs=0.03 * np.ptp(y)
    )


def test_random_forest_batch_is_not_materialised_as_python_objects():
    x = np.random.default_rng(0).random((3, 17))

    def measure_peak_memory(num_rows):
        batch = [pa.array([cell.tolist()] * num_rows) for cell in (x, x[0], x[:, :5])]
        tracemalloc.start()
        try:
            assert (
                len(forest.predict_rows(*batch, trees=2, depth=1, seed=42)) == num_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1100) - measure_peak_memory(100) < 1000 * 300
