"""Tests for model selection and forecasts against per-series reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from panelflow.operators import covariates
from panelflow.operators.covariates import FLOW_KEYS
from panelflow.plans.forecast import forecast_series
from panelflow.plans.replay import replay_forecasts
from panelflow.queries import forecasts, forecasts_sql, ingest_sql
from panelflow.sources.folders import Folder
from panelflow.sources.tables import create_literal_df
from panelflow.sources.versioned import VersionedTable
from panelflow.study import DEFAULT_STUDY
from tests import brute_force
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

YEARS = DEFAULT_STUDY.forecast_years


def make_series(spark, series):
    """Build gap-free series by (code, measure), ending in 2024 unless values are keyed by year."""
    rows = []
    for key, values in series.items():
        first_year = 2025 - len(values)
        by_year = (
            values if isinstance(values, dict) else dict(enumerate(values, first_year))
        )
        rows.append(
            (*key, list(by_year), list(by_year.values()), list(by_year.values()))
        )
    array_fields = "years array<int>, values array<double>, filled array<double>"
    return create_literal_df(
        spark, rows, f"code string, measure string, {array_fields}"
    )


def group_by_series(rows):
    """Group rows by their first two columns, sorting each group by year (the third column)."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[:3]):
        groups[row[:2]].append(row)
    return dict(groups)


def reference_forecast(parameters, method, values, steps):
    if method == "arima":
        return brute_force.forecast_arima(
            values, parameters.phi, parameters.theta, steps
        )
    holt_params = (
        parameters.alpha,
        parameters.beta,
        parameters.level0,
        parameters.trend0,
    )
    return brute_force.run_holt(values, *holt_params, steps)[1]


def assert_matches_reference_forecast(rows, method, values):
    expected = np.maximum(reference_forecast(rows[0], method, values, len(YEARS)), 0)
    assert [(row.year, row.history) for row in rows] == [
        (year, len(values)) for year in YEARS
    ]
    assert [row.forecast for row in rows] == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def flows(small_tables):
    split = group_by_series(run_sql(forecasts_sql.HOLDOUT_SPLIT, small_tables)[1])
    return {
        key: np.array([row[3] for row in rows], dtype=float)
        for key, rows in split.items()
    }


@pytest.fixture(scope="module")
def selection(spark, small_tables):
    return {
        row[:2]: row for row in forecasts.select_model(spark, small_tables).collect()
    }


@pytest.fixture(scope="module")
def aligned(small_tables):
    """Return (year, GDP, unemployment, flow) rows per series; the last five are forecast years."""
    series = group_by_series(run_sql(forecasts_sql.ALIGN_COVARIATES, small_tables)[1])
    return {
        key: np.array([(row[2], row[5], row[6], row[4]) for row in rows], dtype=float)
        for key, rows in series.items()
    }


def test_selects_model_with_lowest_holdout_rmse(flows, selection):
    assert selection.keys() == flows.keys()
    for key, row in selection.items():
        values = flows[key]
        assert row.scored == (len(values) >= 7 and not np.isnan(values).any())
        if not row.scored:
            assert row[4:] == ("arima", *[None] * 9)
            continue
        for method in ("arima", "holt"):
            errors = reference_forecast(row, method, values[:-3], 3) - values[-3:]
            assert row[f"rmse_{method}"] == pytest.approx(
                np.sqrt(np.mean(errors**2)), abs=1e-6
            )
        holt_is_better = round(row.rmse_holt, 6) < round(row.rmse_arima, 6)
        assert row.method == ("holt" if holt_is_better else "arima")
        assert row.rmse == row[f"rmse_{row.method}"]


def test_selected_model_is_refitted_on_full_history(
    spark, small_tables, flows, selection
):
    fitted = {
        "arima": group_by_series(
            forecasts.forecast_arima(spark, small_tables).collect()
        ),
        "holt": group_by_series(forecasts.forecast_holt(spark, small_tables).collect()),
    }
    selected = group_by_series(
        forecasts.forecast_selected(spark, small_tables).collect()
    )
    assert set(selected) == {
        key for key, values in flows.items() if not np.isnan(values).any()
    }
    for method, series in fitted.items():
        assert series.keys() == selected.keys()
        for key, rows in series.items():
            assert_matches_reference_forecast(rows, method, flows[key])
    for key, rows in selected.items():
        method = selection[key].method
        assert [row[4:] for row in rows] == [
            (method, row.forecast) for row in fitted[method][key]
        ]


def test_quality_report_summarises_model_selection(spark, small_tables, selection):
    scored = [row for row in selection.values() if row.scored]
    expected = []
    for method in ("arima", "holt", "all"):
        errors = [row.rmse for row in scored if method in (row.method, "all")]
        rmse_stats = (float(np.mean(errors)), float(np.median(errors)))
        expected.append((method, len(errors), *rmse_stats, len(scored)))
    assert_same_rows(
        forecasts.model_quality_report(spark, small_tables).collect(), expected
    )

    scored.sort(key=lambda row: (row.rmse, row.code, row.measure == "emigration"))
    assert collect_sorted_rows(forecasts.best_fits(spark, small_tables)) == [
        (rank, row.code, row.measure, row.method, row.rmse)
        for rank, row in enumerate(scored[:5], 1)
    ]


def test_breakdown_forecasts_use_per_series_parameters(spark, small_tables):
    breakdowns = group_by_series(
        run_sql(ingest_sql.INTERPOLATE_BREAKDOWNS, small_tables)[1]
    )
    eligible = {
        key: np.array([row[4] for row in rows])
        for key, rows in breakdowns.items()
        if key[0].startswith("migr_") and len(rows) >= 5 and rows[0][4] is not None
    }
    results = group_by_series(
        forecasts.forecast_breakdowns(spark, small_tables).collect()
    )
    assert results.keys() == eligible.keys()
    for key, rows in results.items():
        first = rows[0]
        assert_matches_reference_forecast(rows, first.method, eligible[key])
        assert (first.rmse is None) == (first.history < 7)
        assert (
            (first.phi is None) == (first.alpha is not None) == (first.method == "holt")
        )


def test_forecast_handles_edge_cases_and_records_failed_fits(spark, tmp_path, caplog):
    cases = {
        "too short": [1, 2, 3, 4],
        "unknown": [None] * 8,
        "unscored": [9] * 6,
        "tie": [9] * 7,
        "falling": [80, 70, 60, 50, 40, 30, 20],
        "overflowing": [1.7e308, -1.7e308] * 4,
    }
    series_df = make_series(
        spark, {(code, "immigration"): v for code, v in cases.items()}
    )
    results = group_by_series(
        forecast_series(series_df, FLOW_KEYS, str(tmp_path)).collect()
    )
    assert {
        code: (rows[0].method, rows[0].rmse, [row.forecast for row in rows])
        for (code, _), rows in results.items()
    } == {
        "unscored": ("arima", None, [9] * 5),
        "tie": ("arima", 0, [9] * 5),
        "falling": ("holt", 0, [10, 0, 0, 0, 0]),
    }
    failed_df = VersionedTable(Folder(spark, str(tmp_path / "failed_fits"))).read()
    assert collect_sorted_rows(failed_df) == [("overflowing", "immigration", "arima")]
    assert "have no forecast" in caplog.text


def test_extrapolation_clips_only_unemployment_at_zero(spark):
    series = {
        ("A", "gdp"): [6, 4, 2],
        ("A", "unemployment"): [6, 4, 2],
        ("B", "gdp"): [1],
    }
    extrapolated_df = covariates.extrapolate_covariates(
        make_series(spark, series), YEARS[:3]
    )
    assert [row[3] for row in collect_sorted_rows(extrapolated_df)] == [
        0,
        -2,
        -4,
        0,
        0,
        0,
    ]


def test_random_forest_requires_covariate_years_to_match_exactly(spark):
    shifted_gdp = dict.fromkeys(range(2019, 2024), 1)
    gdp = {"same": [1, 2, 3, 4, 5], "longer": [1] * 6, "shifted": shifted_gdp}
    series = {(code, "gdp"): values for code, values in gdp.items()}
    for code in (*gdp, "absent"):
        series |= {
            (code, "emigration"): [9] * 5,
            (code, "unemployment"): [3, 1, 4, 1, 5],
        }
    fits_df = covariates.fit_random_forests(make_series(spark, series), YEARS)
    assert collect_sorted_rows(fits_df, "code", "path") == [("same", [9] * 5)]


def assert_matches_reference_forest(results, training, test_features):
    """Assert all forecasts are within the training range and three series match the reference."""
    for key, rows in results.items():
        flow = np.maximum(training[key][:, 3], 0)
        assert (rows[0].low, rows[0].high) == pytest.approx((flow.min(), flow.max()))
        assert all(row.low <= row.forecast <= row.high for row in rows)
    for key in sorted(results)[:3]:
        history = training[key]
        expected = brute_force.predict_forest(
            history[:, :3], history[:, 3], test_features[key], trees=500
        )
        tolerance = 0.06 * np.ptp(history[:, 3]) + 1e-9
        assert [row.forecast for row in results[key]] == pytest.approx(
            expected, abs=tolerance
        )


def test_random_forests_are_trained_per_series(spark, small_tables, aligned):
    results = group_by_series(
        forecasts.forecast_random_forest(spark, small_tables).collect()
    )
    assert results.keys() == aligned.keys()
    training = {key: rows[:-5] for key, rows in aligned.items()}
    assert_matches_reference_forest(
        results, training, {k: rows[-5:, :3] for k, rows in aligned.items()}
    )


def test_backtest_does_not_leak_holdout_data(spark, small_tables, aligned):
    results = group_by_series(
        forecasts.backtest_random_forest(spark, small_tables).collect()
    )
    training = {key: rows[:-8] for key, rows in aligned.items() if len(rows) >= 12}
    assert results.keys() == training.keys()
    test_features = {}
    for key, rows in results.items():
        years, _, _, actual = aligned[key][-8:-5].T
        slopes, intercepts = np.polyfit(training[key][:, 0], training[key][:, 1:3], 1)
        extrapolated = np.maximum(intercepts + slopes * years[:, None], [-np.inf, 0])
        test_features[key] = np.column_stack([years, extrapolated])
        result_values = np.array(
            [(r.year, r.gdp, r.unemployment, r.actual) for r in rows]
        )
        assert result_values == pytest.approx(
            np.column_stack([test_features[key], actual])
        )
        errors = actual - [row.forecast for row in rows]
        assert [row.rmse for row in rows] == pytest.approx(
            [np.sqrt(np.mean(errors**2))] * 3
        )
    assert_matches_reference_forest(results, training, test_features)


def test_methods_are_compared_with_naive_baseline(spark):
    flows = {"rising": [1, 2, 3, 4, 5, 6, 7], "negative": [-4] * 7, "short": [1] * 6}
    series = {(code, "immigration"): values for code, values in flows.items()}
    series |= {("negative", "gdp"): [1] * 7, ("negative", "unemployment"): [1] * 7}
    comparison_df = covariates.compare_methods(make_series(spark, series)).drop(
        "measure", "rmse_arima"
    )
    assert_same_rows(
        comparison_df.collect(),
        [
            ("rising", (14 / 3) ** 0.5, 0.0, None, "holt"),
            ("negative", 0.0, 0.0, 4.0, "naive"),
        ],
    )


def test_replay_does_not_leak_data_after_forecast_origin(spark, tmp_path):
    histories = {
        ("AT", "immigration"): [4, 4, 4, 4, None, 10, None, 12],
        ("BE", "immigration"): [4, 4, 4, 4, None, 12, 1, None],
        ("CY", "immigration"): [4, 4, 4, 4, 5, 6, 7],
    }
    replay_df = replay_forecasts(
        make_series(spark, histories), range(2021, 2022), 5, str(tmp_path)
    )
    assert collect_sorted_rows(
        replay_df, "code", "year", "horizon", "forecast", "actual", "horizon_rmse"
    ) == [
        ("AT", 2022, 1, 4, 10, pytest.approx(50**0.5)),
        ("AT", 2024, 3, 4, 12, 8),
        ("BE", 2022, 1, 4, 12, pytest.approx(50**0.5)),
        ("BE", 2023, 2, 4, 1, 3),
    ]
    errors_df = VersionedTable(Folder(spark, str(tmp_path)) / "replay_errors").read()
    assert collect_sorted_rows(errors_df, "horizon", "row_count") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_replayed_forecasts_match_point_in_time_reference(spark, small_tables):
    results = {
        row[:4]: row
        for row in forecasts.replay_forecasts(spark, small_tables).collect()
    }
    sql = f"""SELECT code, measure, year, value FROM ({ingest_sql.READ_SERIES})
        WHERE measure IN ('immigration', 'emigration')"""
    for key, rows in group_by_series(run_sql(sql, small_tables)[1]).items():
        for size, (*_, origin, _) in enumerate(rows, 1):
            observed = [
                (i, row[3]) for i, row in enumerate(rows[:size]) if row[3] is not None
            ]
            holdout = [row[2:] for row in rows[size:] if row[3] is not None]
            for year, actual in (
                holdout if origin >= 2019 and size >= 5 and observed else ()
            ):
                row = results.pop((*key, origin, year))
                filled = np.interp(range(size), *zip(*observed, strict=True))
                expected = max(
                    reference_forecast(row, row.method, filled, year - origin)[-1], 0
                )
                assert (row.history, row.actual) == (size, actual)
                assert row.forecast == pytest.approx(expected, rel=1e-6, abs=1e-6)
    assert not results
