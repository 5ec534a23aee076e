"""Tests for correlation, regression, scaling and quantiles."""

import math

import numpy as np
import pytest
from panelflow.operators.panel import PROFILE_COLUMNS, country_profile
from panelflow.queries import analysis, analysis_sql
from panelflow.sources.tables import create_literal_df
from tests import brute_force
from tests.helpers import collect_sorted_rows, run_sql


def make_points(spark, xs, ys):
    rows = [(str(index), x, y) for index, (x, y) in enumerate(zip(xs, ys, strict=True))]
    return create_literal_df(spark, rows, "code string, u double, v double")


def test_regression_band_approximates_standard_bootstrap(spark, medium_tables):
    rows = run_sql(analysis_sql.REGRESSION_LINE, medium_tables)[1]
    x, y, slope, intercept, _ = np.array([row[1:] for row in rows]).T
    band = np.array(
        collect_sorted_rows(analysis.regression_band(spark, medium_tables))
    ).T
    x_grid = np.linspace(x.min(), x.max(), 100)
    fitted = intercept[0] + slope[0] * x_grid
    assert band[:3] == pytest.approx(np.array([range(1, 101), x_grid, fitted]))
    expected = brute_force.bootstrap_band(x, y, x_grid)
    assert (np.abs(band[3:] - expected) <= 0.12 * (expected[1] - expected[0])).all()


def test_country_profile_preserves_constant_measure(spark):
    columns = [
        c
        for name in PROFILE_COLUMNS
        for c in (f"0.1D AS {name}_mean", f"3 AS {name}_rows")
    ]
    summary_df = spark.range(200).selectExpr(
        "int(sqrt(id)) AS code", "3 AS panel_rows", *columns
    )
    assert set(collect_sorted_rows(country_profile(summary_df), "gdp")) == {(0.1,)}
