"""Tests for empty input to queries that read data eagerly while building their plan."""

import pytest

from panelflow.queries import analysis, forecasts
from tests import awkward
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    return awkward.write_tables(
        small_tables, output_dir, lambda _, table: table.slice(0, 0)
    )


def test_fixed_shape_reports_return_all_rows_on_empty_input(spark, empty_tables):
    assert collect_sorted_rows(analysis.endpoint_change(spark, empty_tables)) == [
        (measure, None, None, None) for measure in ("inflow", "outflow")
    ]
    assert collect_sorted_rows(forecasts.model_quality_report(spark, empty_tables)) == [
        (method, 0, None, None, 0) for method in ("all", "arima", "holt")
    ]
