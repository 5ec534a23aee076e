"""Tests for physical plan properties that determine whether a query scales."""

import re
from unittest import mock

import pytest

from panelflow.queries import analysis, forecasts, forecasts_sql, ingest, warehouse
from panelflow.runtime import CHECKPOINT_DIR, durable
from tests.helpers import assert_matches_sql, get_physical_plan, session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def full_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_country_filter_is_pushed_down_through_view(spark, small_tables):
    plan = get_physical_plan(
        warehouse.balance_for_country(spark, small_tables, country_id=7)
    )
    assert "EqualTo(country_id,7)" in plan
    assert "quality_flag" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.interpolate_gaps,
        ingest.ingest_funnel,
        ingest.balance_by_citizenship,
        warehouse.check_foreign_keys,
        analysis.correlation_matrix,
        forecasts.align_covariates,
        forecasts.stored_forecast_rmse,
    ],
    ids=lambda query: query.__name__,
)
def test_large_table_plans_avoid_broadcasts_and_python_udfs(
    spark, small_tables, query, monkeypatch
):
    monkeypatch.setattr("panelflow.runtime._BROADCAST_BYTES", 0)
    with session_settings(spark, NO_BROADCASTS):
        plan = get_physical_plan(query(spark, small_tables))
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize("listed_files", [1000, 3])
def test_dataset_filter_is_pushed_down_or_falls_back_to_join(
    spark, small_tables, listed_files, monkeypatch
):
    monkeypatch.setattr("panelflow.sources.tables._MOST_LISTED_IDS", listed_files)
    extrapolated_df = forecasts.extrapolate_covariates(spark, small_tables)
    assert ("In(file_id" in get_physical_plan(extrapolated_df)) == (
        listed_files == 1000
    )
    assert_matches_sql(
        extrapolated_df, forecasts_sql.EXTRAPOLATE_COVARIATES, small_tables
    )


def test_top_country_history_pushes_down_country_filter(spark, small_tables):
    plan_lines = get_physical_plan(
        analysis.top_country_history(spark, small_tables)
    ).splitlines()
    fact_scans = [line for line in plan_lines if "/fact_" in line]
    assert len(fact_scans) == 2 and all("In(country_id" in scan for scan in fact_scans)


def test_analytic_panel_scans_each_fact_once_with_measure_filter(spark, small_tables):
    with session_settings(spark, NO_BROADCASTS):
        plan = get_physical_plan(analysis.analytic_panel(spark, small_tables))
    flow_scan, indicator_scan = (line for line in plan.splitlines() if "/fact_" in line)
    assert (
        "In(flow_type_id, [1,2])" in flow_scan
        and "In(indicator_id, [1,2,3])" in indicator_scan
    )
    assert plan.count("Exchange hashpartitioning") <= 3


def test_recent_mean_balance_pushes_down_year_filter(spark, small_tables):
    plan_lines = get_physical_plan(
        analysis.recent_mean_balance(spark, small_tables)
    ).splitlines()
    assert [
        "In(time_id, [15,16,17])" in line for line in plan_lines if "/fact_" in line
    ] == [True] * 2


def test_interpolate_gaps_uses_one_shuffle_with_partial_aggregation(
    spark, small_tables
):
    plan = get_physical_plan(ingest.interpolate_gaps(spark, small_tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan and "Window" not in plan


def test_random_forest_scans_lines_once_and_fits_once(spark, small_tables):
    with mock.patch("panelflow.plans.forecast.durable", wraps=durable) as durable_spy:
        forecast_df = forecasts.forecast_random_forest(spark, small_tables)
    plan = get_physical_plan(durable_spy.call_args.args[0]) + get_physical_plan(
        forecast_df
    )
    assert plan.count("stat_lines.parquet") == plan.count("ArrowEvalPython") == 1


def test_top_citizenships_applies_window_group_limit_before_shuffle(
    spark, small_tables
):
    plan = get_physical_plan(ingest.top_citizenships(spark, small_tables))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR: str(tmp_path)}):
            checkpointed_df = durable(spark.range(10))
    assert checkpointed_df.count() == 10
    assert all(str(tmp_path) in path for path in checkpointed_df.inputFiles())
