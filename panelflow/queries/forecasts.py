"""Queries that generate forecasts from the published files or read stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from panelflow.models import arima, holt
from panelflow.operators import covariates, forecasting, outlook
from panelflow.operators.covariates import FLOW_KEYS
from panelflow.plans import forecast, replay
from panelflow.queries.inputs import read_repartitioned_archive, read_member_series
from panelflow.runtime import new_scratch_path
from panelflow.schema import FACT_FORECAST, FACT_MIGRATION
from panelflow.sources.folders import Folder
from panelflow.sources.tables import TableFolder
from panelflow.study import ARIMA, COVARIATES, DEFAULT_STUDY, FLOWS, HOLT, RANDOM_FOREST

_YEARS = DEFAULT_STUDY.forecast_years


def _build_forecasts(fits: DataFrame, method: str, *detail_cols: str) -> DataFrame:
    reports_dir = new_scratch_path(fits.sparkSession, "reports")
    return forecast.build_validated_forecasts(
        fits, method, detail_cols, _YEARS, reports_dir
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow series with enough history to forecast, with holdout rows flagged."""
    return forecasting.holdout_split(
        read_member_series(spark, data_dir, FLOWS), FLOW_KEYS
    )


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each flow series five years ahead with ARIMA(1,1,1)."""
    fits = forecasting.fit_arima_models(
        read_member_series(spark, data_dir, FLOWS), FLOW_KEYS, len(_YEARS)
    )
    return _build_forecasts(fits, ARIMA, "history", *arima.PARAMETERS, "loglik")


def forecast_holt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each flow series five years ahead with Holt's trend method."""
    fits = forecasting.fit_holt_models(
        read_member_series(spark, data_dir, FLOWS), FLOW_KEYS, len(_YEARS)
    )
    return _build_forecasts(fits, HOLT, "history", *holt.PARAMETERS, "sse")


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ARIMA or Holt for each flow series by holdout error on its last three years."""
    series = read_member_series(spark, data_dir, FLOWS)
    return forecasting.select_models(series, FLOW_KEYS).drop("filled")


def forecast_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each flow series with its selected model, refitted on the full history."""
    series = read_member_series(spark, data_dir, FLOWS)
    forecasts = forecast.forecast_series(
        series, FLOW_KEYS, new_scratch_path(spark, "reports")
    )
    return forecasts.select(*FLOW_KEYS, "year", "history", "method", "forecast")


def forecast_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return forecasts for all flow series, including citizenship, sex and age breakdowns."""
    archive = read_repartitioned_archive(spark, data_dir)
    return forecast.forecast_breakdowns(archive, new_scratch_path(spark, "forecasts"))


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-series model selections and summarize selection counts and errors by method."""
    reports_folder = Folder(spark, new_scratch_path(spark, "reports"))
    selections = forecast.write_model_selections(
        select_model(spark, data_dir), reports_folder
    )
    return forecasting.summarize_model_quality(selections)


def best_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five flow series whose selected model has the lowest holdout error."""
    selections = forecasting.get_scored_selections(
        select_model(spark, data_dir), FLOW_KEYS
    )
    return forecasting.get_best_fits(selections)


def extrapolate_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each country's GDP and unemployment from their linear trends."""
    return covariates.extrapolate_covariates(
        read_member_series(spark, data_dir, COVARIATES), _YEARS
    )


def align_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each flow series with its country's historical and projected GDP and unemployment."""
    return covariates.align_covariates(
        read_member_series(spark, data_dir, FLOWS + COVARIATES), _YEARS
    )


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five years ahead with one random forest per flow series."""
    fits = covariates.fit_random_forests(
        read_member_series(spark, data_dir, FLOWS + COVARIATES), _YEARS
    )
    return _build_forecasts(fits, RANDOM_FOREST, "low", "high")


def backtest_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's error on the same holdout years as ARIMA and Holt."""
    return covariates.backtest_forest(
        read_member_series(spark, data_dir, FLOWS + COVARIATES)
    )


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best method per series and whether any beats the naive last-value baseline."""
    return covariates.compare_methods(
        read_member_series(spark, data_dir, FLOWS + COVARIATES)
    )


def replay_forecasts(
    spark: SparkSession, data_dir: str, origins: range = DEFAULT_STUDY.years[-6:-1]
) -> DataFrame:
    """Run a rolling-origin backtest of each flow series and return forecasts with actuals."""
    series = read_member_series(spark, data_dir, FLOWS)
    reports_dir = new_scratch_path(spark, "reports")
    return replay.replay_forecasts(series, origins, DEFAULT_STUDY.horizon, reports_dir)


def list_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored forecasts with a row number ordered by country and time."""
    return outlook.list_forecasts(TableFolder(spark, data_dir).read(FACT_FORECAST))


def forecast_for_country(
    spark: SparkSession, data_dir: str, code: str = "XA", flow_type_id: int = 1
) -> DataFrame:
    """Return the stored forecasts for one country and flow type, by year and method."""
    return outlook.country_forecasts(TableFolder(spark, data_dir), code, flow_type_id)


def stored_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of stored forecasts against subsequently loaded actuals."""
    read_table = TableFolder(spark, data_dir).read
    return outlook.forecast_errors(
        read_table(FACT_FORECAST), read_table(FACT_MIGRATION)
    )


def forecast_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differences between stored time-series and random forest forecasts."""
    return outlook.compute_method_differences(
        TableFolder(spark, data_dir).read(FACT_FORECAST)
    )


def outlook_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored forecasts by year and method family."""
    return outlook.outlook_totals(TableFolder(spark, data_dir))
