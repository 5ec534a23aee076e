"""Forecast job: refresh the forecast fact table and quality report from published files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from panelflow.functions.lookups import lookup
from panelflow.functions.numbers import AMOUNT_TYPE, fits_amount
from panelflow.operators import forecasting
from panelflow.operators.covariates import FLOW_KEYS, fit_random_forests
from panelflow.operators.series import (
    BREAKDOWN_KEYS,
    build_breakdown_series,
    country_series,
)
from panelflow.runtime import durable, run_concurrently
from panelflow.schema import DIM_COUNTRY
from panelflow.sources.folders import Folder
from panelflow.sources.tables import Archive
from panelflow.sources.tsv import read_published_files
from panelflow.sources.versioned import VersionedTable
from panelflow.study import COVARIATES, DEFAULT_STUDY, FLOWS, Study
from panelflow.warehouse import star
from panelflow.warehouse.loading import publish_forecasts
from panelflow.warehouse.store import Warehouse

_log = logging.getLogger(__name__)


def run_forecast(
    spark: SparkSession, input_folder: str, location: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast from the files under `input_folder` into a loaded warehouse; see `refresh`."""
    archive = read_published_files(
        spark, input_folder, study.only(*FLOWS, *COVARIATES).datasets
    )
    return refresh(Warehouse(spark, location), archive, study)


def refresh(
    warehouse: Warehouse,
    archive: Archive,
    study: Study = DEFAULT_STUDY,
    series: DataFrame | None = None,
) -> DataFrame:
    """Replace the stored forecasts, write the quality report, and return the new forecast facts.

    Each flow series is forecast with its best time-series model and with a random forest. Both are
    trained on the source files, since the stored facts are rounded and may be stale. If the
    archive's `country_series` is already materialised, pass it as `series` to avoid reparsing.
    """
    spark = warehouse.spark
    countries = warehouse.read(DIM_COUNTRY)
    if series is None:
        series = durable(
            country_series(archive, countries, study.only(*FLOWS, *COVARIATES))
        )
    selection = forecasting.select_models(
        series.filter(col("measure").isin(*FLOWS)), FLOW_KEYS
    )
    selected_fits, forest_fits = run_concurrently(
        spark,
        [
            lambda: durable(forecasting.refit_selected(selection, study.horizon)),
            lambda: durable(fit_random_forests(series, study.forecast_years)),
        ],
    )
    columns = (*FLOW_KEYS, "method", "path")
    fits = selected_fits.select(*columns).union(forest_fits.select(*columns))
    report_dir = warehouse.folder / "reports"
    published, *_ = run_concurrently(
        spark,
        [
            lambda: publish_forecasts(
                warehouse, _to_forecast_facts(fits, countries, study), study=study
            ),
            lambda: write_quality_report(selected_fits, report_dir),
            lambda: report_failed_fits(fits, FLOW_KEYS, report_dir),
        ],
    )
    return published


def _to_forecast_facts(
    fits: DataFrame, countries: DataFrame, study: Study
) -> DataFrame:
    """Convert fits to rows for `publish_forecasts`, dropping values that overflow `AMOUNT_TYPE`."""
    fits_with_ids = fits.join(star.get_country_ids(countries), "code").withColumn(
        "flow_type_id", lookup(col("measure"), star.FLOW_TYPE_IDS)
    )
    keys = ["code", "country_id", "flow_type_id", "method"]
    forecast = col("forecast")
    rows = forecasting.forecast_rows(fits_with_ids, keys, study.forecast_years).filter(
        fits_amount(forecast)
    )
    return rows.select(
        *keys, "year", bround(forecast, 2).cast(AMOUNT_TYPE).alias("value")
    )


def write_model_selections(selection: DataFrame, folder: Folder) -> DataFrame:
    """Write the method and validation error of each scored country series, and read them back."""
    scored_selections = forecasting.get_scored_selections(selection, FLOW_KEYS)
    return VersionedTable(folder / "model_choices").replace(scored_selections)


def write_quality_report(selection: DataFrame, folder: Folder) -> None:
    """Write the selected model per series, a model quality summary and the best fits."""
    scored_selections = write_model_selections(selection, folder)
    VersionedTable(folder / "model_quality").replace(
        forecasting.summarize_model_quality(scored_selections)
    )
    VersionedTable(folder / "best_fits").replace(
        forecasting.get_best_fits(scored_selections)
    )


def report_failed_fits(fits: DataFrame, keys: Sequence[str], folder: Folder) -> None:
    """Write the series whose model produced no finite forecast, and warn if there are any."""
    table = VersionedTable(folder / "failed_fits")
    if not table.replace(forecasting.failed_fits(fits, keys)).isEmpty():
        _log.warning(
            "Some series have no forecast; they are listed in %s", table.folder.path
        )


def build_validated_forecasts(
    fits: DataFrame,
    method: str,
    detail_columns: Sequence[str],
    years: range,
    report_folder: str,
) -> DataFrame:
    """Return one method's forecasts for the flow series, excluding and reporting failed fits."""
    fits = durable(
        fits.select(*FLOW_KEYS, *detail_columns, "path", lit(method).alias("method"))
    )
    if not forecasting.failed_fits(fits, FLOW_KEYS).isEmpty():
        report_failed_fits(fits, FLOW_KEYS, Folder(fits.sparkSession, report_folder))
    return forecasting.forecast_rows(fits, FLOW_KEYS, years, detail_columns)


def forecast_series(
    series: DataFrame,
    keys: Sequence[str],
    report_folder: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast each series with its best model, including that model's error and parameters.

    A series whose fit fails produces no rows and is listed in ``failed_fits`` instead.
    """
    selection = forecasting.select_models(series, keys)
    detail_columns = ("history", "method", "rmse", *forecasting.PARAMETERS)
    fits = forecasting.refit_selected(selection, study.horizon)
    fits = durable(fits.select(*keys, *detail_columns, "path"))
    report_failed_fits(fits, keys, Folder(series.sparkSession, report_folder))
    return forecasting.forecast_rows(fits, keys, study.forecast_years, detail_columns)


def forecast_breakdowns(
    archive: Archive, output_folder: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast all breakdowns of every published flow series, overwriting the previous output."""
    series = build_breakdown_series(archive.only(study.only(*FLOWS).datasets), study)
    forecasts = forecast_series(series, BREAKDOWN_KEYS, output_folder, study)
    folder = Folder(series.sparkSession, output_folder)
    return VersionedTable(folder / "breakdown_forecasts").replace(forecasts)
