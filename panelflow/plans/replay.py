"""Rolling-origin backtesting to measure out-of-sample forecast error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    isnotnull,
    posexplode,
    sqrt,
    when,
)

from panelflow.functions.series import fill_linearly
from panelflow.operators import forecasting
from panelflow.operators.covariates import FLOW_KEYS
from panelflow.plans.forecast import report_failed_fits
from panelflow.runtime import broadcast_if_small, durable
from panelflow.sources.folders import Folder
from panelflow.sources.versioned import VersionedTable

_KEYS = (*FLOW_KEYS, "origin")
# Scale factor for errors whose squares would overflow. A power of two keeps the scaling exact.
_OVERFLOW_SCALE = 2.0**600


def replay_forecasts(
    series: DataFrame, origins: range, horizon: int, report_folder: str
) -> DataFrame:
    """Interpolate, select a model and forecast as of each origin year, alongside `actual` values.

    Gaps are interpolated separately for each origin, since using the whole series would leak future
    data. The RMSE per measure and horizon is written to ``replay_errors`` and joined to each row as
    `horizon_rmse`. Fits without a finite result are listed in ``failed_fits``.
    """
    report_dir = Folder(series.sparkSession, report_folder)
    by_origin = series.select("*", posexplode("years").alias("last", "origin"))
    by_origin = by_origin.filter(col("origin").isin(*origins))
    actuals_expr = f"""transform(sequence(origin + 1, origin + {horizon}),
        year -> get(values, int(array_position(years, year)) - 1)) AS actuals"""
    history_exprs = (
        f"slice({name}, 1, last + 1) AS {name}" for name in ("years", "values")
    )
    history = by_origin.selectExpr(*_KEYS, actuals_expr, *history_exprs).withColumn(
        "filled", fill_linearly("values")
    )
    history = history.filter(forecasting.has_values() & isnotnull(array_max("actuals")))

    selection = forecasting.select_models(history, [*_KEYS, "actuals"])
    fits = durable(forecasting.refit_selected(selection, horizon))
    report_failed_fits(fits, _KEYS, report_dir)

    detail_columns = ("history", "method", *forecasting.PARAMETERS)
    steps = forecasting.forecast_rows(
        fits, [*_KEYS, "actuals"], range(1, horizon + 1), detail_columns
    )
    time_exprs = "origin + year AS year", "year AS horizon"
    forecasts = steps.selectExpr(
        *_KEYS, *time_exprs, *detail_columns, "forecast", "actuals[year - 1] AS actual"
    )
    forecasts = forecasts.filter("actual IS NOT NULL")
    errors = VersionedTable(report_dir / "replay_errors").replace(
        _compute_horizon_rmse(forecasts)
    )
    with_rmse = forecasts.join(broadcast_if_small(errors), ["measure", "horizon"])
    return with_rmse.select(*forecasts.columns, "horizon_rmse")


def _compute_horizon_rmse(forecasts: DataFrame) -> DataFrame:
    error = col("forecast") - col("actual")
    rmse, scaled_rmse = (
        scale * sqrt(avg((error / scale) ** 2)) for scale in (1.0, _OVERFLOW_SCALE)
    )
    return forecasts.groupBy("measure", "horizon").agg(
        when(rmse < float("inf"), rmse).otherwise(scaled_rmse).alias("horizon_rmse"),
        count("*").alias("row_count"),
    )
