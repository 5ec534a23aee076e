"""Time-series forecasting for every series in a table: validation, model selection and refit.

Input is one row per series, with the arrays from `panelflow.operators.series`. Series are fitted in
Arrow batches within each partition, so no grouping is needed and no series can become a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from panelflow.functions.numbers import finite_or_null, floor_at_zero, is_finite
from panelflow.functions.series import rmse
from panelflow.models import arima, holt
from panelflow.operators.ordering import mean_and_median, get_top_rows
from panelflow.operators.reshape import with_summary
from panelflow.runtime import repartition_for_compute
from panelflow.sources.tables import create_literal_df
from panelflow.study import ARIMA, HOLT, IMMIGRATION

MIN_HISTORY = 5
TEST_ROWS = 3
MIN_VALIDATED_HISTORY = 7

PARAMETERS = (*arima.PARAMETERS, *holt.PARAMETERS)
SELECTION_COLUMNS = (
    "history",
    "scored",
    "method",
    "rmse",
    "rmse_arima",
    "rmse_holt",
    *PARAMETERS,
)


def filter_by_min_history(series: DataFrame) -> DataFrame:
    """Keep series with at least `MIN_HISTORY` years, adding the year count as `history`."""
    return series.withColumn("history", size("years")).filter(
        col("history") >= MIN_HISTORY
    )


def has_values() -> Column:
    """Check whether a series has a non-null value, which implies all its gaps are filled."""
    return isnotnull(array_max("values"))


def train_slice(values: Column | str) -> Column:
    return F.slice(values, 1, size(values) - TEST_ROWS)


def holdout_slice(values: Column | str) -> Column:
    return F.slice(values, -TEST_ROWS, TEST_ROWS)


def holdout_split(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each series with enough history to one row per year, flagging the holdout rows."""
    history = col("history")
    position = col("index") + 1
    exploded = filter_by_min_history(series).select(
        "*", posexplode_outer("years").alias("index", "year")
    )
    return exploded.select(
        *keys,
        "year",
        get("filled", "index").alias("filled"),
        position.alias("position"),
        history,
        ((history >= MIN_VALIDATED_HISTORY) & (position > history - TEST_ROWS)).alias(
            "is_test"
        ),
    )


def _prepare_model_inputs(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select model inputs and repartition across all cores. All-null series get a null `filled`."""
    filled = when(has_values(), col("filled")).alias("filled")
    return repartition_for_compute(
        filter_by_min_history(series).select(*keys, "history", filled), keys
    )


def fit_arima_models(series: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    """Return one row per series with its ARIMA(1,1,1) fit and forecast `path`."""
    model_inputs = _prepare_model_inputs(series.filter(has_values()), keys)
    fits = model_inputs.withColumn("fit", arima.fit_arima(col("filled"), steps))
    fits = fits.select(*keys, "history", "fit.*")
    return fits.withColumn("loglik", finite_or_null(col("loglik")))


def fit_holt_models(series: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    """Return one row per series with its Holt trend fit and forecast `path`."""
    model_inputs = _prepare_model_inputs(series.filter(has_values()), keys)
    fits = model_inputs.withColumn("fit", holt.fit_holt(col("filled"), steps))
    return fits.select(*keys, "history", "fit.*")


def _with_arima_and_holt_fits(
    df: DataFrame, arima_input: Column, holt_input: Column, steps: int
) -> DataFrame:
    """Add the `arima` and `holt` structs and their `PARAMETERS`. Null inputs are not fitted."""
    fits = {
        ARIMA: arima.fit_arima(arima_input, steps),
        HOLT: holt.fit_holt(holt_input, steps),
    }
    parameters = {name: col(ARIMA)[name] for name in arima.PARAMETERS}
    parameters |= {name: col(HOLT)[name] for name in holt.PARAMETERS}
    return df.withColumns(fits).withColumns(parameters)


def select_models(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each series' `method` by holdout RMSE, fitting on the training split only.

    RMSE is computed on unfloored predictions. Holt must be better at six decimals; ties and series
    too short to be `scored` default to ARIMA, and a model without a finite RMSE ranks last.
    """
    filled = col("filled")
    is_scored = (col("history") >= MIN_VALIDATED_HISTORY) & filled.isNotNull()
    train_values = when(is_scored, train_slice(filled))
    fits = _with_arima_and_holt_fits(
        _prepare_model_inputs(series, keys), train_values, train_values, TEST_ROWS
    )
    fits = fits.withColumn("actual", holdout_slice(filled))
    errors = {
        f"rmse_{m}": finite_or_null(rmse("actual", f"{m}.path")) for m in (ARIMA, HOLT)
    }
    arima_error = col("rmse_arima")
    holt_error = col("rmse_holt")
    is_holt_better = coalesce(
        F.round(holt_error, 6) < F.round(arima_error, 6), holt_error.isNotNull()
    )
    selection_exprs = {
        "scored": is_scored,
        "method": when(is_holt_better, HOLT).otherwise(ARIMA),
        "rmse": when(is_holt_better, holt_error).otherwise(arima_error),
    }
    return (
        fits.withColumns(errors)
        .withColumns(selection_exprs)
        .select(*keys, *SELECTION_COLUMNS, "filled")
    )


def refit_selected(selection: DataFrame, steps: int) -> DataFrame:
    """Refit each selected model on its full history, replacing `PARAMETERS` and adding `path`."""
    inputs = {m: when(col("method") == m, col("filled")) for m in (ARIMA, HOLT)}
    refitted = _with_arima_and_holt_fits(selection, inputs[ARIMA], inputs[HOLT], steps)
    path = coalesce(col(ARIMA)["path"], col(HOLT)["path"])
    return refitted.withColumn("path", path).drop(ARIMA, HOLT, "filled")


def _is_successful_fit() -> Column:
    return forall("path", is_finite)


def forecast_rows(
    fits: DataFrame,
    keys: Sequence[str],
    years: range,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one forecast row per series and year, floored at 0. Failed fits are skipped."""
    exploded = fits.filter(_is_successful_fit()).select(
        "*", posexplode_outer("path").alias("step", "value")
    )
    return exploded.select(
        *keys,
        (col("step") + years[0]).alias("year"),
        *extra_columns,
        floor_at_zero(col("value")).alias("forecast"),
    )


def failed_fits(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the series whose `method` produced a non-finite forecast."""
    return fits.filter(~_is_successful_fit()).select(*keys, "method")


def get_scored_selections(selection: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the selected `method` and its validation `rmse`, where `rmse` is not null."""
    return selection.filter(isnotnull("rmse")).select(*keys, "method", "rmse")


def summarize_model_quality(selection: DataFrame) -> DataFrame:
    """Return selection counts and mean and median RMSE, per method and over ``all`` scored series."""
    errors = selection.select(
        explode(array("method", lit("all"))).alias("method"), "rmse"
    )
    methods = create_literal_df(
        selection.sparkSession, [(ARIMA,), (HOLT,), ("all",)], "method string"
    )
    summary = methods.join(
        mean_and_median(errors, "method", "rmse"), "method", "left"
    ).select(
        "method",
        zeroifnull("count").alias("wins"),
        col("mean").alias("mean_rmse"),
        col("median").alias("median_rmse"),
    )
    return with_summary(summary, selection.agg(F.count("*").alias("scored_series")))


def get_best_fits(selection: DataFrame, count: int = 5) -> DataFrame:
    """Return the country series with the lowest validation RMSE, measured in people."""
    return get_top_rows(
        selection, ["rmse", "code", col("measure") != IMMIGRATION], count
    )
