"""Forecasts with covariates: a random forest per flow series on year, GDP and unemployment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    col,
    concat,
    element_at,
    first,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from panelflow.functions.lookups import year_array
from panelflow.functions.numbers import floor_at_zero
from panelflow.functions.series import extrapolate_trend, rmse
from panelflow.models.forest import forest_predictions
from panelflow.operators.forecasting import (
    MIN_VALIDATED_HISTORY,
    TEST_ROWS,
    has_values,
    holdout_slice,
    filter_by_min_history,
    select_models,
    train_slice,
)
from panelflow.runtime import durable, repartition_for_compute
from panelflow.study import ARIMA, COVARIATES, FLOWS, HOLT, RANDOM_FOREST, UNEMPLOYMENT

FLOW_KEYS = ("code", "measure")

_FEATURES = ("years", *COVARIATES)
_FUTURE_FEATURES = tuple(f"future_{name}" for name in _FEATURES)


def _extrapolate_covariate(measure: str, values: str) -> Column:
    """Extrapolate a covariate linearly over `future_years`. Only unemployment is floored at 0."""
    floor = f"CASE WHEN {measure} = '{UNEMPLOYMENT}' THEN 0D END"
    return extrapolate_trend("years", values, "future_years", floor)


def extrapolate_covariates(series: DataFrame, years: range) -> DataFrame:
    """Return each country's `projected` GDP and unemployment for the given years."""
    measure = col("measure")
    eligible_series = series.filter(
        measure.isin(*COVARIATES) & (size("years") >= 2) & has_values()
    )
    exploded_path = posexplode(_extrapolate_covariate("measure", "filled")).alias(
        "step", "projected"
    )
    projections = eligible_series.withColumn("future_years", year_array(years)).select(
        *FLOW_KEYS, exploded_path
    )
    return projections.select(
        *FLOW_KEYS, (col("step") + years[0]).alias("year"), "projected"
    )


def _flows_with_covariates(series: DataFrame) -> DataFrame:
    """Return the flow series whose country has both covariates for exactly the same years.

    A country's four series are pivoted into one row, so its lines are scanned only once.
    """
    measures = (*FLOWS, *COVARIATES)
    series_struct = struct("measure", "years", "filled")
    pivot_columns = (
        first(when(col("measure") == name, series_struct), ignorenulls=True).alias(name)
        for name in measures
    )
    eligible_series = filter_by_min_history(
        series.filter(col("measure").isin(*measures) & has_values())
    )
    flows = (
        eligible_series.groupBy("code")
        .agg(*pivot_columns)
        .select("*", inline(array(*FLOWS)))
    )
    for name in COVARIATES:
        flows = flows.filter(col(name)["years"] == col("years"))
    covariates = (col(name)["filled"].alias(name) for name in COVARIATES)
    return flows.select(*FLOW_KEYS, "years", "filled", *covariates)


def _with_future_covariates(flows: DataFrame) -> DataFrame:
    """Add both covariates, extrapolated over `future_years`."""
    return flows.withColumns(
        {f"future_{c}": _extrapolate_covariate(f"'{c}'", c) for c in COVARIATES}
    )


def align_covariates(series: DataFrame, years: range) -> DataFrame:
    """Return the random forest input, with one row per series and historical or projected year."""
    flows = _flows_with_covariates(series).withColumn("future_years", year_array(years))
    exploded_years = posexplode(concat("years", "future_years")).alias("index", "year")
    return (
        _with_future_covariates(flows)
        .withColumns({name: concat(name, f"future_{name}") for name in COVARIATES})
        .select("*", exploded_years)
        .select(
            *FLOW_KEYS,
            "year",
            (col("index") >= size("years")).alias("is_future"),
            *(get(name, "index").alias(name) for name in ("filled", *COVARIATES)),
        )
    )


def _with_forest_fit(flows: DataFrame) -> DataFrame:
    """Add the random forest forecast `path`, and the historical `low` and `high` that bound it."""
    train_features, future_features = (
        array(*(col(name).cast("array<double>") for name in names))
        for names in (_FEATURES, _FUTURE_FEATURES)
    )
    return repartition_for_compute(
        _with_future_covariates(flows), FLOW_KEYS
    ).withColumns(
        {
            "method": lit(RANDOM_FOREST),
            "low": floor_at_zero(array_min("filled")),
            "high": floor_at_zero(array_max("filled")),
            "path": forest_predictions(train_features, col("filled"), future_features),
        }
    )


def fit_random_forests(series: DataFrame, years: range) -> DataFrame:
    """Fit a random forest per flow series with covariates and forecast its `path` over `years`."""
    flows = _flows_with_covariates(series).withColumn("future_years", year_array(years))
    return _with_forest_fit(flows).select(*FLOW_KEYS, "method", "low", "high", "path")


def _compute_forest_backtests(series: DataFrame) -> DataFrame:
    """Fit forests on the training split and return one row per series with its holdout `rmse`."""
    flows = _flows_with_covariates(series).filter(
        size("years") >= MIN_VALIDATED_HISTORY
    )
    split = flows.withColumns(
        {
            "future_years": holdout_slice("years"),
            "actual": holdout_slice("filled"),
            **{name: train_slice(name) for name in ("filled", *_FEATURES)},
        }
    )
    predictions = _with_forest_fit(split).withColumn(
        "path", transform("path", floor_at_zero)
    )
    return predictions.withColumn("rmse", rmse("actual", "path"))


def backtest_forest(series: DataFrame) -> DataFrame:
    """Return random forest forecasts and their `rmse` on the holdout used for ARIMA and Holt.

    Holdout covariates are also extrapolated, since they would be unknown at forecast time.
    """
    exploded_years = posexplode_outer("future_years").alias("index", "year")
    backtests = _compute_forest_backtests(series).select("*", exploded_years)
    return backtests.select(
        *FLOW_KEYS,
        "year",
        get("actual", "index").alias("actual"),
        *(get(f"future_{name}", "index").alias(name) for name in COVARIATES),
        "low",
        "high",
        get("path", "index").alias("forecast"),
        "rmse",
    )


def compare_methods(series: DataFrame) -> DataFrame:
    """Return every method's holdout RMSE and the `best_method` for each validated flow series.

    The baseline is the ``naive`` forecast, which repeats the last training value. It wins ties,
    so a model is selected only if it beats the baseline. The random forest RMSE is null for a
    series without covariates.
    """
    series = durable(series)
    selection = select_models(series.filter(col("measure").isin(*FLOWS)), FLOW_KEYS)
    naive_forecast = array_repeat(element_at(train_slice("filled"), -1), TEST_ROWS)
    forest_errors = _compute_forest_backtests(series).select(
        *FLOW_KEYS, col("rmse").alias(f"rmse_{RANDOM_FOREST}")
    )
    errors = {
        method: col(f"rmse_{method}")
        for method in ("naive", ARIMA, HOLT, RANDOM_FOREST)
    }
    rounded_errors = array(*(F.round(error, 6) for error in errors.values()))
    best_position = array_position(rounded_errors, array_min(rounded_errors)).cast(
        "int"
    )
    best_method = element_at(lit(list(errors)), best_position)
    return (
        selection.filter("scored")
        .withColumns({"actual": holdout_slice("filled"), "naive": naive_forecast})
        .withColumn("rmse_naive", rmse("actual", "naive"))
        .join(forest_errors, list(FLOW_KEYS), "left")
        .select(*FLOW_KEYS, *errors.values(), best_method.alias("best_method"))
    )
