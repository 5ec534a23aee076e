"""Queries on stored forecasts: listings, errors against actuals, and totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    max_by,
    sqrt,
    var_pop,
    when,
)

from panelflow.functions.numbers import exact_sum, rate
from panelflow.operators.ordering import add_row_number
from panelflow.operators.reshape import join_dimension
from panelflow.schema import (
    DIM_COUNTRY,
    DIM_FLOW_TYPE,
    DIM_TIME,
    FACT_FORECAST,
    TableStore,
)
from panelflow.sources.tables import FilteredStore
from panelflow.study import EMIGRATION, FLOWS, IMMIGRATION, RANDOM_FOREST

_TARGET_KEYS = ["country_id", "time_id", "flow_type_id"]


def _read_forecasts_with_time(store: TableStore) -> DataFrame:
    return join_dimension(store.read(FACT_FORECAST), DIM_TIME, store.read(DIM_TIME))


def list_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return all forecasts with a `position` ordered by country and time."""
    return add_row_number(
        forecasts, ["country_id", "time_id", "forecast_id"], "position"
    )


def country_forecasts(store: TableStore, code: str, flow_type_id: int) -> DataFrame:
    """Return a country's forecasts for one flow type, with a `position` by year and method."""
    country_store = FilteredStore(store, DIM_COUNTRY, col("code") == code)
    forecasts = (
        _read_forecasts_with_time(country_store)
        .filter(col("flow_type_id") == flow_type_id)
        .join(country_store.read(DIM_COUNTRY), "country_id")
        .select("code", "year", "value", "method", "forecast_id")
    )
    return add_row_number(
        forecasts, ["year", "method", "forecast_id"], "position"
    ).drop("forecast_id")


def forecast_errors(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute `rmse` per series and method over all same-year pairs of forecasts and actuals.

    The pairs are never materialized. Their mean squared error is the sum of both variances and the
    squared difference of the means, so each side is aggregated to its moments before the join.
    """

    def compute_moments(
        df: DataFrame, keys: list[str], value: str, prefix: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            count("*").alias(f"{prefix}_rows"),
            avg(col(value).cast("double")).alias(f"{prefix}_mean"),
            var_pop(value).alias(f"{prefix}_variance"),
        )

    forecast_moments = compute_moments(
        forecasts, [*_TARGET_KEYS, "method"], "value", "forecast"
    )
    actual_moments = compute_moments(
        facts.filter(isnotnull("migrants")), _TARGET_KEYS, "migrants", "count"
    )
    pair_count = col("forecast_rows") * col("count_rows")
    bias = col("forecast_mean") - col("count_mean")
    mse = col("forecast_variance") + col("count_variance") + bias * bias
    return (
        forecast_moments.join(actual_moments, _TARGET_KEYS)
        .groupBy("country_id", "flow_type_id", "method")
        .agg(
            F.sum(pair_count).alias("pairs"),
            sqrt(F.sum(pair_count * mse) / F.sum(pair_count)).alias("rmse"),
        )
    )


def _latest_forecast_value(value: str, condition: Column) -> Column:
    """Build an aggregate that takes `value` from the latest stored forecast matching `condition`."""
    return max_by(value, when(condition, col("forecast_id")))


def compute_method_differences(forecasts: DataFrame) -> DataFrame:
    """Return each target's time-series and random forest forecasts, and their difference (`gap`)."""
    is_forest = col("method") == RANDOM_FOREST
    return (
        forecasts.groupBy(*_TARGET_KEYS)
        .agg(
            _latest_forecast_value("method", ~is_forest).alias("series_method"),
            _latest_forecast_value("value", ~is_forest).alias("series_value"),
            _latest_forecast_value("value", is_forest).alias("forest_value"),
        )
        .withColumn("gap", col("series_value") - col("forest_value"))
        .withColumn("gap_pct", rate(col("gap"), col("forest_value"), 100.0))
    )


def outlook_totals(store: TableStore) -> DataFrame:
    """Sum forecasts per year and model family, over countries with both inflow and outflow."""
    flow_name = col("name")
    inflow = col("inflow")
    outflow = col("outflow")
    family = when(col("method") == RANDOM_FOREST, "forest").otherwise("series")
    flow_types = store.read(DIM_FLOW_TYPE).filter(flow_name.isin(*FLOWS))
    return (
        join_dimension(_read_forecasts_with_time(store), DIM_FLOW_TYPE, flow_types)
        .groupBy("country_id", "year", family.alias("family"))
        .agg(
            _latest_forecast_value("value", flow_name == IMMIGRATION).alias("inflow"),
            _latest_forecast_value("value", flow_name == EMIGRATION).alias("outflow"),
        )
        .filter(inflow.isNotNull() & outflow.isNotNull())
        .groupBy("year", "family")
        .agg(
            count("*").alias("countries"),
            exact_sum(inflow).alias("inflow"),
            exact_sum(outflow).alias("outflow"),
            exact_sum(inflow - outflow).alias("net"),
        )
    )
