"""The analysis panel: migration flows and indicators in wide format, by country and year.

Operators that take `facts` expect the output of `read_panel_facts`.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct, when

from panelflow.functions.numbers import rate, weighted_mean
from panelflow.operators.reshape import join_dimension
from panelflow.runtime import run_concurrently
from panelflow.schema import (
    DIM_COUNTRY,
    DIM_FLOW_TYPE,
    DIM_INDICATOR,
    DIM_TIME,
    FACT_INDICATOR,
    FACT_MIGRATION,
    OBSERVED_FACTS,
    Table,
    TableStore,
)
from panelflow.sources.tables import FilteredStore
from panelflow.study import (
    COVARIATES,
    EMIGRATION,
    FLOWS,
    GDP,
    IMMIGRATION,
    POPULATION,
    UNEMPLOYMENT,
)

PANEL_TABLES = (
    FACT_MIGRATION,
    FACT_INDICATOR,
    DIM_COUNTRY,
    DIM_TIME,
    DIM_FLOW_TYPE,
    DIM_INDICATOR,
)
PANEL_KEY = ["code", "year"]
FLOW_COLUMNS = ("inflow", "outflow", "net")
RATE_COLUMNS = ("inflow_per_1000", "outflow_per_1000", "net_per_1000")
PROFILE_COLUMNS = (*FLOW_COLUMNS, *RATE_COLUMNS, "gdp", "unemployment")

# The panel's five inputs, as a mapping from measure to panel column for each fact table.
_INPUTS = {
    FACT_MIGRATION: {IMMIGRATION: "inflow", EMIGRATION: "outflow"},
    FACT_INDICATOR: {
        GDP: "gdp",
        UNEMPLOYMENT: "unemployment",
        POPULATION: "population",
    },
}

# Aggregates that `panel_summary` needs for each input. Rates are undefined for a population of 0.
_INPUT_TOTALS = {
    **dict.fromkeys(FLOWS, {"total": "sum(migrants)", "known": "count(migrants)"}),
    **dict.fromkeys(COVARIATES, {"mean": "avg(double(value))"}),
    POPULATION: {
        "known": "count(nullif(value, 0))",
        "size": "max(double(nullif(value, 0)))",
        "inverse": "avg(try_divide(1, double(value)))",
    },
}


def _read_fact_with_measure(store: TableStore, fact: Table) -> DataFrame:
    measure_names = store.read(fact.kind).selectExpr(
        fact.kind.primary_key, "name AS measure"
    )
    return join_dimension(store.read(fact), fact.kind, measure_names)


def _with_country_and_year(facts: DataFrame, store: TableStore) -> DataFrame:
    with_year = join_dimension(
        facts, DIM_TIME, store.read(DIM_TIME).select("time_id", "year")
    )
    return join_dimension(with_year, DIM_COUNTRY, store.read(DIM_COUNTRY))


def read_labelled_facts(store: TableStore, fact: Table) -> DataFrame:
    """Read a fact table joined to its country, `year`, and flow type or indicator as `measure`."""
    return _with_country_and_year(_read_fact_with_measure(store, fact), store)


def read_panel_facts(
    store: TableStore, fact_tables: Sequence[Table] = OBSERVED_FACTS
) -> DataFrame:
    """Read the panel inputs in long format: `code`, `year`, `measure`, and `migrants` or `value`.

    Each fact table is scanned once, filtered to the ids of the required measures.
    """

    def read_inputs(fact: Table) -> DataFrame:
        filtered_store = FilteredStore(
            store, fact.kind, col("name").isin(*_INPUTS[fact])
        )
        return _read_fact_with_measure(filtered_store, fact).select(
            "country_id", "time_id", "measure", fact.measure
        )

    spark = store.read(DIM_TIME).sparkSession
    fact_dfs = run_concurrently(
        spark, [partial(read_inputs, fact) for fact in fact_tables]
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)
    measures = [fact.measure for fact in fact_tables]
    return _with_country_and_year(unioned, store).select(
        *PANEL_KEY, "measure", *measures
    )


def _pivot_measures(facts: DataFrame, fact_tables: Sequence[Table]) -> DataFrame:
    """Pivot measures by country and year, with one row per combination of values, and add `net`."""
    # Wrap values in a struct so that collect_list keeps nulls.
    aggregates = {
        column: collect_list(when(col("measure") == measure, struct(table.measure)))
        for table in fact_tables
        for measure, column in _INPUTS[table].items()
    }
    pivoted = facts.groupBy(*PANEL_KEY).agg(
        *(expr.alias(f"all_{name}") for name, expr in aggregates.items())
    )
    for column in aggregates:
        pivoted = pivoted.select("*", inline(f"all_{column}").alias(column))
    return pivoted.select(
        *PANEL_KEY, *aggregates, (col("inflow") - col("outflow")).alias("net")
    )


def pair_flows(facts: DataFrame) -> DataFrame:
    """Pivot immigration and emigration into columns per country-year, preserving null counts."""
    return _pivot_measures(facts, [FACT_MIGRATION])


def analytic_panel(facts: DataFrame) -> DataFrame:
    """Build the panel of flows, GDP, unemployment, population and rates per 1,000 inhabitants.

    A country-year is dropped unless it has a fact for all five measures, and a second source fans
    out its rows rather than being summed. `panel_dropouts` reports both cases.
    """
    rates = (
        rate(col(flow), col("population"), 1000.0).alias(name)
        for flow, name in zip(FLOW_COLUMNS, RATE_COLUMNS, strict=True)
    )
    indicators = _INPUTS[FACT_INDICATOR].values()
    return _pivot_measures(facts, OBSERVED_FACTS).select(
        *PANEL_KEY, *FLOW_COLUMNS, *indicators, *rates
    )


def _aggregate_panel_inputs(facts: DataFrame) -> DataFrame:
    """Aggregate the five inputs per country-year and count the `panel_rows` they would produce."""
    agg_exprs, count_columns = [], []
    for columns in _INPUTS.values():
        for measure, column in columns.items():
            count_columns.append(f"{column}_facts")
            for name, expr in {"facts": "count(*)", **_INPUT_TOTALS[measure]}.items():
                agg_exprs.append(
                    f"{expr} FILTER (WHERE measure = '{measure}') AS {column}_{name}"
                )
    grouped = facts.groupBy(*PANEL_KEY).agg(*map(F.expr, agg_exprs))
    return grouped.selectExpr("*", f"{' * '.join(count_columns)} AS panel_rows")


def panel_dropouts(facts: DataFrame) -> DataFrame:
    """Return country-years without exactly one panel row, with their fact counts per measure."""
    inputs = _aggregate_panel_inputs(facts).filter("panel_rows <> 1")
    count_columns = [column for column in inputs.columns if column.endswith("_facts")]
    return inputs.select(*PANEL_KEY, *count_columns, "panel_rows")


def panel_summary(facts: DataFrame) -> DataFrame:
    """Aggregate the `analytic_panel` rows by country and year without materialising them.

    A country-year's rows are the Cartesian product of its inputs, so their aggregates can be
    derived from those of each input. This takes one scan per fact table and one shuffle with
    partial aggregation, regardless of the number of sources. Each measure gets a `_mean` and a
    non-null count (`_rows`); the three flows also get an exact `_sum`.
    """
    flow_exprs = {
        "inflow": ("inflow_total * outflow_facts", "inflow_known * outflow_facts"),
        "outflow": ("outflow_total * inflow_facts", "outflow_known * inflow_facts"),
        "net": (
            "inflow_total * outflow_known - outflow_total * inflow_known",
            "inflow_known * outflow_known",
        ),
    }
    covariate_fanout = "gdp_facts * unemployment_facts"
    columns = []
    for flow, (total, non_null_count) in flow_exprs.items():
        mean = f"try_divide({total}, {non_null_count})"
        per_1000 = f"""if(population_known = 1, 1000 * {mean} / population_size,
            1000 * {mean} * population_inverse)"""
        columns += [
            f"({total}) * {covariate_fanout} * population_facts AS {flow}_sum",
            f"{mean} AS {flow}_mean",
            f"{non_null_count} * {covariate_fanout} * population_facts AS {flow}_rows",
            f"{per_1000} AS {flow}_per_1000_mean",
            f"{non_null_count} * {covariate_fanout} * population_known AS {flow}_per_1000_rows",
        ]
    for indicator in ("gdp", "unemployment"):
        columns += [f"{indicator}_mean", f"panel_rows AS {indicator}_rows"]
    inputs = _aggregate_panel_inputs(facts).filter("panel_rows > 0")
    return inputs.selectExpr(*PANEL_KEY, "panel_rows", *columns)


def country_profile(summary: DataFrame) -> DataFrame:
    """Compute each country's means over its panel rows from a `panel_summary`.

    Rates are means of yearly rates, not ratios of sums.
    """
    means = (
        weighted_mean(f"{name}_mean", f"{name}_rows").alias(name)
        for name in PROFILE_COLUMNS
    )
    return summary.groupBy("code").agg(*means, F.sum("panel_rows").alias("panel_rows"))
