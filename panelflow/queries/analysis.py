"""Trend, correlation and clustering queries over the warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelflow.operators import clustering, panel, statistics, trends
from panelflow.plans import analysis
from panelflow.schema import DIM_COUNTRY, DIM_TIME, FACT_MIGRATION
from panelflow.sources.tables import FilteredStore, TableFolder
from panelflow.study import DEFAULT_STUDY


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.read_panel_facts(TableFolder(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_summary(_facts(spark, data_dir))


def _summarize_panel_for_years(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    tables = FilteredStore(
        TableFolder(spark, data_dir), DIM_TIME, col("year").isin(*years)
    )
    return panel.panel_summary(panel.read_panel_facts(tables))


def pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return immigration, emigration and net migration for each country-year."""
    return panel.pair_flows(
        panel.read_panel_facts(TableFolder(spark, data_dir), [FACT_MIGRATION])
    )


def analytic_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country-year panel used by the analysis queries."""
    return panel.analytic_panel(_facts(spark, data_dir))


def panel_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-years dropped or duplicated in the panel, with fact counts per measure."""
    return panel.panel_dropouts(_facts(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum migration flows across all countries by year."""
    return trends.yearly_totals(_summary(spark, data_dir))


def endpoint_change(
    spark: SparkSession,
    data_dir: str,
    start_year: int = DEFAULT_STUDY.first_year,
    end_year: int = DEFAULT_STUDY.last_year,
) -> DataFrame:
    """Compute the percentage change in total immigration and emigration between two years."""
    summary = _summarize_panel_for_years(spark, data_dir, [start_year, end_year])
    return trends.endpoint_change(trends.yearly_totals(summary), start_year, end_year)


def recent_mean_balance(
    spark: SparkSession, data_dir: str, years: range = DEFAULT_STUDY.recent_years
) -> DataFrame:
    """Compute each country's mean net migration over the given years (recent years by default)."""
    return trends.recent_mean_balance(
        _summarize_panel_for_years(spark, data_dir, years), years
    )


def top_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full net migration history of the top five countries by recent net inflow."""
    top_countries = trends.top_countries(recent_mean_balance(spark, data_dir))
    is_top_country = col("code").isin(*(row.code for row in top_countries))
    facts = panel.read_panel_facts(
        FilteredStore(TableFolder(spark, data_dir), DIM_COUNTRY, is_top_country)
    )
    return trends.top_country_history(panel.analytic_panel(facts), top_countries)


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow totals and the mean net migration rate by region and year."""
    countries = TableFolder(spark, data_dir).read(DIM_COUNTRY)
    return trends.regional_trends(_summary(spark, data_dir), countries)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of migration rates across countries for each year."""
    return trends.rate_quantiles(analytic_panel(spark, data_dir))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean flows, rates, GDP and unemployment."""
    return panel.country_profile(_summary(spark, data_dir))


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Pearson correlation of countries' net migration rate with GDP and with unemployment."""
    return statistics.pearson_test(
        country_profile(spark, data_dir), analysis.CORRELATION_TEST_PAIRS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the three migration rates, GDP and unemployment."""
    return statistics.correlation_matrix(
        country_profile(spark, data_dir), analysis.CORRELATION_COLUMNS
    )


def regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress net migration rate on GDP and return each country's observed and fitted values."""
    return statistics.regression_line(
        country_profile(spark, data_dir), **analysis.REGRESSION_COLUMNS
    )


def regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the regression line's 95% confidence band from 1,000 resamples of the countries."""
    return statistics.regression_band(
        country_profile(spark, data_dir), **analysis.REGRESSION_COLUMNS
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the four clustering features for countries with no missing features."""
    feature_cols = analysis.Z_SCORE_COLUMNS
    return statistics.standardize(
        country_profile(spark, data_dir), "code", feature_cols
    ).drop(*feature_cols)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means elbow curve for two to six country clusters."""
    return analysis.CountryClusters(
        country_profile(spark, data_dir), analysis.ELBOW_KS
    ).elbow()


def kmeans_assign(
    spark: SparkSession, data_dir: str, k: int = analysis.NUM_CLUSTERS
) -> DataFrame:
    """Assign countries to k-means clusters by migration rates, GDP and unemployment."""
    return analysis.CountryClusters(country_profile(spark, data_dir), [k]).assignment(k)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and feature means in original units."""
    return clustering.cluster_profile(
        kmeans_assign(spark, data_dir), analysis.Z_SCORE_COLUMNS
    )
