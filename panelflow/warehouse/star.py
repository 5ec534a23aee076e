"""Builders for the star schema's dimension and fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from panelflow.functions.lookups import lookup
from panelflow.functions.numbers import to_amount, to_count
from panelflow.operators.ordering import add_row_number, add_row_number_to_sorted
from panelflow.operators.series import explode_series
from panelflow.schema import (
    DIM_COUNTRY,
    DIM_FLOW_TYPE,
    DIM_INDICATOR,
    DIM_SOURCE,
    DIM_TIME,
    FACT_INDICATOR,
    FACT_MIGRATION,
    Table,
)
from panelflow.sources.tables import create_literal_df
from panelflow.study import (
    DEFAULT_STUDY,
    EMIGRATION,
    GDP,
    IMMIGRATION,
    POPULATION,
    UNEMPLOYMENT,
    Study,
)
from panelflow.warehouse.constraints import conform_to_schema

FLOW_TYPES = ((1, IMMIGRATION, "migration flows"), (2, EMIGRATION, "migration flows"))
INDICATOR_TYPES = (
    (1, POPULATION, "persons", "Mean annual population"),
    (2, GDP, "EUR at 2010 prices", "GDP per capita"),
    (3, UNEMPLOYMENT, "%", "Unemployment rate at ages 15-74"),
)
FLOW_TYPE_IDS = {name: type_id for type_id, name, *_ in FLOW_TYPES}
INDICATOR_IDS = {name: type_id for type_id, name, *_ in INDICATOR_TYPES}
MEASURE_IDS_BY_FACT = {FACT_MIGRATION: FLOW_TYPE_IDS, FACT_INDICATOR: INDICATOR_IDS}
_TIME_ID_BASE_YEAR = 2007
_ROUNDING = {FACT_MIGRATION: to_count, FACT_INDICATOR: to_amount}

# The member states of the European Union: statistical code, name, region and accession date.
EU_MEMBERS = (
    ("AT", "Austria", "Central Europe", "1995-01-01"),
    ("BE", "Belgium", "Western Europe", "1958-01-01"),
    ("BG", "Bulgaria", "Eastern Europe", "2007-01-01"),
    ("CY", "Cyprus", "Southern Europe", "2004-05-01"),
    ("CZ", "Czechia", "Central Europe", "2004-05-01"),
    ("DE", "Germany", "Western Europe", "1958-01-01"),
    ("DK", "Denmark", "Northern Europe", "1973-01-01"),
    ("EE", "Estonia", "Northern Europe", "2004-05-01"),
    ("EL", "Greece", "Southern Europe", "1981-01-01"),
    ("ES", "Spain", "Southern Europe", "1986-01-01"),
    ("FI", "Finland", "Northern Europe", "1995-01-01"),
    ("FR", "France", "Western Europe", "1958-01-01"),
    ("HR", "Croatia", "Southern Europe", "2013-07-01"),
    ("HU", "Hungary", "Central Europe", "2004-05-01"),
    ("IE", "Ireland", "Western Europe", "1973-01-01"),
    ("IT", "Italy", "Southern Europe", "1958-01-01"),
    ("LT", "Lithuania", "Northern Europe", "2004-05-01"),
    ("LU", "Luxembourg", "Western Europe", "1958-01-01"),
    ("LV", "Latvia", "Northern Europe", "2004-05-01"),
    ("MT", "Malta", "Southern Europe", "2004-05-01"),
    ("NL", "Netherlands", "Western Europe", "1958-01-01"),
    ("PL", "Poland", "Central Europe", "2004-05-01"),
    ("PT", "Portugal", "Southern Europe", "1986-01-01"),
    ("RO", "Romania", "Eastern Europe", "2007-01-01"),
    ("SE", "Sweden", "Northern Europe", "1995-01-01"),
    ("SI", "Slovenia", "Central Europe", "2004-05-01"),
    ("SK", "Slovakia", "Central Europe", "2004-05-01"),
)


def build_eu_members(spark: SparkSession) -> DataFrame:
    """Build the EU member list, which loads use by default."""
    schema = "code string, name string, region string, accession_date string"
    return create_literal_df(spark, EU_MEMBERS, schema)


def build_country_dimension(members: DataFrame) -> DataFrame:
    """Build one row per member code, with ids assigned from 1 in code order.

    Codes are deduplicated by keeping the first row ordered by name, region and accession date.
    """
    conformed = conform_to_schema(members, DIM_COUNTRY)
    details = F.min(struct("name", "code", "region", "accession_date")).alias("details")
    deduped = conformed.groupBy("code").agg(details).select("details.*")
    return add_row_number(deduped, ["code"], "country_id")


def get_country_ids(countries: DataFrame) -> DataFrame:
    """Return the `country_id` for each `code`, taking the lowest if a code is duplicated."""
    return countries.groupBy("code").agg(F.min("country_id").alias("country_id"))


def build_year_table(spark: SparkSession, years: range) -> DataFrame:
    return create_literal_df(spark, [(year,) for year in years], "year int")


def time_id(year_col: str) -> Column:
    """Derive a year's id from a fixed base year, so ids are stable across studies and runs."""
    return col(year_col) - _TIME_ID_BASE_YEAR


def build_time_dimension(years: DataFrame) -> DataFrame:
    """Build time dimension rows at yearly grain, with null quarter and month."""
    return conform_to_schema(
        years.select("year", time_id("year").alias("time_id")), DIM_TIME
    )


def build_static_dimensions(
    spark: SparkSession, study: Study = DEFAULT_STUDY
) -> dict[Table, DataFrame]:
    """Build the four dimensions that depend only on the study configuration."""
    sources = [
        (
            source.source_id,
            study.publisher,
            source.dataset,
            "API TSV",
            ", ".join(f"{name}={value}" for name, value in source.conditions.items()),
        )
        for source in study.sources
    ]
    return {
        DIM_TIME: build_time_dimension(build_year_table(spark, study.years)),
        DIM_FLOW_TYPE: create_literal_df(spark, FLOW_TYPES, DIM_FLOW_TYPE.ddl),
        DIM_SOURCE: create_literal_df(spark, sources, DIM_SOURCE.ddl),
        DIM_INDICATOR: create_literal_df(spark, INDICATOR_TYPES, DIM_INDICATOR.ddl),
    }


def _with_dimension_keys(
    series: DataFrame, countries: DataFrame, fact: Table, study: Study
) -> DataFrame:
    """Filter series to the fact table's measures and add country, measure and source ids."""
    measure_ids = MEASURE_IDS_BY_FACT[fact]
    measure = col("measure")
    ids = {
        fact.kind.primary_key: lookup(measure, measure_ids),
        "source_id": lookup(measure, {s.measure: s.source_id for s in study.sources}),
    }
    filtered = series.filter(measure.isin(*measure_ids))
    return filtered.join(countries.select("code", "country_id"), "code").withColumns(
        ids
    )


def _build_yearly_facts(keyed: DataFrame, fact: Table, study: Study) -> DataFrame:
    rows = explode_series(
        keyed, ["country_id", fact.kind.primary_key, "source_id"]
    ).withColumns(
        {
            "time_id": time_id("year"),
            fact.measure: _ROUNDING[fact](col("filled")),
            "quality_flag": col("flag"),
        }
    )
    return conform_to_schema(rows, fact).drop(fact.primary_key)


def build_fact_rows(
    series: DataFrame, countries: DataFrame, fact: Table, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Convert country series to migration or indicator fact rows, without primary keys.

    `countries` must have one row per code. Dimension keys are resolved before exploding the series.
    """
    return _build_yearly_facts(
        _with_dimension_keys(series, countries, fact, study), fact, study
    )


def build_fact(
    series: DataFrame, countries: DataFrame, fact: Table, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build rows as in `build_fact_rows` and assign primary keys starting at 1.

    Keys are ordered by flow type or indicator, country and year. Years are already in order within
    each series, so only the series need sorting.
    """
    keyed = _with_dimension_keys(series, countries, fact, study).orderBy(
        fact.kind.primary_key, "country_id"
    )
    return add_row_number_to_sorted(
        _build_yearly_facts(keyed, fact, study), fact.primary_key
    )
