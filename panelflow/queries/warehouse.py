"""Queries that build, validate, load, export and inspect the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from panelflow.functions.numbers import TOTAL
from panelflow.operators import balance
from panelflow.operators.panel import PANEL_TABLES, read_labelled_facts
from panelflow.operators.reshape import union_with_label
from panelflow.queries.inputs import (
    read_repartitioned_archive,
    read_member_series,
    create_scratch_warehouse,
)
from panelflow.runtime import run_concurrently, new_scratch_path
from panelflow.schema import (
    DIM_COUNTRY,
    DIM_FLOW_TYPE,
    DIM_TIME,
    DIMENSIONS,
    FACT_INDICATOR,
    FACT_MIGRATION,
    FACTS,
    OBSERVED_FACTS,
    STAGING_TABLES,
    STAGED_INDICATOR,
    TABLES,
    Table,
)
from panelflow.sources.folders import Folder
from panelflow.sources.jdbc import get_configured_database
from panelflow.sources.tables import TableFolder
from panelflow.study import DEFAULT_STUDY, FLOWS, INDICATORS
from panelflow.warehouse import constraints, inspection, loading, provisioning, star
from panelflow.warehouse.catalog import Catalog
from panelflow.warehouse.store import Warehouse

_BALANCE_BY_NAME = f"""
SELECT code, name, year, inflow, outflow, net
FROM {balance.VIEW_NAME} JOIN dim_country USING (country_id) JOIN dim_time USING (time_id)
"""


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load the stored tables, and return their row and column counts."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    warehouse.copy_from(TableFolder(spark, data_dir))
    return inspection.row_counts(warehouse.base_tables())


def read_warehouse(
    spark: SparkSession, data_dir: str, statement: str = _BALANCE_BY_NAME
) -> DataFrame:
    """Run SQL on the stored tables in place. Defaults to the net balance by country and year."""
    tables = TableFolder(spark, data_dir)
    catalog = Catalog(Folder(spark, new_scratch_path(spark, "catalog")))
    catalog.register({table: tables.location(table) for table in TABLES})
    return catalog.sql(statement)


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, assigning surrogate keys in country code order."""
    return star.build_country_dimension(TableFolder(spark, data_dir).read(DIM_COUNTRY))


def build_fact_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the migration fact table for a new warehouse from the gap-filled flow series."""
    series = read_member_series(spark, data_dir, FLOWS)
    return star.build_fact(series, build_dim_country(spark, data_dir), FACT_MIGRATION)


def build_fact_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator fact table for a new warehouse from the gap-filled indicator series."""
    series = read_member_series(spark, data_dir, INDICATORS)
    return star.build_fact(series, build_dim_country(spark, data_dir), FACT_INDICATOR)


def insert_missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after inserting the forecast years twice to show idempotency."""
    warehouse = create_scratch_warehouse(spark, data_dir, [DIM_TIME])
    existing = warehouse.read(DIM_TIME).select("time_id", lit(False).alias("added"))
    years = star.build_year_table(spark, DEFAULT_STUDY.forecast_years)
    for _ in range(2):
        loading.insert_missing_years(warehouse, years)
    return (
        warehouse.read(DIM_TIME)
        .join(existing, "time_id", "left")
        .fillna(True, ["added"])
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated if the staged rows were appended to the fact tables."""
    read = TableFolder(spark, data_dir).read

    def find_duplicates(fact: Table, key: tuple[str, ...]) -> DataFrame:
        duplicates = constraints.find_duplicate_keys(
            read(fact), read(STAGING_TABLES[fact]), key
        )
        return duplicates.select(
            concat_ws("|", *key).alias("key_value"), "stored", "staged"
        )

    def check_fact(fact: Table) -> DataFrame:
        return union_with_label(
            {n: find_duplicates(fact, key) for n, key in fact.unique_keys.items()},
            "key_name",
        )

    return union_with_label(
        {fact.name: check_fact(fact) for fact in STAGING_TABLES}, "table_name"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the staging and fact tables that have no matching dimension row."""
    read = TableFolder(spark, data_dir).read
    return constraints.find_orphan_keys(
        {t: read(t) for t in (*STAGING_TABLES.values(), *FACTS)}, read
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each not-null, length and range rule."""
    read = TableFolder(spark, data_dir).read
    counts = {
        staging_table.name: constraints.count_rule_violations(read(staging_table), fact)
        for fact, staging_table in STAGING_TABLES.items()
    }
    return union_with_label(counts, "table_name")


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid batches to copies of both fact tables and return a per-batch load report."""
    read = TableFolder(spark, data_dir).read
    warehouse = create_scratch_warehouse(spark, data_dir, DIMENSIONS + OBSERVED_FACTS)
    loads = [
        partial(loading.append_batches, warehouse, f, read(STAGING_TABLES[f]))
        for f in STAGING_TABLES
    ]
    reports = zip(STAGING_TABLES, run_concurrently(spark, loads), strict=True)
    return union_with_label(
        {fact.name: report for fact, report in reports}, "table_name"
    )


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged revisions into a copy of the indicator fact table."""
    fact = FACT_INDICATOR
    warehouse = create_scratch_warehouse(spark, data_dir, [*fact.dimensions, fact])
    staged = TableFolder(spark, data_dir).read(STAGED_INDICATOR)
    merged = loading.upsert_revisions(warehouse, fact, staged)
    relabelled = merged.replace(["updated", "unchanged"], "replaced", ["action"])
    return relabelled.select(
        *fact.natural_key, fact.primary_key, *fact.attributes, "action"
    )


def merge_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest published flows into a copy of the migration fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, [DIM_COUNTRY, FACT_MIGRATION])
    return loading.merge_release(
        warehouse, FACT_MIGRATION, read_repartitioned_archive(spark, data_dir)
    )


def merge_indicator_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest published indicators into a copy of the indicator fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, [DIM_COUNTRY, FACT_INDICATOR])
    return loading.merge_release(
        warehouse, FACT_INDICATOR, read_repartitioned_archive(spark, data_dir)
    )


def layout_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three fact tables in a layout for selective reads and return control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACTS)
    totals = {
        fact.name: inspection.control_totals(warehouse.read(fact), fact)
        for fact in FACTS
    }
    return union_with_label(totals, "table_name")


def provision_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Provision the warehouse in a database and return the constraints it enforces."""
    quarantine = Folder(spark, new_scratch_path(spark, "quarantine"))
    tables = TableFolder(spark, data_dir)
    return provisioning.provision(
        get_configured_database(spark, url), tables, quarantine
    )


def export_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Append all eight tables to a database and return its control totals after the load."""
    database = get_configured_database(spark, url)
    database.load(TableFolder(spark, data_dir), TABLES)
    return inspection.fingerprints(database, TABLES)


def read_from_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load the star schema into a database and read back both fact tables with dimension labels."""
    facts = {"migration": FACT_MIGRATION, "indicator": FACT_INDICATOR}
    database = get_configured_database(spark, url)
    database.load(TableFolder(spark, data_dir), PANEL_TABLES)
    extracts = {
        name: database.read_labelled(fact).select(
            col(fact.primary_key).alias("fact_id"),
            "code",
            "year",
            "measure",
            col(fact.measure).cast(TOTAL).alias("value"),
        )
        for name, fact in facts.items()
    }
    return union_with_label(extracts, "fact")


def net_balance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read a view of immigration, emigration and net balance per country and year."""
    read = TableFolder(spark, data_dir).read
    view = balance.net_balance(read(FACT_MIGRATION), read(DIM_FLOW_TYPE))
    view.createOrReplaceTempView("net_balance")
    return spark.table("net_balance")


def balance_for_country(
    spark: SparkSession, data_dir: str, country_id: int = 1
) -> DataFrame:
    """Filter the balance view to one country. The predicate is pushed down to the fact scan."""
    return net_balance_view(spark, data_dir).filter(col("country_id") == country_id)


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the migration fact table with its total row count."""
    return inspection.preview(
        TableFolder(spark, data_dir).read(FACT_MIGRATION), FACT_MIGRATION
    )


def interpolated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interpolated and flagged counts and the interpolated share per measure and year."""
    tables = TableFolder(spark, data_dir)
    shares = {
        f.name: inspection.estimate_shares(read_labelled_facts(tables, f), f)
        for f in OBSERVED_FACTS
    }
    return union_with_label(shares, "table_name")


def star_join_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the migration facts to their country, region, year and flow type labels."""
    facts = read_labelled_facts(TableFolder(spark, data_dir), FACT_MIGRATION)
    flow_type = col("measure").alias("flow_type")
    return facts.select(
        "migration_id", "code", "name", "region", "year", flow_type, "migrants"
    )


def star_join_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the indicator facts to their country code, year and indicator name."""
    facts = read_labelled_facts(TableFolder(spark, data_dir), FACT_INDICATOR)
    indicator = col("measure").alias("indicator")
    return facts.select("indicator_fact_id", "code", "year", indicator, "value")
