"""ETL job: load published files into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from panelflow.operators.audit import find_invalid_lines_with_file_name
from panelflow.operators.reshape import union_with_label
from panelflow.operators.series import country_series
from panelflow.runtime import durable, run_concurrently
from panelflow.schema import DIM_COUNTRY, DIMENSIONS, OBSERVED_FACTS, Table
from panelflow.sources.tables import Archive
from panelflow.sources.tsv import read_published_files
from panelflow.study import DEFAULT_STUDY, Study
from panelflow.warehouse import star
from panelflow.warehouse.constraints import (
    filter_invalid_rows,
    flag_violations,
    require_valid,
    filter_valid_rows,
)
from panelflow.warehouse.inspection import measure_total
from panelflow.warehouse.store import Warehouse

LOAD_STARTED = "load-started"
LOAD_FINISHED = "load-finished"

_LOADED_TABLES = DIMENSIONS + OBSERVED_FACTS


class AlreadyLoaded(RuntimeError):
    """The warehouse already contains data that a second load would duplicate or overwrite."""


def run_etl(
    spark: SparkSession,
    input_folder: str,
    location: str,
    members: DataFrame | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Load a new warehouse from `input_folder` and return a report (see `build_load_report`).

    `members` lists the countries by `code` and `name`; the default is the European Union.
    """
    warehouse = Warehouse(spark, location).create()
    _raise_if_loaded(warehouse)
    load(
        warehouse,
        read_published_files(spark, input_folder, study.datasets),
        members,
        study,
    )
    return build_load_report(warehouse)


def load(
    warehouse: Warehouse,
    archive: Archive,
    members: DataFrame | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Interpolate gaps, then build, validate and write all seven tables. Return the filled series.

    Invalid lines and facts that violate a column constraint go to quarantine tables. Every write
    overwrites a whole table, so an interrupted load is safe to rerun.
    """
    _raise_if_loaded(warehouse)
    spark = warehouse.spark
    members = star.build_eu_members(spark) if members is None else members
    (series, tables, rejected), _ = run_concurrently(
        spark,
        [
            lambda: _build_validated_tables(archive, members, study),
            lambda: warehouse.quarantine("lines").replace(
                find_invalid_lines_with_file_name(archive)
            ),
        ],
    )
    warehouse.record(LOAD_STARTED)
    quarantine_writes = [
        partial(warehouse.quarantine(f.name).replace, rejected[f])
        for f in OBSERVED_FACTS
    ]
    run_concurrently(
        spark, [partial(warehouse.load, tables, ordered=True), *quarantine_writes]
    )
    warehouse.record(LOAD_FINISHED)
    return series


def _build_validated_tables(
    archive: Archive, members: DataFrame, study: Study
) -> tuple[DataFrame, dict, dict]:
    """Return the series, the validated tables to load, and each fact table's rejected rows."""
    spark = members.sparkSession
    countries, series = run_concurrently(
        spark,
        [
            lambda: star.build_country_dimension(members),
            lambda: durable(country_series(archive, members, study)),
        ],
    )
    fact_dfs = run_concurrently(
        spark,
        [
            partial(star.build_fact, series, countries, fact, study)
            for fact in OBSERVED_FACTS
        ],
    )
    flagged = {
        fact: flag_violations(df, fact)
        for fact, df in zip(OBSERVED_FACTS, fact_dfs, strict=True)
    }
    tables = {
        DIM_COUNTRY: countries,
        **star.build_static_dimensions(spark, study),
        **{fact: filter_valid_rows(df) for fact, df in flagged.items()},
    }
    require_valid(tables, tables.get)
    return (
        series,
        tables,
        {fact: filter_invalid_rows(df) for fact, df in flagged.items()},
    )


def _raise_if_loaded(warehouse: Warehouse) -> None:
    """Raise unless the warehouse is empty or its previous load did not finish."""
    if warehouse.has_reached(LOAD_STARTED):
        is_loaded = warehouse.has_reached(LOAD_FINISHED)
    else:
        is_loaded = any(warehouse.storage(table).segments() for table in _LOADED_TABLES)
    if is_loaded:
        raise AlreadyLoaded(
            f"The warehouse at {warehouse.folder.path} is already loaded"
        )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Read back each table and report row, rejected and interpolated counts and measure total."""

    def compute_metrics(table: Table) -> DataFrame:
        rejected = interpolated = lit(0).cast("bigint")
        if table in OBSERVED_FACTS:
            rejected = warehouse.quarantine(table.name).read().agg(count("*")).scalar()
            interpolated = count_if("is_interpolated")
        metrics = warehouse.read(table).agg(
            count("*").alias("row_count"),
            interpolated.alias("interpolated"),
            measure_total(table),
        )
        return metrics.select(
            "row_count", rejected.alias("rejected"), "interpolated", "total"
        )

    return union_with_label(
        {table.name: compute_metrics(table) for table in _LOADED_TABLES}, "table_name"
    )
