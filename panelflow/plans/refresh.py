"""Full and incremental refresh pipelines for a warehouse and its forecasts."""

import logging
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, zeroifnull

from panelflow.functions.numbers import exact_sum, sum_or_zero
from panelflow.operators.audit import find_invalid_lines_with_file_name
from panelflow.operators.balance import net_balance
from panelflow.plans import etl, forecast
from panelflow.plans.analysis import run_analysis
from panelflow.runtime import run_concurrently
from panelflow.schema import (
    DIM_COUNTRY,
    DIM_FLOW_TYPE,
    DIM_TIME,
    FACT_FORECAST,
    OBSERVED_FACTS,
)
from panelflow.sources.folders import Folder
from panelflow.sources.tables import Archive
from panelflow.sources.tsv import read_published_files
from panelflow.sources.versioned import VersionedTable
from panelflow.study import DEFAULT_STUDY, Study
from panelflow.warehouse import loading, star
from panelflow.warehouse.store import Warehouse

_log = logging.getLogger(__name__)


def run_full_refresh(
    spark: SparkSession,
    input_folder: str,
    location: str,
    output_folder: str,
    members: DataFrame | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the load, analysis and forecast stages, and return yearly totals and forecast counts.

    The warehouse records each completed stage. If a stage fails, downstream stages do not run, and
    the next run resumes from the failed stage.
    """
    warehouse = Warehouse(spark, location).create()

    @cache
    def get_archive() -> Archive:
        return read_published_files(spark, input_folder, study.datasets)

    results = {}
    stages = {
        etl.LOAD_FINISHED: lambda: etl.load(warehouse, get_archive(), members, study),
        "analysis-finished": lambda: run_analysis(
            spark, warehouse, output_folder, study
        ),
        "forecast-finished": lambda: forecast.refresh(
            warehouse, get_archive(), study, series=results.get(etl.LOAD_FINISHED)
        ),
    }
    for milestone, stage in stages.items():
        if warehouse.has_reached(milestone):
            _log.info("Skipping a stage, as an earlier run recorded %s", milestone)
            continue
        results[milestone] = stage()
        warehouse.record(milestone)

    totals = VersionedTable(Folder(spark, output_folder) / "yearly_totals").read()
    forecast_counts = warehouse.read(FACT_FORECAST).groupBy("time_id").count()
    return (
        warehouse.read(DIM_TIME)
        .join(totals, "year", "left")
        .join(forecast_counts, "time_id", "left")
        .select(
            "year",
            "inflow",
            "outflow",
            "net",
            zeroifnull("panel_rows").alias("panel_rows"),
            zeroifnull("count").alias("forecast_rows"),
        )
        .orderBy("year")
    )


def run_incremental_refresh(
    spark: SparkSession, input_folder: str, location: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Upsert published files into both fact tables of a loaded warehouse and refresh its forecasts.

    Every step is idempotent, so an interrupted refresh is safe to rerun. Returns each country's
    row counts, inserted and updated fact counts, net balance and indicator total.
    """
    warehouse = Warehouse(spark, location).open()
    archive = read_published_files(spark, input_folder, study.datasets)
    # Insert the years first, or both concurrent merges would write to the time dimension.
    loading.insert_missing_years(warehouse, star.build_year_table(spark, study.years))
    merge = partial(
        loading.merge_release, warehouse, archive=archive, study=study, check_keys=True
    )
    flows, indicators, _ = run_concurrently(
        spark,
        [
            *(partial(merge, fact) for fact in OBSERVED_FACTS),
            lambda: loading.quarantine_rows(
                warehouse, "lines", find_invalid_lines_with_file_name(archive)
            ),
        ],
    )
    forecasts = forecast.refresh(warehouse, archive, study)

    report_inputs = [
        warehouse.read(DIM_COUNTRY).select("country_id", "code"),
        flows.select("country_id", "migration_id", "action"),
        indicators.select("country_id", "indicator_fact_id", "action", "value"),
        forecasts.select("country_id", "forecast_id"),
        net_balance(flows, warehouse.read(DIM_FLOW_TYPE)).select("country_id", "net"),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs
    )
    totals = unioned.groupBy("country_id").agg(
        count("code").alias("listed"),
        count("migration_id").alias("migration_rows"),
        count("indicator_fact_id").alias("indicator_rows"),
        count("forecast_id").alias("forecast_rows"),
        *(
            count_if(col("action") == action).alias(action)
            for action in ("inserted", "updated")
        ),
        sum_or_zero("net").alias("net"),
        exact_sum(col("value")).alias("indicator_total"),
    )
    return totals.filter("listed > 0").drop("listed")
