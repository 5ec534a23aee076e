"""End-to-end tests for the batch jobs, including crash recovery. All input data is synthetic."""

import gzip
from pathlib import Path

import numpy as np
import pytest

from panelflow import cli
from panelflow.plans import etl, forecast, refresh
from panelflow.queries import forecasts
from panelflow.schema import DIM_COUNTRY, FACT_FORECAST, FACT_INDICATOR, FACTS
from panelflow.study import DEFAULT_STUDY
from panelflow.warehouse.star import (
    EU_MEMBERS,
    FLOW_TYPE_IDS,
    build_country_dimension,
    build_eu_members,
    build_static_dimensions,
)
from panelflow.warehouse.store import Warehouse
from tests.helpers import SimulatedCrash, collect_sorted_rows, inject_crash

ANALYSIS_ROW_COUNTS = {
    "analytic_panel": 27 * 17,
    "cluster_profile": 3,
    "correlation_matrix": 25,
    "country_profile": 27,
    "endpoint_change": 2,
    "kmeans_assign": 27,
    "kmeans_elbow": 5,
    "pearson_test": 2,
    "recent_mean_balance": 27,
    "regression_band": 100,
    "regression_line": 27,
    "top_country_history": 5 * 17,
    "yearly_totals": 17,
}


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    """Write one file per dataset, covering all EU members.

    Each file includes missing values, flags, out-of-scope series and a malformed line.
    """
    download_dir = tmp_path_factory.mktemp("downloads")
    rng = np.random.default_rng(5)
    years = range(2006, 2025)
    country_codes = [*(code for code, *_ in EU_MEMBERS), "NO"]
    for source in DEFAULT_STUDY.sources:
        key = ",".join(source.conditions.values())
        lines = [
            ",".join(source.conditions)
            + ",geo\\TIME_PERIOD\t"
            + " \t".join(map(str, years))
        ]
        for series in (
            f"{prefix}{key},{code}" for code in country_codes for prefix in ("", "Q")
        ):
            values = rng.uniform(500, 5000) + rng.normal(10, 30, len(years)).cumsum()
            formats = rng.choice(
                ["{:.1f} ", "{:.0f} p", ": "], len(years), p=[0.8, 0.1, 0.1]
            )
            cells = map(str.format, formats, values)
            lines.append("\t".join([series, *cells]))
        content = "\n".join([*lines, "stray text"]).encode()
        (download_dir / f"{source.dataset}_tabular.tsv.gz").write_bytes(
            gzip.compress(content)
        )
    return str(download_dir)


def test_incremental_refresh_recovers_from_crash_between_merges(
    spark, downloads, tmp_path
):
    dimensions = {
        DIM_COUNTRY: build_country_dimension(build_eu_members(spark)),
        **build_static_dimensions(spark),
    }
    warehouse = Warehouse(spark, str(tmp_path)).create().load(dimensions)
    crash = inject_crash(
        Warehouse, "revise", lambda _, fact, rows: fact == FACT_INDICATOR
    )
    with crash, pytest.raises(SimulatedCrash):
        cli.main(["update", "--input", downloads, "--warehouse", str(tmp_path)])

    report_df = refresh.run_incremental_refresh(spark, downloads, str(tmp_path))
    assert {row[1:6] for row in collect_sorted_rows(report_df)} == {
        (2 * 17, 3 * 17, 20, 3 * 17, 0)
    }
    assert warehouse.quarantine("lines").read().count() == 5
    partitions = [
        {Path(file).parent.name for file in warehouse.read(f).inputFiles()}
        for f in FACTS
    ]
    assert list(map(len, partitions)) == [2, 3, 2]


def test_full_refresh_parses_series_once_for_load_and_forecast(
    spark, downloads, tmp_path
):
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "analysis")
    with inject_crash(forecast, "country_series"):
        summary_df = refresh.run_full_refresh(
            spark, downloads, warehouse_path, output_path
        )
    expected = [(y, 27, 0) if y < 2025 else (y, 0, 108) for y in range(2008, 2030)]
    assert (
        collect_sorted_rows(summary_df, "year", "panel_rows", "forecast_rows")
        == expected
    )


def test_etl_does_not_overwrite_externally_loaded_warehouse(spark, downloads, tmp_path):
    Warehouse(spark, str(tmp_path)).load(
        {DIM_COUNTRY: build_country_dimension(build_eu_members(spark))}
    )
    with pytest.raises(etl.AlreadyLoaded):
        etl.run_etl(spark, downloads, str(tmp_path))


def test_cli_runs_query_and_saves_result(spark, small_tables, tmp_path):
    cli.main(
        [
            "query",
            "preview_facts",
            "--tables",
            small_tables,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_cli_rejects_invalid_paths_before_writing(spark, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    with pytest.raises(SystemExit, match="has no file of lfsa_urgan, migr_emi1ctz"):
        cli.main(["forecast", "--input", str(tmp_path), "--warehouse", warehouse_path])
    with pytest.raises(SystemExit, match="There is no warehouse"):
        cli.main(["sql", "--warehouse", warehouse_path, "SELECT 1"])
    assert not Path(warehouse_path).exists()
