"""Analysis job: build trend, correlation and cluster tables from a warehouse."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelflow.operators import clustering, statistics, trends
from panelflow.operators.panel import (
    PANEL_KEY,
    RATE_COLUMNS,
    analytic_panel,
    country_profile,
    read_panel_facts,
    panel_summary,
)
from panelflow.operators.reshape import union_with_label
from panelflow.runtime import durable, run_concurrently
from panelflow.schema import OBSERVED_FACTS, Table, TableStore
from panelflow.sources.folders import Folder
from panelflow.sources.jdbc import Database
from panelflow.sources.versioned import VersionedTable
from panelflow.study import DEFAULT_STUDY, Study

# Compare countries by rates, because absolute flows would only reflect population size.
CORRELATION_TEST_PAIRS = (("net_per_1000", "gdp"), ("net_per_1000", "unemployment"))
CORRELATION_COLUMNS = (*RATE_COLUMNS, "gdp", "unemployment")
REGRESSION_COLUMNS = {"key": "code", "x": "gdp", "y": "net_per_1000"}
Z_SCORE_COLUMNS = {
    "inflow_per_1000": "z_inflow",
    "outflow_per_1000": "z_outflow",
    "gdp": "z_gdp",
    "unemployment": "z_unemployment",
}
ELBOW_KS = range(2, 7)
NUM_CLUSTERS = 3


class CountryClusters:
    """K-means on the standardised features of a country profile, fitted once for all `k_values`."""

    def __init__(self, profile: DataFrame, k_values: Iterable[int]):
        self._ks = list(k_values)
        self._scores = list(Z_SCORE_COLUMNS.values())
        self._scored = statistics.standardize(profile, "code", Z_SCORE_COLUMNS)
        self._fits = clustering.fit_kmeans(self._scored, "code", self._scores, self._ks)

    def elbow(self) -> DataFrame:
        return clustering.elbow_curve(self._scored.sparkSession, self._fits, self._ks)

    def assignment(self, k: int = NUM_CLUSTERS) -> DataFrame:
        """Return each country's cluster and its features in their original units."""
        assigned = clustering.assign_clusters(
            self._scored, "code", self._scores, self._fits, k
        )
        return assigned.drop(*self._scores)


def run_analysis(
    spark: SparkSession,
    store: TableStore,
    output_folder: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write all analysis tables under `output_folder` and return a per-country report.

    All tables use the same snapshot, even during a concurrent load. A rerun overwrites them.
    """
    return _build_country_report(
        _write_tables(spark, read_panel_facts(store), output_folder, study)
    )


def analyse_database(
    database: Database, output_folder: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write the analysis tables from a JDBC warehouse and return a summary of the findings.

    The fact-to-dimension joins are pushed down to the database, which is read only once.
    """
    spark = database.spark
    columns = [*PANEL_KEY, "measure"]

    def extract_fact(fact: Table) -> DataFrame:
        return durable(database.read_labelled(fact).select(*columns, fact.measure))

    flows, indicators = run_concurrently(
        spark, [partial(extract_fact, fact) for fact in OBSERVED_FACTS]
    )
    facts = flows.unionByName(indicators, allowMissingColumns=True)
    extracts = {"star_join_migration": flows, "star_join_indicators": indicators}
    return _summarize_findings(
        extracts | _write_tables(spark, facts, output_folder, study)
    )


def _write_tables(
    spark: SparkSession, facts: DataFrame, output_folder: str, study: Study
) -> dict[str, DataFrame]:
    tables = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        tables[name] = VersionedTable(Folder(spark, output_folder) / name).replace(df)
        return tables[name]

    panel, summary = run_concurrently(
        spark,
        [
            lambda: write("analytic_panel", analytic_panel(facts)),
            lambda: durable(panel_summary(facts)),
        ],
    )
    profile = write("country_profile", country_profile(summary))
    run_concurrently(
        spark,
        [
            partial(_write_clusters, profile, write),
            partial(_write_trends, panel, summary, write, study),
            partial(_write_correlations, profile, write),
            partial(_write_regression, profile, write),
        ],
    )
    return tables


def _write_trends(
    panel: DataFrame, summary: DataFrame, write: Callable, study: Study
) -> None:
    totals = write("yearly_totals", trends.yearly_totals(summary))
    write(
        "endpoint_change",
        trends.endpoint_change(totals, study.first_year, study.last_year),
    )
    recent_balance = write(
        "recent_mean_balance", trends.recent_mean_balance(summary, study.recent_years)
    )
    write(
        "top_country_history",
        trends.top_country_history(panel, trends.top_countries(recent_balance)),
    )


def _write_correlations(profile: DataFrame, write: Callable) -> None:
    write("pearson_test", statistics.pearson_test(profile, CORRELATION_TEST_PAIRS))
    write(
        "correlation_matrix",
        statistics.correlation_matrix(profile, CORRELATION_COLUMNS),
    )


def _write_regression(profile: DataFrame, write: Callable) -> None:
    write("regression_line", statistics.regression_line(profile, **REGRESSION_COLUMNS))
    write("regression_band", statistics.regression_band(profile, **REGRESSION_COLUMNS))


def _write_clusters(profile: DataFrame, write: Callable) -> None:
    clusters = CountryClusters(profile, ELBOW_KS)
    write("kmeans_elbow", clusters.elbow())
    assigned = write("kmeans_assign", clusters.assignment())
    write("cluster_profile", clustering.cluster_profile(assigned, Z_SCORE_COLUMNS))


def _build_country_report(tables: dict[str, DataFrame]) -> DataFrame:
    report = tables["country_profile"].select(
        "code", "net_per_1000", "gdp", "unemployment"
    )
    for metric_df in (
        tables["recent_mean_balance"].select(
            "code", col("mean_net").alias("recent_net")
        ),
        tables["top_country_history"].select("code", "top_rank").distinct(),
        tables["regression_line"].select("code", "fitted"),
        tables["kmeans_assign"].select("code", "cluster"),
    ):
        report = report.join(metric_df, "code", "left")
    return report


def _summarize_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per finding and subject. K-means results use `estimate`, others `value`."""

    def select_finding(
        df: DataFrame, subject: str, value="NULL", estimate="NULL"
    ) -> DataFrame:
        metric_exprs = f"double({value}) AS value", f"double({estimate}) AS estimate"
        return df.selectExpr(f"string({subject}) AS subject", *metric_exprs)

    tables_to_count = ("star_join_migration", "star_join_indicators", "analytic_panel")
    row_counts = union_with_label(
        {name: tables[name].groupBy().count() for name in tables_to_count}, "name"
    )
    findings = {
        "rows": select_finding(row_counts, "name", "count"),
        "change_pct": select_finding(
            tables["endpoint_change"], "measure", "change_pct"
        ),
        "mean_net": select_finding(
            tables["top_country_history"], "code", "mean_net"
        ).distinct(),
        "r": select_finding(tables["pearson_test"], "y", "r"),
        "p": select_finding(tables["pearson_test"], "y", "p"),
        "inertia": select_finding(tables["kmeans_elbow"], "k", estimate="inertia"),
        "countries": select_finding(
            tables["cluster_profile"], "cluster", estimate="countries"
        ),
    }
    return union_with_label(findings, "finding")
