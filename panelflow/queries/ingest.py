"""Ingestion and data quality queries over the published files."""

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators import audit, citizenship, lines, revisions, series
from panelflow.queries.inputs import (
    read_archive_and_members,
    read_repartitioned_archive,
    read_member_series,
    restore_published_files,
    write_and_read_back,
)
from panelflow.sources.tsv import read_published_files
from panelflow.study import DEFAULT_STUDY


def scan_wide_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed lines of the gzipped TSV files as text, with each file's period labels."""
    return lines.build_wide_table(
        read_published_files(spark, restore_published_files(spark, data_dir))
    )


def split_series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line's series key into dimension-member pairs using its file's header."""
    return lines.explode_line_members(read_repartitioned_archive(spark, data_dir)).drop(
        "dataset"
    )


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cell in the study years into a numeric value and a quality flag."""
    years = DEFAULT_STUDY.years
    series_lines = lines.get_series_lines(
        lines.deduplicate_lines(read_repartitioned_archive(spark, data_dir)), years
    )
    observations = lines.unpivot_observations(
        series_lines, ["file_id", "line_no", "dataset", "series"], years
    )
    return observations.select(
        "file_id", "line_no", "year", "dataset", "series", "value", "flag"
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest released yearly totals of all five measures for each member country."""
    return interpolate_gaps(spark, data_dir).drop("filled", "is_interpolated")


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member countries' yearly totals with missing values interpolated and flagged."""
    return series.explode_series(
        read_member_series(spark, data_dir), series.COUNTRY_KEYS
    )


def interpolate_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every published series, then write and return the result in long format."""
    breakdown_series = series.build_breakdown_series(
        read_repartitioned_archive(spark, data_dir)
    )
    observations = series.explode_series(breakdown_series, series.BREAKDOWN_KEYS)
    return write_and_read_back(observations.drop("flag"), "filled-breakdowns")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be fully parsed, storing the raw text and failure reason."""
    return write_and_read_back(
        audit.find_invalid_lines(read_repartitioned_archive(spark, data_dir)),
        "quarantine",
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by ingestion outcome and flag late-arriving files."""
    return audit.count_line_outcomes(*read_archive_and_members(spark, data_dir))


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension members used by each dataset, to help choose filters."""
    return audit.dimension_members(read_repartitioned_archive(spark, data_dir))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations by measure, country and year."""
    return audit.find_duplicate_observations(*read_archive_and_members(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year coverage, gaps and quality flags for each member country's five series."""
    archive, members = read_archive_and_members(spark, data_dir)
    return audit.series_coverage(series.country_series(archive, members), members)


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and geo code counts by dataset and year, for job sizing."""
    return audit.estimate_series_counts(read_repartitioned_archive(spark, data_dir))


def balance_by_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member country's yearly net migration by citizenship."""
    return citizenship.balance_by_citizenship(
        *read_archive_and_members(spark, data_dir)
    )


def top_citizenships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member country's top five citizenships by recent mean net migration."""
    return citizenship.top_citizenships(*read_archive_and_members(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each published value with its validity interval."""
    return write_and_read_back(
        revisions.revision_history(read_repartitioned_archive(spark, data_dir)),
        "revisions",
    )


def reconcile_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published flow total with the sums of its sex, age and citizenship breakdowns."""
    return revisions.reconcile_breakdowns(read_repartitioned_archive(spark, data_dir))
