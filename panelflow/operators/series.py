"""Yearly series: select the latest record for each year, then interpolate missing values.

Each series is held as one row of arrays in year order and is only exploded to one row per year at
the end. The study's years bound the row size, and each shuffle moves the series key once instead of
once per year.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from panelflow.functions import cells
from panelflow.functions.numbers import finite_or_null
from panelflow.functions.series import fill_linearly
from panelflow.operators.lines import (
    select_raw_cells,
    filter_to_members,
    get_series_lines,
    split_lines,
    get_study_lines,
    with_numbers,
)
from panelflow.runtime import get_parallelism
from panelflow.sources.tables import Archive
from panelflow.study import DEFAULT_STUDY, Study

COUNTRY_KEYS = ("measure", "code")
BREAKDOWN_KEYS = ("dataset", "series")
FAMILY_KEYS = ("family", *BREAKDOWN_KEYS)

_LINES_PER_TASK = 100_000
_COUNTED_SLOTS = 2**14
_NON_NULL_RECORDS = "filter(statements, slot -> slot IS NOT NULL)"


def get_latest_records(
    lines: DataFrame, keys: Sequence[str], years: range, flags: bool = True
) -> DataFrame:
    """Return one row per series with `statements`: each year's latest record, or null if absent.

    Structs compare field by field, so the maximum is the record from the latest release. `max`
    ignores duplicates and aggregates map-side, so a series repeated a million times still shuffles
    only one row per task. Pass `flags=False` to skip parsing the flags.
    """

    def build_latest_record_expr(index: int, year: int) -> str:
        field = f"year_fields[{index}]"
        number = f"get(numbers, {field})"
        flag = (
            cells.extract_flag(f"get(fields, {field})", number)
            if flags
            else "string(NULL)"
        )
        return f"""max(CASE WHEN {field} > 0 THEN struct(released_at, file_id,
            {cells.value(number)} AS value, {flag} AS flag, {year} AS year) END)"""

    year_exprs = ", ".join(starmap(build_latest_record_expr, enumerate(years)))
    return (
        with_numbers(lines)
        .groupBy(*keys)
        .agg(expr(f"array({year_exprs}) AS statements"))
    )


def with_series_arrays(records: DataFrame) -> DataFrame:
    """Add parallel `years`, `values`, `flags` and `filled` arrays over the years with a record."""
    arrays = ("stated.year AS years", "stated.value AS values", "stated.flag AS flags")
    non_null_records = records.selectExpr("*", f"{_NON_NULL_RECORDS} AS stated")
    return non_null_records.selectExpr("* EXCEPT (stated)", *arrays).withColumn(
        "filled", fill_linearly("values")
    )


def collect_series(
    lines: DataFrame, keys: Sequence[str], years: range, flags: bool = True
) -> DataFrame:
    """Aggregate lines into one row per series (see `with_series_arrays`)."""
    return with_series_arrays(get_latest_records(lines, keys, years, flags)).drop(
        "statements"
    )


def build_series_from_rows(
    df: DataFrame, keys: Sequence[str], value_column: str, years: range
) -> DataFrame:
    """Build series (see `with_series_arrays`) from any long-format table with a `year` column.

    Duplicate years keep the maximum value. NaN and infinities are treated as missing.
    """
    cleaned = df.select(
        *keys, "year", finite_or_null(col(value_column).cast("double")).alias("value")
    )
    year_exprs = ", ".join(
        f"max(if(year = {year}, struct(value, string(NULL) AS flag, {year} AS year), NULL))"
        for year in years
    )
    grouped = cleaned.filter(col("year").between(years[0], years[-1])).groupBy(*keys)
    return with_series_arrays(
        grouped.agg(expr(f"array({year_exprs}) AS statements"))
    ).drop("statements")


def country_series(
    archive: Archive, members: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the yearly totals of the member countries, with one row per `measure` and `code`."""
    lines = get_study_lines(archive.only(study.datasets), study)
    return filter_to_members(
        collect_series(lines, COUNTRY_KEYS, study.years), "code", members
    )


def apply_per_family(
    lines: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    family_key: Column | str = "series",
) -> DataFrame:
    """Apply `aggregate` to the output of `get_series_lines` in partitions of bounded size.

    `aggregate` must group by `family` first. Parsed cells are many times larger than their raw
    text, so lines are repartitioned by series family before parsing and `aggregate` needs no
    shuffle. Skewed families too large for one task are detected by a count and repartitioned
    round-robin instead, so their lines are partially aggregated before being shuffled by key.
    """
    lines = select_raw_cells(lines, BREAKDOWN_KEYS).withColumn(
        "family", xxhash64("dataset", family_key)
    )
    bucket = pmod("family", lit(_COUNTED_SLOTS))
    bucket_counts = dict(lines.groupBy(bucket).count().collect())
    skew_threshold = _LINES_PER_TASK + sum(bucket_counts.values()) / _COUNTED_SLOTS
    skewed_buckets = {
        bucket_id: count
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    }

    def repartition_and_aggregate(
        df: DataFrame, line_count: int, *keys: str
    ) -> DataFrame:
        num_partitions = max(
            get_parallelism(lines.sparkSession), math.ceil(line_count / _LINES_PER_TASK)
        )
        return aggregate(split_lines(df.repartition(num_partitions, *keys))).drop(
            "family"
        )

    is_skewed = bucket.isin(list(skewed_buckets))
    skewed_count = sum(skewed_buckets.values())
    unskewed = repartition_and_aggregate(
        lines.filter(~is_skewed), sum(bucket_counts.values()) - skewed_count, "family"
    )
    return (
        unskewed.union(repartition_and_aggregate(lines.filter(is_skewed), skewed_count))
        if skewed_buckets
        else unskewed
    )


def build_breakdown_series(archive: Archive, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build series for all breakdowns and geographies by `dataset` and `series`, without flags."""
    aggregate = partial(
        collect_series, keys=FAMILY_KEYS, years=study.years, flags=False
    )
    return apply_per_family(get_series_lines(archive, study.years), aggregate)


def explode_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per series and reported year, marking null values as `is_interpolated`."""
    return series.selectExpr("*", "posexplode(years) AS (index, year)").selectExpr(
        *keys,
        "year",
        "values[index] AS value",
        "flags[index] AS flag",
        "filled[index] AS filled",
        "values[index] IS NULL AS is_interpolated",
    )


def explode_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per series and reported year, with its release and no interpolation."""
    exploded = records.selectExpr(*keys, f"inline({_NON_NULL_RECORDS})")
    return exploded.select(*keys, "year", "value", "flag", "file_id", "released_at")
