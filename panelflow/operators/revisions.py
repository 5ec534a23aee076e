"""Revision history of published values, and reconciliation of breakdowns against totals."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    explode,
    expr,
    inline_outer,
    lag,
    lead,
    lit,
    row_number,
    split,
    struct,
    try_element_at,
)

from panelflow.functions.lookups import nested_literal
from panelflow.operators.lines import get_series_lines
from panelflow.operators.series import (
    BREAKDOWN_KEYS,
    FAMILY_KEYS,
    get_latest_records,
    apply_per_family,
    explode_records,
)
from panelflow.sources.tables import Archive
from panelflow.study import DEFAULT_STUDY, FLOWS, Study


class BreakdownSpec(NamedTuple):
    """A dimension's total member and the members that should sum to it."""

    total: str
    parts: Sequence[str]


BREAKDOWN_SPECS = {
    "sex": BreakdownSpec("T", ("M", "F")),
    "age": BreakdownSpec("TOTAL", ("Y0-17", "Y18-66", "Y67-MAX")),
    "citizen": BreakdownSpec("TOTAL", ("FOREIGN", "NATIVE")),
}
_ROLES_TYPE = (
    "map<string, struct<dimension: string, total_pair: string, expected: int>>"
)


def revision_history(archive: Archive, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build the SCD Type 2 history of published values, with one row per `version`.

    A version is valid from its release until the next version's. A release creates a version only
    if it changes the value or the flag, so a cell marked as missing withdraws a value, while
    omitting the series or the year has no effect. `change` is the delta from the previous version.
    """
    return apply_per_family(
        get_series_lines(archive, study.years), partial(_build_versions, study.years)
    )


def _build_versions(years: range, lines: DataFrame) -> DataFrame:
    lines = lines.withColumn("moment", col("released_at"))
    per_release_time = get_latest_records(lines, [*FAMILY_KEYS, "moment"], years)
    records = explode_records(per_release_time, FAMILY_KEYS)
    release_window = Window.partitionBy(*FAMILY_KEYS, "year").orderBy("released_at")
    content = struct("value", "flag")
    compared = records.withColumn(
        "same", lag(content).over(release_window).eqNullSafe(content)
    )
    return compared.filter("NOT same").select(
        *BREAKDOWN_KEYS,
        "year",
        row_number().over(release_window).alias("version"),
        "value",
        "flag",
        "file_id",
        col("released_at").alias("valid_from"),
        lead("released_at").over(release_window).alias("valid_to"),
        (col("value") - lag("value").over(release_window)).alias("change"),
    )


def reconcile_breakdowns(
    archive: Archive,
    specs: Mapping[str, BreakdownSpec] = BREAKDOWN_SPECS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare each published flow total with the sum of its parts, per year and `dimension`.

    Uses only the latest published values, never interpolated ones. `status` is ``incomplete`` if a
    part is missing, and otherwise ``balanced`` or ``unbalanced``. Each series is re-keyed by the
    totals it belongs to, so totals and parts are matched by aggregation rather than by a join.
    Series that differ only in the members in `specs` share a partition, so the lines are shuffled
    only once.
    """
    roles = {
        f"{name}={member}": {
            "dimension": name,
            "total_pair": f"{name}={spec.total}",
            "expected": len(set(spec.parts)),
        }
        for name, spec in specs.items()
        for member in (spec.total, *spec.parts)
    }
    lines = get_series_lines(archive.only(study.only(*FLOWS).datasets), study.years)
    family_key = array_except(
        split("series", ","), lit(list(roles)).cast("array<string>")
    )
    return apply_per_family(
        lines, partial(_reconcile_totals, roles, study.years), family_key
    )


def _reconcile_totals(roles: dict, years: range, lines: DataFrame) -> DataFrame:
    total_key_expr = "transform(split(series, ','), other -> if(other = pair, role.total_pair, other))"
    keyed_by_total = (
        get_latest_records(lines, FAMILY_KEYS, years, flags=False)
        .selectExpr(*FAMILY_KEYS, "statements.value AS values")
        .withColumn("pair", explode(split("series", ",")))
        .withColumn("role", try_element_at(nested_literal(roles, _ROLES_TYPE), "pair"))
        .filter("role IS NOT NULL")
        .withColumn("series", concat_ws(",", expr(total_key_expr)))
        .selectExpr("*", "role.*", "pair = role.total_pair AS is_total")
    )
    year_exprs = ", ".join(
        f"""struct({year} AS year, max(values[{index}]) FILTER (WHERE is_total) AS total,
            int(count(values[{index}]) FILTER (WHERE NOT is_total)) AS parts,
            sum(values[{index}]) FILTER (WHERE NOT is_total) AS parts_sum)"""
        for index, year in enumerate(years)
    )
    sums = (
        keyed_by_total.groupBy(*FAMILY_KEYS, "dimension", "expected")
        .agg(expr(f"array({year_exprs}) AS sums"))
        .select("*", inline_outer("sums"))
        .select(
            *BREAKDOWN_KEYS,
            "year",
            "dimension",
            "expected",
            "total",
            "parts",
            "parts_sum",
        )
    )
    status = "if(parts < expected, 'incomplete', if(gap = 0, 'balanced', 'unbalanced')) AS status"
    return (
        sums.filter("total IS NOT NULL AND parts > 0")
        .selectExpr("*", "round(total - parts_sum, 6) AS gap")
        .selectExpr("* EXCEPT (expected)", status)
    )
