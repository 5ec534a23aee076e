"""Data quality reports on the published files: invalid, duplicate, excluded and missing data."""

from itertools import starmap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
    zip_with,
)

from panelflow.functions import cells
from panelflow.functions.series import longest_gap
from panelflow.operators import lines as parsing
from panelflow.sources.tables import Archive
from panelflow.study import DEFAULT_STUDY, Study

_SKETCH_LG_NOM_ENTRIES = 14


def find_invalid_lines(archive: Archive) -> DataFrame:
    """Return each line that cannot be fully parsed, with the first reason that applies.

    Short lines and lines with an unparseable cell are `usable`: their other cells still load.
    """
    layout_error = coalesce(
        when(isnull("periods"), "unknown_file"),
        parsing.structure_error(),
        when(size("fields") - 1 < size("periods"), "short"),
    )
    lines = parsing.with_headers(
        archive.lines, parsing.parse_headers(archive.files), "left"
    )
    candidate_lines = (
        parsing.split_lines(lines)
        .filter(isnotnull(layout_error) | expr(cells.has_nonstandard_cell("line")))
        .groupBy("file_id", "line_no", "line")
        .agg(F.min(layout_error).alias("fault"), count("*").alias("copies"))
    )
    return candidate_lines.filter(
        f"fault IS NOT NULL OR {cells.has_unparseable_cell('line')}"
    ).selectExpr(
        "file_id",
        "line_no",
        "coalesce(fault, 'bad_cell') AS reason",
        "fault IS NULL OR fault = 'short' AS usable",
        "copies",
        "line",
    )


def find_invalid_lines_with_file_name(archive: Archive) -> DataFrame:
    """Return `find_invalid_lines` with a `file_name` column to trace each line to its source."""
    file_names = archive.files.select("file_id", "file_name")
    return parsing.with_headers(find_invalid_lines(archive), file_names, "left")


def count_line_outcomes(
    archive: Archive, members: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each file's lines by outcome: duplicate, malformed, filtered, non-member or kept."""
    stage = col("stage")
    distinct_lines = col("lines")
    drop_reason = when(parsing.structure_error().isNotNull(), "malformed").when(
        ~parsing.matches_any_filter(), "filtered"
    )
    headers = parsing.with_filters(parsing.parse_headers(archive.files), study)
    per_line = (
        parsing.split_lines(parsing.with_headers(archive.lines, headers))
        .withColumn("stage", drop_reason)
        .withColumn(
            "code",
            when(stage.isNull(), parsing.get_dimension_member(study.place_dimension)),
        )
        .groupBy("file_id", "line_no", "stage", "code")
        .count()
    )
    per_place = per_line.groupBy("file_id", "stage", "code").agg(
        F.sum("count").alias("copies"), count("*").alias("lines")
    )
    member_codes = members.select("code", lit("kept").alias("membership")).distinct()
    outcome = coalesce(stage, "membership", lit("outside"))
    outcomes = ("malformed", "filtered", "outside", "kept")
    per_file = (
        per_place.join(member_codes, "code", "left")
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(col("copies") - distinct_lines).alias("repeated"),
            *(
                F.sum(when(outcome == name, distinct_lines)).alias(name)
                for name in outcomes
            ),
        )
    )
    count_columns = ["line_count", "repeated", *outcomes]
    report = (
        mark_late_files(archive.files)
        .join(per_file, "file_id", "left")
        .fillna(0, count_columns)
    )
    return report.select("file_id", "dataset", *count_columns, "is_late")


def mark_late_files(files: DataFrame) -> DataFrame:
    """Add `is_late`, true if a newer release of the same dataset was received earlier."""
    later_releases = (
        Window.partitionBy("dataset")
        .orderBy(desc("released_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    releases = files.groupBy("dataset", "released_at").agg(
        F.min(F.min("received_at")).over(later_releases).alias("overtaken_at")
    )
    is_late = coalesce(col("overtaken_at") < col("received_at"), lit(False))
    joined = files.join(releases, ["dataset", "released_at"])
    return joined.withColumn("is_late", is_late).drop("overtaken_at")


def dimension_members(archive: Archive) -> DataFrame:
    """Return the distinct members of each dataset's dimensions, with line and file counts."""
    return (
        parsing.explode_line_members(archive)
        .groupBy("dataset", "dimension", "member")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
        )
    )


def find_duplicate_observations(
    archive: Archive, members: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return country-years reported by multiple lines, due to revisions or an overly broad filter.

    An observation is `ambiguous` if the latest file that reports it contains conflicting values.
    """
    keys = ["measure", "code", "year"]
    release_keys = ["released_at", "file_id"]
    columns = ["measure", "code", *release_keys]
    lines = parsing.get_study_lines(archive.only(study.datasets), study)
    deduplicated = lines.select(*columns, "line_no", "line", "year_fields").distinct()
    observations = parsing.unpivot_observations(
        parsing.split_lines(deduplicated), columns, study.years
    )
    per_file = observations.groupBy(*keys, *release_keys).agg(
        count("*").alias("lines"),
        count("value").alias("known"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    has_conflict = expr("known > 0 AND (known < lines OR low < high)")
    duplicates = (
        per_file.groupBy(*keys)
        .agg(
            F.sum("lines").alias("candidates"),
            count("*").alias("file_count"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            max_by(has_conflict, struct(*release_keys)).alias("ambiguous"),
        )
        .filter("candidates > 1")
    )
    distinct_counts = (
        observations.select(*keys, "value").distinct().groupBy(*keys).count()
    )
    return parsing.filter_to_members(
        duplicates.join(distinct_counts, keys), "code", members
    ).selectExpr(
        *keys,
        "candidates",
        "file_count",
        "count AS distinct_values",
        "low",
        "high",
        "ambiguous",
    )


def series_coverage(
    series: DataFrame, members: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report each member's series completeness before gap filling, including absent series."""
    values = col("values")
    known_years = zip_with(
        "years", values, lambda year, value: when(value.isNotNull(), year)
    )
    coverage = series.select(
        "measure",
        "code",
        size("years").alias("year_count"),
        size(F.filter(values, isnull)).alias("missing"),
        size(F.filter("flags", isnotnull)).alias("flagged"),
        array_min(known_years).alias("first_known"),
        array_max(known_years).alias("last_known"),
        longest_gap("values").alias("longest_gap"),
    )
    measures = explode(lit([source.measure for source in study.sources]))
    expected = (
        members.select("code").distinct().select(measures.alias("measure"), "code")
    )
    count_columns = ["year_count", "missing", "flagged", "longest_gap"]
    return expected.join(coverage, ["measure", "code"], "left").fillna(0, count_columns)


def estimate_series_counts(archive: Archive, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count non-null values per dataset and year, and estimate their distinct series and places.

    Theta sketches are exact at low cardinality and otherwise within about 1%, in any row order.
    Lines are reduced to two hashes and one boolean per year before the deduplication shuffle.
    """
    value_sql = cells.value("get(numbers, field)")
    lines = parsing.with_numbers(parsing.get_series_lines(archive, study.years))
    deduplicated = (
        lines.withColumn("place", parsing.get_dimension_member(study.place_dimension))
        .selectExpr(
            "file_id",
            "line_no",
            "dataset",
            "xxhash64(series) AS series",
            "nvl2(place, xxhash64(place), NULL) AS place",
            f"transform(year_fields, field -> if(field > 0, {value_sql}, NULL) IS NOT NULL) AS known",
        )
        .distinct()
    )

    def build_counts_sql(index: int, year: int) -> str:
        filter_sql = f"FILTER (WHERE known[{index}])"
        series_count_sql, place_count_sql = (
            f"theta_sketch_estimate(theta_sketch_agg({column}, {_SKETCH_LG_NOM_ENTRIES}) {filter_sql})"
            for column in ("series", "place")
        )
        return f"""struct({year} AS year, count(*) {filter_sql} AS observations,
            {series_count_sql} AS series_count, {place_count_sql} AS place_count)"""

    per_year = starmap(build_counts_sql, enumerate(study.years))
    per_dataset = deduplicated.groupBy("dataset").agg(
        expr(f"array({', '.join(per_year)}) AS years")
    )
    return per_dataset.selectExpr("dataset", "inline(years)").filter("observations > 0")
