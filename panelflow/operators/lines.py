"""Parse raw lines into observations, using the header of each line's source file.

Headers are treated as data rather than schema. Layout metadata is derived once from each file's
header and joined to its lines, so a single query plan can read any number of files, regardless of
their dimensions and periods or the order of either.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, get, isnull

from panelflow.functions import cells
from panelflow.functions.cells import TAB
from panelflow.functions.lookups import nested_literal
from panelflow.runtime import broadcast_if_small
from panelflow.sources.tables import Archive
from panelflow.study import Study

_SERIES_KEY = f"substring_index(line, {TAB}, 1)"
_SOURCES_TYPE = (
    "array<struct<measure: string, dataset: string, conditions: map<string, string>>>"
)


def parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's `dimensions` and `periods`. The last dimension's name ends at a backslash."""
    dimensions_sql = (
        rf"regexp_replace(substring_index(header, {TAB}, 1), r'\\[^,]*+\z', '')"
    )
    periods_sql = f"slice(split(header, {TAB}), 2, length(header))"
    return files.selectExpr(
        "*",
        f"transform(split({dimensions_sql}, ','), name -> {cells.strip('name')}) AS dimensions",
        f"transform({periods_sql}, label -> {cells.strip('label')}) AS periods",
    )


def _with_year_fields(headers: DataFrame, years: range) -> DataFrame:
    """Add `year_fields`: the field index of each year, or 0 if the file omits that year."""
    years_sql = f"sequence({years[0]}, {years[-1]})"
    indices_sql = (
        f"transform({years_sql}, year -> int(array_position(periods, string(year))))"
    )
    return headers.selectExpr("*", f"{indices_sql} AS year_fields")


def with_filters(headers: DataFrame, study: Study) -> DataFrame:
    """Add `filters`: the required dimension members (`wanted`) per `measure` of the file's dataset.

    Null matches any member. Conditions on dimensions that the file lacks are ignored.
    """
    sources = nested_literal(
        [asdict(source) for source in study.sources], _SOURCES_TYPE
    )
    filters_sql = """transform(filter(filters, source -> source.dataset = dataset), source -> struct(
        source.measure AS measure,
        transform(dimensions, name -> try_element_at(source.conditions, name)) AS wanted))"""
    return headers.withColumn("filters", sources).withColumn(
        "filters", expr(filters_sql)
    )


def _members_match_sql(required_members: str) -> str:
    return f"forall(zip_with(members, {required_members}, (m, w) -> w IS NULL OR m = w), met -> met)"


def matches_any_filter() -> Column:
    """Check whether a split line's members match any of its file's `filters`."""
    return expr(
        f"exists(filters, candidate -> {_members_match_sql('candidate.wanted')})"
    )


def with_headers(lines: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Join file-level columns to each line on `file_id`."""
    return lines.join(broadcast_if_small(headers), "file_id", how)


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into `fields`, and its first field into dimension `members`.

    Filters are not pushed below the generator, so each line is split once, not once per predicate.
    """
    split_sql = f"split(line, {TAB}) AS fields, split({_SERIES_KEY}, ',') AS members"
    return lines.selectExpr("*", f"inline(array(struct({split_sql})))")


def structure_error() -> Column:
    """Return the reason a split line does not match its parsed header, or null if it matches."""
    return expr(f"""CASE
        WHEN {cells.is_blank("line")} THEN 'blank'
        WHEN size(fields) - 1 > size(periods) THEN 'extra_fields'
        WHEN size(members) <> size(dimensions) THEN 'bad_key' END""")


def _filter_well_formed(lines: DataFrame) -> DataFrame:
    return split_lines(lines).filter(isnull(structure_error()))


def get_dimension_member(dimension: str) -> Column:
    """Return the line's member for `dimension`, or null if its file lacks that dimension."""
    return get("members", array_position("dimensions", dimension).cast("int") - 1)


def deduplicate_lines(archive: Archive) -> Archive:
    """Drop duplicate lines. Partial aggregation collapses them before the shuffle, avoiding skew."""
    return Archive(archive.files, archive.lines.distinct())


def get_series_lines(archive: Archive, years: range) -> DataFrame:
    """Return the well-formed lines of all datasets, each with its `series` name.

    The name lists ``dimension=member`` pairs sorted by dimension, so it is independent of layout.
    """
    name_parts_sql = """transform(sort_array(dimensions), name -> struct(
        concat(name, '=') AS label, int(array_position(dimensions, name)) - 1 AS index))"""
    headers = _with_year_fields(parse_headers(archive.files), years)
    lines = with_headers(
        archive.lines, headers.selectExpr("*", f"{name_parts_sql} AS name_parts")
    )
    pairs_sql = (
        "transform(name_parts, part -> concat(part.label, get(members, part.index)))"
    )
    return _filter_well_formed(lines).selectExpr(
        "*", f"concat_ws(',', {pairs_sql}) AS series"
    )


def select_raw_cells(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the `keys`, release metadata and unsplit cell text to keep the shuffle small."""
    raw_cells_sql = f"substring(line, length({_SERIES_KEY}) + 1) AS line"
    return lines.selectExpr(
        *keys, "released_at", "file_id", "year_fields", raw_cells_sql
    )


def filter_to_members(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Keep the rows whose `column` exactly matches a `code` in `members`.

    Call this after aggregating lines into series, when countries are no longer hot keys. If
    `members` is small enough to broadcast, Spark pushes the semi join below the aggregation.
    """
    return df.join(members.selectExpr(f"code AS {column}"), column, "left_semi")


def get_study_lines(archive: Archive, study: Study) -> DataFrame:
    """Return the well-formed lines that match a study `measure`, with their place as `code`.

    Most lines belong to other breakdowns. Each filter determines a series key prefix and suffix,
    so prefiltering on those discards nearly all irrelevant lines before they are split.
    """
    pattern_sql = f"array_join(wanted, ',', {TAB})"
    headers = (
        with_filters(
            _with_year_fields(parse_headers(archive.files), study.years), study
        )
        .selectExpr("*", "inline_outer(filters)")
        .filter("measure IS NOT NULL")
        .selectExpr(
            "*",
            f"substring_index({pattern_sql}, {TAB}, 1) AS key_start",
            f"substring_index({pattern_sql}, {TAB}, -1) AS key_end",
        )
    )
    candidate_lines = with_headers(archive.lines, headers).filter(
        f"startswith(line, key_start) AND endswith({_SERIES_KEY}, key_end)"
    )
    lines = _filter_well_formed(candidate_lines).filter(_members_match_sql("wanted"))
    return lines.withColumn("code", get_dimension_member(study.place_dimension))


def build_wide_table(archive: Archive) -> DataFrame:
    """Return one row per well-formed line, padded to one text cell per header period."""
    padding_sql = "array_repeat('', size(periods) + 1 - size(fields))"
    return _filter_well_formed(
        with_headers(archive.lines, parse_headers(archive.files))
    ).selectExpr(
        "file_id",
        "dataset",
        "fields[0] AS series_key",
        "periods",
        f"concat(slice(fields, 2, size(fields)), {padding_sql}) AS cells",
    )


def explode_line_members(archive: Archive) -> DataFrame:
    """Return one row per distinct well-formed line and dimension, with the raw member value."""
    headers = parse_headers(archive.files)
    lines = _filter_well_formed(with_headers(archive.lines, headers))
    series_keys = lines.selectExpr(
        "file_id", "line_no", "fields[0] AS series_key"
    ).distinct()
    return (
        with_headers(series_keys, headers)
        .selectExpr("*", "posexplode(split(series_key, ',')) AS (index, member)")
        .selectExpr(
            "file_id",
            "line_no",
            "dataset",
            "index + 1 AS position",
            "dimensions[index] AS dimension",
            "member",
        )
    )


def with_numbers(lines: DataFrame) -> DataFrame:
    """Add `numbers` from `cells.extract_numeric_strings`, evaluated once as in `split_lines`."""
    return lines.selectExpr(
        "*", f"explode(array({cells.extract_numeric_strings('line')})) AS numbers"
    )


def unpivot_observations(
    lines: DataFrame, columns: list[str], years: range
) -> DataFrame:
    """Unpivot split lines to one row per year present in the file, with `value` and `flag`."""
    cell_sql = "get(fields, field)"
    number_sql = "get(numbers, field)"
    return (
        with_numbers(lines)
        .selectExpr("*", "posexplode_outer(year_fields) AS (index, field)")
        .filter("field > 0")
        .selectExpr(
            *columns,
            f"index + {years[0]} AS year",
            f"{cells.value(number_sql)} AS value",
            f"{cells.extract_flag(cell_sql, number_sql)} AS flag",
        )
    )
