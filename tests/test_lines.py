"""Tests for line and cell parsing. The malformed lines and cells are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelflow.operators import audit, lines
from panelflow.queries import ingest, ingest_sql
from panelflow.study import Source, Study
from tests.helpers import make_archive, make_members, collect_sorted_rows, run_sql

CELLS = {
    "123": (123.0, None),
    "123 ": (123.0, None),
    "7.5 bep": (7.5, "bep"),
    "-4 b e": (-4.0, "b"),
    "  +7\u00a0P ": (7.0, "P"),
    "1e3": (1000.0, None),
    ".5": (0.5, None),
    "5. ": (5.0, None),
    "5 :": (5.0, None),
    "5 : c": (5.0, None),
    "5 :c": (5.0, ":c"),
    "": (None, None),
    " \u2003": (None, None),
    ":": (None, None),
    ": c": (None, "c"),
    "abc p": (None, "p"),
    f'9 "{"n" * 6000}" more': (9.0, f'"{"n" * 6000}"'),
}
INVALID_NUMBERS = (
    "12p",
    "12d",
    "12f",
    "1,5",
    "nan",
    "Infinity",
    "1e999",
    "9" * 400,
    ".",
    "\u0661",
)


def test_cells_split_into_value_and_flag(spark):
    expected = {**CELLS, **dict.fromkeys(INVALID_NUMBERS, (None, None))}
    archive = make_archive(
        spark, ("d", "geo\t2008\t2009", [f"X\t{c}\t{c}" for c in expected])
    )
    years = range(2008, 2010)
    parsed_df = lines.unpivot_observations(
        lines.get_series_lines(archive, years), ["line_no"], years
    )
    assert collect_sorted_rows(parsed_df) == [
        (line_no, year, *result)
        for line_no, result in enumerate(expected.values(), 1)
        for year in years
    ]


def parse_cell(cell):
    """Split a cell on whitespace and return (value, flag, is_valid)."""
    value_token, flag_token, *_ = *cell.split(), ":", ":"
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value_token, re.ASCII
    )
    value = (
        float(value_token) if is_number and math.isfinite(float(value_token)) else None
    )
    return (
        value,
        None if flag_token == ":" else flag_token,
        value is not None or value_token == ":",
    )


CELL_FRAGMENTS = st.sampled_from([*"019.eE+-:d$\\'  \u00a0\u3000", "999", "\U00010400"])


@settings(max_examples=8)
@given(
    st.lists(
        st.lists(CELL_FRAGMENTS, max_size=7).map("".join), min_size=150, max_size=150
    )
)
def test_cell_parsing_matches_reference_parser(spark, cells):
    archive = make_archive(
        spark, ("d", "geo\t2008\t2007", [f"X\t{cell}\t1" for cell in cells])
    )
    years = range(2008, 2009)
    parsed_df = lines.unpivot_observations(
        lines.get_series_lines(archive, years), ["line_no"], years
    )
    expected = [(line_no, *parse_cell(cell)) for line_no, cell in enumerate(cells, 1)]
    assert collect_sorted_rows(parsed_df.drop("year")) == [row[:3] for row in expected]
    assert collect_sorted_rows(audit.find_invalid_lines(archive), "line_no") == [
        r[:1] for r in expected if not r[3]
    ]


def test_series_key_is_independent_of_header_layout(spark):
    archive = make_archive(
        spark,
        ("d", "sex,age,geo\\TIME\t2008 ", ["F,Y5,AT\t1"]),
        ("d", "geo, sex ,age\\time\t2008", ["AT,F,Y5\t2"]),
    )
    series_df = lines.get_series_lines(archive, range(2008, 2009))
    assert collect_sorted_rows(series_df, "series") == [("age=Y5,geo=AT,sex=F",)] * 2


def test_filters_match_exactly_and_ignore_missing_dimensions(spark):
    study = Study(
        sources=(
            Source(1, "men", "d", {"freq": "A", "sex": "M", "unit": "NR"}),
            Source(2, "women", "d", {"freq": "A", "sex": "F", "unit": "NR"}),
        )
    )
    near_misses = [
        "A,AT,m,x,NR",
        "A,AT,M ,x,NR",
        "A,AT,M,x,XNR",
        "AA,AT,M,x,NR",
        "A,NO,M,x,NR",
    ]
    archive = make_archive(
        spark,
        (
            "d",
            "freq,geo,sex,other,unit\t2008",
            ["A,AT,M,x,NR", "A,AT,F,y,NR", *near_misses],
        ),
        ("d", "geo,sex\t2008", ["PL,F", "PL,T"]),
        ("d", "area,sex\t2008", ["AT,M"]),
        ("other", "geo,sex\t2008", ["AT,M"]),
    )
    members = make_members(spark, "AT", "PL", "PL")
    filtered_df = lines.filter_to_members(
        lines.get_study_lines(archive, study), "code", members
    )
    assert collect_sorted_rows(filtered_df, "measure", "code") == [
        ("men", "AT"),
        ("women", "AT"),
        ("women", "PL"),
    ]


def test_invalid_lines_report_first_failed_check(spark):
    reasons = {
        None: "blank",
        " \t": "blank",
        "A\t1\t2\t3": "extra_fields",
        "A\t1\t2": "bad_key",
        "A,AT\tx": "short",
        **{f"A,AT\t1\t {cell} p": "bad_cell" for cell in INVALID_NUMBERS},
    }
    valid_lines = ["A,AT\t\t: c", "A,AT\t-1e5 x\t ", f"A,AT\t{'9' * 30}\t.5"]
    archive = make_archive(
        spark, ("d", "freq,geo\t2008\t2009", [*reasons, *valid_lines])
    )
    assert (
        dict(audit.find_invalid_lines(archive).select("line", "reason").collect())
        == reasons
    )


def test_approx_series_counts_are_within_tolerance(spark, medium_tables):
    exact = sorted(run_sql(ingest_sql.EXACT_SERIES_COUNTS, medium_tables)[1])
    estimated = collect_sorted_rows(ingest.approx_series_counts(spark, medium_tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
