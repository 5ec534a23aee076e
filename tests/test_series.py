"""Tests for release precedence and gap interpolation."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelflow.functions.numbers import to_amount, to_count
from panelflow.functions.series import fill_linearly, longest_gap
from panelflow.operators import series
from panelflow.sources.tables import create_literal_df
from tests.helpers import make_archive, make_members, collect_sorted_rows


def collect_filled_rows(spark, *files):
    series_df = series.country_series(
        make_archive(spark, *files), make_members(spark, "AT", "PL")
    )
    return collect_sorted_rows(series.explode_series(series_df, ["code"]))


def evaluate(spark, column_fn, arrays):
    df = create_literal_df(spark, [(values,) for values in arrays], "v array<double>")
    return [row[0] for row in df.select(column_fn("v")).collect()]


def test_gaps_are_interpolated_by_position_and_flagged(spark):
    header = "freq,indic_de,geo\\TIME_PERIOD\t2012 \t2009 \t2008 \t2007 "
    body = ["A,AVG,AT\t40 p\t: \t10 \t5 ", "A,AVG,PL\t: \t: c", "A,JAN,AT\t1\t2\t3\t4"]
    assert collect_filled_rows(spark, ("demo_gind", header, body)) == [
        ("AT", 2008, 10.0, None, 10.0, False),
        ("AT", 2009, None, None, 25.0, True),
        ("AT", 2012, 40.0, "p", 40.0, False),
        ("PL", 2008, None, None, None, True),
        ("PL", 2009, None, "c", None, True),
        ("PL", 2012, None, None, None, True),
    ]


def test_latest_release_takes_precedence_even_with_missing_value(spark):
    old_release = ("demo_gind", "geo\t2008\t2009\t2010", ["AT\t1\t100\t9"])
    new_release = (
        "demo_gind",
        "geo\t2009\t2010",
        ["AT\t:\t3 a", "AT\t:\t3 b", "AT\t:\t2 z"],
    )
    assert collect_filled_rows(spark, old_release, new_release) == [
        ("AT", 2008, 1.0, None, 1.0, False),
        ("AT", 2009, None, None, 2.0, True),
        ("AT", 2010, 3.0, "b", 3.0, False),
    ]


def test_interpolates_generic_long_format_table(spark):
    observations = [
        (2003, 9.0),
        (2000, 1.0),
        (2000, 3.0),
        (2001, float("nan")),
        (1999, 50.0),
    ]
    df = create_literal_df(
        spark, [("a", *row) for row in observations], "k string, year int, v double"
    )
    series_df = series.build_series_from_rows(df, ["k"], "v", range(2000, 2005))
    assert collect_sorted_rows(
        series.explode_series(series_df, ["k"]), "year", "filled", "is_interpolated"
    ) == [
        (2000, 3.0, False),
        (2001, 6.0, True),
        (2003, 9.0, False),
    ]


VALUES = st.lists(st.none() | st.floats(-1e12, 1e12), min_size=1, max_size=20)


@settings(max_examples=15)
@given(st.lists(VALUES, min_size=10, max_size=30))
def test_fill_linearly_matches_numpy_interp(spark, arrays):
    for values, filled in zip(
        arrays, evaluate(spark, fill_linearly, arrays), strict=True
    ):
        observed = {
            index: value for index, value in enumerate(values) if value is not None
        }
        if not observed:
            assert filled == values
            continue
        expected = np.interp(
            range(len(values)), list(observed), list(observed.values())
        )
        assert filled == pytest.approx(expected, rel=1e-12, abs=1e-300)
        assert all(filled[index] == value for index, value in observed.items())


def test_interpolation_between_extreme_values_does_not_overflow(spark):
    assert evaluate(spark, fill_linearly, [[-1.5e308, None, 1.5e308]]) == [
        [-1.5e308, 0, 1.5e308]
    ]


def test_longest_gap_counts_leading_and_trailing_nulls(spark):
    arrays = [[1.0], [None, None, 1.0, None], [None, 1.0, None, None, None], [None]]
    assert evaluate(spark, longest_gap, arrays) == [0, 2, 3, 1]


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (
            to_count,
            {2.5: "2", 3.5: "4", 2.5000000000000004: "2", -2.5: "-2", 1e16: "None"},
        ),
        (
            to_amount,
            {5.125: "5.12", 5.175: "5.18", 2.675: "2.68", float("nan"): "None"},
        ),
    ],
)
def test_rounds_half_to_even_ignoring_floating_point_error(spark, convert, expected):
    df = create_literal_df(spark, [(value,) for value in expected], "v double")
    rounded = [str(row[0]) for row in df.select(convert(df.v)).collect()]
    assert rounded == list(expected.values())
