"""Test helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb

from panelflow.sources.tables import (
    FILES_SCHEMA,
    LINES_SCHEMA,
    Archive,
    create_literal_df,
)


def run_sql(statement, data_dir):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [_nulls_first_key(value) for value in row]
    )


def _nulls_first_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9e}"))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or repr(
            left
        ) == repr(right)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in type and value, ignoring order and with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), expected)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def inject_crash(target, name, should_crash=lambda *args: True, after=False):
    """Patch a function to raise `SimulatedCrash` instead of, or `after`, the original call."""
    original = getattr(target, name)

    def wrapper(*args):
        if not should_crash(*args):
            return original(*args)
        if after:
            original(*args)
        raise SimulatedCrash

    return mock.patch.object(target, name, wrapper)


def get_file_mtimes(folder):
    """Map each file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


def make_archive(spark, *files):
    """Build an archive from (dataset, header, lines) tuples, released and received in order."""
    metadata, lines = [], []
    for file_id, (dataset, header, body) in enumerate(files, 1):
        metadata.append(
            (file_id, f"{file_id}.gz", dataset, header, day(file_id), day(file_id))
        )
        lines += [(file_id, number, line) for number, line in enumerate(body, 1)]
    return Archive(
        create_literal_df(spark, metadata, FILES_SCHEMA),
        create_literal_df(spark, lines, LINES_SCHEMA),
    )


def make_members(spark, *codes):
    return create_literal_df(
        spark, [(code, code) for code in codes], "code string, name string"
    )
