"""Tests for row numbering, top-k and medians across multiple partitions."""

import statistics

import pytest
from pyspark.sql.functions import col

from panelflow.operators.ordering import mean_and_median, add_row_number, get_top_rows
from tests.helpers import collect_sorted_rows, session_settings


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS grp", "hash(id) AS value"
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_row_numbers_are_consecutive_in_sort_order(spark, size):
    df = make_skewed_df(spark, size)
    numbered_df = add_row_number(df, ["grp", "value"], "n", start=2**40)
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(collect_sorted_rows(df), 2**40)
    ]


def test_medians_are_exact_for_odd_and_even_group_sizes(spark):
    df = make_skewed_df(spark, 1001)
    groups = {}
    for group, value in df.collect():
        groups.setdefault(group, []).append(value)
    assert {len(values) % 2 for values in groups.values()} == {0, 1}
    result_df = mean_and_median(df, "grp", "value")
    assert collect_sorted_rows(result_df, "grp", "count", "median") == [
        (group, len(values), statistics.median(values))
        for group, values in sorted(groups.items())
    ]


def test_top_k_returns_exactly_k_rows_on_ties(spark):
    df = spark.range(100).withColumn("score", col("id") % 2)
    assert collect_sorted_rows(get_top_rows(df, [-col("score"), "id"], 3)) == [
        (1, 1, 1),
        (2, 3, 1),
        (3, 5, 1),
    ]
