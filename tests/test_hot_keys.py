"""Tests that results stay complete and shuffles stay small when one key holds most rows."""

import gzip
import math
import re

import pytest

from panelflow.operators import outlook, series
from panelflow.schema import DIM_COUNTRY, FACT_FORECAST, FACT_INDICATOR, FACT_MIGRATION
from panelflow.sources.tables import Archive
from panelflow.sources.tsv import write_published_files
from panelflow.warehouse.constraints import conform_to_schema
from tests.helpers import make_archive, make_members

NUM_PARTITIONS = 8


def count_shuffled_rows(df, capsys):
    """Return the total row count across shuffle stages. The query must already have run."""
    df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert counts
    return sum(map(float, counts))


def make_hot_key_rows(spark, table, num_rows, *columns):
    df = spark.range(0, num_rows, 1, NUM_PARTITIONS).selectExpr(
        "1 AS country_id", "1 AS time_id", *columns
    )
    return conform_to_schema(df, table)


def make_single_file_archive(spark, num_lines, line_no_expr, line_expr):
    files_df = make_archive(spark, ("demo_gind", "geo\t2008", [])).files
    columns = ("1L AS file_id", f"{line_no_expr} AS line_no", f"{line_expr} AS line")
    return Archive(
        files_df, spark.range(0, num_lines, 1, NUM_PARTITIONS).selectExpr(*columns)
    )


def test_duplicated_series_shuffles_one_row_per_task(spark, capsys):
    archive = make_single_file_archive(spark, 50_000, "id", "concat('AT\t', id)")
    result_df = series.country_series(archive, make_members(spark, "AT"))
    assert [row.filled for row in result_df.collect()] == [[49_999]]
    assert count_shuffled_rows(result_df, capsys) <= NUM_PARTITIONS


def test_duplicate_lines_are_distributed_across_part_files(spark, tmp_path):
    write_published_files(
        make_single_file_archive(spark, 8000, "1L", "'AT\t1'"),
        str(tmp_path / "out"),
        100,
    )
    line_counts = [
        gzip.decompress(path.read_bytes()).count(b"AT")
        for path in tmp_path.rglob("*.gz")
    ]
    assert sum(line_counts) == 8000 and max(line_counts) <= 2000


def test_forecast_errors_cover_all_pairs_without_join_explosion(spark, capsys):
    num_rows, flow_expr = 100_000, "1 AS flow_type_id"
    forecasts_df = make_hot_key_rows(
        spark, FACT_FORECAST, num_rows, flow_expr, "id AS value", "'m' AS method"
    )
    migration_df = make_hot_key_rows(
        spark, FACT_MIGRATION, num_rows, flow_expr, "id AS migrants"
    )
    errors_df = outlook.forecast_errors(forecasts_df, migration_df)
    (result,) = errors_df.collect()
    assert result.pairs == num_rows**2
    assert result.rmse == pytest.approx(math.sqrt((num_rows**2 - 1) / 6))
    assert count_shuffled_rows(errors_df, capsys) <= 3 * NUM_PARTITIONS


def test_partition_size_stays_bounded_as_series_count_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "panelflow.operators.series._LINES_PER_TASK", 100, raising=False
    )
    result_df = series.build_breakdown_series(
        make_single_file_archive(spark, 3000, "id", "concat('C', id, '\t1')")
    )
    sizes = (
        result_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in sizes) == 3000 and max(size for _, size in sizes) <= 150
    )
