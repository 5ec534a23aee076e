"""Tests for JDBC loads and reads. The embedded database runs in-process."""

from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from panelflow.queries import warehouse
from panelflow.schema import DIM_COUNTRY, DIM_TIME, FACT_MIGRATION, TABLES
from panelflow.sources.jdbc import URL_SETTING, Database, get_configured_database
from panelflow.sources.tables import TableFolder
from panelflow.warehouse.constraints import conform_to_schema
from panelflow.warehouse.store import Warehouse
from tests.helpers import assert_same_rows, collect_sorted_rows, session_settings


def test_load_preserves_values_and_is_idempotent(spark, awkward_tables):
    tables = TableFolder(spark, awkward_tables)
    database = get_configured_database(spark)
    for _ in range(2):
        database.load(tables, TABLES)
    for table in TABLES:
        assert_same_rows(database.read(table).collect(), tables.read(table).collect())


def test_read_partitions_are_balanced_for_sparse_ids(spark, tmp_path):
    id_expr = "CASE WHEN id < 900 THEN id - 5 WHEN id < 990 THEN id + 5000000000 ELSE id * 1e15 END"
    source_df = conform_to_schema(
        spark.range(1000).selectExpr(f"{id_expr} AS time_id", "id AS year"), DIM_TIME
    )
    # Dummy username; the embedded database accepts any user.
    settings = {
        "properties": {"user": "analyst"},
        "connections": 8,
        "min_rows_per_read": 10,
    }
    database = replace(get_configured_database(spark), **settings)
    database.load(
        Warehouse(spark, str(tmp_path)).load({DIM_TIME: source_df}), [DIM_TIME]
    )

    result_df = database.read(DIM_TIME)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 250
    )


def test_task_retry_after_commit_adds_no_duplicates(spark, small_tables, monkeypatch):
    tables = TableFolder(spark, small_tables)
    database = get_configured_database(spark)
    original_write = Database._write

    def write_after_partial_commit(self, table, rows, mode):
        if mode == "append":
            monkeypatch.undo()
            original_write(self, table, rows.filter("year < 2010"), mode)
        original_write(self, table, rows, mode)

    monkeypatch.setattr(Database, "_write", write_after_partial_commit)
    database.load(tables, [DIM_TIME])
    assert collect_sorted_rows(database.read(DIM_TIME)) == collect_sorted_rows(
        tables.read(DIM_TIME)
    )


def test_unreachable_database_fails_before_reading_input(spark, tmp_path):
    database = Database(spark, f"jdbc:unknown:{tmp_path}")
    with pytest.raises(Py4JJavaError, match="SQLException"):
        database.load(TableFolder(spark, str(tmp_path / "absent")), TABLES)


def test_jdbc_url_comes_from_argument_or_session_config(spark):
    with session_settings(spark, {URL_SETTING: "jdbc:from-session"}):
        assert get_configured_database(spark).url == "jdbc:from-session"
        assert get_configured_database(spark, "jdbc:given").url == "jdbc:given"


def test_provision_database_lists_all_constraints(spark, awkward_tables):
    constraints = collect_sorted_rows(
        warehouse.provision_database(spark, awkward_tables)
    )
    expected_counts = {"primary": 8, "unique": 2, "foreign": 11, "length": 15}
    assert Counter(constraint[1] for constraint in constraints) == expected_counts
    assert {constraint[:5] for constraint in constraints} >= {
        ("dim_country", "length", "code", None, 10),
        ("fact_forecast", "foreign", "time_id", "dim_time", None),
        (
            "fact_indicator",
            "unique",
            "country_id,time_id,indicator_id,source_id",
            None,
            None,
        ),
    }
