"""Tests for atomic writes to versioned tables."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from panelflow.sources.folders import Folder
from panelflow.sources.tables import create_literal_df
from panelflow.sources.versioned import PART, VersionedTable
from panelflow.streaming.state import KeyedTable
from tests.helpers import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(Folder(spark, str(tmp_path / "table")), "id bigint")


def test_table_can_be_overwritten_from_its_own_data(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,), (10,), (11,)]
    assert collect_sorted_rows(first_version_df) == [(0,), (1,)]
    assert table.superseded() == [table.folder / "v000001"]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        getattr(table, write)(failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_ignores_version_without_commit_marker(spark, table):
    table.replace(spark.range(1))
    spark.range(5).write.parquet((table.folder / "v000002/s000000").path)
    assert table.read().count() == 1
    assert table.replace(spark.range(3)).count() == table.read().count() == 3


def test_revise_overwrites_only_partitions_present_in_input(spark, table):
    def make_partitioned_df(*ids):
        return create_literal_df(
            spark, [(n, n // 10) for n in ids], f"id bigint, {PART} int"
        )

    table.replace(make_partitioned_df(1, 11, 21))
    table.append(make_partitioned_df(2, 12))
    assert collect_sorted_rows(table.revise(make_partitioned_df(13, 33))) == [
        (13,),
        (33,),
    ]
    table.append(make_partitioned_df(14))
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (13,), (14,), (21,), (33,)]
    assert collect_sorted_rows(table.read_parts(lambda name: name == "1")) == [
        (13,),
        (14,),
    ]
    assert [folder.path[-1] for folder in table.superseded()] == ["1", "1"]

    table.append(spark.range(1))
    assert table.read().count() == 7
    with pytest.raises(ValueError, match="outside any part"):
        table.read_parts(bool)


def greatest(rows, keys):
    return rows.groupBy(*keys).agg(F.max("value").alias("value"))


def test_upserts_leave_no_stale_rows_across_compaction(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    schema = "key string, value int"
    expected = {}
    table = KeyedTable(folder, schema, ["key"], max_segments=3)
    assert collect_sorted_rows(table.read()) == []
    for update in ({"a": 1, "b": 1}, {"a": 2, "c": 2}, {"a": 3}, {}, {"b": 5}):
        table.update(create_literal_df(spark, list(update.items()), schema), greatest)
        expected |= update
        assert collect_sorted_rows(VersionedTable(folder).read()) == sorted(
            expected.items()
        )
    assert len(VersionedTable(folder).segments()) == 1
