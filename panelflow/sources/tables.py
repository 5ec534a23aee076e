"""Parquet tables stored as ``<name>.parquet`` in one folder, and small literal DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelflow.schema import Table, TableStore
from panelflow.sources.folders import Folder

FILES_SCHEMA = (
    "file_id bigint, file_name string, dataset string, header string, "
    "released_at timestamp_ntz, received_at timestamp_ntz"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

_MOST_LISTED_IDS = 1000


def build_pushdown_filter(keys_df: DataFrame, join_key: str) -> str:
    """Build a SQL predicate to apply before joining with `keys_df` on an id column.

    For a small number of ids, return an IN list. Unlike the join, it is pushed down to the scan of
    the other side, which can then skip files and row groups. With more ids, return ``true``.
    The predicate never changes the join result.
    """
    ids = [str(row[0]) for row in keys_df.select(join_key).take(_MOST_LISTED_IDS + 1)]
    if len(ids) > _MOST_LISTED_IDS:
        return "true"
    return f"{join_key} IN ({', '.join(ids)})" if ids else "false"


class Archive(NamedTuple):
    """Published files as two tables: one row per file with its header, and one per data line."""

    files: DataFrame
    lines: DataFrame

    def only(self, datasets: Sequence[str]) -> Self:
        """Filter to `datasets`. Lines of other datasets may remain until joined with `files`."""
        files = self.files.where(col("dataset").isin(*datasets))
        return Archive(files, self.lines.where(build_pushdown_filter(files, "file_id")))


@dataclass(frozen=True)
class TableFolder:
    """A read-only folder of Parquet tables. Explicit schemas avoid a schema inference job."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        return self._scan(table.name, table.ddl)

    def location(self, table: Table) -> str:
        return Folder(self.spark, f"{self.path}/{table.name}.parquet").absolute()

    def archive(self) -> Archive:
        files = self._scan("stat_files", FILES_SCHEMA)
        return Archive(files, self._scan("stat_lines", LINES_SCHEMA))

    def _scan(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")


class FilteredStore:
    """A store that filters one dimension and, where possible, pushes its ids down to fact scans."""

    def __init__(self, store: TableStore, dimension: Table, condition: Column):
        self._store, self._dimension = store, dimension
        self._members = store.read(dimension).where(condition)
        self._condition = build_pushdown_filter(self._members, dimension.primary_key)

    def read(self, table: Table) -> DataFrame:
        if table == self._dimension:
            return self._members
        df = self._store.read(table)
        return df.where(self._condition) if self._dimension in table.dimensions else df


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan, so their size is known and no Python worker starts."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
