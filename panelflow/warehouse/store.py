"""Storage for the star schema's tables under one location, with SQL access by table name."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelflow.runtime import run_concurrently
from panelflow.schema import TABLES, Table, TableStore, load_order
from panelflow.sources.folders import Folder
from panelflow.sources.versioned import VersionedTable
from panelflow.warehouse.catalog import Catalog
from panelflow.warehouse.layout import apply_write_layout


class Warehouse:
    """Star schema tables stored at `location` and registered in the catalog's `database`.

    The files are the source of truth, so no metastore is required and any session can attach with
    `open`. Every fact table write goes through `apply_write_layout` to speed up selective reads.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location.rstrip("/"))
        self._catalog = Catalog(self.folder, database)

    def create(self) -> Self:
        """Create the database, the typed tables and the balance view if they do not exist.

        Tables already in the catalog are updated to point at their current files.
        """
        for table in TABLES:
            self.storage(table).create()
        self._catalog.register(
            {table: self.storage(table).location() for table in TABLES}
        )
        return self

    def open(self) -> Self:
        """Register an existing warehouse in this session's catalog."""
        if not any(self.storage(table).current() for table in TABLES):
            raise FileNotFoundError(f"There is no warehouse at {self.folder.path}")
        return self.create()

    def storage(self, table: Table) -> VersionedTable:
        return VersionedTable(self.folder / table.name, table.ddl)

    def side_table(self, name: str) -> VersionedTable:
        """Return an auxiliary table outside the star schema, such as a report."""
        return VersionedTable(self.folder / name)

    def quarantine(self, name: str) -> VersionedTable:
        """Return a quarantine table for rejected lines or rows."""
        return self.side_table(f"quarantine/{name}")

    def read(self, table: Table) -> DataFrame:
        return self.storage(table).read()

    def replace(
        self, table: Table, rows: DataFrame, ordered: bool = False
    ) -> DataFrame:
        """Atomically overwrite the table and return it read back from storage."""
        stored = self.storage(table).replace(
            apply_write_layout(rows.select(*table.columns), table, ordered)
        )
        self._update_catalog(table)
        return stored

    def append(self, table: Table, rows: DataFrame) -> None:
        self.storage(table).append(
            apply_write_layout(rows.select(*table.columns), table)
        )
        self._update_catalog(table)

    def revise(self, fact: Table, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the fact table partitions present in `rows` and read them back.

        Extra columns are stored and returned with the rows, but are not part of the table schema.
        """
        stored = self.storage(fact).revise(apply_write_layout(rows, fact))
        self._update_catalog(fact)
        return stored

    def load(self, tables: Mapping[Table, DataFrame], ordered: bool = False) -> Self:
        """Overwrite several tables, writing all dimensions before any fact table."""
        for group in load_order(tables):
            run_concurrently(
                self.spark,
                [partial(self.replace, t, tables[t], ordered) for t in group],
            )
        return self

    def copy_from(self, store: TableStore, tables: Sequence[Table] = TABLES) -> Self:
        return self.load({table: store.read(table) for table in tables})

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run a query; see `Catalog.sql`."""
        return self._catalog.sql(statement, **parameters)

    def base_tables(self) -> dict[str, DataFrame]:
        return self._catalog.base_tables()

    def has_reached(self, milestone: str) -> bool:
        return (self.folder / "_progress" / milestone).exists()

    def record(self, milestone: str) -> None:
        """Persist a progress marker so an interrupted job can resume on the next run."""
        (self.folder / "_progress").mark(milestone)

    def _update_catalog(self, table: Table) -> None:
        self._catalog.point(table, self.storage(table).location())
