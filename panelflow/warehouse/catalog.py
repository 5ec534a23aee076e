"""Register the star schema's tables in the Spark catalog for read-only SQL queries."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from panelflow.operators import balance
from panelflow.schema import DIM_FLOW_TYPE, FACT_MIGRATION, Table
from panelflow.sources.folders import Folder

_METADATA_STATEMENT_PATTERN = re.compile(r"\s*(SHOW|DESC|DESCRIBE)\s", re.IGNORECASE)


class NotAQuery(ValueError):
    """Raised when a SQL statement is malformed or is not read-only."""


class Catalog:
    """A database of external tables in the session catalog."""

    def __init__(self, home: Folder, database: str | None = None):
        self.spark, self._home = home.spark, home
        digest = hashlib.sha256(home.path.encode()).hexdigest()
        self.database = database or f"panelflow_{digest[:16]}"
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a valid database name")

    def register(self, locations: Mapping[Table, str]) -> None:
        """Create the database, tables and balance view, or update existing tables' locations."""
        was_registered = self.spark.catalog.databaseExists(self.database)
        db_location = _quote_path(self._home.absolute())
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {db_location}"
        )
        for table, location in locations.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({table.ddl}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_path(location)}"
            )
            if was_registered:
                self.point(table, location)
        definition = balance.VIEW_DEFINITION.format(
            facts=self._name(FACT_MIGRATION), flow_types=self._name(DIM_FLOW_TYPE)
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.database}.{balance.VIEW_NAME} AS {definition}"
        )

    def point(self, table: Table, location: str) -> None:
        """Update a table's location if it is registered."""
        if self.spark.catalog.tableExists(self._name(table)):
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} SET LOCATION {_quote_path(location)}"
            )

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run a query using unqualified table and view names and ``:name`` parameters.

        SHOW and DESCRIBE are also allowed. Anything else raises `NotAQuery`, since a write
        would bypass the constraint checks and corrupt the table's version folder.
        """
        if not _METADATA_STATEMENT_PATTERN.match(statement):
            # Spark's parser accepts only a query inside parentheses, which rules out DDL and DML.
            statement = f"({statement.rstrip().rstrip(';')}\n)"
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement, args=parameters)
        except ParseException as error:
            raise NotAQuery(f"Only a query that reads can be run: {error}") from error
        finally:
            catalog.setCurrentDatabase(previous_database)

    def base_tables(self) -> dict[str, DataFrame]:
        """Return the registered tables keyed by name, excluding views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        views = self.spark.sql(f"SHOW VIEWS IN {self.database}").collect()
        names = {row["tableName"] for row in tables if not row["isTemporary"]}
        names -= {row["viewName"] for row in views if not row["isTemporary"]}
        return {
            name: self.spark.table(f"{self.database}.{name}") for name in sorted(names)
        }

    def _name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
