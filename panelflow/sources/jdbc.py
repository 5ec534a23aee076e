"""Read and write warehouse tables in a relational database over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise, product

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from panelflow.runtime import run_concurrently, new_scratch_path
from panelflow.schema import DIM_COUNTRY, DIM_TIME, Table, TableStore, load_order
from panelflow.sources.folders import Folder
from panelflow.sources.tables import create_literal_df

URL_SETTING = "spark.panelflow.jdbc.url"
BATCH_SIZE = 500

_MAX_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Database:
    """A JDBC database client that uses at most `connections` connections per table.

    `properties` are JDBC options such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    min_rows_per_read: int = 50_000

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def load(self, store: TableStore, tables: Sequence[Table]) -> None:
        """Append the store's tables, loading dimensions before facts.

        Missing tables are created first, so an unreachable database fails before any row is sent.
        They declare only primary key and NOT NULL constraints, so no other rule rejects a row.
        """
        for table in tables:
            if not self.has(table.name):
                self._create(table)
        for group in load_order(tables):
            run_concurrently(
                self.spark, [partial(self.append, t, store.read(t)) for t in group]
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows whose primary key is not in the table, so an interrupted load can be rerun.

        Each task is one transaction. If an executor is lost just after committing, Spark retries
        the task and hits a primary key violation. The load then resumes with the missing rows.
        """
        initial_count = self.count(table)
        new_rows = (
            df.join(self.read(table), table.primary_key, "left_anti")
            if initial_count
            else df
        )
        try:
            for subset in self._writable_parts(table, new_rows.select(*table.columns)):
                self._write(table, subset, "append")
        except Py4JJavaError:
            if self.count(table) == initial_count:
                raise
            self.append(table, df)

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel by primary key range and cast it to its declared types.

        Spark cannot estimate the size of a JDBC table, so small dimensions get a broadcast hint.
        """
        key_stats = self._key_extent(table)
        cast_exprs = (f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
        df = self._read_ranges(table.name, table, key_stats).selectExpr(*cast_exprs)
        is_small = not table.dimensions and (key_stats[0] or 0) <= _MAX_BROADCAST_ROWS
        return df.hint("broadcast") if is_small else df

    def read_labelled(self, fact: Table) -> DataFrame:
        """Read fact ids and amounts with `code`, `year` and `measure`, joined in the database."""
        dimensions = {"c": DIM_COUNTRY, "t": DIM_TIME, "k": fact.kind}
        joins = " ".join(
            f'JOIN {d.name} {alias} ON f."{d.primary_key}" = {alias}."{d.primary_key}"'
            for alias, d in dimensions.items()
        )
        labels = 'c."code", t."year", k."name" AS "measure"'
        columns = f'f."{fact.primary_key}", {labels}, f."{fact.measure}"'
        source = f"(SELECT {columns} FROM {fact.name} f {joins}) labelled"
        df = self._read_ranges(source, fact, self._key_extent(fact))
        types = {
            f.name: f.type
            for f in (*fact.fields, *DIM_TIME.fields)
            if f.name in df.columns
        }
        return df.withColumns(
            {name: df[name].cast(data_type) for name, data_type in types.items()}
        )

    def count(self, table: Table) -> int:
        return int(self._key_extent(table)[0] or 0)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        options = {**self.properties, "url": self.url, "query": sql}
        return self.spark.read.format("jdbc").options(**options).load()

    @contextmanager
    def connection(self):
        """Yield a JDBC connection on the Spark driver for operations that Spark has no API for."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction on the driver, so task retries cannot repeat them."""
        with self.connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def stored_name(self, name: str) -> str:
        """Return an unquoted identifier in the case used by the database catalog."""
        with self.connection() as connection:
            return (
                name.upper()
                if connection.getMetaData().storesUpperCaseIdentifiers()
                else name
            )

    def has(self, name: str) -> bool:
        """Return True if a table or view with this name exists."""
        with self.connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, None, self.stored_name(name), None
            )
            with closing(result_set):
                return result_set.next()

    def _create(self, table: Table) -> None:
        columns = (
            f"{f.name} {f.type} {'' if f.nullable else 'NOT NULL'}"
            for f in table.fields
        )
        self._write(
            table,
            create_literal_df(self.spark, [], ", ".join(columns)),
            "errorifexists",
        )
        self.execute(
            f'ALTER TABLE {table.name} ADD PRIMARY KEY ("{table.primary_key}")'
        )

    def _writable_parts(self, table: Table, df: DataFrame) -> Iterator[DataFrame]:
        """For Derby, split rows by which string columns are null and drop those from each subset.

        Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject.
        """
        nullable_columns = [
            f.name
            for f in table.fields
            if f.nullable and f.max_length and self.is_derby
        ]
        for null_flags in product((True, False), repeat=len(nullable_columns)):
            null_mask = dict(zip(nullable_columns, null_flags, strict=True))
            conditions = (
                f"isnull({name}) = {is_null}" for name, is_null in null_mask.items()
            )
            subset = df.filter(" AND ".join(["true", *conditions]))
            yield subset.drop(*filter(null_mask.get, null_mask))

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        writer = df.write.options(batchsize=BATCH_SIZE, numPartitions=self.connections)
        writer.jdbc(self.url, table.name, mode, dict(self.properties))

    def _read_ranges(self, source: str, table: Table, key_stats: tuple) -> DataFrame:
        key = f'"{table.primary_key}"'
        bounds = self._key_cuts(table, *key_stats)
        predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        predicates += (
            [f"{key} < {bounds[0]}", f"{key} >= {bounds[-1]}"] if bounds else ["1 = 1"]
        )
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        # Spark stores strings as CLOBs, which Derby cannot compare, so disable predicate pushdown.
        options |= {"pushDownPredicate": "false"} if self.is_derby else {}
        df = self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )
        return df.coalesce(self.connections)

    def _key_extent(self, table: Table, within: tuple[int, int] | None = None) -> tuple:
        """Return the row count and min and max primary key, optionally `within` a key range."""
        key = f'"{table.primary_key}"'
        condition = f"{key} BETWEEN {within[0]} AND {within[1]}" if within else "1 = 1"
        aggregates = f"SUM(CAST(1 AS BIGINT)) AS n, MIN({key}) AS lo, MAX({key}) AS hi"
        return tuple(
            self.query(
                f"SELECT {aggregates} FROM {table.name} WHERE {condition}"
            ).first()
        )

    def _key_cuts(
        self, table: Table, row_count: int | None, min_key: int, max_key: int
    ) -> list[int]:
        """Return primary key boundaries that split the table into partitions of similar size.

        Ids have gaps, so equal strides could put nearly all rows in one partition. To avoid this
        skew, sparse ranges are bisected until they are small or dense.
        """
        if not row_count:
            return []
        target_rows = max(self.min_rows_per_read, -(-row_count // self.connections))

        def split_range(count: int, low: int, high: int) -> list[int]:
            span = high - low + 1
            if count <= target_rows or span <= 2 * count:
                return list(range(low, high + 1, -(-span * target_rows // count)))
            middle = (low + high) // 2
            halves = ((low, middle), (middle + 1, high))
            return [
                bound
                for half in halves
                for bound in split_range(*self._key_extent(table, half))
            ]

        return split_range(int(row_count), min_key, max_key)[1:]


def get_configured_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at `url`, falling back to ``spark.panelflow.jdbc.url``.

    If neither is set, a local session gets a new embedded Derby database. It needs no server but
    is visible only to its own process, so a session with separate executors must provide a URL.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        return Database(spark, url)
    database_dir = Folder(spark, new_scratch_path(spark, "database"))
    scheme, _, path = database_dir.absolute().partition(":")
    if spark.sparkContext.master.partition("[")[0] != "local" or scheme != "file":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    database_dir.create()
    spark.sparkContext.setSystemProperty("derby.stream.error.file", f"{path}/derby.log")
    return Database(spark, f"jdbc:derby:{path}/warehouse;create=true")
