"""Streaming jobs that update tables incrementally from incoming fact records."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    substring_index,
    to_date,
)

from panelflow.operators.balance import net_balance
from panelflow.operators.reshape import join_dimension
from panelflow.runtime import cached
from panelflow.schema import (
    DIM_FLOW_TYPE,
    FACT_MIGRATION,
    STAGING_TABLES,
    STAGED_MIGRATION,
    Table,
    TableStore,
)
from panelflow.sources.versioned import VersionedTable
from panelflow.streaming.job import StreamJob
from panelflow.streaming.state import KeyedTable
from panelflow.warehouse.constraints import (
    filter_invalid_rows,
    flag_violations,
    filter_valid_rows,
)
from panelflow.warehouse.loading import get_latest_revisions

_LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class ValidatedLoadJob(StreamJob):
    """Deduplicates fact rows and routes them to `accepted`, or to `quarantine` with a reason."""

    def __init__(
        self, spark: SparkSession, dimensions: TableStore, fact: Table, location: str
    ):
        super().__init__(spark, location, STAGING_TABLES[fact].ddl)
        self.dimensions, self.fact = dimensions, fact
        self.accepted = VersionedTable(self.folder / "accepted", self.schema)
        quarantine_schema = f"{self.schema}, reason string"
        self.quarantine = VersionedTable(self.folder / "quarantine", quarantine_schema)
        self.accepted.create()
        self.quarantine.create()

    def absorb(self, batch_df: DataFrame) -> None:
        """Validate and append the rows that are not already in either table.

        Duplicates share the same `received_at`, so only the batch's time range is scanned, and
        Parquet statistics allow files outside it to be skipped.
        """
        bounds = batch_df.selectExpr(
            "string(min(received_at))", "string(max(received_at))"
        ).first()
        in_range = col("received_at").between(
            *(lit(ts).cast("timestamp_ntz") for ts in bounds)
        )
        new_df = batch_df.distinct().subtract(
            self.read().filter(in_range).drop("reason")
        )
        with ExitStack() as stack:

            def materialize(df: DataFrame) -> DataFrame:
                stack.enter_context(cached(df)).count()
                return df

            flagged_df = materialize(
                flag_violations(new_df, self.fact, self.dimensions.read, materialize)
            )
            self.accepted.append(filter_valid_rows(flagged_df))
            self.quarantine.append(filter_invalid_rows(flagged_df))

    def read(self) -> DataFrame:
        """Return the union of both tables. `reason` is null for accepted rows."""
        return self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def daily_outcomes(self) -> DataFrame:
        """Count total and late (over 24 hours) rows by revision date and first violation."""
        outcome = coalesce(substring_index("reason", ":", 1), lit("accepted"))
        is_late = col("received_at") > col("revised_at") + expr(_LATENESS_THRESHOLD)
        return (
            self.read()
            .groupBy(to_date("revised_at").alias("day"), outcome.alias("outcome"))
            .agg(count("*").alias("row_count"), count_if(is_late).alias("late_rows"))
        )


class NetBalanceJob(StreamJob):
    """Maintains net balances over the migration fact table as new and revised counts arrive.

    Only the latest revision of each fact is stored. The balance is a view over the revised facts,
    so a micro-batch never rewrites the fact table and a revision is never double-counted.
    """

    def __init__(self, spark: SparkSession, store: TableStore, location: str):
        super().__init__(spark, location, STAGED_MIGRATION.ddl)
        self.store = store
        self.key = list(FACT_MIGRATION.natural_key)
        key_ddl = ", ".join(f"{name} bigint" for name in self.key)
        schema = f"{key_ddl}, revised_at timestamp_ntz, received_at timestamp_ntz, migrants bigint"
        self.revisions = KeyedTable(self.folder / "revisions", schema, ["country_id"])

    def absorb(self, batch_df: DataFrame) -> None:
        def deduplicate(df: DataFrame, bucket_cols: list[str]) -> DataFrame:
            return get_latest_revisions(
                df, list(dict.fromkeys(bucket_cols + self.key)), ["migrants"]
            )

        latest_df = deduplicate(batch_df, [])
        for dimension in FACT_MIGRATION.dimensions:
            latest_df = join_dimension(
                latest_df, dimension, self.store.read(dimension), "left_semi"
            )
        self.revisions.update(latest_df, deduplicate)

    def read(self) -> DataFrame:
        revised_df = self.revisions.read().select(*self.key, "migrants")
        unchanged_df = self.store.read(FACT_MIGRATION).join(
            revised_df, self.key, "left_anti"
        )
        facts = revised_df.union(unchanged_df.select(*revised_df.columns))
        return net_balance(facts, self.store.read(DIM_FLOW_TYPE))
