"""Incremental warehouse loads. Each is idempotent and safe to retry after a failure."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from panelflow.operators.ordering import add_row_number
from panelflow.operators.series import country_series
from panelflow.runtime import broadcast_if_small, durable, run_concurrently
from panelflow.schema import DIM_COUNTRY, DIM_TIME, FACT_FORECAST, Table
from panelflow.sources.tables import Archive
from panelflow.study import DEFAULT_STUDY, Study
from panelflow.warehouse import star
from panelflow.warehouse.constraints import (
    conform_to_schema,
    find_duplicate_keys,
    filter_invalid_rows,
    flag_violations,
    require_valid,
    filter_valid_rows,
)
from panelflow.warehouse.layout import partition_name
from panelflow.warehouse.store import Warehouse


def append_batches(warehouse: Warehouse, fact: Table, staged: DataFrame) -> DataFrame:
    """Append staged batches, rejecting a whole batch if any of its rows violates a constraint.

    Unique keys are checked against all stored and staged rows, so batch order does not matter,
    and a replayed batch conflicts with its stored copy and is rejected. Returns the `offered`,
    `faulty` and `loaded` row counts per batch.
    """
    stored = warehouse.read(fact)
    keys = [list(key) for key in fact.unique_keys.values()]
    flagged = durable(flag_violations(staged.distinct(), fact, warehouse.read))

    def find_conflicts(key: list[str]) -> DataFrame:
        matches = stored.join(flagged.select(*key).distinct(), key, "left_semi")
        return durable(
            find_duplicate_keys(matches, flagged, key).selectExpr(*key, "true AS clash")
        )

    checked = flagged.withColumn("faulty", isnotnull("reason"))
    results = run_concurrently(
        warehouse.spark, [partial(find_conflicts, key) for key in keys]
    )
    for key, conflicts in zip(keys, results, strict=True):
        checked = checked.join(broadcast_if_small(conflicts), key, "left")
        checked = checked.withColumn("faulty", coalesce("clash", "faulty")).drop(
            "clash"
        )
    row_count = count("*")
    invalid_count = count_if("faulty")
    batch_counts = durable(
        checked.groupBy("batch_id").agg(
            row_count.alias("offered"),
            invalid_count.alias("faulty"),
            when(invalid_count == 0, row_count).otherwise(0).alias("loaded"),
        )
    )
    accepted = broadcast_if_small(batch_counts.filter("faulty = 0"))
    warehouse.append(
        fact, conform_to_schema(flagged.join(accepted, "batch_id", "left_semi"), fact)
    )
    return batch_counts


def merge_facts(stored: DataFrame, incoming: DataFrame, fact: Table) -> DataFrame:
    """Merge stored and incoming rows in one join on the natural key, adding an `action` column.

    `incoming` must have one row per natural key. Stored rows keep their ids; new rows have null
    ids. The action is ``inserted``, ``updated``, ``unchanged`` (matched with identical values) or
    ``untouched`` (no matching incoming row).
    """
    key = list(fact.natural_key)
    values = struct(*fact.attributes)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    return (
        stored.select(fact.primary_key, *key, values.alias("old"))
        .join(incoming.select(*key, values.alias("new")), key, "full")
        .select(
            fact.primary_key,
            *key,
            coalesce(new, old).alias("now"),
            action.alias("action"),
        )
        .select(fact.primary_key, *key, "now.*", "action")
    )


def merge_into(
    warehouse: Warehouse, fact: Table, incoming: DataFrame, check_keys: bool = False
) -> DataFrame:
    """Upsert rows into a fact table with `merge_facts`, rewriting only the affected partitions.

    `incoming` should be cheap to read. New rows get ids above the current maximum in natural key
    order, so both keys stay unique. With `check_keys`, new rows must pass all constraints before
    anything is written. Returns the full table read back from storage, with each row's `action`.
    """
    storage = warehouse.storage(fact)
    key = fact.primary_key
    partitions, (max_id,) = run_concurrently(
        warehouse.spark,
        [
            incoming.select(partition_name(fact)).distinct().collect,
            storage.read().agg(F.max(key)).first,
        ],
    )
    affected = {name for (name,) in partitions}
    merged = durable(
        merge_facts(storage.read_parts(lambda name: name in affected), incoming, fact)
    )
    is_new = col("action") == "inserted"
    inserts = add_row_number(
        merged.filter(is_new).drop(key), fact.natural_key, key, (max_id or 0) + 1
    )
    if check_keys:
        require_valid({fact: inserts}, warehouse.read)
    unaffected_rows = storage.read_parts(lambda name: name not in affected)
    rewritten_rows = warehouse.revise(fact, merged.filter(~is_new).union(inserts))
    return rewritten_rows.union(unaffected_rows.withColumn("action", lit("untouched")))


def get_latest_revisions(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest revision per key, breaking ties by `received_at` and then `value_cols`."""
    latest = F.max(struct("revised_at", "received_at", *value_cols)).alias("latest")
    return df.groupBy(*key).agg(latest).select(*key, "latest.*")


def upsert_revisions(warehouse: Warehouse, fact: Table, staged: DataFrame) -> DataFrame:
    """Upsert the latest valid revision of each key and return the table as in `merge_into`.

    Invalid rows are quarantined. The fact table has no revision timestamp, so a state table tracks
    the latest revision per key. This stops a late-arriving older revision from overwriting it.
    """
    key = list(fact.natural_key)
    flagged = flag_violations(staged, fact, warehouse.read)
    valid = filter_valid_rows(flagged).select(
        *key, "revised_at", "received_at", *fact.attributes
    )
    state_table = warehouse.side_table(f"revisions/{fact.name}")
    candidates = (
        valid.unionByName(state_table.read()) if state_table.current() else valid
    )
    latest, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: state_table.replace(
                get_latest_revisions(candidates, key, fact.attributes)
            ),
            lambda: quarantine_rows(
                warehouse, f"{fact.name}_revisions", filter_invalid_rows(flagged)
            ),
        ],
    )
    incoming = conform_to_schema(
        latest.join(valid.select(*key).distinct(), key, "left_semi"), fact
    )
    return merge_into(warehouse, fact, durable(incoming))


def merge_release(
    warehouse: Warehouse,
    fact: Table,
    archive: Archive,
    study: Study = DEFAULT_STUDY,
    check_keys: bool = False,
) -> DataFrame:
    """Merge the latest published series into a fact table and return it as in `merge_into`.

    Gaps are filled from `archive` only, so it should include earlier releases too. Rows that
    violate a column rule are quarantined.
    """
    countries = warehouse.read(DIM_COUNTRY)
    series = country_series(
        archive, countries, study.only(*star.MEASURE_IDS_BY_FACT[fact])
    )
    rows = star.build_fact_rows(series, star.get_country_ids(countries), fact, study)
    flagged = durable(flag_violations(rows, fact))
    run_concurrently(
        warehouse.spark,
        [
            lambda: quarantine_rows(
                warehouse, f"{fact.name}_releases", filter_invalid_rows(flagged)
            ),
            lambda: insert_missing_years(
                warehouse, star.build_year_table(warehouse.spark, study.years)
            ),
        ],
    )
    return merge_into(warehouse, fact, filter_valid_rows(flagged), check_keys)


def quarantine_rows(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Append distinct rows to a quarantine table, skipping any it already contains."""
    quarantine = warehouse.quarantine(name)
    deduped = df.distinct()
    quarantine.append(
        deduped.subtract(quarantine.read()) if quarantine.segments() else deduped
    )


def insert_missing_years(warehouse: Warehouse, years: DataFrame) -> None:
    """Insert years whose id is missing from the time dimension. Existing rows are never updated."""
    warehouse.storage(DIM_TIME).create()
    incoming = star.build_time_dimension(years.select("year").dropna().distinct())
    missing = durable(incoming.join(warehouse.read(DIM_TIME), "time_id", "left_anti"))
    if not missing.isEmpty():
        warehouse.append(DIM_TIME, missing)


def publish_forecasts(
    warehouse: Warehouse,
    forecasts: DataFrame,
    created_at: datetime | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Assign ids and a timestamp to forecasts, validate them and overwrite the forecast table.

    `forecasts` has `code`, `country_id`, `flow_type_id`, `year`, `method` and `value`. The old
    forecasts stay readable until the write completes. Returns the table read back from storage.
    """
    sort_keys = ["code", "flow_type_id", "year", "method", "country_id"]
    rows = add_row_number(forecasts, sort_keys, FACT_FORECAST.primary_key)
    horizon = star.build_year_table(warehouse.spark, study.forecast_years)
    insert_missing_years(warehouse, horizon.unionByName(rows.select("year")))

    rows = rows.withColumn("time_id", star.time_id("year"))
    if created_at is not None:
        rows = rows.withColumn("created_at", lit(created_at.isoformat()))
    rows = conform_to_schema(rows, FACT_FORECAST)
    require_valid({FACT_FORECAST: rows}, warehouse.read)
    return warehouse.replace(FACT_FORECAST, rows)
