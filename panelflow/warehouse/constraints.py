"""Schema constraint checks as DataFrame queries: column rules, foreign keys and unique keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from panelflow.functions.numbers import AMOUNT_TYPE, fits_amount, to_amount
from panelflow.operators.reshape import union_with_label
from panelflow.runtime import (
    broadcast_if_small,
    durable,
    run_concurrently,
    fits_broadcast_threshold,
)
from panelflow.schema import Table

TableReader = Callable[[Table], DataFrame]


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate the schema's constraints."""


class ColumnRule(NamedTuple):
    rule: str
    column: str
    broken: Column


def column_rules(table: Table) -> list[ColumnRule]:
    """Return the table's not-null, max-length and range rules, in that order."""
    required_fields = [f for f in table.fields if not f.nullable]
    text_fields = [f for f in table.fields if f.max_length]
    amount_fields = [f for f in table.fields if f.type == AMOUNT_TYPE]
    return [
        *(ColumnRule("not_null", f.name, isnull(f.name)) for f in required_fields),
        *(
            ColumnRule("max_length", f.name, length(f.name) > f.max_length)
            for f in text_fields
        ),
        *(
            ColumnRule("range", f.name, ~fits_amount(col(f.name)))
            for f in amount_fields
        ),
    ]


def count_rule_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per column rule with its violation count, computed in a single scan."""
    results = (
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count_if(is_violated).alias("violations"),
            F.count("*").alias("checked"),
        )
        for rule, column, is_violated in column_rules(table)
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def find_duplicate_keys(
    stored: DataFrame, staged: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null key values with their `stored` and `staged` row counts."""
    all_keys = stored.select(*key, lit(True).alias("is_stored")).unionByName(
        staged.select(*key, lit(False).alias("is_stored"))
    )
    is_stored = col("is_stored")
    return (
        all_keys.dropna(subset=list(key))
        .groupBy(*key)
        .agg(count_if(is_stored).alias("stored"), count_if(~is_stored).alias("staged"))
        .filter(col("stored") + col("staged") > 1)
    )


def find_orphan_keys(
    tables: Mapping[Table, DataFrame], reader: TableReader
) -> DataFrame:
    """Return foreign key values missing from their dimensions, with a row count for each.

    Each table is scanned once, and its ids are aggregated before the join to the dimensions.
    """

    def unpivot_ids(names: Sequence[str]) -> Column:
        pairs = (struct(lit(n).alias("column_name"), col(n).alias("id")) for n in names)
        return inline(array(*pairs))

    referenced_ids = union_with_label(
        {
            table.name: df.select(
                unpivot_ids([d.primary_key for d in table.dimensions])
            )
            for table, df in tables.items()
        },
        "table_name",
    )
    dimensions = {d.name: d for table in tables for d in table.dimensions}
    dimension_ids = union_with_label(
        {
            name: reader(d).select(unpivot_ids([d.primary_key]))
            for name, d in dimensions.items()
        },
        "dimension",
    )
    return (
        referenced_ids.filter(col("id").isNotNull())
        .groupBy("table_name", "column_name", "id")
        .agg(F.count("*").alias("row_count"))
        .join(dimension_ids, ["column_name", "id"], "left_anti")
        .select("table_name", "column_name", col("id").alias("missing_id"), "row_count")
    )


def flag_violations(
    df: DataFrame,
    table: Table,
    reader: TableReader | None = None,
    materialize: Callable[[DataFrame], DataFrame] = durable,
) -> DataFrame:
    """Add `reason`: what a row breaks, such as ``not_null:value,orphan:time_id``; else null.

    Foreign keys are tested only if `read` supplies the dimensions. Rows that are still to be
    numbered may lack the primary key. `keep` computes a helper table, so that its size is known.
    """
    violations = [
        when(is_violated, f"{rule}:{column}")
        for rule, column, is_violated in column_rules(table)
        if column != table.primary_key or column in df.columns
    ]
    joined = df
    for dimension in table.dimensions if reader else ():
        key = dimension.primary_key
        marker = f"_listed_{dimension.name}"
        ids = reader(dimension).select(key)
        is_orphan = isnotnull(key) & isnull(marker)
        if not (dimension.fixed or fits_broadcast_threshold(ids)):
            # Join against the few orphan ids instead, to avoid shuffling rows on a skewed key.
            ids = materialize(df.select(key).distinct().join(ids, key, "left_anti"))
            is_orphan = isnotnull(marker)
        joined = joined.join(
            broadcast_if_small(ids.withColumn(marker, lit(True))), key, "left"
        )
        violations.append(when(is_orphan, f"orphan:{key}"))
    reason = nullif(concat_ws(",", *violations), lit(""))
    return joined.select(*df.columns, reason.alias("reason"))


def filter_valid_rows(flagged: DataFrame) -> DataFrame:
    """Return the rows that passed `flag_violations`, without the `reason` column."""
    return flagged.filter(isnull("reason")).drop("reason")


def filter_invalid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(isnotnull("reason"))


def require_valid(tables: Mapping[Table, DataFrame], reader: TableReader) -> None:
    """Validate each DataFrame as a complete table and raise `ConstraintViolation` on failure."""

    def validate_table(table: Table, df: DataFrame) -> list[str]:
        violations = filter_invalid_rows(flag_violations(df, table, reader)).select(
            "reason"
        )
        for name, key in table.unique_keys.items():
            duplicates = df.groupBy(*key).count().filter(col("count") > 1)
            violations = violations.union(
                duplicates.select(lit(f"duplicate:{name}_key"))
            )
        counts = violations.groupBy("reason").count().collect()
        return [f"{table.name} {reason} ({count})" for reason, count in sorted(counts)]

    spark = next(iter(tables.values())).sparkSession
    reports = run_concurrently(
        spark, [partial(validate_table, *item) for item in tables.items()]
    )
    if any(reports):
        raise ConstraintViolation(
            "; ".join(line for report in reports for line in report)
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema.

    Missing columns are filled with their default, or null if there is none. Explicit nulls are
    preserved. Doubles in amount columns are rounded half to even.
    """
    input_types = dict(df.dtypes)
    columns = []
    for field in table.fields:
        if field.name not in input_types:
            value = expr(field.default or "NULL")
        elif field.type == AMOUNT_TYPE and input_types[field.name] == "double":
            value = to_amount(col(field.name))
        else:
            value = col(field.name)
        columns.append(value.cast(field.type).alias(field.name))
    return df.select(*columns)
