"""Global ordering without a single-partition window: consecutive row numbers and top-k rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from panelflow.functions.lookups import lookup, nested_literal
from panelflow.runtime import durable


def add_row_number_to_sorted(
    ordered: DataFrame, name: str, start: int = 1
) -> DataFrame:
    """Prepend a column `name` of consecutive row numbers to a sorted DataFrame.

    An unpartitioned ``row_number`` runs in a single task. Instead, rows are numbered within the
    sort's range partitions and offset by the row counts of the preceding partitions; only one
    summary row per partition is collected. Range boundaries come from sampling, so the rows are
    materialized before they are counted.
    """
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _place",
    )
    indexed = durable(ordered.selectExpr("*", *id_exprs))
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = get(nested_literal(offsets, "array<bigint>"), col("_range"))
    return indexed.select((col("_place") + offset).alias(name), *ordered.columns)


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Number all rows in the given order; see `add_row_number_to_sorted`."""
    return add_row_number_to_sorted(df.orderBy(*order_by), name, start)


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows in ascending key order, with a 1-based `top_rank` prepended.

    Each task keeps only its local top rows, so no more than `count` rows are collected.
    """
    top_rows = df.orderBy(*order_by).limit(count)
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    ranking = top_rows.agg(sort_array(collect_list(entry)).alias("ranking"))
    indexed = ranking.select(posexplode("ranking.row").alias("index", "row"))
    return indexed.select((col("index") + 1).alias("top_rank"), "row.*")


def add_group_row_number(
    df: DataFrame, group: str, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 and add its `group_size`.

    Intended for a small number of groups, each potentially too large for one window partition.
    """
    numbered = add_row_number(df, [group, *order_by], name)
    group_stats = numbered.groupBy(group).agg(F.min(name) - 1, F.count("*")).collect()
    group_offset = lookup(col(group), {key: offset for key, offset, _ in group_stats})
    group_size = lookup(
        col(group), {key: row_count for key, _, row_count in group_stats}
    )
    return numbered.withColumns(
        {name: col(name) - group_offset, "group_size": group_size.cast("bigint")}
    )


def mean_and_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of a non-null column per group.

    The built-in ``median`` buffers a whole group in one task; this uses a distributed sort instead.
    """
    ranked = add_group_row_number(df.select(group, value), group, [value], "rank")
    is_median_row = F.abs(2 * col("rank") - col("group_size") - 1) <= 1
    return ranked.groupBy(group).agg(
        F.count("*").alias("count"),
        avg(value).alias("mean"),
        avg(when(is_median_row, col(value))).alias("median"),
    )
