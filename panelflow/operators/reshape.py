"""Union and join helpers for combining DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from panelflow.runtime import broadcast_if_small
from panelflow.schema import Table


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's key as `label_column`."""
    labelled = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def join_dimension(
    facts: DataFrame, dimension: Table, dimension_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to `dimension_df` on the dimension's primary key.

    A dimension that grows with the data gets no broadcast hint. Spark broadcasts it while it is
    small, and otherwise uses a shuffle join and splits skewed partitions.
    """
    right_df = broadcast_if_small(dimension_df) if dimension.fixed else dimension_df
    return facts.join(right_df, dimension.primary_key, how)


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, as a scalar subquery."""
    summary_struct = summary.select(struct("*")).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")
