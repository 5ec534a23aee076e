"""Partitioning and sort order for fact tables, enabling data skipping in place of indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from panelflow.schema import DIM_SOURCE, Table
from panelflow.sources.versioned import PART


def partition_name(fact: Table) -> Column:
    """Build a row's partition name from its flow type or indicator id and its source id."""
    id_columns = [
        d.primary_key for d in fact.dimensions if d in (fact.kind, DIM_SOURCE)
    ]
    return concat_ws("-", *id_columns).alias(PART)


def apply_write_layout(df: DataFrame, table: Table, ordered: bool = False) -> DataFrame:
    """Partition and sort fact rows for data skipping. Dimension rows are returned unchanged.

    Flow type, indicator and source have low cardinality, so each combination gets its own
    partition directory. Within it, files hold ranges of country and time, so Parquet statistics
    let selective reads skip most of them. The primary key is the last range column, so even a
    skewed country with a third of the rows is spread over many tasks. Range partitioning samples
    its input, so `df` should be cheap to read. Set `ordered` to skip the shuffle when the rows
    are already in this order.
    """
    if not table.dimensions:
        return df
    keys = [PART, "country_id", "time_id", table.primary_key]
    keyed = df.select("*", partition_name(table))
    return (keyed if ordered else keyed.repartitionByRange(*keys)).sortWithinPartitions(
        *keys
    )
