"""Shared Spark helpers for processing document text and joining results back to rows.

``doc_id`` may be null or duplicated, so documents use a composite key of id and text hash. Rows
with the same key are treated as the same document and get the same result.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    xxhash64,
)

from panelflow.llm import arrays
from panelflow.llm.batches import SLICE_BYTES
from panelflow.runtime import durable, get_parallelism, get_shared_folder
from panelflow.sources.folders import Folder

DOC_KEY_COLUMNS = ("doc_id", "text_hash")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame, within: Folder | None = None) -> DataFrame:
    """Materialise `df` in the shared folder and immediately clean up its shuffle files."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _MATERIALISE_CONF if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _MATERIALISE_CONF[key])
    try:
        return durable(df, within=within)
    finally:
        for key in unset_keys:
            conf.unset(key)


@contextmanager
def short_storage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `stored` whose files are deleted when the context exits."""
    with Folder(spark, get_shared_folder(spark)).child_for_block() as temp_folder:
        yield partial(stored, within=temp_folder)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(text_bytes().cast("string"))


def text_hash() -> Column:
    return xxhash64(text_bytes())


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY_COLUMNS` and `text` as bytes."""
    return docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        text_bytes().alias("text"),
    )


def corpus_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_bytes()))).first()[0] or 0


def task_count(spark: SparkSession, total_size: float, size_per_task: int) -> int:
    """Return the number of tasks needed to saturate the cluster and stay within `size_per_task`."""
    return max(get_parallelism(spark), math.ceil(total_size / size_per_task))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def apply_arrow_udf(
    func: Callable[..., pa.Array], returns: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF, in slices bounded by the first column's value lengths."""

    def apply(*inputs):
        slices = arrays.slice_by_size(arrays.get_lengths(inputs[0]) + 64, SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(array[rows] for array in inputs)) for rows in slices]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()(*columns)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def collect_per_document(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Collect each document's distinct values into a sorted array. Duplicate rows have no effect."""
    return df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(value)).alias(output_col)
    )


def join_results(
    docs: DataFrame, results: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join `results` on the document key as the struct `output_col`, which is null if unmatched."""
    id_matches = col(output_col)["doc_id"].eqNullSafe(col("doc_id").cast("bigint"))
    hash_matches = col(output_col)["text_hash"] == text_hash()
    return docs.join(
        results.select(F.struct("*").alias(output_col)), id_matches & hash_matches, how
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], **updates: Column
) -> DataFrame:
    """Apply `transform` and return the rows it keeps, with exactly the columns of `docs`.

    The transform receives `doc_id` and `text`. Each expression in `updates` is evaluated on its
    output and overwrites the column of the same name wherever the new value is not null.
    """
    original_col = temp_column_name()
    result = transform(docs.select("doc_id", "text", F.struct("*").alias(original_col)))
    exprs = {name: col(original_col)[name] for name in docs.columns}
    exprs |= {
        name: coalesce(update, exprs[name])
        for name, update in updates.items()
        if name in exprs
    }
    return result.select(*(expr.alias(name) for name, expr in exprs.items()))
