"""Streaming state tables, hash-bucketed so that a micro-batch rewrites only affected buckets."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from panelflow.runtime import cached, get_parallelism
from panelflow.sources.folders import Folder
from panelflow.sources.versioned import PART, VersionedTable

_BUCKET_COUNT_PREFIX = "_buckets-"
_ROWS_PER_TASK = 1_000_000
_ROWS_PER_BATCH = 10_000


class KeyedTable:
    """A `VersionedTable` partitioned into buckets by key hash. Reads never return stale rows.

    The bucket count is the session's parallelism at table creation. To limit the number of folders,
    an update compacts the whole table once it has `max_segments` segments.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], max_segments: int = 64
    ):
        self.keys = list(keys)
        self.max_segments = max_segments
        self._table = VersionedTable(folder, schema, compression="zstd")
        self._table.create()
        markers = [
            name for name in folder.names() if name.startswith(_BUCKET_COUNT_PREFIX)
        ]
        self.buckets = (
            int(markers[0].removeprefix(_BUCKET_COUNT_PREFIX))
            if markers
            else get_parallelism(folder.spark)
        )
        folder.mark(f"{_BUCKET_COUNT_PREFIX}{self.buckets}")

    def read(self) -> DataFrame:
        return self._table.read()

    def update(
        self, changes: DataFrame, reducer: Callable[[DataFrame, list], DataFrame]
    ) -> None:
        """Upsert `changes`, using `reducer` to merge them with the rows of the affected buckets.

        `reducer` receives the combined rows and the grouping columns, and must preserve rows that
        have no changes. `changes` should be pre-aggregated to avoid hot keys.
        """
        bucket = self._share(self.buckets).alias(PART)
        with cached(changes):
            affected = {
                str(bucket_id)
                for (bucket_id,) in changes.select(bucket).distinct().collect()
            }
            if not affected:
                return
            rewrite_all = (
                len(affected) == self.buckets
                or len(self._table.segments()) >= self.max_segments
            )
            existing_df = self._table.read_parts(
                lambda bucket_id: rewrite_all or bucket_id in affected
            )
            write = self._table.replace if rewrite_all else self._table.revise
            write(
                self._merged(existing_df, changes, reducer).select(
                    *existing_df.columns, PART
                )
            )

    def _share(self, num_partitions: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_partitions)).cast("int")

    def _merged(
        self, existing_df: DataFrame, changes: DataFrame, reducer: Callable
    ) -> DataFrame:
        combined_df = existing_df.unionByName(changes, allowMissingColumns=True)
        combined_df = combined_df.withColumn(PART, self._share(self.buckets))
        return reducer(
            combined_df.repartitionById(self.buckets, PART), [PART, *self.keys]
        )


class PackedTable(KeyedTable):
    """A `KeyedTable` for large numbers of narrow rows, shuffled as compressed Arrow batches.

    The number of merge tasks per bucket scales with the row count. `reducer` takes and returns an
    Arrow batch containing all rows of a task, with string columns dictionary-encoded.
    """

    def _merged(
        self, existing_df: DataFrame, changes: DataFrame, reducer: Callable
    ) -> DataFrame:
        tasks_per_bucket = (existing_df.count() + changes.count()) / (
            self.buckets * _ROWS_PER_TASK
        )
        # Scale by powers of two so that the rows of each stored file go to only a few tasks.
        num_tasks = self.buckets * 2 ** math.ceil(math.log2(max(tasks_per_bucket, 1)))
        old_df, new_df = (
            df.withColumn("task", self._share(num_tasks))
            for df in (existing_df, changes)
        )
        combined_df = old_df.unionByName(new_df.sortWithinPartitions("task"))
        packed_df = combined_df.mapInArrow(
            _pack_batches, "task int, packet binary"
        ).repartitionById(num_tasks, "task")
        merge = partial(
            _unpack_and_reduce, reducer, self.keys, to_arrow_schema(existing_df.schema)
        )
        return packed_df.mapInArrow(merge, existing_df.schema).withColumn(
            PART, self._share(self.buckets)
        )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        task_ids, rows = batch["task"].to_numpy(), batch.drop_columns("task")
        unique_ids = np.unique(task_ids)
        payloads = [
            _serialize_batch(rows.filter(task_ids == task_id)) for task_id in unique_ids
        ]
        yield pa.record_batch({"task": unique_ids, "packet": payloads})


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    string_types = pa.string(), pa.large_string()
    columns = [
        col.dictionary_encode() if col.type in string_types else col
        for col in batch.columns
    ]
    encoded = pa.record_batch(columns, batch.schema.names)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as stream:
        stream.write_batch(encoded)
    return sink.getvalue().to_pybytes()


def _unpack_and_reduce(
    reducer: Callable,
    keys: list[str],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    buffers = (payload.as_buffer() for batch in batches for payload in batch["packet"])
    if tables := [
        pa.ipc.open_stream(buffer, options=options).read_all() for buffer in buffers
    ]:
        combined = pa.concat_tables(tables).unify_dictionaries()
        columns = [col.combine_chunks() for col in combined.columns]
        reduced = reducer(pa.record_batch(columns, combined.column_names), keys)
        for start in range(0, len(reduced), _ROWS_PER_BATCH):
            yield reduced.slice(start, _ROWS_PER_BATCH).cast(schema)
