"""Find seeds that occur in multiple documents of a corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelflow.llm import arrays
from panelflow.llm.batches import coalesce_batches, split_text_batches
from panelflow.llm.documents import DOC_KEY_COLUMNS, limit_arrow_batch_size, task_count
from panelflow.llm.packets import PACKET_SCHEMA, Buckets, map_buckets, unpack

_SEEDS_PER_BUCKET = 800_000
_BYTES_SENT_AT_ONCE = 16 * 2**20


def plan_seed_buckets(spark: SparkSession, expected: float) -> Buckets:
    return Buckets(task_count(spark, expected, _SEEDS_PER_BUCKET))


def repeated_seeds(
    docs: DataFrame,
    extract_seeds: Callable[[pa.Array], tuple[np.ndarray, dict]],
    extra_columns: str,
    expected: float,
    across: str,
    hot_count: int = 256,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda seeds: seeds,
    returns: str | None = None,
) -> DataFrame:
    """Return the document key, seed `key` and `extra_columns` of each seed with a repeated key.

    `docs` is the output of `select_keyed_text`. A key is repeated if it occurs with more than one
    distinct value of the `across` column. `extract_seeds` takes an array of texts and returns each
    seed's source row index and column values. `expected` is the estimated total number of seeds.

    Most seeds are unique and are never materialized as Spark rows. A key with more than `hot_count`
    seeds is always kept and flagged as `hot`. When a key exceeds that count at any shuffle hop, one
    seed is forwarded to carry the flag to the key's bucket and the rest stay in their current
    bucket. This limits skew by bounding the number of seeds per key that any bucket receives.

    `finish` optionally transforms each bucket's result into rows with the schema `returns`. It
    receives all seeds for a key in one call, unless the key is `hot`.
    """
    limit_arrow_batch_size(docs.sparkSession)
    buckets = plan_seed_buckets(docs.sparkSession, expected)

    def build_seed_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, values = extract_seeds(batch["text"])
        doc_keys = {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}
        return pa.record_batch(doc_keys | values | {"hot": np.zeros(len(rows), bool)})

    def route_seeds(
        kind: str, seeds: pa.RecordBatch, source_bucket: int, hop: int
    ) -> list[pa.RecordBatch]:
        target_buckets = buckets.of(seeds["key"].to_numpy())
        if _has_hot_keys(seeds, hot_count):
            seeds, order, key_offsets = _mark_hot_keys(seeds, hot_count)
            keep_local = seeds["hot"].to_numpy(zero_copy_only=False, writable=True)
            keep_local[order[key_offsets[:-1]]] = False
            target_buckets = np.where(keep_local, source_bucket, target_buckets)
        return [buckets.send(seeds, target_buckets, source_bucket, kind, hop)]

    def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_batches = coalesce_batches(
            map(build_seed_batch, split_text_batches(batches)), _BYTES_SENT_AT_ONCE
        )
        for batch_index, seeds in enumerate(seed_batches):
            yield from route_seeds("seeds", seeds, buckets.home(batch_index), 0)

    def filter_repeated(bucket_packets: pa.Table) -> pa.RecordBatch:
        seeds = _drop_singleton_keys(
            unpack(bucket_packets["packet"]).drop_columns("bucket")
        )
        seeds, order, key_offsets = _mark_hot_keys(seeds, hot_count)
        source_ids = seeds[across].to_numpy()[order]
        key_counts = np.diff(key_offsets)
        mismatch_cumsum = arrays.lengths_to_offsets(
            source_ids != np.repeat(source_ids[key_offsets[:-1]], key_counts)
        )
        is_repeated = seeds["hot"].to_numpy(zero_copy_only=False, writable=True)
        is_repeated[
            order[np.repeat(np.diff(mismatch_cumsum[key_offsets]) > 0, key_counts)]
        ] = True
        return finish(seeds.filter(is_repeated))

    # Sort so that seed routing is deterministic across task retries.
    packets = docs.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        emit_packets, PACKET_SCHEMA
    )
    returns = (
        returns
        or f"doc_id bigint, text_hash bigint, key bigint, {extra_columns}, hot boolean"
    )
    return map_buckets(packets, buckets, filter_repeated, returns, route_seeds)


def _drop_singleton_keys(seeds: pa.RecordBatch) -> pa.RecordBatch:
    """Drop seeds whose key occurs only once, unless they are flagged as hot."""
    keys = seeds["key"].to_numpy()
    order = arrays.argsort_hashes(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    keep_mask = seeds["hot"].to_numpy(zero_copy_only=False, writable=True)
    keep_mask[order[duplicate_indices]] = keep_mask[order[duplicate_indices + 1]] = True
    return seeds.take(np.flatnonzero(keep_mask))


def _has_hot_keys(seeds: pa.RecordBatch, hot_count: int) -> bool:
    """Check for hot keys. Much faster than `_mark_hot_keys` because it only sorts the keys."""
    keys = np.sort(seeds["key"].to_numpy())
    shifted_keys = keys[hot_count:]
    return bool(
        seeds["hot"].true_count or (shifted_keys == keys[: len(shifted_keys)]).any()
    )


def _mark_hot_keys(
    seeds: pa.RecordBatch, hot_count: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the seeds with `hot` updated, their sort order by key, and each key group's offset."""
    keys = seeds["key"].to_numpy()
    order = arrays.argsort_hashes(keys)
    key_offsets = arrays.run_offsets(keys[order])
    weights = np.where(
        seeds["hot"].to_numpy(zero_copy_only=False)[order], hot_count + 1, 1
    )
    is_hot = np.zeros(len(keys), bool)
    is_hot[
        order[
            np.repeat(
                np.diff(arrays.lengths_to_offsets(weights)[key_offsets]) > hot_count,
                np.diff(key_offsets),
            )
        ]
    ] = 1
    return (
        seeds.drop_columns("hot").append_column("hot", pa.array(is_hot)),
        order,
        key_offsets,
    )
