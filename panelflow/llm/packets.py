"""Shuffle many small records as packets: compressed Arrow batches, one per destination.

A seed or a word is smaller than Spark's per-row overhead. Tasks therefore partition these records
into numbered buckets, and Spark shuffles one row per task and bucket.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelflow.llm import arrays

PACKET_SCHEMA = "route int not null, kind string, packet binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    [
        pa.field("route", pa.int32(), False),
        ("kind", pa.string()),
        ("packet", pa.binary()),
    ]
)
_FAN_OUT = 512
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


class Buckets(NamedTuple):
    """A partitioning scheme: the bucket count and the maximum fan-out of a batch in one shuffle.

    With more buckets than `fan_out`, packets would shrink to single records. In that case they are
    routed through several shuffles (hops), each resolving one digit of the bucket id.
    """

    count: int
    fan_out: int = _FAN_OUT

    @property
    def strides(self) -> list[int]:
        """The width of the bucket range that a record is routed to at each hop."""
        num_hops = max(math.ceil(math.log(self.count, self.fan_out)), 1)
        return [
            math.ceil(self.count ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (arrays.mix64(hashes.view(np.uint64)) % np.uint64(self.count)).astype(
            np.int32
        )

    def home(self, batch_index: int) -> int:
        """Return a bucket id for a batch of the current task, spreading all tasks' batches evenly."""
        offset = int(batch_index * _GOLDEN_SECTION * self.count)
        return (TaskContext.get().partitionId() + offset) % self.count

    def send(
        self,
        records: pa.RecordBatch,
        bucket_ids: np.ndarray,
        source_bucket: int,
        kind="",
        hop=0,
    ) -> pa.RecordBatch:
        """Serialize records into `PACKET_SCHEMA` rows. Each record schema needs its own `kind`."""
        stride = self.strides[hop]
        routes = bucket_ids // stride * stride + source_bucket % stride
        order = np.argsort(
            routes.astype(np.min_scalar_type(self.count + stride)), kind="stable"
        )
        sorted_records = records.append_column(
            "bucket", pa.array(bucket_ids, pa.int32())
        ).take(order)
        offsets = arrays.run_offsets(routes[order])
        packets = [
            _pack(sorted_records[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.record_batch(
            [routes[order[offsets[:-1]]], [kind] * len(packets), packets],
            _PACKET_ARROW_SCHEMA,
        )


def shuffle_to_buckets(
    packets: DataFrame, buckets: Buckets, combiner: Callable | None = None
) -> DataFrame:
    """Shuffle packets until `route` is their target bucket, with one partition per bucket.

    Between shuffles, the optional ``combiner(kind, records, route, hop)`` can combine records that
    share a route. It returns the packets for the next hop.
    """
    for hop in range(1, len(buckets.strides)):
        grouped = packets.repartitionById(buckets.count, "route").groupBy("route")
        packets = grouped.applyInArrow(
            _make_relay(buckets, hop, combiner), PACKET_SCHEMA
        )
    return packets.repartitionById(buckets.count, "route")


def map_buckets(
    packets: DataFrame,
    buckets: Buckets,
    func: Callable[[pa.Table], pa.RecordBatch],
    returns: str,
    combiner: Callable | None = None,
) -> DataFrame:
    """Shuffle packets with `shuffle_to_buckets` and apply `func` to each bucket's packets."""
    grouped = shuffle_to_buckets(packets, buckets, combiner).groupBy("route")
    return grouped.applyInArrow(
        lambda group: pa.Table.from_batches([func(group)]), returns
    )


def split_into_shards(
    packets: DataFrame, buckets: Buckets, num_shards: int
) -> list[DataFrame]:
    """Split first-hop packets into shards of whole buckets, for separate `shuffle_to_buckets` calls."""
    shard_expr = f"route DIV {buckets.strides[0]} % {num_shards}"
    return [
        packets.filter(f"{shard_expr} = {shard_id}") for shard_id in range(num_shards)
    ]


def unpack_by_kind(packets: pa.Table) -> Iterator[tuple[str, pa.RecordBatch]]:
    for kind in packets["kind"].unique().to_pylist():
        yield kind, unpack(packets["packet"].filter(pc.equal(packets["kind"], kind)))


def unpack(packets: pa.Array) -> pa.RecordBatch:
    """Deserialize one or more packets of the same kind into a batch with a `bucket` column."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(packet.as_buffer(), options=options) for packet in packets
    )
    return pa.concat_batches([stream.read_next_batch() for stream in streams])


def _pack(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as stream:
        stream.write_batch(records)
    return sink.getvalue().to_pybytes()


def _make_relay(buckets: Buckets, hop: int, combiner: Callable | None) -> Callable:
    def relay(packets):
        route = packets["route"][0].as_py()
        output_batches = []
        # Sort so that a retried task combines the same records.
        for kind, batch in unpack_by_kind(packets.sort_by("packet")):
            records = batch.drop_columns("bucket")
            if combiner:
                output_batches += combiner(kind, records, route, hop)
            else:
                output_batches.append(
                    buckets.send(records, batch["bucket"].to_numpy(), route, kind, hop)
                )
        return pa.Table.from_batches(output_batches)

    return relay
