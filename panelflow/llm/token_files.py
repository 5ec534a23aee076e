"""Store a corpus as one entropy-coded stream of token ids, with parallel reads and writes.

A token file directory contains two Parquet tables, so it works on any file system Spark supports:

- ``frequencies``: each `token` and its `frequency`, counted over the whole corpus.
- ``blocks/shard=N``: consecutive documents in independent rANS blocks. A row has the block's
  `start` and `stop` in the stream, its `doc_ids` and their `lengths`, and its `segments`, each with
  a checkpoint and a checksum (see `rans`). Shards and their rows are in stream order.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelflow.functions.lookups import nested_literal
from panelflow.llm import arrays, documents, rans
from panelflow.llm.batches import coalesce_batches, to_struct_array
from panelflow.llm.documents import DOC_KEY_COLUMNS
from panelflow.llm.tokenization import BatchTokenizer

_SHARD_BYTES = 256 * 2**20
_TOKENIZE_BATCH_BYTES = 12 * 2**20
_IDS_PER_BATCH = 2**19
_TOKENIZED_SCHEMA = "shard int, start bigint, doc_id bigint, length int, ids binary"
_FREQUENCIES_SCHEMA = "token bigint, frequency bigint"
_BLOCKS_SCHEMA = (
    "start bigint, stop bigint, doc_ids array<bigint>, lengths array<int>, "
    "segments array<struct<size: bigint, checksum: bigint, states: binary, words: binary>>, "
    "shard int"
)
# Small row groups let several tasks read one file. The blocks are already compressed.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "compression": "none",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_tokens: int = 2**21,
    segment_tokens: int = 2**20,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids ordered by `doc_id`.

    `path` must not already contain token files. Blocks hold whole documents and about
    `block_tokens` ids, with a checkpoint about every `segment_tokens`. Only per-shard sizes and
    per-token counts are collected to the driver.

    Rows are not deduplicated. A null or empty text produces only `end_id`. Null document ids sort
    first, and rows with the same id are ordered by text hash. Other columns are dropped.
    """
    spark = docs.sparkSession
    tokenized = _tokenize(
        docs, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    counts = tokenized.select("length", "ids").mapInArrow(
        _count_tokens, _FREQUENCIES_SCHEMA
    )
    frequencies = rans.normalise(
        _to_dense_array(counts.groupBy("token").sum("frequency"))
    )
    table = pa.table(_to_frequency_batch(frequencies))
    spark.createDataFrame(table, _FREQUENCIES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Coder(frequencies)
        for block in _split_into_blocks(batches, block_tokens):
            yield _build_encoded_batch(
                block, coder.encode(_ids_of(block), segment_tokens)
            )

    blocks = tokenized.mapInArrow(encode, _BLOCKS_SCHEMA).sortWithinPartitions(
        "shard", "start"
    )
    blocks.write.options(**_BLOCK_WRITE_OPTIONS).partitionBy("shard").parquet(
        f"{path}/blocks"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, token `ids` and their `rans.checksum`.

    Blocks are decoded in parallel. A corrupt segment fails the job.
    """
    frequencies = _frequencies(spark, path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Coder(frequencies)
        for block in _rows(batches):
            ids = np.concatenate(
                [coder.decode(rans.Segment(**seg)) for seg in block["segments"]]
            )
            offsets = arrays.lengths_to_offsets(block["lengths"])
            columns = {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "ids": arrays.to_list_array(ids, offsets),
                "checksum": [
                    rans.checksum(ids[start:stop]) for start, stop in pairwise(offsets)
                ],
            }
            yield pa.record_batch(columns)

    output_schema = "doc_id bigint, start bigint, ids array<int>, checksum bigint"
    return _read_blocks(spark, path).mapInArrow(decode, output_schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range [`start`, `stop`) as rows of token `ids` and their `start` offset.

    Uses Parquet statistics to skip blocks outside the range, and checkpoints to skip segments.
    """
    frequencies = _frequencies(spark, path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.Coder(frequencies)
        for block in _rows(batches):
            segments = [rans.Segment(**seg) for seg in block["segments"]]
            offsets = (
                block["start"]
                + arrays.lengths_to_offsets([seg.size for seg in segments])[:-1]
            )
            for offset, segment in zip(offsets.tolist(), segments, strict=True):
                if max(offset, start) < min(offset + segment.size, stop):
                    ids = coder.decode(segment)[max(start - offset, 0) : stop - offset]
                    yield pa.record_batch({"start": [max(offset, start)], "ids": [ids]})

    blocks = _read_blocks(spark, path).filter(
        (col("start") < stop) & (col("stop") > start)
    )
    return blocks.mapInArrow(decode, "start bigint, ids array<int>")


def _tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Tokenize documents into sorted shards, with packed `ids` and a global `start` offset."""
    documents.limit_arrow_batch_size(docs.sparkSession)
    # Use a few large shards, since each task gets faster as its tokenizer cache warms up.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = num_cores * (
        documents.corpus_bytes(docs) // (num_cores * _SHARD_BYTES) + 1
    )
    partitioned = documents.select_keyed_text(docs).repartitionByRange(
        num_shards, *DOC_KEY_COLUMNS
    )
    texts = partitioned.sortWithinPartitions(*DOC_KEY_COLUMNS).withColumn(
        "text", documents.valid_text()
    )
    tokenize = partial(_tokenize_shard, tokenizer_json, end_id)
    tokenized = documents.stored(texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA))
    sizes = dict(tokenized.groupBy("shard").sum("length").collect())
    offsets = arrays.lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0))]
    )
    shard_offset = nested_literal(offsets.tolist(), "array<bigint>")[col("shard")]
    return tokenized.withColumn("start", col("start") + shard_offset)


def _tokenize_shard(
    tokenizer_json: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(tokenizer_json)
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    id_dtype = "<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4"
    for batch in coalesce_batches(batches, _TOKENIZE_BATCH_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        for rows in arrays.slice_by_size(np.diff(offsets) + 1, _IDS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            terminated_ids = np.insert(
                ids[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], end_id
            ).astype(id_dtype)
            starts = arrays.lengths_to_offsets(np.diff(bounds) + 1)
            columns = {
                "shard": np.full(len(bounds) - 1, shard, np.int32),
                "start": tokens_written + starts[:-1],
                "doc_id": batch["doc_id"][rows],
                "length": np.diff(starts).astype(np.int32),
                "ids": arrays.to_binary_array(
                    terminated_ids.view(np.uint8), terminated_ids.itemsize * starts
                ),
            }
            tokens_written += len(terminated_ids)
            yield pa.record_batch(columns)


def _ids_of(tokenized: pa.RecordBatch) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(tokenized["ids"])
    return data.view(f"<u{offsets[1] // tokenized['length'][0].as_py()}")


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(_ids_of(batch), minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    yield _to_frequency_batch(totals)


def _to_frequency_batch(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"token": np.flatnonzero(counts), "frequency": counts[counts > 0]}
    )


def _to_dense_array(counts_df: DataFrame) -> np.ndarray:
    """Collect (token, count) rows into an array indexed by token id, with 0 for missing tokens."""
    tokens, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    dense_counts = np.zeros(tokens.max(initial=0) + 1, np.int64)
    dense_counts[tokens] = counts
    return dense_counts


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of about `block_tokens` tokens, each of contiguous documents from one shard."""
    for batch in coalesce_batches(batches, 8 * block_tokens):
        lengths = batch["length"].to_numpy()
        offset_deltas = (
            batch["start"].to_numpy() - arrays.lengths_to_offsets(lengths)[:-1]
        )
        for start, stop in pairwise(
            arrays.run_offsets(offset_deltas, batch["shard"].to_numpy())
        ):
            for rows in arrays.slice_by_size(lengths[start:stop], block_tokens):
                yield batch[start:stop][rows]


def _build_encoded_batch(
    block: pa.RecordBatch, segments: list[rans.Segment]
) -> pa.RecordBatch:
    start = block["start"][0].as_py()
    list_offsets = np.array([0, len(block)])
    fields = dict(zip(rans.Segment._fields, zip(*segments, strict=True), strict=True))
    columns = {
        "start": [start],
        "stop": [start + sum(fields["size"])],
        "doc_ids": arrays.to_list_array(block["doc_id"], list_offsets),
        "lengths": arrays.to_list_array(block["length"], list_offsets),
        "segments": arrays.to_list_array(
            to_struct_array(**fields), np.array([0, len(segments)])
        ),
        "shard": block["shard"][:1],
    }
    return pa.record_batch(columns)


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    return _to_dense_array(
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    documents.limit_arrow_batch_size(spark)
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
