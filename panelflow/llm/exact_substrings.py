"""Exact substring deduplication: remove byte spans found in an earlier document, by suffix sorting.

A single corpus-wide index cannot be built in parallel, so the corpus is split into chunks and
partitioned such that identical windows always land in the same small group:

1. Each window of `length` bytes is keyed by its minimizer, the substring of two thirds that length
   with the smallest hash. Consecutive windows with the same minimizer form a chunk (the `piece`
   column). A chunk whose minimizer occurs in no other text cannot share a window and is skipped.
   Exact duplicates of an earlier text are also skipped, since all their windows are removed.
2. The remaining chunks are shuffled by minimizer. Identical chunks are combined first, and those
   with a hot minimizer are split into single windows that are partitioned by their own hash.
3. `bwt.build_index` sorts the suffixes of each group. Consecutive suffixes with a common prefix of
   `length` bytes start with the same window, which is kept only in the document with the smallest id.

Hashes are used only to route chunks. Removal is decided by comparing the actual bytes.
"""

import io
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from panelflow.llm import arrays, bwt, documents, packets
from panelflow.llm.batches import (
    SLICE_BYTES,
    coalesce_batches,
    to_struct_array,
    split_text_batches,
)
from panelflow.llm.documents import DOC_KEY_COLUMNS, collect_per_document, stored
from panelflow.llm.seeds import repeated_seeds
from panelflow.runtime import get_shared_folder
from panelflow.sources.folders import Folder

_SUPPORTED_LENGTHS = range(16, 101)
_CHUNKS_PER_BUCKET = 200_000
_CHUNKS_PER_BATCH = 4096
_SHUFFLE_BATCH_BYTES = 16 * 2**20
_NO_DUPLICATE = -1
# `windows` is a bitmask in which bit n marks the window at `start` + n for removal. If `twin` points
# to an identical chunk in the same document, it is removed only if that chunk's n-th window is.
_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, start int, windows bigint, twin int"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, hot_count: int = 256
) -> DataFrame:
    """Remove every window of `length` bytes that also occurs in a document with a smaller id.

    The original texts are compared as UTF-8 bytes. Adds `n_bytes`, `spans` (the maximal removed
    ranges, from `start` inclusive to `stop` exclusive) and `kept` (the remaining bytes, which may
    split a character), replacing any existing columns with those names. A minimizer with more than
    `hot_count` chunks is treated as a hot key; this only affects how the work is partitioned.

    All rows are returned, and null text is treated as empty. Rows with the same id are not
    deduplicated against each other. Rows with a null id are left intact and do not affect others.
    """
    if length not in _SUPPORTED_LENGTHS:
        raise ValueError(
            f"length must be from {_SUPPORTED_LENGTHS[0]} to {_SUPPORTED_LENGTHS[-1]}"
        )
    spark = docs.sparkSession
    windows = _Windows(length)
    texts = documents.select_keyed_text(docs).filter(col("doc_id").isNotNull())
    digest = unhex(sha2("text", 256))
    size = octet_length("text")
    digests = stored(
        texts.select(*DOC_KEY_COLUMNS, digest.alias("digest"), size.alias("size"))
    )
    duplicates = stored(_find_exact_duplicates(digests))

    expected_seeds = (
        2 * (digests.agg(F.sum("size")).first()[0] or 0) / (windows.per_piece + 1)
    )
    find_seeds = windows.find_seeds
    seeds = repeated_seeds(
        texts, find_seeds, "start int", expected_seeds, "text_hash", hot_count
    )
    position = when(col("hot"), bitwise_not("start")).otherwise(col("start"))
    candidates = stored(
        collect_per_document(seeds, position, "places").join(
            duplicates, list(DOC_KEY_COLUMNS), "left_anti"
        )
    )

    num_chunks = candidates.agg(F.sum(F.size("places"))).first()[0] or 0
    buckets = packets.Buckets(
        documents.task_count(spark, num_chunks, _CHUNKS_PER_BUCKET)
    )
    candidate_texts = texts.join(
        candidates, list(DOC_KEY_COLUMNS)
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    chunks = candidate_texts.mapInArrow(
        partial(windows.send, buckets), packets.PACKET_SCHEMA
    )
    find_matches = partial(windows.settle, _index_file_factory(spark))
    forward = partial(windows.forward, buckets)
    matches = packets.map_buckets(
        chunks, buckets, find_matches, _MATCHES_SCHEMA, forward
    )

    temp_col = documents.temp_column_name()
    doc_matches = stored(
        collect_per_document(matches, struct("start", "windows", "twin"), "outcomes")
    )
    doc_matches = doc_matches.unionByName(duplicates, allowMissingColumns=True)
    match_columns = col(temp_col)["outcomes"], col(temp_col)["is_copy"].isNotNull()
    result = documents.apply_arrow_udf(
        windows.cut, _RESULT_SCHEMA, documents.text_bytes(), *match_columns
    )
    return documents.expand_struct(
        documents.join_results(docs, doc_matches, temp_col), result
    ).drop(temp_col)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    )
    duplicates = digests.join(stored(digest_stats.filter("n > 1")), "digest").filter(
        "doc_id > least"
    )
    return duplicates.select(*DOC_KEY_COLUMNS, lit(True).alias("is_copy")).distinct()


def _index_file_factory(spark: SparkSession) -> Callable[[], BinaryIO]:
    """Return a factory for index files, using temporary files if the shared folder is mounted.

    Object stores cannot rewrite a file for every column, so they use an in-memory buffer instead.
    """
    shared_url = urlparse(Folder(spark, get_shared_folder(spark)).absolute())
    open_temp_file = partial(tempfile.TemporaryFile, dir=shared_url.path)
    return open_temp_file if shared_url.scheme == "file" else io.BytesIO


class _Windows(NamedTuple):
    length: int

    @property
    def minimizer_words(self) -> int:
        """Minimizer length in 8-byte words."""
        return self.length // 12

    @property
    def per_piece(self) -> int:
        return self.length - 8 * self.minimizer_words + 1

    def find_seeds(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        data, offsets = arrays.flatten_bytes(texts)
        rows, starts, _, keys = self._find_pieces(data, offsets)
        return rows, {"key": keys, "start": (starts - offsets[rows]).astype(np.int32)}

    def _find_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each chunk's source row, start offset in `data`, length and minimizer hash."""
        hashes = arrays.hash_windows(
            arrays.mix64(arrays.uint64_windows(data)), self.minimizer_words, 8
        )
        starts = arrays.concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.length + 1, 0)
        )
        minimizers = arrays.sliding_argmin(hashes, self.per_piece)[starts]
        runs = arrays.run_offsets(minimizers)
        starts = starts[runs[:-1]]
        keys = hashes[minimizers[runs[:-1]]].view(np.int64)
        rows = np.searchsorted(offsets, starts, "right") - 1
        return rows, starts, np.diff(runs) + self.length - 1, keys

    def _wanted_pieces(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the chunks starting at `places`. A bitwise-inverted position marks a hot chunk."""
        data, offsets = arrays.flatten_bytes(batch["text"])
        rows, starts, sizes, keys = self._find_pieces(data, offsets)
        positions, doc_offsets = arrays.flatten_lists(batch["places"])
        is_hot = positions < 0
        positions = np.maximum(positions, ~positions)
        selected = np.searchsorted(
            starts, offsets[arrays.parent_indices(doc_offsets)] + positions
        )
        for batch_slice in arrays.slice_by_size(sizes[selected], SLICE_BYTES):
            yield _build_chunk_batch(
                batch.select(DOC_KEY_COLUMNS).take(rows[selected[batch_slice]]),
                start=positions[batch_slice],
                key=_truncate_keys(keys[selected[batch_slice]]),
                hot=is_hot[batch_slice],
                piece=arrays.substrings(
                    data, starts[selected[batch_slice]], sizes[selected[batch_slice]]
                ),
            )

    def send(
        self, buckets: packets.Buckets, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        candidates = chain.from_iterable(
            map(self._wanted_pieces, split_text_batches(batches))
        )
        for batch_index, chunks in enumerate(
            coalesce_batches(candidates, _SHUFFLE_BATCH_BYTES)
        ):
            home_bucket = buckets.home(batch_index)
            is_hot = chunks["hot"].to_numpy(zero_copy_only=False)
            yield from self.forward(
                buckets, "pieces", chunks.filter(~is_hot), home_bucket, 0
            )
            chunks, matches = self._combine(chunks.filter(is_hot))
            yield from self.forward(buckets, "outcomes", matches, home_bucket, 0)
            for single_windows in coalesce_batches(
                self._split(chunks), _SHUFFLE_BATCH_BYTES
            ):
                yield from self.forward(
                    buckets, "pieces", single_windows, home_bucket, 0
                )

    def forward(
        self,
        buckets: packets.Buckets,
        kind: str,
        records: pa.RecordBatch,
        home_bucket: int,
        hop: int,
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate chunks and route them towards their buckets. Matches stay in `home_bucket`."""
        if kind == "pieces":
            chunks, records = self._combine(records)
            target_buckets = buckets.of(chunks["key"].to_numpy().astype(np.int64))
            yield buckets.send(chunks, target_buckets, home_bucket, "pieces", hop)
        yield buckets.send(
            records, np.full(len(records), home_bucket), home_bucket, "outcomes", hop
        )

    def _combine(self, chunks: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the representative chunks to index, and match records for their duplicates."""
        codes, _, min_doc_ids = _deduplicate_chunks(chunks)
        is_duplicate = chunks["doc_id"].to_numpy() > min_doc_ids[codes]
        remaining = np.flatnonzero(~is_duplicate)
        text_hashes = chunks["text_hash"].to_numpy()
        remaining = remaining[np.lexsort((text_hashes[remaining], codes[remaining]))]
        runs = arrays.run_offsets(codes[remaining], text_hashes[remaining])
        is_representative = np.zeros(len(chunks), bool)
        ref_starts = np.full(len(chunks), _NO_DUPLICATE)
        is_representative[remaining[runs[:-1]]] = True
        ref_starts[remaining] = np.repeat(
            chunks["start"].to_numpy()[remaining[runs[:-1]]], np.diff(runs)
        )
        matches = _build_match_batch(chunks, self._all_windows(chunks), ref_starts)
        return chunks.filter(is_representative), matches.filter(~is_representative)

    def _split(self, chunks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch_start in range(0, len(chunks), _CHUNKS_PER_BATCH // 4):
            batch = chunks.slice(batch_start, _CHUNKS_PER_BATCH // 4)
            data, offsets = arrays.flatten_bytes(batch["piece"])
            window_counts = np.diff(offsets) - self.length + 1
            starts = arrays.concat_ranges(offsets[:-1], window_counts)
            rows = arrays.parent_indices(arrays.lengths_to_offsets(window_counts))
            sizes = np.full_like(starts, self.length)
            yield _build_chunk_batch(
                batch.select(DOC_KEY_COLUMNS).take(rows),
                start=(batch["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
                    np.int32
                ),
                key=_truncate_keys(arrays.hash_substrings(data, starts, sizes)),
                hot=batch["hot"].take(rows),
                piece=arrays.substrings(data, starts, sizes),
            )

    def settle(
        self, open_file: Callable[[], BinaryIO], bucket_packets: pa.Table
    ) -> pa.RecordBatch:
        with open_file() as file:
            matches = [
                (
                    self._settle(records, file)
                    if kind == "pieces"
                    else records.drop_columns("bucket")
                )
                for kind, records in packets.unpack_by_kind(bucket_packets)
            ]
        return pa.concat_batches(matches)

    def _settle(self, chunks: pa.RecordBatch, file: BinaryIO) -> pa.RecordBatch:
        """Find duplicate windows by indexing distinct chunks, a few minimizers at a time.

        Each distinct chunk is attributed to the smallest `doc_id` that contains it.
        """
        codes, unique_chunks, min_doc_ids = _deduplicate_chunks(chunks)
        keys, duplicate_masks = np.zeros((2, len(unique_chunks)), np.int64)
        keys[codes] = chunks["key"].to_numpy()
        order = np.argsort(keys)
        group_sizes = np.diff(arrays.run_offsets(keys[order]))
        # Skip minimizers with only one distinct chunk, since there is nothing to compare it with.
        order = order[np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        offsets = arrays.lengths_to_offsets(group_sizes)
        for group_slice in arrays.slice_by_size(group_sizes, _CHUNKS_PER_BATCH):
            indices = order[offsets[group_slice.start] : offsets[group_slice.stop]]
            duplicate_masks[indices] = self._lost_windows(
                unique_chunks.take(indices), min_doc_ids[indices], file
            )
        is_duplicate = chunks["doc_id"].to_numpy() > min_doc_ids[codes]
        window_masks = np.where(
            is_duplicate, self._all_windows(chunks), duplicate_masks[codes]
        )
        return _build_match_batch(
            chunks, window_masks, np.full(len(chunks), _NO_DUPLICATE)
        ).filter(window_masks != 0)

    def _lost_windows(
        self, chunks: pa.Array, doc_ids: np.ndarray, file: BinaryIO
    ) -> np.ndarray:
        """Return a bitmask per chunk of the windows also found in a chunk with a smaller `doc_id`."""
        data, offsets = arrays.flatten_bytes(chunks)
        index = bwt.build_index(data, offsets, file)
        matches_previous = index.common >= self.length
        rows = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        runs = np.append(np.flatnonzero(~matches_previous[rows]), len(rows))
        starts = index.starts[rows]
        chunk_ids = np.searchsorted(offsets, starts, "right") - 1
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[chunk_ids], runs[:-1]), np.diff(runs)
        )
        masks = np.zeros(len(chunks), np.int64)
        np.bitwise_or.at(
            masks,
            chunk_ids,
            (doc_ids[chunk_ids] > min_doc_ids) << (starts - offsets[chunk_ids]),
        )
        return masks

    def _all_windows(self, chunks: pa.RecordBatch) -> np.ndarray:
        return (2 << (arrays.get_lengths(chunks["piece"]) - self.length)) - 1

    def cut(
        self, texts: pa.Array, matches: pa.ListArray, is_exact_duplicate: pa.Array
    ) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        base_offsets = np.repeat(offsets[:-1], arrays.get_lengths(matches))
        starts, window_masks, ref_starts = (
            field.to_numpy() for field in matches.flatten().flatten()
        )
        bits = np.unpackbits(window_masks.view(np.uint8), bitorder="little").view(bool)
        match_rows, bit_offsets = np.divmod(np.flatnonzero(bits), 64)
        positions = (base_offsets + starts)[match_rows] + bit_offsets
        is_direct = ref_starts[match_rows] == _NO_DUPLICATE
        is_removed = np.zeros(len(data), bool)
        is_removed[positions[is_direct]] = True
        duplicate_window_counts = np.maximum(
            np.diff(offsets) - self.length + 1, 0
        ) * is_exact_duplicate.to_numpy(False)
        is_removed[arrays.concat_ranges(offsets[:-1], duplicate_window_counts)] = True
        dependents = positions[~is_direct]
        references = ((base_offsets + ref_starts)[match_rows] + bit_offsets)[~is_direct]
        # Later combine steps can chain `twin` references, so propagate removals to a fixed point.
        while len(
            newly_removed := dependents[
                is_removed[references] & ~is_removed[dependents]
            ]
        ):
            is_removed[newly_removed] = True
        return self._without(np.flatnonzero(is_removed), data, offsets)

    def _without(
        self, window_starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        rows = np.searchsorted(offsets, window_starts, "right") - 1
        runs = arrays.run_offsets(
            np.cumsum(np.diff(window_starts, prepend=0) > self.length), rows
        )
        starts = window_starts[runs[:-1]]
        stops = window_starts[runs[1:] - 1] + self.length
        rows = rows[runs[:-1]]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = to_struct_array(
            start=starts - offsets[rows], stop=stops - offsets[rows]
        )
        kept_bytes = np.delete(data, arrays.concat_ranges(starts, stops - starts))
        return to_struct_array(
            n_bytes=np.diff(offsets),
            spans=arrays.to_list_array(spans, span_offsets),
            kept=arrays.to_binary_array(
                kept_bytes,
                offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
            ),
        )


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Hash keys down to 32 bits. They only co-locate chunks, so collisions are harmless."""
    return (arrays.mix64(keys.view(np.uint64)) >> 32).astype(np.uint32)


def _build_chunk_batch(doc_keys: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch({name: doc_keys[name] for name in DOC_KEY_COLUMNS} | columns)


def _build_match_batch(
    chunks: pa.RecordBatch, window_masks: np.ndarray, ref_starts: np.ndarray
) -> pa.RecordBatch:
    return _build_chunk_batch(
        chunks,
        start=chunks["start"],
        windows=window_masks,
        twin=ref_starts.astype(np.int32),
    )


def _deduplicate_chunks(
    chunks: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return dictionary codes, the distinct chunks, and the minimum `doc_id` per distinct chunk."""
    dict_array = chunks["piece"].dictionary_encode()
    codes = dict_array.indices.to_numpy()
    min_doc_ids = np.full(len(dict_array.dictionary), np.iinfo("i8").max)
    np.minimum.at(min_doc_ids, codes, chunks["doc_id"].to_numpy())
    return codes, dict_array.dictionary, min_doc_ids
