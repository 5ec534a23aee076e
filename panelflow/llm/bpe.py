"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

1. Tasks pre-tokenize blocks of documents into words. Each block is dictionary-encoded into its
   distinct words and a layout, which maps each document position to a dictionary index (slot).
2. Words are hash-partitioned into buckets. Each bucket encodes its distinct words and joins the
   token ids back to every block's entries. Words are deduplicated per block, so even the most
   frequent word is not a hot key.
3. The token ids are shuffled back, joined with their block's layout, and ordered by position.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, when

from panelflow.llm import arrays, documents
from panelflow.llm.batches import SLICE_BYTES, release_memory, with_memory_release
from panelflow.llm.packets import PACKET_SCHEMA, Buckets, shuffle_to_buckets, unpack

# Matches contractions, runs of letters, digits or symbols (optional leading space), and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCAB_SIZE = 2**20
_WORDS_PER_BATCH = 2**17
_MERGE_BATCH_BYTES = 2**16
_SLOT_BYTE_COLUMNS = ("byte_0", "byte_1", "byte_2", "byte_3")


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to ids. Merges that produce a lower id take priority.

    Each full match of `pattern` is one word, so the pattern must not contain capturing groups.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if not all(0 <= rank < _MAX_VOCAB_SIZE for rank in self.ranks.values()):
            raise ValueError(
                f"Every task holds the vocabulary; ids must be below {_MAX_VOCAB_SIZE}"
            )
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("Tokens that share an id cannot be decoded")
        if regex.compile(self.pattern).groups:
            raise ValueError(
                "The split pattern may not have capturing groups; write (?:...)"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word in O(n log n) by merging pairs, lowest rank first and leftmost on ties."""
        ranks, size = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        # stops[i] is the exclusive end of the token starting at byte i, or 0 once it is merged away.
        stops = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        pairs = ((ranks.get(word[i : i + 2]), i, i + 2) for i in range(size - 1))
        merge_heap = sorted(pair for pair in pairs if pair[0] is not None)
        while merge_heap:
            _, start, stop = heapq.heappop(merge_heap)
            if not stops[start] or stops[stops[start]] != stop:
                continue
            stops[stops[start]], stops[start], prev_starts[stop] = 0, stop, start
            if (
                start
                and (rank := ranks.get(word[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := ranks.get(word[start : stops[stop]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, stops[stop]))
        return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, converting one slice at a time to limit Python memory."""
        slices = arrays.slice_by_size(arrays.get_lengths(words), _MERGE_BATCH_BYTES)
        encoded = (map(self.encode_word, words[rows].to_pylist()) for rows in slices)
        ids_type = pa.list_(pa.int32())
        return pa.chunked_array(
            [pa.array(ids, ids_type) for ids in encoded], ids_type
        ).combine_chunks()

    def token_bytes(self) -> pa.Array:
        """Return a lookup table of token bytes indexed by id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 40 * 2**20
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and token `ids`, without special tokens.

    Each task buffers about `block_bytes` of text at a time; this does not affect the result. Null
    and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are identified
    by their position in a block, so `doc_id` may be null or duplicated. Other columns are dropped.
    """
    spark = docs.sparkSession
    pattern = vocabulary.pattern
    documents.limit_arrow_batch_size(spark)
    buckets = Buckets(
        documents.task_count(spark, 2 * documents.corpus_bytes(docs), block_bytes)
    )

    def pretokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(
            _build_blocks(batches, pattern, block_bytes)
        ):
            yield from block.packets(buckets, buckets.home(block_index))

    # Sort within partitions so that a retried task builds the same blocks.
    texts = docs.select(
        col("doc_id").cast("bigint"), documents.valid_text().alias("text")
    )
    texts = texts.sortWithinPartitions("doc_id", "text")
    shuffled = shuffle_to_buckets(
        texts.mapInArrow(with_memory_release(pretokenize), PACKET_SCHEMA), buckets
    )
    words = _collect_packets_by_kind(shuffled, "words")
    encoded_words = words.mapInArrow(
        with_memory_release(_encode_word_packets, vocabulary, buckets), PACKET_SCHEMA
    )
    token_ids = _collect_packets_by_kind(
        shuffle_to_buckets(encoded_words, buckets), "ids"
    )
    blocks = _collect_packets_by_kind(shuffled, "layouts").join(
        token_ids.hint("merge"), "route", "left"
    )
    return blocks.mapInArrow(
        with_memory_release(_reassemble_documents), "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing any existing column of that name.

    The token lookup table is bounded in size and sent to every task, so token order is preserved
    without a shuffle. The result is null if `ids` is null or contains a null or unknown id.
    """
    token_table = vocabulary.token_bytes()

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = token_table.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_table)))
        )
        token_lists = arrays.to_list_array(
            tokens, arrays.lengths_to_offsets(arrays.get_lengths(id_lists))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    return encoded.withColumn(
        "decoded", documents.apply_arrow_udf(decode_batch, "binary", col("ids"))
    )


def _collect_packets_by_kind(shuffled: DataFrame, kind: str) -> DataFrame:
    """Return one row per bucket, with packets of the given kind in a column named after it.

    Avoids a filter, which would be pushed below the shuffle and prevent exchange reuse between
    its two consumers.
    """
    matching_packet = when(col("kind") == kind, col("packet"))
    return shuffled.groupBy("route").agg(collect_list(matching_packet).alias(kind))


class _Block:
    """Dictionary-encoded documents, stored as distinct words and per-document word indices."""

    def __init__(self, pattern: str):
        self.splitter = regex.compile(pattern)
        self.numbers = defaultdict(count().__next__)
        self.batches, self.size = [], 0

    def add(self, docs: pa.RecordBatch) -> None:
        doc_words = (
            filter(None, self.splitter.findall(text.as_py())) for text in docs["text"]
        )
        doc_codes = [
            np.fromiter(map(self.numbers.__getitem__, words), np.uint32)
            for words in doc_words
        ]
        offsets = arrays.lengths_to_offsets(list(map(len, doc_codes)))
        # Copy the document ids so that they do not keep the batch's text buffers in memory.
        self.batches.append(
            (docs["doc_id"].to_pylist(), np.concatenate(doc_codes), offsets)
        )
        self.size += docs.nbytes

    def packets(self, buckets: Buckets, home_bucket: int) -> Iterator[pa.RecordBatch]:
        """Flush the block, sending layouts to `home_bucket` and partitioning words by hash."""
        words = pa.array(list(self.numbers), pa.binary())
        self.numbers.clear()
        release_memory()
        # Assign low slots to frequent words so that the per-byte slot columns compress well.
        frequencies = sum(
            np.bincount(codes, minlength=len(words)) for _, codes, _ in self.batches
        )
        order = np.argsort(-frequencies, kind="stable")
        words, slots = words.take(order), np.argsort(order).astype("<u4")
        data, word_offsets = arrays.flatten_bytes(words)
        block_id = (
            xxhash.xxh3_64_intdigest(word_offsets, seed=xxhash.xxh3_64_intdigest(data))
            >> 1
        )

        while self.batches:
            doc_ids, codes, offsets = self.batches.pop()
            byte_planes = list(
                slots[codes].view(np.uint8).reshape(-1, len(_SLOT_BYTE_COLUMNS)).T
            )
            layout = {
                "block": np.full(len(doc_ids), block_id),
                "doc_id": pa.array(doc_ids, pa.int64()),
                "slots": arrays.to_list_array(
                    pa.StructArray.from_arrays(byte_planes, _SLOT_BYTE_COLUMNS), offsets
                ),
            }
            target_buckets = np.full(len(doc_ids), home_bucket)
            yield buckets.send(
                pa.record_batch(layout), target_buckets, home_bucket, "layouts"
            )

        entries = {
            "home": np.full(len(words), home_bucket, np.int32),
            "block": np.full(len(words), block_id),
            "slot": np.arange(len(words), dtype=np.int32),
            "word": words,
        }
        hashes = np.zeros(len(words), np.uint64)
        for rows in arrays.slice_by_size(np.diff(word_offsets), SLICE_BYTES):
            data, slice_offsets = arrays.flatten_bytes(words[rows])
            hashes[rows] = arrays.hash_substrings(
                data, slice_offsets[:-1], np.diff(slice_offsets)
            )
        yield buckets.send(
            pa.record_batch(entries), buckets.of(hashes), home_bucket, "words"
        )


def _build_blocks(
    batches: Iterable[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[_Block]:
    block = _Block(pattern)
    for batch in batches:
        block.add(batch)
        if block.size >= block_bytes:
            yield block
            block = _Block(pattern)
    if block.batches:
        yield block


def _encode_word_packets(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, buckets: Buckets
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for route, packets in zip(
            batch["route"].to_pylist(), batch["words"], strict=True
        ):
            if len(packets):
                entries = unpack(packets.values)
                dict_array = entries["word"].dictionary_encode()
                token_ids = vocabulary.encode_words(dict_array.dictionary).take(
                    dict_array.indices
                )
                encoded_words = entries.select(["block", "slot"]).append_column(
                    "ids", token_ids
                )
                yield buckets.send(
                    encoded_words, entries["home"].to_numpy(), route, "ids"
                )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for layout_packets, id_packets in zip(
            batch["layouts"], batch["ids"], strict=True
        ):
            ids_by_block = (
                _ids_by_slot(unpack(id_packets.values)) if id_packets.is_valid else {}
            )
            release_memory()
            for packet in layout_packets:
                layout = unpack([packet])
                ids_by_slot = ids_by_block.get(
                    layout["block"][0].as_py(), pa.array([], pa.list_(pa.int32()))
                )
                yield from _resolve_token_ids(layout, ids_by_slot)


def _ids_by_slot(encoded_words: pa.RecordBatch) -> dict[int, pa.ListArray]:
    """Map each block id to its token ids by slot. Blocks with identical dictionaries share an id."""
    block_ids = encoded_words["block"].to_numpy()
    slots = encoded_words["slot"].to_numpy()
    order = np.lexsort((slots, block_ids))
    order = order[arrays.run_offsets(block_ids[order], slots[order])[:-1]]
    rows_by_block = np.split(order, arrays.run_offsets(block_ids[order])[1:-1])
    return {
        int(block_ids[rows[0]]): encoded_words["ids"].take(rows)
        for rows in rows_by_block
    }


def _resolve_token_ids(
    layout: pa.RecordBatch, ids_by_slot: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    word_counts = arrays.get_lengths(layout["slots"])
    for rows in arrays.slice_by_size(word_counts + 1, _WORDS_PER_BATCH):
        byte_planes = [
            plane.to_numpy() for plane in layout["slots"][rows].flatten().flatten()
        ]
        slots = np.column_stack(byte_planes).ravel().view("<u4")
        token_ids, word_offsets = arrays.flatten_lists(ids_by_slot.take(slots))
        id_lists = arrays.to_list_array(
            token_ids, word_offsets[arrays.lengths_to_offsets(word_counts[rows])]
        )
        yield pa.record_batch({"doc_id": layout["doc_id"][rows], "ids": id_lists})
