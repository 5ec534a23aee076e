"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Matching operates on words rather than characters. A shift table maps the block of words ending at
the current position to the distance the search can skip without missing a match. When the shift is
zero, the block's hash selects a bucket of candidate patterns, which are verified word by word.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    xxhash64,
)

from panelflow.llm import arrays
from panelflow.llm.batches import to_struct_array
from panelflow.llm.documents import apply_arrow_udf, text_bytes, temp_column_name
from panelflow.llm.words import WORD_PATTERN, Words
from panelflow.runtime import durable

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 64
_SLOTS_PER_PATTERN = 64
_HITS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    table_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Flag the words in each document covered by an n-gram from `benchmark` (`item_id`, `text`).

    An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. Adds
    `n_words`, `hit_words` (sorted zero-based positions), `item_ids` (sorted distinct strings) and
    `contaminated`, replacing any existing columns with those names.

    Documents are never shuffled. Each task receives at most about `table_bytes` of n-grams. A larger
    benchmark is split into shards of that size, with one pass over the documents per shard.

    Each row is searched in full and independently, regardless of its id. Null and empty texts have
    no words, and an empty benchmark matches nothing. Items with a null id still match but are
    omitted from `item_ids`.
    """
    ngrams = _extract_benchmark_windows(benchmark, window)
    total_bytes = ngrams.agg(
        F.sum(octet_length(concat_ws(" ", "window", "item_id")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / table_bytes)
    hits_col = temp_column_name()
    hit_words = array()
    item_ids = array()
    for shard_index in range(num_shards):
        shard = ngrams.filter(
            pmod(xxhash64("window", "item_id"), lit(num_shards)) == shard_index
        )
        patterns = shard.groupBy("window").agg(collect_set("item_id").alias("item_ids"))
        docs_with_hits = (durable(docs) if shard_index else docs).withColumn(
            hits_col,
            apply_arrow_udf(
                _PatternMatcher(patterns.toArrow()).search, _HITS_SCHEMA, text_bytes()
            ),
        )
        result_columns = {
            "n_words": col(hits_col)["n_words"],
            "hit_words": sort_array(array_union(col(hits_col)["hit_words"], hit_words)),
            "item_ids": sort_array(array_union(col(hits_col)["item_ids"], item_ids)),
        }
        docs = docs_with_hits.withColumns(result_columns).drop(hits_col)
        hit_words = col("hit_words")
        item_ids = col("item_ids")
    return docs.withColumn("contaminated", size("hit_words") > 0)


def _extract_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, window_size), " ")
    )
    return items.select("item_id", explode(ngrams).alias("window"))


class _ShiftTable:
    """Shifts and hash buckets for one pattern length, so short patterns do not slow longer ones."""

    def __init__(self, patterns: Words, hashes: np.ndarray, length: int):
        pattern_ids = np.flatnonzero(patterns.counts == length)
        starts = patterns.offsets[pattern_ids]
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.bits = (len(pattern_ids) * _SLOTS_PER_PATTERN).bit_length()
        max_shift = min(length - self.block + 1, 255)
        self.shifts = np.full(2**self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(hashes, starts + length - 1 - shift)] = shift
        keys = self._keys(hashes, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = pattern_ids[order]

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern ids of candidate matches.

        The scan is vectorised over many cursors, each covering its own range of words.
        """
        cursors = np.arange(self.length - 1, len(hashes), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        starts = np.concatenate(candidate_ends) - (self.length - 1)
        keys = self._keys(hashes, starts)
        lower_bounds = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - lower_bounds
        return (
            np.repeat(starts, counts),
            self.numbers[arrays.concat_ranges(lower_bounds, counts)],
        )

    def _slots(self, hashes: np.ndarray, last_positions: np.ndarray) -> np.ndarray:
        return _hash_blocks(hashes, last_positions - self.block + 1, self.block) >> (
            64 - self.bits
        )

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys from the last block's bucket (high bits) and a prefix hash (low bits)."""
        bucket = self._slots(hashes, starts + self.length - 1) << (64 - self.bits)
        return (
            bucket | _hash_blocks(hashes, starts, self.length - self.block) >> self.bits
        )


def _hash_blocks(hashes: np.ndarray, starts: np.ndarray, block_size: int) -> np.ndarray:
    block_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(block_size):
        block_hashes = block_hashes * 31 + hashes[starts + offset]
    return block_hashes


class _PatternMatcher:
    def __init__(self, patterns: pa.Table):
        self.patterns = Words.of(patterns["window"].combine_chunks())
        hashes = self.patterns.hashes()
        lengths = np.unique(self.patterns.counts).tolist()
        self.tables = [_ShiftTable(self.patterns, hashes, length) for length in lengths]
        item_lists = patterns["item_ids"].combine_chunks()
        dict_array = item_lists.flatten().dictionary_encode()
        self.item_ids = dict_array.dictionary
        self.items = arrays.to_list_array(
            dict_array.indices,
            arrays.lengths_to_offsets(arrays.get_lengths(item_lists)),
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        starts, pattern_ids = self._occurrences(words)
        hit_indices = np.unique(
            arrays.concat_ranges(starts, self.patterns.counts[pattern_ids])
        )
        positions = (hit_indices - words.offsets[words.text_of(hit_indices)]).astype(
            np.int32
        )

        pattern_ids, doc_offsets = arrays.distinct_per_row(
            words.text_of(starts), pattern_ids, len(texts)
        )
        item_codes, pattern_offsets = arrays.flatten_lists(self.items.take(pattern_ids))
        rows = arrays.parent_indices(pattern_offsets[doc_offsets])
        item_codes, doc_offsets = arrays.distinct_per_row(rows, item_codes, len(texts))
        return to_struct_array(
            n_words=words.counts,
            hit_words=arrays.to_list_array(
                positions, np.searchsorted(hit_indices, words.offsets)
            ),
            item_ids=arrays.to_list_array(self.item_ids.take(item_codes), doc_offsets),
        )

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return verified matches as a (2, n) array of start positions and pattern ids."""
        hashes = words.hashes()
        matches = [np.zeros((2, 0), np.int64)]
        for table in self.tables:
            starts, pattern_ids = table.candidates(hashes)
            lengths = np.full(len(starts), table.length)
            is_equal = pc.equal(
                words.strings(arrays.concat_ranges(starts, lengths)),
                self.patterns.strings(
                    arrays.concat_ranges(self.patterns.offsets[pattern_ids], lengths)
                ),
            )
            is_match = (
                is_equal.to_numpy(zero_copy_only=False)
                .reshape(-1, table.length)
                .all(axis=1)
            )
            is_match &= words.text_of(starts) == words.text_of(
                starts + table.length - 1
            )
            matches.append(np.stack([starts, pattern_ids])[:, is_match])
        return np.concatenate(matches, axis=1)
