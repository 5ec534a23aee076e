"""Fuzzy passage deduplication: remove near-duplicates of passages in earlier documents.

1. Every word n-gram is a seed. The seed length is the longest unedited run that every qualifying
   passage must contain: four words, for 50 words at an identity of 0.8.
2. Each seed is joined to its first occurrence in the corpus, so a passage found in a million
   documents produces a million matches rather than one per pair.
3. The matches between a document and each source are chained in order, with a gap penalty.
4. Most chains are coincidental phrase matches. Sketches of both texts are used to filter out
   those that cannot be extended.
5. The remaining chains are aligned word by word with a source excerpt and extended at both ends.
6. Every minimum-length window is also matched, so exact duplicates are removed regardless of how
   their seeds match.

Parts of a passage may first occur in different documents, so overlapping alignments are merged
into one passage regardless of source. An edited passage can still be missed if every seed it
shares with its source first occurred elsewhere. Words are compared by 64-bit hashes.

Seeds, matches and excerpts can each be several times larger than the corpus. They are shuffled one
shard per pass, and intermediate results are deleted as soon as the next step has consumed them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from panelflow.llm import alignment, arrays, documents, packets, sketches
from panelflow.llm.alignment import Anchor
from panelflow.llm.batches import coalesce_batches, to_struct_array
from panelflow.llm.documents import (
    DOC_KEY_COLUMNS,
    collect_per_document,
    short_storage,
    stored,
)
from panelflow.llm.packets import PACKET_SCHEMA, Buckets
from panelflow.llm.seeds import repeated_seeds, plan_seed_buckets
from panelflow.llm.sketches import SKETCH_SCHEMA, WORDS_PER_MARK
from panelflow.llm.words import Words
from panelflow.runtime import estimate_size_bytes

_BYTES_PER_SEED = 5
# Passes per shuffle stage needed to reach a bucket, since all stages' files are on disk at once.
_PASSES = {"windows": 1, "seeds": 2}
_MIN_PASS_BYTES = 16 * 2**20
_TEXT_BYTES_PER_BUCKET = 10 * 2**20
_SHUFFLE_BATCH_BYTES = 16 * 2**20
_MAX_REPEAT_PERIOD = 7
# Shorter alignments occur by chance, so they do not count towards a passage.
_MIN_PART_SIZE = 8
_HOT_KEYS_SCHEMA = (
    "key bigint, seeds array<struct<doc_id: bigint, text_hash: bigint, word: int>>, "
    "first struct<source_id: bigint, source_hash: bigint, source_word: int>"
)
_SOURCE_KEY_COLUMNS = ("source_id", "source_hash")
# Maps each seed column to its name on the source side of a match.
_SOURCE_COLUMN_MAP = {
    "doc_id": "source_id",
    "text_hash": "source_hash",
    "word": "source_word",
}
_PASSAGE_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "stop", "source_id")]
    + [("identity", pa.float64())]
)
_CHAIN_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in _SOURCE_KEY_COLUMNS]
    + [("anchors", pa.list_(pa.list_(pa.int64())))]
)
_PASSAGES_TYPE = (
    "array<struct<start: bigint, stop: bigint, source_id: bigint, identity: double>>"
)
_CANDIDATES_SCHEMA = (
    f"doc_id bigint, text_hash bigint, exact {_PASSAGES_TYPE}, chains array<struct<source_id: bigint, "
    "source_hash: bigint, anchors: array<array<bigint>>>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, kept binary, passages {_PASSAGES_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8, max_gap: int = 32
) -> DataFrame:
    """Remove passages of at least `min_words` words that align with documents with a lower id.

    The identity of an alignment is one minus its word-level edit rate. ASCII case, ASCII
    punctuation and whitespace are ignored. Alignments never span a gap of over `max_gap` words.

    Returns every row with its deduplicated `text`, adding or replacing the columns `n_words`
    (before removal), `n_removed` and `passages`. Each passage covers the word range
    [`start`, `stop`) and reports the `source_id` and `identity` of its longest alignment.

    Null text stays null. Rows with the same id are not deduplicated against each other, and rows
    with a null id are neither deduplicated nor used as sources. Repeats within a document are kept.
    """
    size = documents.corpus_bytes(docs)
    matcher = _Cutter(min_words, min_identity, max_gap)
    with short_storage(docs.sparkSession) as store:
        texts = _deduplicate_documents(docs, store)
        candidates = _find_candidates(texts, matcher, size, store)
        shards = _align_in_shards(candidates, texts, matcher, size, store)
        passages = stored(_union_all(map(store, shards)))

    temp_name = documents.temp_column_name()
    temp_col = col(temp_name)
    result = documents.apply_arrow_udf(
        _remove_passages, _RESULT_SCHEMA, documents.text_bytes(), temp_col.passages
    )
    result_df = documents.join_results(docs, passages, temp_name).withColumn(
        temp_name, result
    )
    columns = {field: temp_col[field] for field in ("n_words", "n_removed", "passages")}
    text = coalesce(temp_col["kept"].cast("string"), col("text"))
    return result_df.withColumns({"text": text, **columns}).drop(temp_name)


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _pass_count(size: float, bytes_per_pass: float) -> int:
    return max(math.ceil(size / max(bytes_per_pass, _MIN_PASS_BYTES)), 1)


def _deduplicate_documents(docs: DataFrame, store: Callable) -> DataFrame:
    """Drop null ids and duplicate documents. If ids are unique, zero `text_hash` to save space."""
    texts = documents.select_keyed_text(docs).filter(col("doc_id").isNotNull())
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts.withColumn("text_hash", lit(0).cast("bigint"))
    return store(texts.dropDuplicates(list(DOC_KEY_COLUMNS)))


def _find_candidates(
    texts: DataFrame, matcher: "_Cutter", size: int, store: Callable
) -> DataFrame:
    """Return the `exact` passages and candidate `chains` for each document that has any."""
    spark = texts.sparkSession
    doc_buckets = Buckets(documents.task_count(spark, size, _TEXT_BYTES_PER_BUCKET))
    find_matches = partial(_match_seeds, texts, doc_buckets, size / _BYTES_PER_SEED)

    def map_doc_buckets(
        packets_df: DataFrame, func: Callable, schema: str, store_shard: Callable
    ) -> DataFrame:
        num_passes = _pass_count(
            estimate_size_bytes(packets_df) * len(doc_buckets.strides), size / 2
        )
        shards = packets.split_into_shards(packets_df, doc_buckets, num_passes)
        return _union_all(
            store_shard(packets.map_buckets(shard, doc_buckets, func, schema))
            for shard in shards
        )

    with short_storage(spark) as store_for_chains:
        with short_storage(spark) as store_for_runs:
            windows = find_matches(
                "windows", partial(_find_windows, matcher.min_words), store_for_runs
            )
            exact = map_doc_buckets(
                windows,
                partial(_route_exact_runs, matcher, doc_buckets),
                PACKET_SCHEMA,
                store_for_chains,
            )
        seeds = find_matches("seeds", partial(_find_seeds, matcher), store_for_chains)
        return map_doc_buckets(
            seeds.union(exact),
            partial(_build_bucket_candidates, matcher),
            _CANDIDATES_SCHEMA,
            store,
        )


def _indices_in_shard(keys: np.ndarray, share: int, num_shards: int) -> np.ndarray:
    return np.flatnonzero(
        (keys.view(np.uint64) >> 32) * np.uint64(num_shards) >> 32 == share
    )


def _find_seeds(
    matcher: "_Cutter", share: int, num_shards: int, texts: pa.Array
) -> tuple[np.ndarray, dict]:
    """Return the seeds whose keys fall in the shard with index `share`."""
    rows, positions, keys = _hash_word_windows(Words.of(texts), matcher.seed_words)
    keys += _tandem_repeat_ranks(keys, rows)
    indices = _indices_in_shard(keys, share, num_shards)
    return rows[indices], {"key": keys[indices], "word": positions[indices]}


def _find_windows(
    size: int, share: int, num_shards: int, texts: pa.Array
) -> tuple[np.ndarray, dict]:
    """Return the windows whose keys fall in the shard with index `share`."""
    rows, positions, keys = _hash_word_windows(Words.of(texts), size)
    indices = _indices_in_shard(keys, share, num_shards)
    return rows[indices], {"key": keys[indices], "word": positions[indices]}


def _hash_word_windows(
    words: Words, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word position and hash of every sliding window of `size` words."""
    counts = np.maximum(words.counts - size + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    keys = arrays.hash_windows(words.hashes(), size)[starts].view(np.int64)
    rows = arrays.parent_indices(arrays.lengths_to_offsets(counts))
    return rows, (starts - words.offsets[rows]).astype(np.int32), keys


def _tandem_repeat_ranks(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count the previous occurrences of each seed within its tandem repeat.

    Adding this rank to the key makes repeated seeds match in order, and only up to the length of
    the repeat in the source.
    """
    ranks = np.zeros(len(keys), np.int64)
    for period in range(_MAX_REPEAT_PERIOD, 0, -1):
        repeat_indices = np.flatnonzero(keys[period:] == keys[:-period]) + period
        repeat_indices = repeat_indices[
            rows[repeat_indices] == rows[repeat_indices - period]
        ]
        lengths = np.diff(
            arrays.run_offsets(repeat_indices - np.arange(len(repeat_indices)))
        )
        ranks[repeat_indices] = (
            arrays.concat_ranges(np.zeros_like(lengths), lengths) // period + 1
        )
    return ranks


def _match_seeds(
    texts: DataFrame,
    doc_buckets: Buckets,
    expected: float,
    kind: str,
    extract_seeds: Callable,
    store: Callable,
) -> DataFrame:
    """Match seeds to their first occurrence in an earlier document, as packets for `doc_buckets`.

    Each pass handles one shard of the keys, so only that shard's seeds are on disk at a time.
    """
    num_passes = _PASSES[kind] * len(
        plan_seed_buckets(texts.sparkSession, expected).strides
    )
    match_bucket = partial(_match_first_occurrences, doc_buckets)
    match_dfs = []
    find_repeats = partial(
        repeated_seeds,
        texts,
        across="doc_id",
        finish=match_bucket,
        returns=PACKET_SCHEMA,
    )
    for shard in range(num_passes):
        packets_df = store(
            find_repeats(
                partial(extract_seeds, shard, num_passes),
                "word int",
                expected / num_passes,
            )
        )
        match_dfs.append(packets_df.filter("kind = 'matches'"))
        if not (hot := packets_df.filter("kind = 'hot'")).isEmpty():
            match_dfs.append(store(_match_hot_seeds(hot, doc_buckets, store)))
    return _union_all(match_dfs)


def _match_hot_seeds(
    hot: DataFrame, doc_buckets: Buckets, store: Callable
) -> DataFrame:
    """Match the seeds of hot keys using a join, since they are spread across buckets."""

    def unpack_hot_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet in batch["packet"]:
                yield _group_seeds_by_key(packets.unpack([packet]))

    def pair_with_source(keys: pa.RecordBatch) -> pa.RecordBatch:
        seeds = pa.RecordBatch.from_struct_array(keys["seeds"].flatten())
        source_columns = (
            keys["first"].take(keys["seeds"].value_parent_indices()).flatten()
        )
        pairs = pa.record_batch(
            seeds.columns + source_columns,
            [*seeds.schema.names, *_SOURCE_COLUMN_MAP.values()],
        )
        return pairs.filter(pairs["source_id"].to_numpy() < pairs["doc_id"].to_numpy())

    def route_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, matches in enumerate(
            coalesce_batches(map(pair_with_source, batches), _SHUFFLE_BATCH_BYTES)
        ):
            yield _route_by_document(doc_buckets, matches, "matches", batch_index)

    keys = hot.mapInArrow(unpack_hot_keys, _HOT_KEYS_SCHEMA)
    # Materialise before joining so that adaptive query execution can split skewed partitions.
    first_occurrences = store(keys.groupBy("key").agg(F.min("first").alias("first")))
    return (
        keys.drop("first")
        .join(first_occurrences, "key")
        .mapInArrow(route_matches, PACKET_SCHEMA)
    )


def _group_seeds_by_key(seeds: pa.RecordBatch) -> pa.RecordBatch:
    """Return one `_HOT_KEYS_SCHEMA` row per key, with its seeds and first occurrence in a bucket."""
    keys = seeds["key"].to_numpy()
    order = arrays.argsort_hashes(keys)
    offsets = arrays.run_offsets(keys[order])
    first_seeds = seeds.take(_first_occurrences(seeds)[order[offsets[:-1]]])
    sorted_seeds = (
        seeds.select([*DOC_KEY_COLUMNS, "word"]).take(order).to_struct_array()
    )
    sources = to_struct_array(
        **{alias: first_seeds[name] for name, alias in _SOURCE_COLUMN_MAP.items()}
    )
    columns = {
        "key": first_seeds["key"],
        "seeds": arrays.to_list_array(sorted_seeds, offsets),
        "first": sources,
    }
    return pa.record_batch(columns)


def _route_by_document(
    doc_buckets: Buckets, records: pa.RecordBatch, kind: str, batch_index=0
) -> pa.RecordBatch:
    """Partition records into packets so that all records of a document reach the same bucket."""
    targets = doc_buckets.of(
        records["doc_id"].to_numpy() ^ records["text_hash"].to_numpy()
    )
    return doc_buckets.send(records, targets, doc_buckets.home(batch_index), kind)


def _match_first_occurrences(
    doc_buckets: Buckets, seeds: pa.RecordBatch
) -> pa.RecordBatch:
    """Return packets of a bucket's seed matches, plus one packet of hot-key seeds to match later."""
    is_hot = seeds["hot"].to_numpy(zero_copy_only=False)
    hot_seeds, seeds = seeds.filter(is_hot).drop_columns("hot"), seeds.filter(~is_hot)
    first_rows = _first_occurrences(seeds)
    doc_id = seeds["doc_id"].to_numpy()
    matched_rows = np.flatnonzero(doc_id[first_rows] < doc_id)
    columns = {
        name: seeds[name].take(matched_rows) for name in (*DOC_KEY_COLUMNS, "word")
    }
    columns |= {
        alias: seeds[name].take(first_rows[matched_rows])
        for name, alias in _SOURCE_COLUMN_MAP.items()
    }
    hot_packet = doc_buckets.send(
        hot_seeds, np.zeros(len(hot_seeds), np.int32), 0, "hot"
    )
    return pa.concat_batches(
        [
            _route_by_document(doc_buckets, pa.record_batch(columns), "matches"),
            hot_packet,
        ]
    )


def _first_occurrences(seeds: pa.RecordBatch) -> np.ndarray:
    """For each seed, return the row index of its key's first occurrence, by document then word."""
    keys = seeds["key"].to_numpy()
    order = arrays.argsort_hashes(keys)
    groups = arrays.parent_indices(arrays.run_offsets(keys[order]))
    candidate_rows, candidate_groups = order, groups
    for name in (*DOC_KEY_COLUMNS, "word"):
        values = seeds[name].to_numpy()[candidate_rows]
        minima = np.full(
            len(candidate_groups), np.iinfo(values.dtype).max, values.dtype
        )
        np.minimum.at(minima, candidate_groups, values)
        min_indices = np.flatnonzero(values == minima[candidate_groups])
        candidate_rows = candidate_rows[min_indices]
        candidate_groups = candidate_groups[min_indices]
    first_rows = np.empty_like(order)
    first_rows[order] = candidate_rows[groups]
    return first_rows


def _merge_matches_into_runs(matches: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Merge adjacent or overlapping `size`-word matches on the same diagonal, per document pair."""
    names = [*DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "word", "source_word"]
    *pair_keys, word, source_word = (matches[name].to_numpy() for name in names)
    diagonal = [*pair_keys, source_word - word]
    # Merge consecutive matches after a cheap sort by document and word, to shrink the full sort.
    doc_hashes = arrays.mix64((pair_keys[0] ^ pair_keys[1]).view(np.uint64)).view(
        np.int64
    )
    order = arrays.argsort_hashes(
        doc_hashes + (word.astype(np.int64) << len(word).bit_length())
    )
    run_keys = word[order] - np.arange(len(word))
    offsets = arrays.run_offsets(*(column[order] for column in diagonal), run_keys)
    first, last = order[offsets[:-1]], order[offsets[1:] - 1]

    order = np.lexsort([column[first] for column in (word, *reversed(diagonal))])
    first, last = first[order], last[order]
    gap_counts = np.cumsum(word[first] - np.roll(word[last], 1) > size)
    offsets = arrays.run_offsets(*(column[first] for column in diagonal), gap_counts)
    first, last = first[offsets[:-1]], last[offsets[1:] - 1]
    lengths = pa.array(word[last] + size - word[first])
    return matches.select(names).take(first).append_column("length", lengths)


def _route_exact_runs(
    matcher: "_Cutter", doc_buckets: Buckets, bucket: pa.Table
) -> pa.RecordBatch:
    return _route_by_document(
        doc_buckets,
        _merge_matches_into_runs(packets.unpack(bucket["packet"]), matcher.min_words),
        "exact",
    )


class _Chain(NamedTuple):
    start: int
    stop: int
    source_id: int
    source_hash: int
    anchors: list[Anchor]


def _build_bucket_candidates(matcher: "_Cutter", bucket: pa.Table) -> pa.RecordBatch:
    """Build the `_CANDIDATES_SCHEMA` rows for the documents in a bucket."""
    runs = {"exact": {}, "matches": {}}
    for kind, records in packets.unpack_by_kind(bucket):
        if kind == "matches":
            records = _merge_matches_into_runs(records, matcher.seed_words)
        sorted_runs = _sort_by_document(records)
        runs[kind] = _group_runs_by_document(
            sorted_runs
            if kind == "exact"
            else _filter_runs_by_seed_count(sorted_runs, matcher)
        )
    rows, empty_runs = [], np.zeros((0, 5), np.int64)
    for doc_key in sorted(runs["exact"].keys() | runs["matches"].keys()):
        exact_runs = runs["exact"].get(doc_key, empty_runs)[:, [0, 2, 4]].tolist()
        exact = [
            _Passage(word, word + length, source_id, 1.0)
            for source_id, word, length in exact_runs
        ]
        removed, chains = _RemovedWords(exact), _chain_runs(
            runs["matches"].get(doc_key, empty_runs).tolist()
        )
        candidate_chains = [
            chain[2:]
            for chain in chains
            if not removed.surrounds(chain.start, chain.stop)
        ]
        if exact or candidate_chains:
            rows.append((*doc_key, exact, candidate_chains))
    list_fields = [
        ("exact", pa.list_(_PASSAGE_ARROW_TYPE)),
        ("chains", pa.list_(_CHAIN_ARROW_TYPE)),
    ]
    row_type = pa.struct([(name, pa.int64()) for name in DOC_KEY_COLUMNS] + list_fields)
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _sort_by_document(runs: pa.RecordBatch) -> np.ndarray:
    table = np.column_stack([column.to_numpy() for column in runs.columns])
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def _group_runs_by_document(runs: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """Map each document key to the source and anchor columns of its runs."""
    spans = pairwise(arrays.run_offsets(runs[:, 0], runs[:, 1]))
    return {
        tuple(runs[start, :2].tolist()): runs[start:stop, 2:] for start, stop in spans
    }


def _filter_runs_by_seed_count(runs: np.ndarray, matcher: "_Cutter") -> np.ndarray:
    """Keep the runs in regions with enough matched seeds, from any source, to form a passage."""
    # Offset the documents far enough apart that no region can span two of them.
    starts = (
        arrays.parent_indices(arrays.run_offsets(runs[:, 0], runs[:, 1])) << 32
    ) + runs[:, 4]
    seed_length = matcher.seed_words
    counts = runs[:, 6] - seed_length + 1
    seeds = np.sort(arrays.concat_ranges(starts, counts))
    indices = np.arange(len(seeds))
    region_stops = np.zeros(len(seeds), np.int64)
    for min_seeds, max_length in _seed_count_thresholds(
        matcher.min_words, matcher.min_identity
    ).items():
        if min_seeds <= len(seeds):
            span_lengths = (
                seeds[min_seeds - 1 :]
                + seed_length
                - seeds[: len(seeds) - min_seeds + 1]
            )
            region_starts = np.flatnonzero(span_lengths <= max_length)
            region_stops[region_starts] = region_starts + min_seeds
    dense_seeds = seeds[np.maximum.accumulate(region_stops) > indices]
    return runs[
        np.searchsorted(dense_seeds, starts)
        < np.searchsorted(dense_seeds, starts + counts)
    ]


@cache
def _seed_length(min_words: int, min_identity: float) -> int:
    """Return the length of the longest unedited run that every passage must contain.

    Only lengths up to `2 * min_words` are checked, since a longer passage contains a shorter one
    with at least the same identity.
    """
    lengths = range(min_words, 2 * min_words + 1)
    return max(
        min(n // (alignment.max_allowed_edits(n, min_identity) + 1) for n in lengths), 1
    )


@cache
def _seed_count_thresholds(min_words: int, min_identity: float) -> dict[int, int]:
    """Map shared seed counts, in ascending order, to the maximum passage length each allows.

    One edit invalidates at most n seeds of n words each (Jokinen and Ukkonen, 1991).
    """
    seed_length = _seed_length(min_words, min_identity)
    max_lengths = {}
    for length in range(2 * min_words, min_words - 1, -1):
        min_seeds = max(
            length
            + 1
            - seed_length * (alignment.max_allowed_edits(length, min_identity) + 1),
            1,
        )
        if min_seeds < min(max_lengths, default=math.inf):
            max_lengths[min_seeds] = length
    return dict(reversed(max_lengths.items()))


def _chain_runs(runs: list) -> Iterator[_Chain]:
    anchors_by_source = {}
    for source_id, source_hash, *anchor in runs:
        anchors_by_source.setdefault((source_id, source_hash), set()).add(
            Anchor(*anchor)
        )
    for source_key, anchors in anchors_by_source.items():
        for chain in (
            alignment.build_chains(sorted(anchors))
            if len(anchors) > 1
            else [list(anchors)]
        ):
            yield _Chain(chain[0].start, chain[-1].stop, *source_key, chain)


def _group_overlapping_spans[Span](
    spans: Iterable[Span], min_length: int
) -> list[tuple[int, int, list[Span]]]:
    """Group overlapping spans as (start, stop, members), dropping groups under `min_length`."""
    groups, max_stop = [], 0
    for span in sorted(spans):
        start, _, members = (
            groups.pop() if span.start < max_stop else (span.start, 0, [])
        )
        members.append(span)
        max_stop = max(max_stop, span.stop)
        groups.append((start, max_stop, members))
    return [
        (start, stop, members)
        for start, stop, members in groups
        if stop - start >= min_length
    ]


def _align_in_shards(
    candidates: DataFrame,
    texts: DataFrame,
    matcher: "_Cutter",
    size: int,
    store: Callable,
) -> Iterator[DataFrame]:
    """Yield each document's `passages`, in shards of up to roughly `size` bytes of excerpts."""
    with short_storage(texts.sparkSession) as store_for_excerpts:
        chains = _prefilter_chains(candidates, texts, matcher, size, store_for_excerpts)
        num_passes = _pass_count(
            chains.selectExpr("sum(stop_byte - first_byte)").first()[0] or 0, size
        )
        # The join co-locates excerpts from the same source, so their overlaps compress well.
        chain_excerpts = store(_with_excerpts(chains, texts))
    for in_shard in _document_shard_filters(num_passes):
        excerpts = collect_per_document(
            chain_excerpts.filter(in_shard).repartition(*DOC_KEY_COLUMNS),
            col("chain"),
            "chains",
        )
        shard_df = (
            candidates.filter(in_shard)
            .drop("chains")
            .join(excerpts, list(DOC_KEY_COLUMNS), "left")
        )
        shard_df = shard_df.filter("chains IS NOT NULL OR size(exact) > 0")
        passages = documents.apply_arrow_udf(
            matcher.find, _PASSAGES_TYPE, "text", "chains", "exact"
        )
        columns = documents.text_hash().alias("text_hash"), passages.alias("passages")
        aligned_df = _join_document(
            shard_df, texts.filter(in_shard), *DOC_KEY_COLUMNS
        ).select("doc_id", *columns)
        yield aligned_df.filter(F.size("passages") > 0)


def _document_shard_filters(num_shards: int) -> list[Column]:
    return [
        pmod(xxhash64(*DOC_KEY_COLUMNS), lit(num_shards)) == shard
        for shard in range(num_shards)
    ]


def _prefilter_chains(
    candidates: DataFrame,
    texts: DataFrame,
    matcher: "_Cutter",
    size: int,
    store: Callable,
) -> DataFrame:
    """Keep the chains that could be part of a passage, adding their source excerpt's byte range.

    False positives grow superlinearly with corpus size, so they are filtered using only sketches.
    """
    sketch_df = documents.expand_struct(
        texts, documents.apply_arrow_udf(sketches.sketch, SKETCH_SCHEMA, "text")
    )
    marks = array_append("marks", octet_length("text")).alias("marks")
    sketch_df = store(sketch_df.select(*DOC_KEY_COLUMNS, "sketch", marks))

    def slice_sketch(start_field: int, margin: int) -> tuple[Column, Column, Column]:
        first = element_at("anchors", 1)
        last = element_at("anchors", -1)
        start = greatest(first[start_field] - margin, lit(0))
        stop = last[start_field] + last[2] + margin
        return start, stop, substring("sketch", start + 1, stop - start)

    def get_byte_offset(mark_index: Column) -> Column:
        return get("marks", least(mark_index, F.size("marks") - 1).cast("int"))

    start, stop, source_sketch = slice_sketch(1, matcher.margin)
    *_, text_sketch = slice_sketch(0, matcher.reach)
    excerpt_bounds = {
        "first_byte": get_byte_offset(floor(start / WORDS_PER_MARK)),
        "stop_byte": get_byte_offset(ceil(stop / WORDS_PER_MARK)),
    }
    compute_extents = partial(sketches.shared_extents, matcher.seed_words)

    def prefilter_shard(in_shard: Column) -> DataFrame:
        chains = candidates.filter(in_shard).select(*DOC_KEY_COLUMNS, inline("chains"))
        with_source_df = _join_document(chains, sketch_df, *_SOURCE_KEY_COLUMNS)
        with_source_df = with_source_df.withColumns(
            excerpt_bounds | {"of_source": source_sketch}
        ).drop("sketch", "marks")
        pairs_df = _join_document(
            with_source_df, sketch_df.filter(in_shard).drop("marks"), *DOC_KEY_COLUMNS
        )
        extent = documents.apply_arrow_udf(
            compute_extents, "int", "of_source", text_sketch
        )
        filtered_df = pairs_df.withColumn("extent", extent).filter(
            col("extent") >= matcher.least_extent
        )
        return store(filtered_df.select(*chains.columns, *excerpt_bounds))

    num_chains = candidates.selectExpr("sum(size(chains))").first()[0] or 0
    return _union_all(
        map(
            prefilter_shard,
            _document_shard_filters(_pass_count(2 * matcher.margin * num_chains, size)),
        )
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each `chain` with the source excerpt needed to align it."""
    excerpt = substring(
        "text", col("first_byte") + 1, col("stop_byte") - col("first_byte")
    )
    chain = struct("source_id", "anchors", excerpt.alias("excerpt"))
    return _join_document(chains, texts, *_SOURCE_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, chain.alias("chain")
    )


def _join_document(df: DataFrame, texts: DataFrame, *key: str) -> DataFrame:
    """Join `texts` to `df` on the two `key` columns that identify a document.

    The generator stops the optimiser from folding a constant hash out of the join key, so rows
    already partitioned by document are not shuffled again.
    """
    inlined_df = texts.select(inline(array(struct("*"))))
    return df.join(inlined_df.toDF(*key, *texts.columns[len(key) :]), list(key))


class _Passage(NamedTuple):
    start: int
    stop: int
    source_id: int
    identity: float


def _to_passage_lists(rows: pa.ListArray) -> list[list[_Passage]]:
    passages = map(
        _Passage, *(field.to_numpy().tolist() for field in rows.flatten().flatten())
    )
    return [
        list(islice(passages, count)) for count in arrays.get_lengths(rows).tolist()
    ]


class _RemovedWords:
    """Mask of the words in a text that are confirmed for removal."""

    def __init__(self, passages: Iterable[_Passage], n_words: float = math.inf):
        self.marks, self.n_words = bytearray(), n_words
        for passage in passages:
            self.add(passage.start, passage.stop)

    def add(self, start: int, stop: int) -> None:
        self.marks += bytes(max(stop - len(self.marks), 0))
        self.marks[start:stop] = b"\1" * (stop - start)

    def surrounds(self, start: int, stop: int) -> bool:
        """Return True if the span and the adjacent words it could extend into are all marked."""
        start = max(start - _MIN_PART_SIZE, 0)
        stop = min(stop + _MIN_PART_SIZE, self.n_words)
        return self.marks.count(1, start, stop) == stop - start


class _Cutter(NamedTuple):
    min_words: int
    min_identity: float
    max_gap: int

    @property
    def seed_words(self) -> int:
        return _seed_length(self.min_words, self.min_identity)

    @property
    def margin(self) -> int:
        """Number of source words needed on each side of a seed to extend it into a passage."""
        return self.min_words + alignment.max_allowed_edits(
            2 * self.min_words, self.min_identity
        )

    @property
    def reach(self) -> int:
        """Number of text words on each side of a short chain that can align with the margin."""
        excerpt_length = 2 * self.margin + _MIN_PART_SIZE
        return self.margin + alignment.max_insertions(excerpt_length, self.min_identity)

    @property
    def least_extent(self) -> int:
        """Minimum number of excerpt words that shared seeds must span for a chain to be kept.

        An alignment is only extended past an edit if another full seed follows or the result is
        a full passage. A chain therefore needs one long run, two non-overlapping seeds, or enough
        seeds for a passage.
        """
        passage_extent = (
            min(_seed_count_thresholds(self.min_words, self.min_identity))
            + self.seed_words
            - 1
        )
        return min(_MIN_PART_SIZE, self.min_words, 2 * self.seed_words, passage_extent)

    def find(
        self, texts: pa.Array, chains: pa.ListArray, exact: pa.ListArray
    ) -> pa.Array:
        words = Words.of(texts)
        chain_counts = arrays.get_lengths(chains)
        passages = []
        hashes = words.hashes()
        excerpts = _iter_excerpts(chains.flatten(), self.margin)
        for row, exact_passages in enumerate(_to_passage_lists(exact)):
            text = hashes[slice(*words.offsets[row : row + 2])].tolist()
            passages.append(
                self._passages(
                    text, islice(excerpts, chain_counts[row]), exact_passages
                )
            )
        return pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE))

    def _passages(
        self, text: list[int], chains: Iterable[tuple], exact: list[_Passage]
    ) -> list[_Passage]:
        aligned_spans = list(exact)
        removed = _RemovedWords(exact, len(text))
        longest_first = sorted(
            chains, key=lambda chain: chain[1][0].start - chain[1][-1].stop
        )
        for source_id, anchors, source in longest_first:
            if removed.surrounds(anchors[0].start, anchors[-1].stop):
                continue
            for start, stop, edits in alignment.align(
                anchors, text, source, self.min_words, self.min_identity, self.max_gap
            ):
                if stop - start >= min(_MIN_PART_SIZE, self.min_words):
                    aligned_spans.append(
                        _Passage(start, stop, source_id, 1 - edits / (stop - start))
                    )
                if stop - start >= self.min_words:
                    removed.add(start, stop)
        return [
            max(group, key=lambda span: span.stop - span.start)._replace(
                start=start, stop=stop
            )
            for start, stop, group in _group_overlapping_spans(
                aligned_spans, self.min_words
            )
        ]


def _iter_excerpts(
    chains: pa.StructArray, margin: int
) -> Iterator[tuple[int, list[Anchor], list[int]]]:
    """Yield each chain's source id, excerpt-relative anchors and excerpt word hashes."""
    source_ids, anchors, excerpts = chains.flatten()
    words = Words.of(excerpts)
    hashes = words.hashes()
    anchor_rows = iter(anchors.flatten().flatten().to_numpy().reshape(-1, 3).tolist())
    for index, num_anchors in enumerate(arrays.get_lengths(anchors).tolist()):
        chain = list(islice(anchor_rows, num_anchors))
        start = max(Anchor(*chain[0]).source_start - margin, 0)
        size = Anchor(*chain[-1]).source_stop + margin - start
        untrimmed_hashes = hashes[slice(*words.offsets[index : index + 2])]
        source = untrimmed_hashes[start % WORDS_PER_MARK :][:size]
        relative_anchors = [
            Anchor(word, source_word - start, length)
            for word, source_word, length in chain
        ]
        yield source_ids[index].as_py(), relative_anchors, source.tolist()


def _remove_passages(texts: pa.Array, passage_array: pa.ListArray) -> pa.Array:
    words = Words.of(texts)
    passages = _to_passage_lists(passage_array)
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(arrays.get_lengths(passage_array)):
        starts = (
            words.starts[slice(*words.offsets[row : row + 2])] - words.text_offsets[row]
        )
        cleaned_texts[row] = _without(texts[row].as_py(), starts, passages[row])
    removed_counts = [
        sum(passage.stop - passage.start for passage in doc_passages)
        for doc_passages in passages
    ]
    return to_struct_array(
        n_words=words.counts,
        n_removed=pa.array(removed_counts, pa.int64()),
        kept=pa.array(cleaned_texts, pa.binary()),
        passages=pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE)),
    )


def _without(text: bytes, word_starts: np.ndarray, passages: list[_Passage]) -> bytes:
    """Remove the passages from the text, along with their trailing punctuation and whitespace."""
    starts = np.append(word_starts, len(text))
    bounds = [
        0,
        *(starts[word] for passage in passages for word in passage[:2]),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )
