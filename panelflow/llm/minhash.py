"""Executor-side steps of the Jaccard join: computing MinHash signatures and verifying pairs.

Pairs are verified per tile. A tile holds one or two blocks (`low` and `high`) of an LSH bucket's
rows, sorted by block.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelflow.llm import arrays
from panelflow.llm.batches import to_struct_array
from panelflow.llm.words import Words

TILE_COLUMNS = ("band", "bucket", "low", "high")

_MATRIX_CELLS = 2**22


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands that reach `recall` at `threshold`, to minimise false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams, including duplicates, and each text's offset into them."""
    words = Words.of(texts)
    # Zero-pad each text so that short texts fill an n-gram and no n-gram spans two texts.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n - 1), 0)
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    starts = arrays.concat_ranges(
        words.offsets[:-1] + (n - 1) * np.arange(len(texts)), counts
    )
    return arrays.mix64(
        arrays.hash_windows(padded, n)[starts]
    ), arrays.lengths_to_offsets(counts)


class MinHasher(NamedTuple):
    n: int
    banding: Banding

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's n-gram count as `grams` and its MinHash band hashes as `buckets`."""
        (ngrams, offsets), (bands, rows) = _hash_ngrams(texts, self.n), self.banding
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes = ngrams.astype(np.uint32)
        starts = offsets[non_empty]
        # Multiplying by an odd number permutes the hashes, which are already well mixed.
        multipliers = (
            arrays.mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(texts), bands * rows), np.uint64)
        signatures[non_empty] = np.transpose(
            [np.minimum.reduceat(hashes * m, starts) for m in multipliers]
        )
        buckets = arrays.hash_windows(arrays.mix64(signatures.ravel()), rows)[
            ::rows
        ].astype(np.int64)
        bucket_offsets = bands * np.arange(len(texts) + 1)
        return to_struct_array(
            grams=np.diff(offsets),
            buckets=arrays.to_list_array(buckets, bucket_offsets),
        )


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_tile_chunks() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in TILE_COLUMNS])
            for start, stop in pairwise(arrays.run_offsets(*keys)):
                yield keys[:, start].tolist(), batch[start:stop]

    for _, tile_chunks in groupby(iter_tile_chunks(), key=itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in tile_chunks])


def _find_candidate_pairs(tile: pa.RecordBatch) -> tuple[slice, slice, np.ndarray]:
    """Return the row slices of both blocks and a mask of pairs that collide in no earlier band."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    blocks = tile["block"].to_numpy()
    left = slice(0, np.sum(blocks == low))
    right = slice(np.sum(blocks < high), len(tile))
    pair_mask = np.arange(left.start, left.stop)[:, None] < np.arange(
        right.start, right.stop
    )
    for buckets in tile["buckets"].flatten().to_numpy().reshape(len(tile), -1).T[:band]:
        pair_mask &= buckets[left, None] != buckets[right]
        if not pair_mask.any():
            break
    return left, right, pair_mask


def with_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
    """Keep only the rows of a tile that belong to a candidate pair.

    Near-duplicates collide in most bands, but their text only needs to be shuffled for a few.
    """
    left, right, pair_mask = _find_candidate_pairs(tile)
    is_candidate = np.zeros(len(tile), bool)
    is_candidate[left] = pair_mask.any(axis=1)
    is_candidate[right] |= pair_mask.any(axis=0)
    return tile.drop_columns("buckets").filter(is_candidate)


class JaccardVerifier(NamedTuple):
    n: int
    threshold: float

    def links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Verify a tile's candidate pairs and return one row per matched `node`.

        `partner` is the smallest node in its connected component within the tile, and `links` is
        the number of rows it matches, including exact duplicates of its neighbours.
        """
        left, right, pair_mask = _find_candidate_pairs(tile)
        sizes, intersections = self._overlaps(tile["text"], left, right)
        pair_mask &= (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= self.threshold
        )
        src, dst = np.nonzero(pair_mask)
        dst += right.start
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(src, copies[dst], len(tile))
        link_counts += np.bincount(dst, copies[src], len(tile))
        component_ids = _min_reachable_nodes(nodes, src, dst)
        columns = {
            "node": nodes,
            "partner": component_ids,
            "links": link_counts.astype(np.int64),
        }
        return pa.record_batch(columns).filter(link_counts > 0)

    def _overlaps(
        self, texts: pa.Array, left: slice, right: slice
    ) -> tuple[np.ndarray, ...]:
        """Return each text's n-gram set size and the pairwise intersection sizes between blocks."""
        ngrams, offsets = _hash_ngrams(texts, self.n)
        encoded = pa.array(ngrams).dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        postings, posting_offsets = arrays.distinct_per_row(
            codes, arrays.parent_indices(offsets), num_distinct
        )
        sizes = np.bincount(postings, minlength=len(texts))
        doc_freqs = np.diff(posting_offsets)
        postings = postings[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        posting_offsets = arrays.lengths_to_offsets(doc_freqs)
        chunk_size = math.ceil(_MATRIX_CELLS / len(texts))
        intersections = np.zeros((len(sizes[left]), len(sizes[right])))
        for start in range(0, len(doc_freqs), chunk_size):
            chunk_offsets = posting_offsets[start : start + chunk_size + 1]
            incidence = np.zeros((len(texts), len(chunk_offsets) - 1), np.float32)
            incidence[
                postings[chunk_offsets[0] : chunk_offsets[-1]],
                arrays.parent_indices(chunk_offsets),
            ] = 1
            intersections += incidence[left] @ incidence[right].T
        return sizes, intersections


def _min_reachable_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels = nodes.copy()
    while (unconverged := labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src[unconverged]], labels[dst[unconverged]])
        np.minimum.at(labels, src[unconverged], min_labels)
        np.minimum.at(labels, dst[unconverged], min_labels)
    return labels
