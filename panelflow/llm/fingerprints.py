"""Homomorphic text fingerprints, computed as the sum of per-paragraph hash vectors.

A paragraph is a non-empty line. Lanes are summed modulo 2**32, so a fingerprint depends on how
often each paragraph occurs but not on their order, and can be updated incrementally.

The first 64 lanes of a paragraph vector are uniformly distributed and determine equality (Bellare
and Micciancio, 1997). The other 192 are random signs scaled by the square root of the paragraph
length. Their dot product across two fingerprints estimates the bytes in shared paragraphs, which
is used to measure similarity.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from panelflow.llm import arrays
from panelflow.llm.documents import apply_arrow_udf

_UNIFORM_LANES, _SIGN_LANES = 64, 192
_LANES = _UNIFORM_LANES + _SIGN_LANES
_DIGEST_BYTES = 4 * _UNIFORM_LANES + _SIGN_LANES // 8
_PARAGRAPHS_PER_BATCH = 2048
_EMPTY_FINGERPRINT = bytes(4 * _LANES)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace a `fingerprint` column computed from each row's full `text`."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Return a 1,024-byte hash of the multiset of paragraphs, all zeros for null or empty text."""
    return apply_arrow_udf(
        _sum_paragraph_vectors, "binary", coalesce(text, lit("")).cast("binary")
    )


def update(current: Column, inserted: Column, deleted: Column) -> Column:
    """Update a fingerprint incrementally with inserted and deleted paragraphs.

    All three arguments are fingerprints, and null is treated as empty. Deleting a paragraph that
    was never present can be reversed by inserting it.
    """

    def apply_delta(sums: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(sums) + _unpack_lanes(added) - _unpack_lanes(removed)
        )

    return apply_arrow_udf(
        apply_delta, "binary", *map(_fingerprint_or_empty, (current, inserted, deleted))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the bytes in shared paragraphs divided by the geometric mean of the text sizes.

    Scores range from 0 to 1. Equal fingerprints score exactly 1, and an empty text scores 0 against
    any non-empty text. The standard error is 0.07 for unrelated texts and falls as similarity rises.
    """
    return apply_arrow_udf(
        _cosine_similarities,
        "double",
        _fingerprint_or_empty(left),
        _fingerprint_or_empty(right),
    )


def _fingerprint_or_empty(sums: Column) -> Column:
    return coalesce(sums, lit(_EMPTY_FINGERPRINT))


def _unpack_lanes(sums: pa.Array) -> np.ndarray:
    return arrays.flatten_bytes(sums)[0].view("<i4").reshape(len(sums), _LANES)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    offsets = np.arange(len(lanes) + 1) * len(_EMPTY_FINGERPRINT)
    return arrays.to_binary_array(lanes.ravel().view(np.uint8), offsets)


def _sum_paragraph_vectors(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    paragraphs = lines.flatten()
    rows = lines.value_parent_indices().to_numpy()
    non_empty = np.flatnonzero(arrays.get_lengths(paragraphs))
    sums = np.zeros((len(texts), _LANES), "<i4")
    for batch_start in range(0, len(non_empty), _PARAGRAPHS_PER_BATCH):
        batch_indices = non_empty[batch_start : batch_start + _PARAGRAPHS_PER_BATCH]
        starts = arrays.run_offsets(rows[batch_indices])[:-1]
        vectors = _vectorise_paragraphs(paragraphs.take(batch_indices))
        sums[rows[batch_indices][starts]] += np.add.reduceat(
            vectors, starts, dtype=np.int32
        )
    return _pack_lanes(sums)


def _vectorise_paragraphs(paragraphs: pa.Array) -> np.ndarray:
    hashes = (
        hashlib.shake_128(paragraph).digest(_DIGEST_BYTES)
        for paragraph in paragraphs.to_pylist()
    )
    digests = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, _DIGEST_BYTES)
    uniform_bytes, sign_bytes = np.hsplit(digests, [4 * _UNIFORM_LANES])
    signs = 2 * np.unpackbits(sign_bytes, axis=1).view(np.int8) - 1
    weights = np.sqrt(arrays.get_lengths(paragraphs)).round().astype(np.int32)
    return np.hstack([uniform_bytes.view("<i4"), signs * weights[:, None]])


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    left_vecs, right_vecs = (
        _unpack_lanes(sums)[:, _UNIFORM_LANES:].astype(float) for sums in (left, right)
    )
    norms = np.sqrt(np.vecdot(left_vecs, left_vecs) * np.vecdot(right_vecs, right_vecs))
    cosines = np.clip(np.vecdot(left_vecs, right_vecs) / np.maximum(norms, 1), 0, 1)
    return pc.if_else(pc.equal(left, right), 1.0, cosines)
