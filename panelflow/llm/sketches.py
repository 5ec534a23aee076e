"""Text sketches with one hash byte per word, used to prune alignments before shuffling any text.

Equal words hash to the same byte, so any match between two texts also appears in their sketches.
"""

import numpy as np
import pyarrow as pa

from panelflow.llm import arrays
from panelflow.llm.batches import to_struct_array
from panelflow.llm.words import Words

SKETCH_SCHEMA = "sketch binary, marks array<int>"
WORDS_PER_MARK = 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TABLE_BITS = 21


def sketch(texts: pa.Array) -> pa.StructArray:
    """Compute each text's `sketch` and `marks`, the byte offsets of every `WORDS_PER_MARK`-th word."""
    words = Words.of(texts)
    mark_counts = -(-words.counts // WORDS_PER_MARK)
    offsets = arrays.lengths_to_offsets(mark_counts)
    rows = arrays.parent_indices(offsets)
    word_indices = words.offsets[rows] + WORDS_PER_MARK * arrays.concat_ranges(
        np.zeros_like(mark_counts), mark_counts
    )
    byte_offsets = (words.starts[word_indices] - words.text_offsets[rows]).astype(
        np.int32
    )
    return to_struct_array(
        sketch=arrays.to_binary_array(
            (words.hashes() >> 56).astype(np.uint8), words.offsets
        ),
        marks=arrays.to_list_array(byte_offsets, offsets),
    )


def shared_extents(
    ngram_size: int, sketches: pa.Array, other_sketches: pa.Array
) -> pa.Array:
    """Return each sketch's span in words from the first to the last n-gram shared with its pair.

    Sketches are paired by row. The result is an upper bound on the span of matching `ngram_size`-word
    sequences in the original texts, because hash collisions can only add matches.
    """
    window_size = min(ngram_size, 4)
    (keys, offsets), (other_keys, _) = _hash_sketch_windows(
        sketches, window_size
    ), _hash_sketch_windows(other_sketches, window_size)
    other_keys = other_keys[_find_possible_matches(other_keys, keys)]
    matches = _find_possible_matches(
        keys * _HASH_MULTIPLIER, other_keys * _HASH_MULTIPLIER
    )
    other_keys.sort()
    matches = matches[
        other_keys.take(np.searchsorted(other_keys, keys[matches]), mode="clip")
        == keys[matches]
    ]
    bounds = np.searchsorted(matches, offsets)
    rows = np.flatnonzero(np.diff(bounds))
    extents = np.zeros(len(sketches), np.int32)
    extents[rows] = matches[bounds[rows + 1] - 1] + window_size - matches[bounds[rows]]
    return pa.array(extents)


def _hash_sketch_windows(
    sketches: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row-salted hash of each sliding window of `window_size` bytes, and the row offsets."""
    data, offsets = arrays.flatten_bytes(sketches)
    keys = arrays.uint64_windows(data).astype(np.uint32)
    keys &= np.uint32(256**window_size - 1)
    salts = arrays.mix64(np.arange(len(sketches), dtype=np.uint64)).astype(np.uint32)
    keys ^= np.repeat(salts, np.diff(offsets))
    keys *= _HASH_MULTIPLIER
    return keys, offsets


def _find_possible_matches(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the indices of `keys` whose leading bits match those of any key in `other_keys`."""
    table = np.zeros(2**_TABLE_BITS, bool)
    shift = 32 - _TABLE_BITS
    table[(other_keys >> shift).astype(np.intp)] = True
    return np.flatnonzero(table.take(keys >> shift))
