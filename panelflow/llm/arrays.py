"""NumPy helpers for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes, much faster than a plain `argsort`.

    Sorting the high bits of each hash packed with its index leaves very few elements out of order.
    """
    index_mask = 2 ** len(keys).bit_length() - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    presorted_keys = keys[order]
    if (presorted_keys[1:] < presorted_keys[:-1]).any():
        return order[np.argsort(presorted_keys, kind="stable")]
    return order


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' concatenated values and offsets. Nulls are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(get_lengths(lists))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their offsets. Values must fit in 31 bits."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | values)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs.astype(np.int32), np.searchsorted(
        pairs >> 32, np.arange(row_count + 1)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    windows = uint64_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    long_indices = np.flatnonzero(lengths > 8)
    starts = starts[long_indices]
    lengths = lengths[long_indices]
    chunk_counts = (lengths - 1) >> 3
    byte_offsets = 8 * concat_ranges(np.ones_like(starts), chunk_counts)
    chunks = windows[np.repeat(starts, chunk_counts) + byte_offsets]
    chunks &= _LOW_BYTE_MASKS.take(
        np.repeat(lengths, chunk_counts) - byte_offsets, mode="clip"
    )
    chunks = mix64(chunks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA)
    hashes[long_indices] += np.add.reduceat(
        chunks, lengths_to_offsets(chunk_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash every complete sliding window of `width` hashes spaced `step` apart.

    This is a polynomial hash, so a window's hash can be computed from the hashes of its halves.
    """
    if width == 1:
        return hashes * _GOLDEN_GAMMA
    window_count = max(len(hashes) - (width - 1) * step, 0)
    half_width = width // 2
    half_hashes = hash_windows(hashes, half_width, step)
    combined = half_hashes[:window_count] * np.uint64(
        pow(int(_GOLDEN_GAMMA), half_width, 2**64)
    )
    combined += half_hashes[half_width * step :][:window_count]
    if width % 2:
        combined += hashes[(width - 1) * step :]
        combined *= _GOLDEN_GAMMA
    return combined


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum, by upper 32 bits, in each window of `width` hashes.

    Identical windows select the same relative position, and adjacent windows usually select the
    same element.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)
