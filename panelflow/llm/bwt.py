"""Column-wise suffix sorting for collections of short strings.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013) with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Strings are processed right to left. Each
step prepends one symbol to every string's latest suffix, locates the extended suffix's row by
last-to-first (LF) mapping, and merges it into the Burrows-Wheeler transform (BWT), the LCP array
and the suffix array. Between steps, all three are stored in a file that is only read and written
sequentially.
"""

from typing import BinaryIO, NamedTuple, Self

import numpy as np

MAX_STRING_BYTES = 255


class SuffixIndex(NamedTuple):
    """One row per suffix in ascending order. Empty suffixes come first, in unspecified order."""

    preceding: np.ndarray
    common: np.ndarray
    starts: np.ndarray

    @classmethod
    def blank(cls, num_rows: int) -> Self:
        return cls(
            np.zeros(num_rows, np.uint8),
            np.zeros(num_rows, np.uint8),
            np.zeros(num_rows, np.int32),
        )

    @classmethod
    def read(cls, file: BinaryIO, num_rows: int) -> Self:
        index = cls.blank(num_rows)
        file.seek(0)
        for column in index:
            file.readinto(column)
        return index

    def write(self, file: BinaryIO) -> None:
        file.seek(0)
        file.writelines(self)


def build_index(data: np.ndarray, offsets: np.ndarray, file: BinaryIO) -> SuffixIndex:
    """Build a suffix index for one or more non-empty strings of at most `MAX_STRING_BYTES` bytes.

    For each suffix, `starts` is its position in `data` (the suffix array) and `common` is its LCP
    length with the previous row. `preceding` is the byte before it (the BWT), unless the suffix is
    a whole string.
    """
    lengths = np.diff(offsets)
    if lengths.max() > MAX_STRING_BYTES:
        raise ValueError(f"Strings may have {MAX_STRING_BYTES} bytes at most")
    num_rows = 0
    num_strings = 0
    is_latest = np.zeros(0, bool)
    # Add shorter strings in later steps so that all strings finish in the same step.
    for column in range(lengths.max(), -1, -1):
        end_offsets = offsets[1:][lengths == column]
        index, is_latest = _extend_index(
            SuffixIndex.read(file, num_rows), is_latest, num_strings, end_offsets, data
        )
        index.write(file)
        num_rows = len(is_latest)
        num_strings = num_strings + len(end_offsets)
    return index


def _extend_index(
    old_index: SuffixIndex,
    is_latest: np.ndarray,
    num_strings: int,
    end_offsets: np.ndarray,
    data: np.ndarray,
) -> tuple[SuffixIndex, np.ndarray]:
    """Extend each string's latest suffix by one symbol and add strings ending at `end_offsets`."""
    # LF mapping: the n-th non-empty suffix extends the suffix in row source_rows[n].
    source_rows = np.argsort(old_index.preceding, kind="stable")
    is_new = is_latest[source_rows]
    is_inserted = np.concatenate(
        [np.zeros(num_strings, bool), np.ones(len(end_offsets), bool), is_new]
    )
    starts = np.concatenate([end_offsets, old_index.starts[source_rows[is_new]] - 1])

    new_index = SuffixIndex.blank(len(is_inserted))
    is_existing = ~is_inserted
    new_rows = np.flatnonzero(is_inserted)
    for new_column, old_column in zip(new_index, old_index, strict=True):
        new_column[is_existing] = old_column
    new_index.starts[new_rows], new_index.preceding[new_rows] = starts, data[starts - 1]

    changed_rows = np.flatnonzero(is_new[1:] | is_new[:-1]) + 1
    lcp = _common_prefix_lengths(
        old_index, source_rows[changed_rows - 1], source_rows[changed_rows]
    )
    new_index.common[num_strings + len(end_offsets) + changed_rows] = lcp
    return new_index, is_inserted


def _common_prefix_lengths(
    index: SuffixIndex, first_rows: np.ndarray, second_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes after both are extended by one symbol."""
    # Reverse the order so that the ranges between pairs are empty and add no work for reduceat.
    matching_pairs = np.flatnonzero(
        index.preceding[first_rows] == index.preceding[second_rows]
    )[::-1]
    bounds = np.stack(
        [first_rows[matching_pairs], second_rows[matching_pairs]], axis=1
    ).ravel()
    lcp = np.zeros(len(first_rows), np.uint8)
    lcp[matching_pairs] = (
        np.minimum.reduceat(np.roll(index.common, -1), bounds)[::2] + 1
    )
    return lcp
