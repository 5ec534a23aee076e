"""Split a batch of texts into words."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from panelflow.llm import arrays

# A word is a run of digits, letters a-z and non-ASCII characters, after lower-casing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
FOLDED_BYTES = bytes(
    byte if byte >= 128 or byte in _ALPHANUMERIC else _SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """The matches of `WORD_PATTERN` in a batch of texts, indexed consecutively across the batch."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        raw, text_offsets = arrays.flatten_bytes(texts)
        data = np.frombuffer(raw.tobytes().translate(FOLDED_BYTES), np.uint8)
        is_word_byte = data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            data, text_offsets, starts, lengths, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_substrings(self.data, self.starts, self.lengths)

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        return arrays.substrings(
            self.data, self.starts[word_indices], self.lengths[word_indices]
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1
