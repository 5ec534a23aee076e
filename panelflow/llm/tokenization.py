"""Tokenize large batches of text using a ``tokenizers`` JSON definition."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from panelflow.llm import arrays
from panelflow.llm.batches import SLICE_BYTES

_BYTES_PER_CALL = 2**14
_MAX_CACHE_BYTES = 16 * 2**20
_EMPTY_IDS = pa.array([], pa.list_(pa.int32()))


def _byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes of characters that are never whitespace: ASCII letters and U+00C0 to U+0FFF.
_WORD_STARTS = _LETTERS | _byte_mask(range(0xC3, 0xE1))


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    The byte-level pre-tokenizer always splits before the space or newline preceding a word, and
    between a letter and a full stop or comma. For such tokenizers, texts are pre-split at these
    boundaries and each piece's ids go in a bounded cache, which is several times faster. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(self._tokenizer)
        self._known = pa.array([], pa.binary())
        self._known_ids = _EMPTY_IDS
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @property
    def largest_id(self) -> int:
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if not self._cuts_at_words:
            return arrays.flatten_lists(self._encode_apart(texts))
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), SLICE_BYTES):
            boundaries[
                start + _word_boundaries(data[start : start + SLICE_BYTES + 1])
            ] = True
        # Don't split before a text's last byte, as that boundary may depend on the next text.
        boundaries[np.maximum(offsets - 1, 0)] = False
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids, piece_offsets = arrays.flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return ids, piece_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, calling the tokenizer only for cache misses."""
        positions = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        starts_word = pc.match_substring_regex(
            pieces, r"^[ \n][A-Za-z\xC3-\xE0]"
        ).to_numpy(False)
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask)
            for mask in (starts_word, ~starts_word)
        )
        misses = np.concatenate([word_misses, other_misses])
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_ids = self._encode_joined(pieces.take(word_misses)), self._encode_apart(
            pieces.take(other_misses)
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, pieces.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode pieces that start at a word boundary as one text, then split by byte length."""
        data, offsets = arrays.flatten_bytes(words)
        chunk_bounds = [
            0,
            *(
                chunk.stop
                for chunk in arrays.slice_by_size(np.diff(offsets), _BYTES_PER_CALL)
            ),
        ]
        ids = (
            self._encode_apart(arrays.to_binary_array(data, offsets[chunk_bounds]))
            .flatten()
            .to_numpy()
        )
        token_starts = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_list_array(ids, np.searchsorted(token_starts, offsets))

    def _encode_apart(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [_EMPTY_IDS]
        for chunk in arrays.slice_by_size(arrays.get_lengths(texts), _BYTES_PER_CALL):
            strings = texts[chunk].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _EMPTY_IDS.type)
            )
        return pa.concat_arrays(id_chunks)


def _cuts_at_words(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    preserves_added_tokens = all(
        token.content.startswith("<")
        and token.content.isascii()
        and set(token.content).isdisjoint(" \n.,")
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    # A token's byte length equals its character count only under these conditions.
    is_byte_level_bpe = (
        isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizers.ByteLevel.alphabet())
    )
    return all(
        (
            not tokenizer.normalizer,
            required_config.items() <= config.items(),
            preserves_added_tokens,
            is_byte_level_bpe,
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return np.append(
        whitespace[_WORD_STARTS[data[whitespace + 1]]],
        punctuation[_LETTERS[data[punctuation - 1]]],
    )
