"""Static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaving (Giesen, 2014).

Symbol n of a block is assigned to lane n mod `num_lanes`. Each lane has a 64-bit state and all lanes
share one stream of 32-bit words, so a row of symbols is coded in a few vectorized operations. A
checkpoint stores the lane states and stream position at the start of a segment, plus the CRC-32 of
its symbols, so each segment can be decoded independently.
"""

import zlib
from typing import NamedTuple

import numpy as np

PRECISION = 21
_TOTAL_FREQUENCY = 2**PRECISION
_MIN_STATE = 2**31
_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 512


class Segment(NamedTuple):
    """A checkpoint and the stream words up to the next checkpoint, all little-endian."""

    size: int
    checksum: int
    states: bytes
    words: bytes


def checksum(symbols: np.ndarray) -> int:
    """Return the CRC-32 of the symbols as little-endian unsigned 32-bit integers."""
    return zlib.crc32(symbols.astype("<u4"))


def normalise(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to 2**PRECISION, keeping nonzero counts nonzero."""
    is_nonzero = counts > 0
    if is_nonzero.sum() > _TOTAL_FREQUENCY // 2:
        raise ValueError(
            f"At most {_TOTAL_FREQUENCY // 2} distinct symbols can be coded"
        )
    probabilities = counts / max(counts.sum(), 1)
    frequencies = (probabilities * (_TOTAL_FREQUENCY - is_nonzero.sum())).astype(
        np.int64
    ) + is_nonzero
    if is_nonzero.any():
        frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks of symbols using a fixed frequency table from `normalise`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray, segment_size: int) -> list[Segment]:
        """Encode one block, with a checkpoint roughly every `segment_size` symbols."""
        frequencies = self._frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("A symbol is not in the frequency table")
        num_lanes = np.clip(
            min(len(symbols), segment_size) // _SYMBOLS_PER_LANE, 1, _MAX_LANES
        )
        step = segment_size // num_lanes * num_lanes
        states = np.full(num_lanes, _MIN_STATE, np.uint64)
        segments = []
        for segment_start in reversed(range(0, len(symbols), step)):
            segment_symbols = symbols[segment_start : segment_start + step]
            words = []
            for offset in reversed(
                range(segment_start, segment_start + len(segment_symbols), num_lanes)
            ):
                frequency = frequencies[offset : offset + num_lanes]
                state = states[: len(frequency)]
                renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
                words.append(state[renorm_lanes])
                state[renorm_lanes] >>= 32
                quotient, remainder = np.divmod(state, frequency)
                state[:] = (
                    (quotient << PRECISION)
                    + remainder
                    + starts[offset : offset + num_lanes]
                )
            stream = np.concatenate(words[::-1]).astype("<u4").tobytes()
            checkpoint = states.astype("<u8").tobytes()
            segments.append(
                Segment(
                    len(segment_symbols), checksum(segment_symbols), checkpoint, stream
                )
            )
        return segments[::-1]

    def decode(self, segment: Segment) -> np.ndarray:
        """Decode one segment into symbols. Raises ValueError if the segment is corrupt."""
        states = np.frombuffer(segment.states, "<u8").copy()
        words = np.frombuffer(segment.words, "<u4")
        symbols = np.zeros(segment.size, np.int32)
        for offset in range(0, segment.size, len(states)):
            state = states[: segment.size - offset]
            slots = state & (_TOTAL_FREQUENCY - 1)
            decoded = symbols[offset : offset + len(state)] = self._symbol_at.take(
                slots.view(np.int64)
            )
            state >>= PRECISION
            state *= self._frequencies.take(decoded)
            state += slots - self._starts.take(decoded)
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            if len(renorm_lanes) > len(words):
                raise ValueError("A segment is damaged: its stream ends too soon")
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            words = words[len(renorm_lanes) :]
        if len(words) or checksum(symbols) != segment.checksum:
            raise ValueError("A segment is damaged: its checksum is wrong")
        return symbols
