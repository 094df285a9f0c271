"""Compressed integer sequences that support vectorised lookups without decompression.

Each is backed by one array of 64-bit words, so it can be used directly from a memory-mapped file.
"""

from typing import Self

import numpy as np

from celltally.llm.support.arrays import lengths_to_offsets

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# _NTH_BIT[byte, n] is the position of the byte's n-th set bit.
_NTH_BIT = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


class BitPackedArray:
    """Non-negative integers below 2**57, packed at the bit width of the largest value."""

    def __init__(self, words: np.ndarray):
        self.words, self.width = words, int(words[0])
        self._octets = np.ndarray(
            8 * len(words) - 15, "<i8", words, offset=8, strides=(1,)
        )

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        width = int(values.max(initial=0)).bit_length()
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return cls(np.append(np.uint64(width), _pack_bits(bits.ravel())))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self._octets[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """A non-decreasing sequence of `n` integers up to `u`, in about `2 + log2(u / n)` bits each.

    The low bits are bit-packed. The high part `h` of element `i` sets bit `h + i + 1` of a bit
    vector, so the `i`-th set bit locates element `i` and the `h`-th zero marks the start of the
    elements with high part `h`.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.low_bits, self.top, low_words = map(int, words[:3])
        self._lows = BitPackedArray(words[3 : 3 + low_words])
        self._highs = words[3 + low_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence. `values` must not be empty."""
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        max_high = int(values[-1]) >> low_bits
        bits = np.zeros(max_high + len(values) + 3, np.uint8)
        bits[(values >> low_bits) + np.arange(1, len(values) + 1)] = 1
        lows = BitPackedArray.of(values & ((1 << low_bits) - 1)).words
        header = np.array([low_bits, max_high, len(lows)], np.uint64)
        return cls(np.concatenate([header, lows, _pack_bits(bits)]))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = (
            _select_set_bits(self._highs, self._ones_before, positions) - positions - 1
        )
        return highs << self.low_bits | self._lows[positions]

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each target, or the sequence length if none."""
        highs = np.minimum(targets >> self.low_bits, self.top + 1)
        lows = targets & ((1 << self.low_bits) - 1)
        zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before
        start, end = (
            _select_set_bits(~self._highs, zeros_before, h) - h
            for h in (highs, highs + 1)
        )
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            too_low = self._lows[mid] < lows[active]
            start[active[too_low]] = mid[too_low] + 1
            end[active[~too_low]] = mid[~too_low]
            active = active[start[active] < end[active]]
        return start


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so 8-byte reads stay in bounds."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, 8 + -len(data) % 8)).view("<u8")


def _select_set_bits(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given ranks."""
    word_idx = np.searchsorted(ones_before, ranks, side="right") - 1
    word = words[word_idx]
    ranks = (ranks - ones_before[word_idx]).astype(np.uint8)
    positions = word_idx * 64
    for half_width in (32, 16, 8):
        low_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
        in_upper_half = ranks >= low_popcount
        ranks -= low_popcount * in_upper_half
        shift = in_upper_half * np.uint8(half_width)
        word >>= shift
        positions += shift
    return positions + _NTH_BIT[word.astype(np.uint8), ranks]
