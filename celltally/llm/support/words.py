"""Split a batch of texts into words, stored as flat arrays of byte offsets and hashes."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from celltally.llm.support.arrays import to_byte_buffer, mix64, run_starts

WHITE_SPACE = b" \t\n\v\f\r"
_NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_NOT_SPACE_OR_PUNCTUATION = bytes(
    byte not in WHITE_SPACE + string.punctuation.encode() for byte in range(256)
)
_IS_SENTENCE_END = bytes(byte in b".!?\n" for byte in range(256))

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a batch of texts, split on ASCII whitespace. A null text has no words.

    With `split_at_marks`, ASCII punctuation is also a delimiter. Words are indexed across the
    whole batch: text `i` contains words `bounds[i]` to `bounds[i + 1] - 1`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, split_at_marks: bool = False):
        self.data, self.text_offsets = to_byte_buffer(texts)
        is_word_byte = self._flags(
            _NOT_SPACE_OR_PUNCTUATION if split_at_marks else _NOT_SPACE
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def _flags(self, lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def octets(self) -> np.ndarray:
        """A sliding window of the eight bytes at each offset, read as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        first_block = self.octets[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            block = (
                self.octets[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[bytes_left > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        words_left = self.remaining()
        for offset in range(1, min(ngram_size, len(self))):
            extended = ngram_hashes[:-offset] * _HASH_MULTIPLIER + self.hashes[offset:]
            np.copyto(
                ngram_hashes[:-offset], extended, where=words_left[:-offset] > offset
            )
        return mix64(ngram_hashes)

    def sentence_bounds(self) -> np.ndarray:
        """Return the index of each sentence's first word, followed by the total word count.

        A sentence ends at the end of a line, or at a `.`, `!` or `?` followed by whitespace.
        """
        ends = np.flatnonzero(self._flags(_IS_SENTENCE_END)[:-1])
        ends = ends[(self.data[ends] == ord("\n")) | (self.data[ends + 1] <= ord(" "))]
        first_words = np.sort(
            np.concatenate([np.searchsorted(self.starts, ends), self.bounds])
        )
        return first_words[run_starts(first_words)]

    def character_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word span within its text, in characters."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        byte_offsets = np.stack(
            [
                self.text_offsets[self.rows[first_words]],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - start
