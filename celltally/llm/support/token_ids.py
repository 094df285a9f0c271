"""Encode texts as token ids with the tokenizers library, caching the ids of each distinct word."""

import json
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from celltally.llm.support import arrays
from celltally.llm.support.vocabularies import find_safe_split_points

ID_TYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 48 * 1024**2
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's cached encoder for the given tokenizer JSON."""
    return Encoder(definition)


class Encoder:
    """Matches `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding.

    A plain byte-level tokenizer encodes each word independently, and words repeat across a corpus,
    so their ids are cached up to a fixed size. Any other tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _tokenizes_words_independently(config)

        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.added_initials = bytes(content[0] for content in added_tokens.values())
        lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(content) for token_id, content in added_tokens.items()
        }
        self.token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if not self.by_words:
            return self._ask_library(texts.fill_null("").to_pylist())
        data, text_offsets = arrays.to_byte_buffer(texts)
        splits = np.sort(
            np.append(find_safe_split_points(data, self.added_initials), text_offsets)
        )
        words = arrays.from_byte_buffer(data, splits).dictionary_encode()
        ids, offsets = arrays.to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's ids as one binary value, encoding only cache misses."""
        matches = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self.known_ids, self._encode_words(new_words)])
        if self.known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenated where safe, and split the ids per word using token lengths."""
        data, offsets = arrays.to_byte_buffer(words)
        can_concat = np.isin(
            offsets[:-1],
            find_safe_split_points(data, self.added_initials),
            kind="table",
        )
        can_concat &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_STRING] = False
        strings = arrays.from_byte_buffer(data, offsets[np.append(~can_concat, True)])
        ids, _ = self._ask_library(strings.cast(pa.string()).to_pylist())
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self.token_bytes[ids]), offsets
        )
        return arrays.from_byte_buffer(
            ids.view(np.uint8), id_offsets * ID_TYPE.itemsize
        )

    def _ask_library(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for batch in batched(strings, _STRINGS_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), arrays.lengths_to_offsets(
            np.array(lengths, np.int64)
        )


def _tokenizes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                config["model"].get, ("continuing_subword_prefix", "end_of_word_suffix")
            )
        )
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
