"""Compute exact token counts with a compiled transducer, without materializing any tokens.

Texts are split into chunks, and all chunks of a batch run through the transition table in lockstep.
A chunk's state map gives the exit state and the number of emitted tokens for each possible entry
state. These maps compose, so a parallel prefix scan over them yields each text's count in a number
of steps that is logarithmic in its length.
"""

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.normalizers import NFC

from celltally.functions.sizes import repartition_if_small
from celltally.llm.support import arrays, tasks
from celltally.llm.support.vocabularies import read_vocabulary
from celltally.llm.transducer import Transducer, check_compilable

CHUNK_CHARACTERS = 128
# The transition table is rebuilt beyond this size, which costs time but doesn't affect the counts.
MAX_TRANSITIONS = 1_500_000
_START = 0


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row, regardless of its id.

    Counts match the tokenizers library without added special tokens, truncation or padding; a
    special token that appears in a text counts as one token. Null texts are treated as empty.
    The file must define a lowercasing byte-level BPE tokenizer with an end-of-word suffix.
    """
    definition = read_vocabulary(tokenizer_file)
    check_compilable(definition)

    def count_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("")
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(arrays.to_byte_buffer(texts)[1]),
            "n_tokens": _get_token_counter(definition).count(texts.to_pylist()),
        }

    texts = tasks.select_texts(repartition_if_small(documents))
    return tasks.map_texts(
        texts, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class TransitionTable:
    """Caches transitions in an open-addressing hash table with vectorized NumPy lookups."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.states = [transducer.START]
        self.numbers = {transducer.START: _START}
        self.size = 0
        # Slot key: `state << 21 | code point` (-1 if empty). Value: `emitted << 32 | next state`.
        self.slots = np.full((1 << 16, 2), -1, np.int64)

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and the token count deltas."""
        keys = states << 21 | code_points
        entries = self.slots.take(self._probe(keys), axis=0)
        misses = np.flatnonzero(entries[:, 0] < 0)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            entries[misses, 1] = compiled[inverse]
            self._insert(np.stack([new_keys, compiled], axis=1))
        return entries[:, 1] & 0xFFFFFFFF, entries[:, 1] >> 32

    def _compile(self, key: int) -> int:
        state, emitted = self.transducer.step(self.states[key >> 21], key & 0x1FFFFF)
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return emitted << 32 | state_id

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        stored_keys = self.slots[:, 0]
        mask = len(self.slots) - 1
        slot_indices = arrays.mix64(keys.view(np.uint64)).view(np.int64) & mask
        pending = np.flatnonzero(stored_keys[slot_indices] != keys)
        while len(pending := pending[stored_keys[slot_indices[pending]] >= 0]):
            slot_indices[pending] = (slot_indices[pending] + 1) & mask
            pending = pending[stored_keys[slot_indices[pending]] != keys[pending]]
        return slot_indices

    def _insert(self, entries: np.ndarray) -> None:
        self.size += len(entries)
        if 2 * self.size > len(self.slots):
            entries = np.concatenate([entries, self.slots[self.slots[:, 0] >= 0]])
            self.slots = np.full((2 << self.size.bit_length(), 2), -1, np.int64)
        while len(entries):
            slot_indices, entry_indices = np.unique(
                self._probe(entries[:, 0]), return_index=True
            )
            self.slots[slot_indices] = entries[entry_indices]
            entries = np.delete(entries, entry_indices, axis=0)


class TokenCounter:
    """Counts tokens in batches of texts, reusing its transition table across batches."""

    def __init__(self, definition: str, chunk_characters: int = CHUNK_CHARACTERS):
        self.chunk_characters = chunk_characters
        self.table = TransitionTable(Transducer(definition))
        added_tokens = self.table.transducer.library.get_added_tokens_decoder().values()
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self.specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        if self.table.size > MAX_TRANSITIONS:
            self.table = TransitionTable(self.table.transducer)
        plain_texts, special_counts = zip(
            *(self.specials.subn(" ", text) for text in texts)
        )
        # Append a space to terminate the last word of each text.
        plain_texts = [_normalise_nfc(text) + " " for text in plain_texts]
        code_points = np.frombuffer("".join(plain_texts).encode("utf-32-le"), "<i4")
        text_bounds = arrays.lengths_to_offsets([len(text) for text in plain_texts])

        bounds = self._chunk_bounds(code_points, text_bounds)
        first_chunks = np.searchsorted(bounds, text_bounds)
        successors, emitted = self._state_maps(code_points, bounds, first_chunks)
        return _scan(successors, emitted)[first_chunks[:-1]] + special_counts

    def _chunk_bounds(
        self, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Split evenly, snapping back to a nearby space, after which the state is `_START`."""
        splits = np.arange(0, len(code_points), self.chunk_characters)
        after_spaces = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
        nearest = after_spaces[np.searchsorted(after_spaces, splits, side="right") - 1]
        splits = np.where(
            splits - nearest <= self.chunk_characters // 4, nearest, splits
        )
        return np.union1d(splits, text_bounds)

    def _state_maps(
        self, code_points: np.ndarray, bounds: np.ndarray, first_chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the chunks' state maps and return each entry's successor (or -1) and token count.

        Entry `i` is chunk `i` starting from `_START`. Entries are added until every exit state of a
        chunk has a matching entry in the next chunk. This takes few iterations, because runs from
        different initial states converge quickly.
        """
        entries, successor_keys, counts = [], [], []
        frontier = np.arange(len(bounds) - 1) << 32 | _START
        while len(frontier):
            chunks = frontier >> 32
            states, emitted = self._run(
                code_points, bounds, chunks, frontier & 0xFFFFFFFF
            )
            next_keys = np.where(
                np.isin(chunks + 1, first_chunks), -1, (chunks + 1) << 32 | states
            )
            entries.append(frontier)
            successor_keys.append(next_keys)
            counts.append(emitted)
            next_keys = next_keys[next_keys >= 0]
            frontier = np.unique(
                next_keys[arrays.index_in(np.concatenate(entries), next_keys) < 0]
            )
        successors = arrays.index_in(
            np.concatenate(entries), np.concatenate(successor_keys)
        )
        return successors.astype(np.int64), np.concatenate(counts)

    def _run(
        self,
        code_points: np.ndarray,
        bounds: np.ndarray,
        chunks: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks in lockstep from `states` and return their final states and token counts."""
        lengths = bounds[chunks + 1] - bounds[chunks]
        order = arrays.stable_argsort(lengths)
        starts = bounds[chunks[order]]
        lengths = lengths[order]
        states = states[order]
        counts = np.zeros(len(chunks), np.int64)
        for offset, first_active in enumerate(
            np.searchsorted(lengths, range(lengths[-1]), side="right")
        ):
            symbols = code_points[starts[first_active:] + offset]
            states[first_active:], emitted = self.table.step(
                states[first_active:], symbols
            )
            counts[first_active:] += emitted
        inverse_order = arrays.stable_argsort(order)
        return states[inverse_order], counts[inverse_order]


def _scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compose state maps by pointer jumping until each count extends to the end of its text."""
    pending = np.flatnonzero(successors >= 0)
    while len(pending):
        next_entries = successors[pending]
        counts[pending] += counts[next_entries]
        successors[pending] = successors[next_entries]
        pending = pending[successors[pending] >= 0]
    return counts


def _normalise_nfc(text: str) -> str:
    """Convert `text` to NFC if needed, using the tokenizers library's Unicode tables."""
    return text if unicodedata.is_normalized("NFC", text) else NFC().normalize_str(text)


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)
