"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic token-count transducer.

The transducer reads one character at a time, and each transition emits a token count delta. It
combines lowercasing, pre-tokenization and BPE merges in a single state machine.

Merging is finite-state because a token sequence is the correct encoding if and only if every
adjacent pair is preserved when encoded on its own (Berglund and van der Merwe, 2023). Every prefix
of a word thus has exactly one possible last token, and a state only needs to track the partially
matched tokens and the token preceding each. Like a regular expression engine, the compiler builds
transitions lazily, since only a few of the possible states are ever visited.
"""

import json
import math
from array import array

from tokenizers import Tokenizer

# The normalizers and split pattern hard-coded in the transducer.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])

# Pre-tokenizer states: between words, in a run of one character class, or in a contraction prefix.
_CONTRACTION_PREFIXES = ("'", "'r", "'v", "'l")
_SPLIT_STATES = ("space", "letters", "marks", *_CONTRACTION_PREFIXES)
_ROOT = 0
_WORD_END = 256
# A candidate is (trie node, previous token, count offset). The offset is the token count up to
# the previous token, relative to the running count.
_WORD_START_STATE = (_ROOT, -1, 0)


class MergeAutomaton:
    """Automaton that tracks BPE merges over the bytes of a single word."""

    def __init__(self, model: dict):
        self.trie: dict[int, int] = {}
        self.extendable = {_ROOT}
        suffix = model["end_of_word_suffix"]
        alphabet = _byte_alphabet()
        tokens = {char: self._insert([byte]) for char, byte in alphabet.items()}
        tokens |= {
            char + suffix: self._insert([b + _WORD_END]) for char, b in alphabet.items()
        }
        # Maps each token the encoder can produce to (merge rank, left child, right child).
        self.made = dict.fromkeys(tokens.values(), (-1, None, None))
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left in tokens
                and right in tokens
                and self._stay_apart(tokens[left], tokens[right])
            ):
                symbols = [alphabet[char] for char in left + right.removesuffix(suffix)]
                symbols[-1] += _WORD_END * right.endswith(suffix)
                token = tokens[left + right] = self._insert(symbols)
                self.made[token] = (rank, tokens[left], tokens[right])
                self.ranks[tokens[left], tokens[right]] = rank

    def _insert(self, symbols: list[int]) -> int:
        node = _ROOT
        for symbol in symbols:
            self.extendable.add(node)
            node = self.trie.setdefault(node << 9 | symbol, len(self.trie) + 1)
        return node

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges, latest first, to check that no earlier merge crosses the token boundary."""
        merges = self.made
        get_rank = self.ranks.get
        limit = math.inf
        while get_rank((left, right), limit) >= limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                merges[left],
                merges[right],
            )
            if left_rank > right_rank:
                left, limit = inner_left, left_rank
            elif right_rank >= 0:
                right, limit = inner_right, right_rank + 1
            else:
                return True
        return False

    def read(self, candidates: array, symbol: int) -> tuple[list[int], int]:
        """Consume one byte and return the flattened next candidates and the token count delta."""
        next_candidates, last_token, delta = [], None, 0
        for i in range(0, len(candidates), 3):
            node = self.trie.get(candidates[i] << 9 | symbol)
            if node is None:
                continue
            prev_token = candidates[i + 1]
            count = candidates[i + 2]
            may_be_last = last_token is None and node in self.made
            if may_be_last and (prev_token < 0 or self._stay_apart(prev_token, node)):
                last_token, delta = node, count + 1
            if node in self.extendable:
                next_candidates += (node, prev_token, count)
        for i in range(2, len(next_candidates), 3):
            next_candidates[i] -= delta
        next_candidates += (_ROOT, last_token, 0)
        return next_candidates, delta


class Transducer:
    """Token-count transducer. `START` is the initial state and the state after any whitespace.

    A state is a byte string encoding the split state, end-of-word count delta and candidates.
    Input text must be NFC-normalized and contain no special tokens.
    """

    START = array("i", [0, 0, *_WORD_START_STATE]).tobytes()

    def __init__(self, tokenizer_json: str):
        config = check_compilable(tokenizer_json)
        self.merges = MergeAutomaton(config["model"])
        self.library = Tokenizer.from_str(tokenizer_json)
        self.characters: dict[int, list[tuple[str, str]]] = {}

    def step(self, state: bytes, code_point: int) -> tuple[bytes, int]:
        """Return the next state and the token count delta, which may be negative."""
        fields, delta = array("i", state), 0
        for char, char_class in self.characters.get(code_point) or self._classify(
            code_point
        ):
            delta += self._read(fields, char, char_class)
        return fields.tobytes(), delta

    def _classify(self, code_point: int) -> list[tuple[str, str]]:
        """Lowercase and classify a code point using the tokenizer library's Unicode version."""
        pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        classified_chars = []
        for char in self.library.normalizer.normalize_str(chr(code_point)):
            char_class = ("space", "marks", "digit")[len(pre_tokenize(char * 2))]
            if char_class == "marks" and len(pre_tokenize("a" + char)) == 1:
                char_class = "letters"
            classified_chars.append((char, char_class))
        self.characters[code_point] = classified_chars
        return classified_chars

    def _read(self, state: array, char: str, char_class: str) -> int:
        split_state = _SPLIT_STATES[state[0]]
        if split_state in _CONTRACTION_PREFIXES:
            if split_state + char in _CONTRACTION_PREFIXES:
                state[0] = _SPLIT_STATES.index(split_state + char)
                return 0
            if split_state + char in _CONTRACTIONS:
                return self._append(
                    state, split_state + char, "letters"
                ) + self._end_word(state)
            delta = self._append(state, "'", "marks")
            delta += sum(
                self._read(state, letter, "letters") for letter in split_state[1:]
            )
            return delta + self._read(state, char, char_class)
        if char_class == "space":
            return self._end_word(state)
        if char_class == split_state:
            return self._append(state, char, char_class)
        delta = self._end_word(state)
        if char == "'":
            state[0] = _SPLIT_STATES.index("'")
            return delta
        if char_class == "digit":
            return delta + self._append(state, char, "marks") + self._end_word(state)
        return delta + self._append(state, char, char_class)

    def _append(self, state: array, text: str, split_state: str) -> int:
        candidates, total_delta = state[2:], 0
        for byte in text.encode():
            prev_candidates = candidates
            candidates, delta = self.merges.read(prev_candidates, byte)
            total_delta += delta
        _, end_delta = self.merges.read(prev_candidates, byte + _WORD_END)
        state[:] = array(
            "i", [_SPLIT_STATES.index(split_state), end_delta - delta, *candidates]
        )
        return total_delta

    def _end_word(self, state: array) -> int:
        delta = state[1]
        state[:] = array("i", self.START)
        return delta


def check_compilable(tokenizer_json: str) -> dict:
    """Return the parsed tokenizer config, or raise `ValueError` if it is unsupported."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _SPLIT_PATTERN}
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and model.get("end_of_word_suffix")
        and not any(map(model.get, unsupported_options))
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with word ends can be compiled"
        )
    return config


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }
