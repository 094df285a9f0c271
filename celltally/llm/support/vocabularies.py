"""Load tokenizer files and find safe split points for byte-level tokenizers."""

import os
from pathlib import Path

import numpy as np

from celltally.llm.support.words import WHITE_SPACE

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_IS_SPACE = bytes(byte in WHITE_SPACE for byte in range(256))
# UTF-8 lead bytes of all characters that a regex engine may treat as whitespace.
_WHITESPACE_LEAD_BYTES = WHITE_SPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Its content ships with the tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def find_safe_split_points(
    data: np.ndarray, excluded_lead_bytes: bytes = b""
) -> np.ndarray:
    """Return byte offsets where a text can be split without changing byte-level pre-tokenization.

    The pre-tokenizer regex always starts a match at the last whitespace character before a word,
    and matches the preceding whitespace just as it would at the end of a text. Words that start
    with one of `excluded_lead_bytes` are skipped.
    """
    raw = data.tobytes()
    word_start_table = bytes(
        byte not in _WHITESPACE_LEAD_BYTES + excluded_lead_bytes for byte in range(256)
    )
    is_space = np.frombuffer(raw.translate(_IS_SPACE), bool)
    return np.flatnonzero(
        is_space[:-1] & np.frombuffer(raw.translate(word_start_table), bool)[1:]
    )
