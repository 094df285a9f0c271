"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string

from hypothesis import strategies as st

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Ünïcode keeps its\x1cspaces 中文 😀 é \x00",
    "it's they'RE we'll 'v 'tis ''s İSTANBUL ΟΔΟΣ 12३",
    "a  \n\n<|endoftext|>\n\n b <|startoftext|><|ENDOFTEXT|>",
    "x" * 3000,
    "again " * 3000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, rows, num_partitions: int = 3):
    """Build a `(doc_id, text)` DataFrame with extra columns that collide with internal names."""
    colliding_names = (
        "home",
        "stream",
        "text_key",
        "score",
        "n_tokens",
        "node",
        "to",
        "toxic",
        "rest",
    )
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in colliding_names))


def find_connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in pending_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def tricky_texts() -> st.SearchStrategy[str]:
    """Return a strategy that mixes tokenizer edge cases with arbitrary Unicode characters."""
    whitespace = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
    ]
    non_whitespace = [
        *"'''strevmlda1.!<éİΣ中😀",
        "\N{COMBINING ACUTE ACCENT}",
        "the",
        "<|endoftext|>",
    ]
    fragments = st.sampled_from(whitespace + non_whitespace)
    return st.lists(
        st.one_of(fragments, st.characters(codec="utf-8")), max_size=60
    ).map("".join)
