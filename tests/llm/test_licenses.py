"""Test license detection on known notices and against brute-force Dice coefficients."""

import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from celltally.llm.license_templates import TEMPLATES
from celltally.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def scan(spark, texts, *args):
    return (
        scan_licenses(documents(spark, enumerate(texts)), *args)
        .orderBy("doc_id")
        .collect()
    )


def dice(passage, template):
    left, right = (
        Counter(pairwise(re.findall(r"\w+", text))) for text in (passage, template)
    )
    return 2 * (left & right).total() / (left.total() + right.total())


def test_detects_every_template_in_embedded_comment(spark):
    def format_as_comment(text):
        return textwrap.indent(
            textwrap.fill(text.upper(), 60, break_long_words=False), " * "
        )

    texts = [
        f"{generate_text(1, 50)}\n{format_as_comment(text)}\n{generate_text(2, 50)}"
        for _, text in TEMPLATES
    ]
    actual = [
        (row.license_id, row.dice, len(row.matches)) for row in scan(spark, texts)
    ]
    assert actual == [(license_id, 1.0, 1) for license_id, _ in TEMPLATES]


def test_locates_and_ranks_matches_at_end_of_long_text(spark):
    modified_mit = dict(reversed(TEMPLATES))["MIT"].replace(
        "the authors or", "“Made-Up Ltd” or"
    )
    text = f"É 😀 {generate_text(1, 200_000)}.\n{modified_mit}"
    text += " Released under the ISC Licence. All rights reserved."
    (row,) = scan(spark, [text])
    assert [
        (m.license_id, text[m.start : m.start + m.length]) for m in row.matches
    ] == [
        ("ISC", "Released under the ISC Licence"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        ("MIT", modified_mit[:-1]),
    ]
    assert 0.95 < row.matches[2].dice < 1


def test_length_filter_has_no_false_negatives(spark):
    templates = [(f"template {n}", generate_text(n, 3 + 2 * n, 3)) for n in range(6)]
    texts = [
        [generate_text(9 * n + s, 1 + (n + s) % 6, 4) for s in range(n % 9)]
        for n in range(200)
    ]
    for row, lines in zip(
        scan(spark, map("\n".join, texts), templates, 0.7), texts, strict=True
    ):
        passages = [
            " ".join(lines[a:b]) for a, b in combinations(range(len(lines) + 1), 2)
        ]
        max_dice = max(
            (dice(p, template) for p in passages for _, template in templates),
            default=0,
        )
        assert row.dice == (pytest.approx(max_dice) if max_dice >= 0.7 else None)


def test_edge_case_unlicensed_and_duplicate_rows_have_no_matches(spark):
    hard_negatives = [
        "Released under the Made-Up License.",
        "Not all rights reserved for us are used.",
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + hard_negatives), (3, "one"), (None, "no id")]
    result = scan_licenses(documents(spark, rows)).collect()
    assert [row[1:] for row in result] == [(None, None, [])] * len(rows)


def test_handles_empty_input_or_no_templates(spark):
    assert scan(spark, []) == []
    assert scan(spark, ["All rights reserved."], []) == [(0, None, None, [])]
