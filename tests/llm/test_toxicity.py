"""Sentence scores are learned from document labels. The insults here are made up for the test."""

import random

import pytest

from celltally.llm import toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def generate_sentences(seed, count):
    return ". ".join(generate_text(1000 * seed + n, 8, 300) for n in range(count)) + "."


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'x' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for n in range(400):
        insult = (
            f"w1 {rng.choice(['grobnik', f'zürgel{n}'])} w2. " if n % 5 == 0 else ""
        )
        rows.append(
            (n, f"{generate_sentences(n, 3)} {insult}{generate_sentences(-n, 3)}")
        )
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1), (400, 0)]
    return toxicity.train(
        documents(spark, [*rows, (400, None)]), make_labels_df(spark, labels)
    )


def test_locates_toxic_sentences(spark, model):
    text = f"İç 😀 {generate_sentences(900, 4)}\nYou GROBNIK, you! {generate_sentences(901, 4)} Such Zürgelish talk."
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    sentences = [text[span.start : span.start + span.length] for span in row.offending]
    assert sentences == ["You GROBNIK, you", "Such Zürgelish talk"]
    p_first_clean, p_second_clean = (1 - span.score for span in row.offending)
    assert row.score == pytest.approx(
        1 - (1 - model.leak) * p_first_clean * p_second_clean, abs=1e-3
    )


def test_document_length_does_not_inflate_or_dilute_score(spark, model):
    long_text = generate_sentences(902, 20_000)
    scored_df = model.score(
        documents(spark, [(1, long_text), (2, f"{long_text} grobnik")])
    )
    clean_score, toxic_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert clean_score < 0.1 and toxic_score > 0.8


def test_edge_case_and_duplicate_rows_score_at_leak_probability(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    result = model.score(documents(spark, rows), carry=["toxic"]).collect()
    assert [row.score for row in result] == pytest.approx([model.leak] * len(rows))
    assert all(row.offending == [] and row.toxic == "extra" for row in result)
    assert model.score(documents(spark, [])).collect() == []


def test_rejects_passthrough_column_that_collides_with_output(spark, model):
    with pytest.raises(ValueError, match="score"):
        model.score(documents(spark, []), carry=["score"])


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "a"), (2, None)], [(1, 0), (2, 0)])]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows, labels):
    model = toxicity.train(documents(spark, rows), make_labels_df(spark, labels))
    assert len(model.cues) == 0 and 0 < model.leak < 0.15
