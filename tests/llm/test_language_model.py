"""Test the sharded trie model against a dict-based implementation of the smoothing formula."""

import math
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from celltally.llm.language_model import STEPS_PER_DECADE, LanguageModel, train
from celltally.llm.support.elias_fano import EliasFano
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

END = " "


class ReferenceModel:
    def __init__(self, texts, order, discount, strength):
        self.order = order
        self.discount = discount
        self.strength = strength
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.outcomes = len(ngrams) + len({ngram[-1] for ngram in ngrams}) + 1
        self.totals, self.kept = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kept[ngram[:-1]] += max(count - discount, 0)

    def grams(self, text):
        tokens = (END, *split_words(text, lower=True), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.outcomes
        if not self.totals[ngram[:-1]]:
            return self.probability(ngram[1:])
        total = self.totals[ngram[:-1]] + self.strength
        backoff_mass = (total - self.kept[ngram[:-1]]) * self.probability(ngram[1:])
        return (max(self.counts[ngram] - self.discount, 0) + backoff_mass) / total


@pytest.mark.parametrize(
    "order, discount, strength, common_words",
    [(3, 1.0, 5.0, 8), (4, 0.75, 0.0, 0), (2, 2, 1, 999)],
)
def test_scores_match_reference_model(
    spark, tmp_path, order, discount, strength, common_words
):
    train_texts = [generate_text(n % 70, n % 40, 12) for n in range(100)] + [
        generate_text(1, 300, 200),
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = [
        *train_texts,
        generate_text(500, 80, 14),
        "W1 never seen",
        generate_text(7, 100_000, 13),
    ]
    model_dir = str(tmp_path / "a model")
    train(
        documents(spark, enumerate(train_texts)),
        model_dir,
        order,
        discount,
        strength,
        common_words,
        200,
    )
    reference = ReferenceModel(train_texts, order, discount, strength)

    scored_df = LanguageModel.load(spark, model_dir).score(
        documents(spark, enumerate(eval_texts, -5))
    )
    for row, text in zip(
        scored_df.orderBy("doc_id").collect(), eval_texts, strict=True
    ):
        ngrams = reference.grams(text)
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(ngram[-1:] in reference.counts for ngram in ngrams)
        unigram_score = sum(
            math.log10(reference.probability(ngram[-1:])) for ngram in ngrams
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        exact_score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(
            exact_score, abs=len(ngrams) * order / 2 / STEPS_PER_DECADE
        )


def test_handles_empty_input_and_null_or_duplicate_ids(spark, tmp_path):
    model = train(documents(spark, []), str(tmp_path / "model"))
    assert model.score(documents(spark, [])).collect() == []
    scored_df = model.score(documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]))
    assert scored_df.collect() == [(1, 6, 0, 0.0, 0.0)]


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**40), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**41), max_size=20),
)
def test_elias_fano_access_and_successors(values, targets):
    values, targets = sorted(values), [
        *targets,
        *values,
        *(value + 1 for value in values),
    ]
    sequence = EliasFano(EliasFano.of(np.array(values)).words)
    assert sequence[np.arange(len(values))].tolist() == values
    assert sequence.successors(np.array(targets)).tolist() == [
        bisect_left(values, t) for t in targets
    ]


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 10_000))
    assert EliasFano.of(values).words.nbytes * 8 / len(values) < 2 + math.log2(32) + 0.2
