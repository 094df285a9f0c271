"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is a bag of sentences, and it is toxic if any one of them is (noisy-OR):

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

A sentence's probability is a logistic function of its features, shifted so that a sentence without
features scores zero; length alone therefore never makes a text toxic. The leak probability accounts
for toxic documents that no feature explains. Features (`cues`) are words and their prefixes, so
inflections share a weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions.sizes import repartition_if_small
from celltally.llm.support import arrays, tasks
from celltally.llm.support.words import LOW_BYTE_MASKS, Words
from celltally.sources.scratch import staged

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048

_STEM_BYTES = range(3, 9)
_NO_FEATURE = 0
# Cap on a feature's count per document, so that one repeated line can't make it significant.
_MAX_MENTIONS = 4
# Minimum log-likelihood ratio for selecting a feature; rarely reached by chance.
_MIN_EVIDENCE = 10.0
_BIAS = -3.0
_WEIGHT_PENALTY = 0.5
_TRAINING_STEPS = 400
# Pseudo-counts of featureless documents, which regularize the leak when labels are few or absent.
_PRIOR_TOXIC, _PRIOR_CLEAN = 0.5, 4.5

_SCORES_SCHEMA = """doc_id long, score double,
    offending array<struct<start long, length long, score double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their weights, and the leak probability for documents without features."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(
        self,
        documents: DataFrame,
        sentence_threshold: float = 0.3,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return `doc_id`, `score`, `offending` and the `carry` passthrough columns for every row.

        `offending` lists the sentences that score at least `sentence_threshold`, with a zero-based
        `start` and a `length` in characters. Scores use the full text and no other input. Null or
        empty texts score the leak probability. Ids may be null or duplicated.
        """
        texts = tasks.select_texts(repartition_if_small(documents), carry)
        score_batch = partial(self._score_batch, sentence_threshold, carry)
        return tasks.map_texts(
            texts, score_batch, tasks.build_output_schema(_SCORES_SCHEMA, texts, carry)
        )

    def _score_batch(
        self, threshold: float, carry: Sequence[str], batch: pa.RecordBatch
    ) -> dict:
        sentences = _Sentences(batch["text"])
        sentence_ids, feature_ids = sentences.find(self.cues)
        hazards = _hazard(
            arrays.sum_by_code(
                sentence_ids, self.weights[feature_ids], len(sentences.rows)
            )
        )
        clean_probs = np.exp(-arrays.sum_by_code(sentences.rows, hazards, len(batch)))
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= threshold)
        start, length = sentences.words.character_spans(
            sentences.bounds[flagged], sentences.bounds[flagged + 1] - 1
        )
        return {
            "doc_id": batch["doc_id"],
            "score": 1 - (1 - self.leak) * clean_probs,
            "offending": arrays.build_struct_lists(
                sentences.rows[flagged],
                len(batch),
                start=start,
                length=length,
                score=scores[flagged],
            ),
        } | {name: batch[name] for name in carry}


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the model to `labels` (`doc_id`, `toxic`), on at most `max_examples` documents.

    Examples are sampled by a hash of their id and then deduplicated. Spark selects the
    `max_features` features most associated with toxic documents, and only their occurrences are
    collected to the driver for fitting. Labels that are null or have no matching document are
    ignored, and conflicting labels resolve to toxic. Without toxic examples, every text gets the
    same low score.
    """
    texts = tasks.select_texts_with_ids(documents)
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels_df = doc_labels_df.dropna().join(texts, "doc_id", "left_semi")
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples_df = (
        texts.join(F.broadcast(sample_df), "doc_id").select("text", "toxic").distinct()
    )
    examples_df = staged(examples_df, "toxicity-examples")

    cues = _select_features(examples_df, max_features)
    schema = "toxic boolean, mentions array<struct<sentence long, cue long>>"
    weights, leak = _fit(
        tasks.map_texts(
            examples_df, partial(_build_feature_bags, cues), schema
        ).toArrow(),
        len(cues),
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


class _Sentences:
    """The sentences of a batch of texts. `word_cues[codes[i]]` holds the features of word `i`."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(pc.utf8_lower(texts), split_at_marks=True)
        self.bounds = words.sentence_bounds()
        self.rows = words.rows[self.bounds[:-1]]
        self.codes, hashes = arrays.factorize(words.hashes)
        unique_indices = arrays.representative_indices(self.codes, len(hashes))
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        stems = [
            arrays.mix64(words.octets[starts] & LOW_BYTE_MASKS[size])
            for size in _STEM_BYTES
        ]
        stems = [
            stem * (ends - starts >= size) for stem, size in zip(stems, _STEM_BYTES)
        ]
        self.word_cues = np.stack([hashes, *stems], axis=1).view(np.int64)

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, index into `cues`) pairs of all matches."""
        feature_ids = arrays.index_in(cues, self.word_cues.ravel()).reshape(
            self.word_cues.shape
        )
        matched_words = np.flatnonzero((feature_ids >= 0).any(axis=1)[self.codes])
        matches = feature_ids[self.codes[matched_words]]
        sentence_ids = np.searchsorted(self.bounds, matched_words, side="right") - 1
        return arrays.count_pairs(
            sentence_ids[np.nonzero(matches >= 0)[0]], matches[matches >= 0]
        )[:2]


def _count_mentions(batch: pa.RecordBatch) -> dict:
    sentences = _Sentences(batch["text"])
    codes, cues = arrays.factorize(sentences.word_cues.ravel())
    word_features = codes.reshape(sentences.word_cues.shape)[sentences.codes]
    word_indices, feature_cols = np.nonzero((cues != _NO_FEATURE)[word_features])
    codes, rows, counts = arrays.count_pairs(
        word_features[word_indices, feature_cols], sentences.words.rows[word_indices]
    )
    counts = counts.clip(max=_MAX_MENTIONS)
    is_toxic = np.asarray(batch["toxic"])[rows]
    return {
        "cue": cues,
        "toxic": arrays.sum_by_code(codes, counts * is_toxic, len(cues)),
        "clean": arrays.sum_by_code(codes, counts * ~is_toxic, len(cues)),
    }


def _select_features(examples_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic examples, ranked by the G-test."""
    counts_df = tasks.map_texts(
        examples_df, _count_mentions, "cue long, toxic long, clean long"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts_df = staged(counts_df.groupBy("cue").agg(*sum_exprs), "toxicity-cues")
    total_toxic, total_clean = counts_df.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return np.empty(0, np.int64)
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = toxic * F.log(toxic / (pooled_rate * total_toxic))
    llr += F.when(
        clean > 0, clean * F.log(clean / (pooled_rate * total_clean))
    ).otherwise(0.0)
    llr = F.when(toxic > pooled_rate * total_toxic, llr)
    selected_df = (
        counts_df.filter(llr >= _MIN_EVIDENCE)
        .orderBy(llr.desc(), "cue")
        .limit(max_features)
    )
    return np.array([row.cue for row in selected_df.collect()], np.int64)


def _build_feature_bags(cues: np.ndarray, batch: pa.RecordBatch) -> dict:
    sentences = _Sentences(batch["text"])
    sentence_ids, feature_ids = sentences.find(cues)
    mentions = arrays.build_struct_lists(
        sentences.rows[sentence_ids], len(batch), sentence=sentence_ids, cue=feature_ids
    )
    return {"toxic": batch["toxic"], "mentions": mentions}


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return `-log(1 - P(sentence))`, which is additive over a document's sentences."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _fit(bags: pa.Table, num_features: int) -> tuple[np.ndarray, float]:
    """Fit sparse non-negative weights and the leak by maximum likelihood, using Adam."""
    mentions = bags["mentions"].combine_chunks()
    is_toxic = np.asarray(bags["toxic"], bool)
    parent_indices = pc.list_parent_indices(mentions).to_numpy()
    sentence_ids, feature_ids = (
        field.to_numpy() for field in mentions.flatten().flatten()
    )
    sentence_codes, sentence_keys = arrays.factorize(
        parent_indices << 32 | sentence_ids
    )
    bag_ids = sentence_keys >> 32

    def compute_gradient(weights: np.ndarray, leak_hazard: float) -> np.ndarray:
        weight_sums = np.bincount(
            sentence_codes, weights[feature_ids], len(sentence_keys)
        )
        hazards = leak_hazard + np.bincount(
            bag_ids, _hazard(weight_sums), len(is_toxic)
        )
        bag_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        sentence_grad = bag_grad[bag_ids] / (1 + np.exp(-_BIAS - weight_sums))
        leak_grad = bag_grad.sum() + _PRIOR_CLEAN - _PRIOR_TOXIC / np.expm1(leak_hazard)
        weight_grad = (
            np.bincount(feature_ids, sentence_grad[sentence_codes], num_features)
            + _WEIGHT_PENALTY
        )
        return np.append(weight_grad, leak_grad * leak_hazard)

    # The last parameter is the log of the leak hazard.
    parameters = np.append(np.full(num_features, 0.5), np.log(0.1))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(parameters[:-1], np.exp(parameters[-1]))
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        learning_rate = (
            0.2
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(-np.expm1(-np.exp(parameters[-1])))
