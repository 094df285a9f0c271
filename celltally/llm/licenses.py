"""Detect licence texts and notices using the Dice coefficient over word bigrams.

Texts and templates get the same normalisation: lowercase, strip punctuation and layout, and unify
spelling. A passage is a run of whole sentences or lines. Its Dice coefficient with a template is
twice their shared bigram count divided by their total bigram count. To reach a threshold `t`
against a template of `n` bigrams, a passage must share at least `n * t / (2 - t)` bigrams and
contain at most `n * (2 - t) / t`. These bounds rule out every template for most documents and leave
only a few candidate passages in the rest.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions.sizes import repartition_if_small
from celltally.llm.license_templates import TEMPLATES
from celltally.llm.support import arrays, tasks
from celltally.llm.support.words import Words

# Templates are serialised with every task, so their total size is capped.
MAX_TEMPLATE_BYTES = 16 * 1024**2

# Each replacement has the same length as its match, which preserves character offsets.
_TEXT_REPLACEMENTS = {"licenc": "licens", "[\N{NO-BREAK SPACE}“”‘’«»–—©®•]": " "}
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = """doc_id long,
    matches array<struct<license_id string, dice double, start long, length long>>"""


class _Passage(NamedTuple):
    """A match spanning words `first` to `last` of a batch. The best match sorts first."""

    negative_dice: float
    negative_shared: int
    template: int
    first: int
    last: int


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return `doc_id`, the best `license_id` and its `dice`, and all `matches` for each row.

    `templates` are (licence id, text) pairs. Matches are sorted best first and don't overlap; their
    `start` (0-based) and `length` are in characters. Ties are broken by the longer match, then by
    the earlier template. A null, empty or unlicensed text has no matches and a null `license_id`
    and `dice`. Ids may be null or duplicated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    texts = tasks.select_texts(repartition_if_small(documents))
    scanned = tasks.map_texts(
        texts, _Scanner(list(templates), threshold).scan, _MATCHES_SCHEMA
    )
    best = F.get("matches", 0)
    return scanned.select(
        "doc_id", *(best[n].alias(n) for n in ("license_id", "dice")), "matches"
    )


def _normalise_words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _TEXT_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words(texts, split_at_marks=True)


class _Scanner:
    """Match texts against an inverted index of template bigrams.

    The posting list for bigram `b` spans offsets `postings[b]` to `postings[b + 1]`.
    """

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        texts = pa.array([text for _, text in templates], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(f"templates may hold at most {MAX_TEMPLATE_BYTES} bytes")
        self.names = pa.array([name for name, _ in templates], pa.string())
        self.threshold = threshold
        words = _normalise_words(texts)
        starts_bigram = words.remaining() > 1
        codes, self.bigrams = arrays.factorize(words.gram_hashes(2)[starts_bigram])
        codes, self.templates, self.counts = arrays.count_pairs(
            codes, words.rows[starts_bigram]
        )
        self.keys = codes << 32 | self.templates
        self.postings = np.searchsorted(codes, np.arange(len(self.bigrams) + 1))
        self.sizes = words.counts - 1
        self.least = np.ceil(
            self.sizes * threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        ).astype(int)
        self.most = np.floor(
            self.sizes * (2 - threshold) / threshold + _ROUNDING_TOLERANCE
        ).astype(int)

    def scan(self, batch: pa.RecordBatch) -> dict:
        words = _normalise_words(batch["text"])
        codes = arrays.index_in(self.bigrams, words.gram_hashes(2)).astype(np.int64)
        hits = np.flatnonzero((codes >= 0) & (words.remaining() > 1))
        hit_bounds = np.searchsorted(hits, words.bounds)
        sentence_bounds = words.sentence_bounds()

        passages = []
        for row, template in zip(*self._candidates(words.rows[hits], codes[hits])):
            row_hits = hits[hit_bounds[row] : hit_bounds[row + 1]]
            passages += self._passages(
                template, row_hits, codes[row_hits], sentence_bounds
            )
        is_covered = np.zeros(len(words), bool)
        selected = []
        for passage in sorted(
            passages, key=lambda passage: (words.rows[passage.first], passage)
        ):
            if not is_covered[passage.first : passage.last + 1].any():
                is_covered[passage.first : passage.last + 1] = True
                selected.append(passage)

        templates, first, last = (
            np.array([p[2:] for p in selected], np.int64).reshape(-1, 3).T
        )
        start, length = words.character_spans(first, last)
        dice = -np.array([passage.negative_dice for passage in selected], np.float64)
        fields = {"license_id": self.names.take(templates), "dice": dice}
        matches = arrays.build_struct_lists(
            words.rows[first], len(batch), **fields, start=start, length=length
        )
        return {"doc_id": batch["doc_id"], "matches": matches}

    def _candidates(
        self, rows: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, template) pairs where the full text meets the minimum bigram overlap."""
        rows, codes, counts = arrays.count_pairs(rows, codes)
        lengths = np.diff(self.postings)[codes]
        postings = arrays.concat_ranges(self.postings[codes], lengths)
        pair_codes, pairs = arrays.factorize(
            rows.repeat(lengths) << 32 | self.templates[postings]
        )
        overlap = np.minimum(counts.repeat(lengths), self.counts[postings])
        rows, templates = pairs >> 32, pairs & 0xFFFFFFFF
        is_candidate = (
            arrays.sum_by_code(pair_codes, overlap, len(pairs)) >= self.least[templates]
        )
        return rows[is_candidate], templates[is_candidate]

    def _passages(
        self,
        template: int,
        hits: np.ndarray,
        codes: np.ndarray,
        sentence_bounds: np.ndarray,
    ) -> Iterator[_Passage]:
        """Yield the best passage starting at each sentence that contains a template bigram.

        Passages that score below the threshold are skipped.
        """
        keys = codes << 32 | template
        postings = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        is_match = self.keys[postings] == keys
        hits = hits[is_match]
        codes = codes[is_match]
        max_counts = self.counts[postings[is_match]]
        # A bigram's overlap is capped at its count in the template. Hit `i` exceeds that cap in
        # any passage that also contains hit `excess_after[i]`.
        order = arrays.stable_argsort(codes)
        earlier = np.arange(len(order)) - max_counts[order]
        same_bigram = (earlier >= 0) & (
            codes[order[earlier.clip(min=0)]] == codes[order]
        )
        excess_after = np.full(len(hits), -1)
        excess_after[order[same_bigram]] = order[earlier[same_bigram]]

        first_words = sentence_bounds[
            np.searchsorted(sentence_bounds, hits, side="right") - 1
        ]
        last_words = (
            sentence_bounds[np.searchsorted(sentence_bounds, hits + 1, side="right")]
            - 1
        )
        starts = arrays.run_starts(first_words)
        ends = np.searchsorted(
            last_words, first_words[starts] + self.most[template], side="right"
        )
        is_candidate = ends - starts >= self.least[template]
        for start, end in zip(starts[is_candidate], ends[is_candidate]):
            overlap = np.cumsum(excess_after[start:end] < start)
            dice = (
                2
                * overlap
                / (last_words[start:end] - first_words[start] + self.sizes[template])
            )
            best = dice.argmax()
            if dice[best] >= self.threshold:
                yield _Passage(
                    -dice[best],
                    -overlap[best],
                    template,
                    first_words[start],
                    last_words[start + best],
                )
