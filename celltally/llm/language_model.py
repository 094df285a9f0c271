"""Score texts with an n-gram language model stored as sharded Elias-Fano tries.

The model uses interpolated absolute discounting, with add-one smoothed unigrams as the base case:

    p(w | h) = (max(c(h w) - D, 0) + r(h) * p(w | h without its first word)) / (c(h) + S)

where `r(h)` is the mass reserved by the discount `D` and the strength `S`. An n-gram seen at most
`D` times has a discounted count of zero, so it is pruned.

For counting, n-grams are partitioned by their first two words, which co-locates each context with
its successors. For storage, they are sharded by their last two words, which co-locates each n-gram
with the suffixes it backs off to.

In backoff form, a text's log probability is a sum over the stored n-grams that occur in it. Scoring
therefore shuffles a text's n-grams to the shards, which return only partial sums. No task needs
more than one shard at a time, and a heavily queried shard is memory-mapped by several tasks.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.frames import sum_by_keys
from celltally.functions.sizes import repartition_if_small
from celltally.llm.ngram_trie import NO_WORD, Trie
from celltally.llm.support import arrays, parcels, tasks
from celltally.llm.support.words import Words
from celltally.sources import files

# Quantisation steps per power of ten. This keeps each probability within 0.5% of its true value.
STEPS_PER_DECADE = 256
# Maximum number of most frequent words to broadcast. They get small ids, which makes n-grams cheap
# to shuffle; all other words are identified by their hash. This setting does not affect scores.
COMMON_WORDS = 1 << 20
TOKENS_PER_SHARD = 1_000_000
# Bytes of input text per aggregation partition. Its token count bounds the number of partial sums.
_TEXT_BYTES_PER_PARTITION = 8 * 1024**2

# A token's key is its hash with this flag bit set. The bit alone is the end-of-text token.
_HASHED = _END = 1 << 62
# Per-n-gram statistics used for smoothing: its count, the total count of its stored successors,
# and the number of distinct stored successors. An entry holds an n-gram's words in reverse order,
# its own statistics and those of its context.
_WORD_STATS = ("count", "followed", "followers")
_TOTALS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, cost long"
)


class _CommonWords(NamedTuple):
    """The most frequent words. `keys` is sorted, and `figures[:, id]` holds a word's statistics."""

    keys: np.ndarray
    ids: np.ndarray
    figures: np.ndarray

    @classmethod
    def broadcast(cls, words: DataFrame, stats: Sequence[str]) -> Broadcast:
        table = words.select("key", *stats).toArrow().sort_by("key")
        keys, *stats = (column.to_numpy() for column in table.columns)
        by_count = np.argsort(-stats[0], kind="stable")
        stats = np.insert(np.stack(stats)[:, by_count], NO_WORD, 0, axis=1)
        common = cls(keys, arrays.stable_argsort(by_count) + 1, stats)
        return words.sparkSession.sparkContext.broadcast(common)

    def ids_of(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to ids: the frequency rank for common words, otherwise the key itself."""
        if not len(self.keys):
            return keys
        order = arrays.stable_argsort(keys >> 30)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.searchsorted(self.keys, keys[order]).clip(
            max=len(self.keys) - 1
        )
        return np.where(self.keys[indices] == keys, self.ids[indices], keys)

    def figures_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the statistics for each id, with zeros for uncommon words."""
        return self.figures[:, np.where(ids < _HASHED, ids, NO_WORD)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model in `folder`. Tokens are ASCII-lowercased words plus an end-of-text token."""

    folder: str
    order: int
    discount: float
    strength: float
    shards: int
    train_tokens: int
    distinct_tokens: int
    # Words with a count above this threshold are treated as common.
    common_above: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = files.read_text(spark, f"{folder}/model.json")
        if metadata is None:
            raise ValueError(f"there is no finished model in {folder}")
        return cls(
            **json.loads(metadata) | {"folder": files.qualify_path(spark, folder)}
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per `doc_id`, with the log10 probability of its full text as `score`.

        `base_score` is the unquantised log10 probability under add-one unigrams. `n_tokens` counts
        the text's tokens and `n_known` those seen in training. A null or empty text has only the
        end-of-text token. Rows that share an id are aggregated into one document, and rows with a
        null id are dropped.
        """
        texts = tasks.select_texts_with_ids(repartition_if_small(documents))
        common = self._common_words(documents.sparkSession)
        num_partitions = (
            1 + tasks.estimate_text_bytes(texts) // _TEXT_BYTES_PER_PARTITION
        )
        lookups = tasks.map_texts(
            texts, partial(self._ask, common, num_partitions), parcels.SCHEMA
        )
        lookups = lookups.hint("rebalance", "to").sortWithinPartitions("to")
        sums = tasks.map_batches(
            lookups, partial(self._answer, num_partitions), parcels.SCHEMA
        )

        n_tokens = F.col("n_tokens")
        unknown_cost = (n_tokens - F.col("n_known")) * int(_quantise(self._add_one(0)))
        return tasks.map_groups(sums, "to", _merge_partial_sums, _TOTALS_SCHEMA).select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("log_counts") + n_tokens * math.log10(self._add_one(0))).alias(
                "base_score"
            ),
            (-(F.col("cost") + unknown_cost) / STEPS_PER_DECADE).alias("score"),
        )

    def _ask(
        self, common: Broadcast, num_partitions: int, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Pack lookup requests for the n-gram ending at each token and for each uncommon unigram.

        Common unigrams are pre-aggregated locally. Their partial sums go through the same shuffle,
        with destinations offset by the shard count.
        """
        codes, keys, lengths = _tokenize(batch)
        ids = common.value.ids_of(keys)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)
        stats = common.value.figures_of(ids)
        costs = _quantise(self._add_one(stats[0])) + _quantise(self._weight(stats))
        costs[ids >= _HASHED] = 0
        sums = _pack_partial_sums(
            doc_ids, 1, stats[0][codes], costs[codes], num_partitions
        )
        sums["to"] += self.shards

        ngrams = _build_ngrams(np.roll(ids[codes][::-1], 1), lengths[::-1], self.order)[
            :, ::-1
        ]
        is_uncommon = ngrams[0] >= _HASHED
        unigrams = ngrams[:, is_uncommon]
        unigrams[1:] = NO_WORD
        ngrams = np.hstack([ngrams, unigrams])
        doc_ids = np.append(doc_ids, doc_ids[is_uncommon])
        lookups = parcels.pack(
            _assign_shards(ngrams[:2], self.shards), [doc_ids, *ngrams]
        )
        return pa.concat_batches([pa.record_batch(lookups), pa.record_batch(sums)])

    def _answer(self, num_partitions: int, batches) -> Iterator[pa.RecordBatch]:
        for batch in tasks.split_batches(batches, "payload"):
            shards = batch["to"].to_numpy()
            sums_start = np.searchsorted(shards, self.shards)
            for start, end in pairwise(
                [*arrays.run_starts(shards[:sums_start]), sums_start]
            ):
                records, _ = parcels.unpack(batch[start:end], 1 + self.order)
                costs, counts = Trie.open(self._shard_uri(shards[start])).look_up(
                    records[1:]
                )
                yield pa.record_batch(
                    _pack_partial_sums(records[0], 0, counts, costs, num_partitions)
                )
            yield batch[sums_start:].set_column(
                0, "to", pa.array(shards[sums_start:] - self.shards)
            )

    def _add_one(self, counts):
        return (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)

    def _weight(self, context_stats: np.ndarray) -> np.ndarray:
        """Compute each context's backoff weight from its `_WORD_STATS`."""
        count, followed, followers = context_stats
        return 1 - (followed - self.discount * followers) / (
            count.clip(min=1) + self.strength
        )

    def _common_words(self, spark: SparkSession) -> Broadcast:
        words = spark.read.parquet(f"{self.folder}/words")
        return _CommonWords.broadcast(
            words.filter(F.col("count") > self.common_above), _WORD_STATS
        )

    def _shard_uri(self, shard: int) -> str:
        return quote(f"{self.folder}/tries/{shard}.arrow", safe="/:@")


def train(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 1.0,
    strength: float = 5.0,
    common_words: int = COMMON_WORDS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Count the n-grams in all texts and write the model to a new folder shared by the executors.

    Every row is used regardless of its id, and a null text is treated as empty. A model trained on
    no rows has an empty vocabulary and assigns probability 1 to every text.
    """
    if order < 2 or discount <= 0 or strength < 0:
        raise ValueError(
            "order must be at least 2, discount positive and strength not negative"
        )
    spark = documents.sparkSession
    texts = tasks.select_texts(repartition_if_small(documents))
    with tasks.workspace(spark) as work_dir:
        partial_counts = tasks.map_texts(texts, _count_words, "key long, count long")
        words = tasks.materialize(
            sum_by_keys(["key"], partial_counts), f"{work_dir}/words"
        )
        # Safe to collect: N tokens yield at most sqrt(2N) distinct counts.
        histogram = sorted(
            words.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        counts, num_words = np.array(histogram, np.int64).reshape(-1, 2).T
        tokens = int(counts @ num_words)
        rare_counts = counts[np.cumsum(num_words) > common_words]
        training = _TrainingState(
            files.qualify_path(spark, folder),
            order,
            discount,
            strength,
            shards=tasks.choose_partition_count(spark, tokens, tokens_per_shard),
            train_tokens=tokens,
            distinct_tokens=int(num_words.sum()),
            common_above=int(rare_counts.max(initial=0)),
        )
        training.run(texts, words, work_dir)
    files.create_text_file_atomically(
        spark, f"{folder}/model.json", json.dumps(asdict(training))
    )
    return LanguageModel.load(spark, folder)


class _TrainingState(LanguageModel):
    """A partially trained model: word counts are known, but no model files are written yet."""

    def run(self, texts: DataFrame, words: DataFrame, work_dir: str) -> None:
        spark = texts.sparkSession
        common = _CommonWords.broadcast(
            words.filter(F.col("count") > self.common_above), ["count"]
        )
        partial_counts = tasks.map_texts(
            texts, partial(self._send_grams, common), parcels.SCHEMA
        )
        entries = tasks.map_groups(
            partial_counts, "to", self._count_grams, parcels.SCHEMA
        )
        entries = tasks.materialize(entries, f"{work_dir}/entries")

        words = tasks.map_batches(
            words, partial(_add_ids, common), "key long, count long, id long"
        )
        successor_stats = tasks.map_batches(
            entries, self._followers, "id long, followed long, followers long"
        )
        words = tasks.materialize(
            sum_by_keys(["id"], words, successor_stats), f"{self.folder}/words"
        )
        common.destroy()

        uncommon = words.filter(F.col("id") >= _HASHED)
        replicas = uncommon.join(
            tasks.map_batches(entries, self._borrowed, "id long, to long"), "id"
        )
        unigrams = uncommon.unionByName(replicas, allowMissingColumns=True)
        entries = entries.union(
            tasks.map_batches(unigrams, self._send_words, parcels.SCHEMA)
        )

        # Build empty shards too, so that a missing file always indicates a corrupt model.
        files.make_folder(spark, f"{self.folder}/tries")
        shards = spark.range(self.shards).groupBy("id").cogroup(entries.groupBy("to"))
        common = self._common_words(spark)
        shard_sizes = shards.applyInArrow(
            lambda shard, mail: self._build_shard(common, shard, mail),
            "id long, entries long",
        )
        tasks.materialize(shard_sizes, f"{self.folder}/shards")
        common.destroy()

    def _send_grams(self, common: Broadcast, batch: pa.RecordBatch) -> dict:
        """Count the distinct n-grams in the batch and pack them for the shuffle."""
        codes, keys, lengths = _tokenize(batch)
        ngrams = _build_ngrams(common.value.ids_of(keys)[codes], lengths, self.order)
        codes, representatives = arrays.dense_rank(_hash_columns(ngrams))
        counts = arrays.sum_by_code(representatives, np.bincount(codes), len(codes))
        distinct = np.flatnonzero(counts)
        distinct = distinct[
            arrays.stable_argsort(ngrams[0, distinct].clip(max=2**32 - 1))
        ]
        ngrams = ngrams.take(distinct, axis=1)
        return parcels.pack(
            _assign_shards(ngrams[:2], self.shards), [*ngrams, counts[distinct]]
        )

    def _count_grams(self, mail: pa.Table) -> dict:
        """Build entries for a partition's n-grams (n >= 2) whose count exceeds the discount.

        A bigram's context has successors in all partitions, so its statistics are corrected later.
        """
        records = parcels.unpack(mail, self.order + 1)[0].view(np.int64)
        ngrams, counts = records[:-1], records[-1]
        levels = []
        contexts = np.zeros(len(counts), np.int64)
        stats = np.zeros((len(_WORD_STATS), 1), np.int64)
        for length in range(2, self.order + 1):
            codes, representatives = arrays.dense_rank(_hash_columns(ngrams[:length]))
            totals = arrays.sum_by_code(codes, counts, len(representatives))
            is_stored = (totals > self.discount) & (
                ngrams[length - 1, representatives] != NO_WORD
            )
            representatives = representatives[is_stored]
            totals = totals[is_stored]
            stats[1] = arrays.sum_by_code(
                contexts[representatives], totals, stats.shape[1]
            )
            stats[2] = np.bincount(contexts[representatives], minlength=stats.shape[1])

            level = np.zeros(
                (self.order + 2 * len(_WORD_STATS), len(representatives)), np.int64
            )
            words, ngram_stats, context_stats = self._fields(level)
            words[:length], ngram_stats[0] = (
                ngrams[length - 1 :: -1, representatives],
                totals,
            )
            context_stats[:], stats = stats[:, contexts[representatives]], ngram_stats
            levels.append(level)
            # An n-gram can only be frequent enough to store if its prefix is stored.
            extendable = np.flatnonzero(is_stored[codes])
            ngrams = ngrams.take(extendable, axis=1)
            counts = counts[extendable]
            contexts = (np.cumsum(is_stored) - 1)[codes[extendable]]
        entries = np.hstack(levels)
        entries = entries.take(
            arrays.stable_argsort(entries[0].clip(max=2**32 - 1)), axis=1
        )
        return parcels.pack(_assign_shards(entries[:2], self.shards), entries)

    def _followers(self, batches) -> Iterator[pa.RecordBatch]:
        for _, first, counts in self._bigrams(batches):
            codes, ids = arrays.factorize(first)
            followed = arrays.sum_by_code(codes, counts, len(ids))
            followers = np.bincount(codes)
            yield pa.record_batch(
                {"id": ids, "followed": followed, "followers": followers}
            )

    def _borrowed(self, batches) -> Iterator[pa.RecordBatch]:
        """Yield the uncommon words whose statistics each shard needs for its bigrams."""
        for last, first, _ in self._bigrams(batches):
            ids = np.append(last, first)
            shards = np.tile(_assign_shards([last, first], self.shards), 2)
            pairs = np.stack([ids, shards.view(np.int64)])[:, ids >= _HASHED]
            ids, shards = pairs[:, arrays.dense_rank(_hash_columns(pairs))[1]]
            yield pa.record_batch({"id": ids, "to": shards})

    def _send_words(self, batches) -> Iterator[pa.RecordBatch]:
        """Pack unigram entries, routed to the shard in `to`, or by hash if `to` is null."""
        for batch in tasks.coalesce_batches(batches, TOKENS_PER_SHARD // 4):
            entries = np.zeros(
                (self.order + 2 * len(_WORD_STATS), len(batch)), np.int64
            )
            words, stats, _ = self._fields(entries)
            words[0], stats[:] = batch["id"].to_numpy(), [
                batch[name].to_numpy() for name in _WORD_STATS
            ]
            shards = pc.coalesce(
                batch["to"], _assign_shards(words[:2], self.shards).view(np.int64)
            )
            yield pa.record_batch(parcels.pack(shards.to_numpy(), entries))

    def _build_shard(
        self, common: Broadcast, shard: pa.Table, mail: pa.Table
    ) -> pa.Table:
        ngrams, ngram_stats, context_stats = self._unpack(mail)
        lengths = (ngrams != NO_WORD).sum(axis=0)
        unigrams = np.flatnonzero(lengths == 1)
        bigrams = np.flatnonzero(lengths == 2)

        def get_word_stats(ids: np.ndarray) -> np.ndarray:
            stats = common.value.figures_of(ids)
            indices = arrays.index_in(ngrams[0, unigrams], ids)
            stats[:, indices >= 0] = ngram_stats[:, unigrams[indices[indices >= 0]]]
            return stats

        context_stats[:, bigrams] = get_word_stats(ngrams[1, bigrams])
        weights, suffix_probs, probs = self._weight(context_stats), *np.ones(
            (2, len(lengths))
        )
        probs[unigrams] = self._add_one(ngram_stats[0, unigrams])
        suffix_probs[bigrams] = self._add_one(get_word_stats(ngrams[0, bigrams])[0])
        for length in range(2, self.order + 1):
            rows, longer = np.flatnonzero(lengths == length), np.flatnonzero(
                lengths == length + 1
            )
            discounted = (ngram_stats[0, rows] - self.discount) / (
                context_stats[0, rows] + self.strength
            )
            probs[rows] = discounted + weights[rows] * suffix_probs[rows]
            hashes, suffix_hashes = (
                _hash_columns(ngrams[:length, idx]) for idx in (rows, longer)
            )
            suffix_probs[longer] = probs[rows[arrays.index_in(hashes, suffix_hashes)]]

        fallback_costs = _quantise(weights) + _quantise(suffix_probs)
        costs = (_quantise(probs), _quantise(self._weight(ngram_stats)), fallback_costs)
        Trie.build(ngrams, ngram_stats[0], *costs).save(
            self._shard_uri(shard["id"][0].as_py())
        )
        return pa.table({"id": shard["id"], "entries": [len(lengths)]})

    def _fields(self, entries: np.ndarray) -> list[np.ndarray]:
        """Split entries into views of their words, n-gram statistics and context statistics."""
        return np.split(entries, [self.order, self.order + len(_WORD_STATS)])

    def _unpack(self, mail: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        return self._fields(
            parcels.unpack(mail, self.order + 2 * len(_WORD_STATS))[0].view(np.int64)
        )

    def _bigrams(self, batches) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the last words, first words and counts of the bigrams in the packed entries."""
        for batch in tasks.split_batches(batches, "payload"):
            words, stats, _ = self._unpack(batch)
            rows = np.flatnonzero((words != NO_WORD).sum(axis=0) == 2)
            yield words[0, rows], words[1, rows], stats[0, rows]


def _quantise(probabilities):
    return np.rint(-np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded tokens, the key for each code, and each text's token count.

    The end-of-text token is placed before a text's words, so it is also the first word's context.
    """
    words = Words(pc.ascii_lower(batch["text"]))
    keys = np.insert(
        (words.hashes >> 2).view(np.int64) | _HASHED, words.bounds[:-1], _END
    )
    return *arrays.factorize(keys), words.counts + 1


def _build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Build a column of `order` ids starting at each token, truncated at the end of its text."""
    ngrams = np.empty((order, len(ids)), np.int64)
    ngrams[0] = ids
    for position in range(1, order):
        ngrams[position] = np.roll(ngrams[position - 1], -1)
        if position > 1:
            ngrams[position, np.cumsum(lengths) - 1] = NO_WORD
    return ngrams


def _hash_columns(rows: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda hashes, row: arrays.mix64(hashes + row.view(np.uint64)),
        rows,
        np.uint64(0),
    )


def _assign_shards(rows: Sequence[np.ndarray], num_shards: int) -> np.ndarray:
    return (_hash_columns(rows) >> 32) * np.uint64(num_shards) >> 32


def _count_words(batch: pa.RecordBatch) -> dict:
    codes, keys, _ = _tokenize(batch)
    return {"key": keys, "count": np.bincount(codes)}


def _add_ids(common: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "id", pa.array(common.value.ids_of(batch["key"].to_numpy()))
        )


def _pack_partial_sums(
    doc_ids: np.ndarray,
    tokens_per_record: int,
    counts: np.ndarray,
    costs: np.ndarray,
    num_partitions: int,
) -> dict:
    """Sum consecutive records with the same `doc_id` and pack the sums, partitioned by `doc_id`.

    The packed format holds only unsigned integers, so costs are split into positive and negative
    parts, and doubles are stored as their raw bits.
    """
    starts = arrays.run_starts(doc_ids)
    log_counts = np.log10(counts + 1, where=counts > 0, out=np.zeros(len(counts)))
    run_costs = np.add.reduceat(costs, starts)
    sums = [
        doc_ids[starts],
        np.diff(starts, append=len(doc_ids)) * tokens_per_record,
        np.add.reduceat(counts > 0, starts, dtype=np.int64),
        np.add.reduceat(log_counts, starts).view(np.uint64),
        run_costs.clip(min=0),
        -run_costs.clip(max=0),
    ]
    return parcels.pack(_assign_shards(sums[:1], num_partitions), sums)


def _merge_partial_sums(mail: pa.Table) -> dict:
    doc_ids, n_tokens, n_known, log_counts, pos_costs, neg_costs = parcels.unpack(
        mail, 6
    )[0].view(np.int64)
    codes, doc_ids = arrays.factorize(doc_ids)
    partials = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "log_counts": log_counts.view(np.float64),
        "cost": pos_costs - neg_costs,
    }
    totals = {
        name: arrays.sum_by_code(codes, sums, len(doc_ids))
        for name, sums in partials.items()
    }
    return {"doc_id": doc_ids, **totals}
