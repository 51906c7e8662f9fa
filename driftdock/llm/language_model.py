"""Score texts with a neural language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. A corpus has too many distinct
words for a network's output layer, so the model is factored by class:

    P(word | history) = P(unit | preceding units) * P(word | unit)

A *unit* is an output class: each of the most frequent words has its own, and all other words are
grouped by suffix. A log-bilinear network gives the first factor. The second comes from exact word
counts, which stay in a DataFrame: frequent words are broadcast, and the long tail is joined. That
join is salted against skew, because a word that is rare in training can be in every scored text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    right,
    xxhash64,
    zeroifnull,
)

from driftdock.llm.batches import (
    Batches,
    Columns,
    split_batches,
    column,
    map_batches,
    text_or_empty,
    with_derived_columns,
)
from driftdock.llm.log_bilinear import LogBilinear
from driftdock.llm.words import (
    counts_to_offsets,
    dictionary_encode,
    split_words,
    segment_sums,
)
from driftdock.runtime.scratch import short_lived_shuffles, stored, store_with_metrics
from driftdock.runtime.skew import skew_join_lookup

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""

# Only words up to this length are collected to the driver, which bounds bytes as well as rows.
_IS_SHORT_WORD = "octet_length(word) <= 64"

_SUFFIX_LENGTH = 2

# Inverse variance of the Gaussian prior on the weights. Only significant for a small corpus.
_PRIOR_PRECISION = 25

# Updates are summed in fixed point (multiples of 2^-40), so the sum is independent of task order.
_FIXED_POINT = 2**40

_PARTIAL_SCORE_SCHEMA = "n_tokens BIGINT, n_known BIGINT, evidence DOUBLE, unit_score DOUBLE, rare ARRAY<STRING>"


@dataclass(frozen=True)
class ModelSettings:
    """Architecture and training hyperparameters.

    In each of ``syncs`` rounds, every task trains a replica of the network on its partition and
    the replicas are averaged. A corpus of more than ``tokens_per_sync`` tokens is sharded across
    the rounds and a smaller one is reread in each, so every token is trained on at least once.
    """

    word_units: int = 256
    ending_units: int = 254
    context: int = 2
    dimensions: int = 32
    smoothing: float = 0.1
    noise_samples: int = 24
    batch_tokens: int = 2048
    learning_rate: float = 0.02
    syncs: int = 4
    tokens_per_sync: int = 2**20
    broadcast_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class OutputVocabulary:
    """The network's output classes: single ``words``, suffixes (``endings``) and a catch-all.

    A unit's mass is the sum of its words' smoothed counts. Grouped units also reserve mass for
    an out-of-vocabulary word.
    """

    words: list[str]
    endings: list[str]
    masses: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH)
        word_ids = pc.index_in(words, pa.array(self.words, words.type))
        suffix_ids = pc.index_in(suffixes, pa.array(self.endings, words.type))
        fallback_ids = pc.add(suffix_ids.fill_null(len(self.endings)), len(self.words))
        return (
            pc.coalesce(word_ids, fallback_ids)
            .to_numpy()
            .astype(np.min_scalar_type(len(self.masses)))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has one ``(word, count)`` row per distinct training token."""

    settings: ModelSettings
    counts: DataFrame
    counts_bytes: int
    tokens: int
    distinct: int
    units: OutputVocabulary
    network: LogBilinear

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        settings: ModelSettings = ModelSettings(),
    ) -> LanguageModel:
        """Train on every token of every row, including duplicates. Null text is treated as empty.

        Empty input gives a model with no known words, where the end token has probability 0.5.
        """
        texts = documents.select(text_or_empty(text_column).alias("text"))
        partial_counts = map_batches(texts, _count_words, "word STRING, count BIGINT")
        with short_lived_shuffles(documents.sparkSession):
            counts, metrics = store_with_metrics(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
                tokens="coalesce(sum(count), 0)",
                distinct="count(*)",
                size="coalesce(sum(octet_length(word) + 40), 0)",
            )
        tokens = metrics["tokens"]
        vocab_size = metrics["distinct"]
        units = _build_output_vocabulary(counts, tokens, vocab_size, settings)
        network = _fit(texts, tokens, units, settings)
        return cls(
            settings, counts, metrics["size"], tokens, vocab_size, units, network
        )

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one ``(doc_id, n_tokens, n_known, base_score, score)`` row per input row.

        ``score`` is the model's log10 probability of the full text, without truncation.
        ``base_score`` is the same for a smoothed unigram baseline, and ``n_known`` counts the
        tokens seen in training. A null or empty text is just the end token. Each row is scored
        independently, even if its id is null or duplicated. Other columns are ignored.
        """
        texts = documents.select(
            column(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
        )
        frequent = documents.sparkSession.sparkContext.broadcast(self._frequent_words())
        smoothing = self.settings.smoothing
        score_batch = partial(
            _compute_partial_scores, self.units, self.network, frequent, smoothing
        )
        # Materialise the result so that the row ids stay stable across task retries.
        partial_scores = stored(
            with_derived_columns(
                texts, [col("text")], score_batch, _PARTIAL_SCORE_SCHEMA
            )
            .drop("text")
            .withColumn("row", monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", explode("rare").alias("word"))
        rare_word_scores = (
            skew_join_lookup(rare_words, self.counts, "word", self.counts_bytes)
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("count") / smoothing)).alias("rare_evidence"),
            )
        )
        # In both models, a word is (1 + count / smoothing) times as likely as an unseen word.
        evidence = col("evidence") + zeroifnull("rare_evidence")
        oov_log_prob = math.log10(
            smoothing / (self.tokens + smoothing * (self.distinct + 1))
        )
        return partial_scores.join(rare_word_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            (evidence + col("n_tokens") * oov_log_prob).alias("base_score"),
            (evidence + col("unit_score")).alias("score"),
        )

    def _frequent_words(self) -> pa.Table:
        """Collect the counts of the most frequent short words for broadcasting.

        The minimum count is the lowest power of two that selects at most ``broadcast_words`` words.
        """
        short_words = self.counts.filter(_IS_SHORT_WORD).withColumn(
            "octave", floor(log2("count"))
        )
        histogram = sorted(
            short_words.groupBy("octave").count().collect(), reverse=True
        )
        running_totals = accumulate(size for _, size in histogram)
        limit = self.settings.broadcast_words
        buckets = [
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total <= limit
        ]
        return (
            short_words.filter(col("octave") >= min(buckets, default=64))
            .drop("octave")
            .toArrow()
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the offsets of the texts."""
    words = split_words(pc.ascii_lower(texts))
    vocab, codes = dictionary_encode(words.values)
    return (
        pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)]),
        np.insert(codes, words.bounds[1:], len(vocab)),
        counts_to_offsets(words.counts + 1),
    )


def _count_words(batches: Batches) -> Iterator[Columns]:
    for block in split_batches(batches):
        vocab, codes, _ = _tokenize(block["text"])
        yield vocab, np.bincount(codes)


def _build_output_vocabulary(
    counts: DataFrame, tokens: int, vocab_size: int, settings: ModelSettings
) -> OutputVocabulary:
    ranked_words = counts.filter(_IS_SHORT_WORD).orderBy(
        col("word") != _END_TOKEN, desc("count"), "word"
    )
    top_words = {_END_TOKEN: 0} | dict(ranked_words.take(settings.word_units + 1))
    top_suffixes = (
        counts.filter(~col("word").isin(list(top_words)))
        .groupBy(right("word", lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(F.sum("count").alias("tokens"), count("*").alias("members"))
        .orderBy(desc("tokens"), "ending")
        .take(settings.ending_units)
    )
    token_counts = [*top_words.values(), *(row.tokens for row in top_suffixes)]
    unit_sizes = [1] * len(top_words) + [row.members for row in top_suffixes]
    masses = np.array([*token_counts, tokens - sum(token_counts)], float)
    masses += settings.smoothing * np.array(
        [*unit_sizes, max(0, vocab_size - sum(unit_sizes))]
    )
    masses[len(top_words) :] += settings.smoothing
    return OutputVocabulary(
        list(top_words), [row.ending for row in top_suffixes], masses
    )


def _fit(
    texts: DataFrame, tokens: int, units: OutputVocabulary, settings: ModelSettings
) -> LogBilinear:
    noise = units.masses / units.masses.sum()
    network = LogBilinear.untrained(
        noise, settings.context, settings.dimensions, settings.seed
    )
    n_shards = min(settings.syncs, math.ceil(tokens / settings.tokens_per_sync))
    for sync in range(settings.syncs if tokens else 0):
        shard = texts.filter(pmod(xxhash64("text"), lit(n_shards)) == sync % n_shards)
        train = partial(_train_replica, network, units, settings, tokens, sync)
        updates = map_batches(shard, train, "position INT, amount BIGINT")
        summed_updates = (
            updates.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
        )
        totals = summed_updates.sort_by("position")["amount"].to_numpy()
        if len(totals) and totals[-1]:
            mean_delta = (totals[:-1] / totals[-1]).astype(np.float32)
            network = replace(network, weights=network.weights + mean_delta)
    return network


def _train_replica(
    network: LogBilinear,
    units: OutputVocabulary,
    settings: ModelSettings,
    tokens: int,
    sync: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Train a replica on one partition and yield its weight deltas for weighted averaging.

    The deltas are scaled by the partition's fraction of all tokens, which is appended last.
    """
    rng = np.random.default_rng([settings.seed, sync, TaskContext.get().partitionId()])
    noise_cdf = np.cumsum(network.noise)[:-1]

    def iter_minibatches() -> Iterator[tuple[np.ndarray, ...]]:
        for block in split_batches(batches):
            vocab, codes, offsets = _tokenize(block["text"])
            targets = units.of(vocab)[codes]
            contexts = network.contexts(targets, offsets)
            # Strided sampling spreads each minibatch across the block's texts.
            stride = math.ceil(len(targets) / settings.batch_tokens)
            for start in rng.permutation(stride):
                noise_samples = np.searchsorted(
                    noise_cdf, rng.random(settings.noise_samples)
                )
                yield contexts[start::stride].copy(), targets[
                    start::stride
                ].copy(), noise_samples

    learning_rate = settings.learning_rate / (sync + 1)
    replica, tokens_seen = network.trained(
        iter_minibatches(), learning_rate, decay=_PRIOR_PRECISION / tokens
    )
    if tokens_seen:
        update = np.append(replica.weights - network.weights, 1.0) * (
            tokens_seen / tokens
        )
        yield np.arange(len(update)), np.rint(update * _FIXED_POINT).astype(np.int64)


def _compute_partial_scores(
    units: OutputVocabulary,
    network: LogBilinear,
    frequent: Broadcast,
    smoothing: float,
    texts: pa.Array,
) -> Columns:
    """Score texts using only the broadcast counts, and list each text's rare words for the join."""
    vocab, codes, offsets = _tokenize(texts)
    targets = units.of(vocab)[codes]
    oov_log_probs = network.log_probabilities(
        network.contexts(targets, offsets), targets
    )
    oov_log_probs += np.log(smoothing / units.masses)[targets]

    lookup = frequent.value
    counts = (
        lookup["count"].take(pc.index_in(vocab, lookup["word"])).fill_null(0).to_numpy()
    )
    is_rare = (counts == 0)[codes]
    n_tokens = np.diff(offsets)
    n_rare = segment_sums(is_rare, offsets)
    return (
        n_tokens,
        n_tokens - n_rare,
        segment_sums(np.log10(1 + counts / smoothing)[codes], offsets, float),
        segment_sums(oov_log_probs, offsets, float) / math.log(10),
        pa.ListArray.from_arrays(counts_to_offsets(n_rare), vocab.take(codes[is_rare])),
    )
