"""Exact substring deduplication: remove passages that also occur in earlier documents.

Earlier text is split into *reference shards* of bounded size, and a word-level suffix automaton is
built for each shard. Streaming a document through it gives the matching statistics: at each word,
the length of the longest passage ending there that also occurs in an earlier document. Maximal
matches that reach the threshold are removed.

Matching every document against every shard would be quadratic in the corpus size, so a hash index
first selects the source spans to put in shards and routes each candidate span to its shard. The
automata compare the actual words, so hash collisions never cause false positives. At worst, a
64-bit hash collision causes one window to be missed.
"""

import math
import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from driftdock.functions.sql_text import quoted
from driftdock.llm.batches import (
    Batches,
    Columns,
    column,
    map_batches,
    temp_column_name,
    valid_text,
    with_derived_columns,
)
from driftdock.llm.suffix_automaton import SuffixAutomaton
from driftdock.llm.window_index import WindowIndex
from driftdock.llm.words import WORD_PATTERN, split_words
from driftdock.runtime.frames import broadcast_if_small
from driftdock.runtime.scratch import (
    checkpoint_with_metrics,
    shared_folder,
    short_lived_shuffles,
    stored,
    store_with_metrics,
)

# A shard gets one replica per this many times its own size in candidate words.
_LOAD_PER_COPY = 32

# Upper bound on a pickled automaton's size per word, excluding the words themselves.
_AUTOMATON_BYTES_PER_WORD = 96
_MAX_BROADCAST_SHARDS = 256

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCH_SCHEMA = "doc_id BIGINT, version BIGINT, start BIGINT, end BIGINT"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 2**16,
    broadcast_bytes: int = 64 * 2**20,
    index: WindowIndex = WindowIndex(),
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. Matching uses the original
    input, so the first occurrence of a passage is always kept. Every row is returned with its
    deduplicated text, ``n_words`` (before removal), ``n_removed`` and ``removed`` (spans as word
    offsets). These overwrite columns with the same names; other columns pass through.

    Null and empty texts have no words and are unchanged. Texts of any length are processed in
    full. Repeats within a document are kept. Rows that share an id are not matched against each
    other, so duplicate rows get the same result. Rows with a null id are neither deduplicated nor
    used as sources.

    Automata for the hottest shards are broadcast as long as their worst-case total size fits in
    ``broadcast_bytes``. The remaining shards are shuffled only to the tasks that need them.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = documents.sparkSession
    doc_id = column(id_column).cast("bigint")
    text = valid_text(text_column)
    texts = documents.select(doc_id.alias("doc_id"), text.alias("text")).filter(
        "doc_id IS NOT NULL"
    )

    with shared_folder(spark).temporary_child(
        "passages"
    ) as temp_dir, short_lived_shuffles(spark):
        shared_spans = stored(
            index.shared_stretches(texts, min_words), temp_dir / "stretches"
        )
        excerpts, metrics = store_with_metrics(
            _extract_excerpts(texts, _group_excerpt_ranges(shared_spans)),
            temp_dir / "excerpts",
            words="coalesce(sum(IF(is_source, n_words + 1, 0)), 0)",
        )
        n_shards = max(1, math.ceil(metrics["words"] / shard_words))
        excerpts = excerpts.withColumn("shard", pmod("section", lit(n_shards)))
        matches = _find_matches(
            excerpts, n_shards, min_words, shard_words * _LOAD_PER_COPY, broadcast_bytes
        )
        spans_agg = collect_list(struct("start", "end")).alias("spans")
        spans = stored(matches.groupBy("doc_id", "version").agg(spans_agg))

    temp_name = temp_column_name()
    removals = spans.select(struct("*").alias(temp_name))
    removal = col(temp_name)
    join_condition = (removal["doc_id"] == doc_id) & (
        removal["version"] == xxhash64(text)
    )
    joined = documents.join(removals, join_condition, "left")
    schema = f"{quoted(text_column)} STRING, n_words BIGINT, n_removed BIGINT, removed {_SPANS_TYPE}"
    return with_derived_columns(
        joined, [text, removal["spans"]], _remove_spans, schema
    ).drop(temp_name)


def _group_excerpt_ranges(shared_spans: DataFrame) -> DataFrame:
    """Collect the word ranges to extract per document, listing each source section only once."""
    section = "xxhash64(source_id, source_section) AS section"
    candidates = shared_spans.selectExpr(
        "doc_id", section, "false AS is_source", "start", "end"
    )
    sources = (
        shared_spans.groupBy("source_id", "source_section")
        .agg(F.min("source_start").alias("start"), F.max("source_end").alias("end"))
        .selectExpr("source_id AS doc_id", section, "true AS is_source", "start", "end")
    )
    ranges = collect_list(struct("section", "is_source", "start", "end"))
    return candidates.unionByName(sources).groupBy("doc_id").agg(ranges.alias("wanted"))


def _extract_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract the words in each range. ``version`` distinguishes texts that share an id."""
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return (
        texts.join(ranges, "doc_id")
        .select(
            "doc_id", xxhash64("text").alias("version"), words.alias("words"), "wanted"
        )
        .select("doc_id", "version", "words", inline("wanted"))
        .selectExpr(
            "* EXCEPT (words, end)",
            "end - start AS n_words",
            "CAST(array_join(slice(words, start + 1, end - start), ' ') AS BINARY) AS words",
        )
    )


class _Excerpt(NamedTuple):
    shard: int
    is_source: bool
    doc_id: int
    version: int
    start: int
    words: bytes


class _Shard:
    """A suffix automaton over source excerpts concatenated in document id order."""

    def __init__(self, sources: Iterable[_Excerpt]):
        self.ids, self.ends, words = [], [0], []
        for source in sources:
            # The None sentinel equals no word, so matches cannot cross excerpt boundaries.
            words += [*source.words.split(), None]
            self.ids.append(source.doc_id)
            self.ends.append(len(words))
        self.automaton = SuffixAutomaton(words)

    def matches(
        self, candidates: Iterable[_Excerpt], min_words: int
    ) -> Iterator[Columns]:
        """Yield batches of maximal matches with earlier documents, at least ``min_words`` long."""
        spans = (
            span
            for candidate in candidates
            for span in self._spans(candidate, min_words)
        )
        for rows in batched(spans, 2**16):
            yield list(zip(*rows))

    def _spans(
        self, candidate: _Excerpt, min_words: int
    ) -> Iterator[tuple[int, int, int, int]]:
        prefix_length = self.ends[bisect_left(self.ids, candidate.doc_id)]
        lengths = self.automaton.matching_statistics(
            candidate.words.split(), within=prefix_length
        )
        for end, (length, next_length) in enumerate(
            pairwise([*lengths, 0]), candidate.start + 1
        ):
            if next_length <= length and length >= min_words:
                yield candidate.doc_id, candidate.version, end - length, end


def _find_matches(
    excerpts: DataFrame,
    n_shards: int,
    min_words: int,
    load_per_copy: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Find matches of at least ``min_words``, broadcasting hot shards to minimise shuffling."""
    automaton_size_sql = (
        f"(n_words + 1) * {_AUTOMATON_BYTES_PER_WORD} + octet_length(words)"
    )
    shard_stats, metrics = checkpoint_with_metrics(
        excerpts.groupBy("shard").agg(
            expr("sum(IF(is_source, 0, n_words)) AS load"),
            expr(f"sum(IF(is_source, {automaton_size_sql}, 0)) AS size"),
        ),
        used="count(*)",
        busy=f"count_if(load > {load_per_copy})",
    )
    top_shards = shard_stats.orderBy(desc("load"), "shard").take(_MAX_BROADCAST_SHARDS)
    cumulative_bytes = accumulate(row.size for row in top_shards)
    broadcast_ids = [
        row.shard
        for row, total in zip(top_shards, cumulative_bytes)
        if total <= broadcast_bytes
    ]
    is_broadcast = col("shard").isin(broadcast_ids)
    matches = _match_by_broadcast(
        excerpts.filter(is_broadcast), max(1, len(broadcast_ids)), min_words
    )
    if len(broadcast_ids) == metrics["used"]:
        return matches
    replica_counts = shard_stats.select(
        "shard", ceil(col("load") / load_per_copy).alias("copies")
    )
    hot_shards = broadcast_if_small(
        replica_counts.filter("copies > 1"), 32 * metrics["busy"]
    )
    return matches.union(
        _match_by_shuffle(
            excerpts.filter(~is_broadcast), n_shards, hot_shards, min_words
        )
    )


def _match_by_broadcast(
    excerpts: DataFrame, n_shards: int, min_words: int
) -> DataFrame:
    """Build automata on the executors and broadcast them to match candidates without a shuffle."""
    sources = _sort_by_shard(
        excerpts.filter("is_source").repartition(n_shards, "shard")
    )
    pickled_shards = map_batches(
        sources, _build_shards, "shard BIGINT, automaton BINARY"
    ).collect()
    automata = excerpts.sparkSession.sparkContext.broadcast(dict(pickled_shards))
    candidates = _sort_by_shard(excerpts.filter("NOT is_source"))
    return map_batches(
        candidates, partial(_probe_broadcast_shards, automata, min_words), _MATCH_SCHEMA
    )


def _match_by_shuffle(
    excerpts: DataFrame, n_shards: int, hot_shards: DataFrame, min_words: int
) -> DataFrame:
    """Co-partition sources and candidates by shard and match them, salting ``hot_shards``."""
    salt_sql = """explode(CASE
        WHEN copies IS NULL THEN array(0L)
        WHEN is_source THEN sequence(0L, copies - 1)
        ELSE array(pmod(xxhash64(doc_id, start), copies))
    END)"""
    n_partitions = min(
        n_shards, 8 * excerpts.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = (
        excerpts.join(hot_shards, "shard", "left")
        .withColumn("copy", expr(salt_sql))
        .withColumn("shard", col("copy") * n_shards + col("shard"))
        .repartition(n_partitions, "shard")
    )
    return map_batches(
        _sort_by_shard(partitioned), partial(_build_and_match, min_words), _MATCH_SCHEMA
    )


def _sort_by_shard(excerpts: DataFrame) -> DataFrame:
    ordered = excerpts.sortWithinPartitions("shard", desc("is_source"), "doc_id")
    return ordered.select(*_Excerpt._fields)


def _iter_shard_groups(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], Iterator[_Excerpt]]]:
    """Lazily group sorted excerpts into each shard's sources followed by its candidates."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return groupby(map(_Excerpt._make, rows), attrgetter("shard", "is_source"))


def _build_shards(batches: Batches) -> Iterator[Columns]:
    for (shard_id, _), sources in _iter_shard_groups(batches):
        yield [shard_id], [pickle.dumps(_Shard(sources))]


def _probe_broadcast_shards(
    automata: Broadcast, min_words: int, batches: Batches
) -> Iterator[Columns]:
    for (shard_id, _), candidates in _iter_shard_groups(batches):
        yield from pickle.loads(automata.value[shard_id]).matches(candidates, min_words)


def _build_and_match(min_words: int, batches: Batches) -> Iterator[Columns]:
    shard = _Shard([])
    for (_, is_source), excerpts in _iter_shard_groups(batches):
        if is_source:
            shard = _Shard(excerpts)
        else:
            yield from shard.matches(excerpts, min_words)


def _remove_spans(texts: pa.Array, matches: pa.Array) -> Columns:
    removed = [_merge_spans(spans or []) for spans in matches.to_pylist()]
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    kept_texts = [
        _remove_word_spans(text, spans) if spans else text
        for text, spans in zip(raw_texts, removed)
    ]
    n_removed = [sum(end - start for start, end in spans) for spans in removed]
    return kept_texts, split_words(texts).counts, n_removed, removed


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each word span and its trailing whitespace (also leading, if it ends the text)."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    kept_text = b"".join(text[start:end] for start, end in batched(boundaries, 2))
    return kept_text.rstrip() if boundaries[-2] == len(text) else kept_text
