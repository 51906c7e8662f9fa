"""Hash index that maps each word window (n-gram) to a candidate earlier source document.

A corpus has as many windows as words, too many to shuffle as rows. They are shuffled as payloads:
compressed integer tables that cost about ten bytes per window. For each hash, a task forwards only
the windows of its earliest document and links the others to them. This map-side combine limits
skew: a very common passage reaches its reducer once per upstream task, not once per document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from driftdock.llm.batches import (
    BLOCK_BYTES,
    Batches,
    Columns,
    split_batches,
    map_batches,
    map_groups,
)
from driftdock.llm.words import (
    dictionary_encode,
    hash_texts,
    concat_ranges,
    split_words,
)

_SHUFFLE_PAYLOAD_SCHEMA = "address BIGINT, holds_links BOOLEAN, parcel BINARY"
_LINK_SCHEMA = "doc_id BIGINT, start BIGINT, source_id BIGINT, source_start BIGINT"

# Tables have one int64 row per field. Windows: hash, doc_id, start. Links: see _LINK_SCHEMA.
_WINDOW_FIELDS, _LINK_FIELDS = 3, 4

# Documents are split into sections of this many words, to spread a huge one over many tasks.
_SECTION_WORDS = 512

# An odd multiplier that mixes bits well: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowIndex:
    """Partitions windows by hash into buckets that each cover ``bucket_bytes`` of text.

    A task writes at most ``fan_out`` payloads per block, so that payloads do not shrink to single
    windows. With more buckets than that, windows are shuffled in several hops.
    """

    bucket_bytes: int = BLOCK_BYTES
    fan_out: int = 8192

    def shared_stretches(self, documents: DataFrame, length: int) -> DataFrame:
        """Return candidate pairs of duplicate spans, as word offsets.

        If a window of ``length`` words also occurs under a smaller id, some row has it between
        ``start`` and ``end`` of ``doc_id``, and between ``source_start`` and ``source_end`` of an
        earlier ``source_id``. ``documents`` must have a non-null ``doc_id`` and a ``text`` column.
        """
        by_sections = self._links(documents, length).groupBy(
            "doc_id",
            "source_id",
            expr(f"start DIV {_SECTION_WORDS}").alias("own_section"),
            expr(f"source_start DIV {_SECTION_WORDS}").alias("source_section"),
        )
        return by_sections.agg(
            F.min("start").alias("start"),
            (F.max("start") + length).alias("end"),
            F.min("source_start").alias("source_start"),
            (F.max("source_start") + length).alias("source_end"),
        )

    def _links(self, documents: DataFrame, length: int) -> DataFrame:
        corpus_bytes = documents.agg(F.sum(octet_length("text"))).first()[0]
        num_buckets = math.ceil((corpus_bytes or 1) / self.bucket_bytes)
        first_hop, *later_hops = (
            _ShuffleStage(num_buckets, width) for width in self._widths(num_buckets)
        )
        # Sort for determinism, so that a retried task produces the same blocks and payloads.
        sorted_documents = documents.select("text", "doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        index_fn = partial(_index_blocks, length, self.bucket_bytes, first_hop)
        payloads = map_batches(sorted_documents, index_fn, _SHUFFLE_PAYLOAD_SCHEMA)
        for hop in later_hops:
            payloads = map_groups(
                payloads, ["address"], hop.relay, _SHUFFLE_PAYLOAD_SCHEMA
            )
        return map_groups(payloads, ["address"], _emit_final_links, _LINK_SCHEMA)

    def _widths(self, num_buckets: int) -> list[int]:
        """Return, for each hop, the width of the bucket range that it routes a window to."""
        num_hops = max(1, math.ceil(math.log(num_buckets, self.fan_out)))
        hop_fan_out = math.ceil(num_buckets ** (1 / num_hops))
        return [hop_fan_out**remaining for remaining in reversed(range(num_hops))]


@dataclass(frozen=True)
class _ShuffleStage:
    buckets: int
    width: int

    def send(self, windows: np.ndarray, links: np.ndarray) -> Iterator[Columns]:
        """Range-partition hash-sorted windows into payloads. Links can go to any partition."""
        if windows.size:
            bucket = ((windows[0] >> 32) + 2**31) * self.buckets >> 32
            shuffle_keys = bucket - bucket % self.width + windows[0, 0] % self.width
            starts = np.flatnonzero(np.diff(shuffle_keys, prepend=-1))
            payloads = [
                _serialise_table(windows[:, a:b])
                for a, b in pairwise([*starts, len(shuffle_keys)])
            ]
            yield shuffle_keys[starts], [False] * len(payloads), payloads
        if links.size:
            yield [hash(tuple(links.sum(axis=1).tolist())) % self.buckets], [True], [
                _serialise_table(links)
            ]

    def relay(self, batches: Batches) -> Iterator[Columns]:
        """Merge the payloads of one shuffle key and repartition them."""
        return self.send(*_merge_payloads(batches))


def _index_blocks(
    length: int, block_bytes: int, hop: _ShuffleStage, batches: Batches
) -> Iterator[Columns]:
    for block in split_batches(batches, block_bytes):
        yield from hop.send(*_keep_earliest(_hash_windows(*block.columns, length)))


def _emit_final_links(batches: Batches) -> Iterator[Columns]:
    yield list(_merge_payloads(batches)[1])


def _hash_windows(texts: pa.Array, doc_ids: pa.Array, length: int) -> np.ndarray:
    words = split_words(texts)
    distinct_words, codes = dictionary_encode(words.values)
    hashes = hash_texts(distinct_words)[codes]
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        prefix = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (prefix ^ (prefix >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashed_length += step
    counts = np.maximum(words.counts - length + 1, 0)
    windows = np.empty((_WINDOW_FIELDS, counts.sum()), np.int64)
    windows[0] = hashes.view(np.int64)[concat_ranges(words.bounds[:-1], counts)]
    windows[1] = np.repeat(doc_ids.to_numpy(), counts)
    windows[2] = concat_ranges(np.zeros_like(counts), counts)
    return windows


def _keep_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's earliest-document windows, sorted by hash, and links for the others."""
    order = np.argsort(windows[0])
    is_first = _differs_from_previous(windows[:1, order])
    # Most hashes occur once, so only duplicates need a secondary sort by position.
    duplicates = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    order[duplicates] = order[duplicates][np.lexsort(windows[::-1, order[duplicates]])]

    # If a window repeats within a section, its first and last occurrences span all the others.
    hashes, doc_ids, starts = windows[:, order[duplicates]]
    is_run_start = _differs_from_previous(
        np.stack([hashes, doc_ids, starts // _SECTION_WORDS])
    )
    duplicates = duplicates[is_run_start | np.roll(is_run_start, -1)]

    group_starts = np.maximum.accumulate(np.where(is_first[duplicates], duplicates, 0))
    links = np.vstack(
        [windows[1:, order[duplicates]], windows[1:, order[group_starts]]]
    )
    is_later_doc = links[0] != links[2]
    keep_mask = is_first.copy()
    keep_mask[duplicates[~is_later_doc]] = True
    return windows.take(order[keep_mask], axis=1), links.compress(is_later_doc, axis=1)


def _differs_from_previous(table: np.ndarray) -> np.ndarray:
    differs = np.ones(table.shape[1], bool)
    differs[1:] = (table[:, 1:] != table[:, :-1]).any(axis=0)
    return differs


def _merge_payloads(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    payloads = list(zip(table["holds_links"].to_pylist(), table["parcel"].to_pylist()))
    windows = _deserialise_table(
        [payload for is_links, payload in payloads if not is_links], _WINDOW_FIELDS
    )
    existing_links = _deserialise_table(
        [payload for is_links, payload in payloads if is_links], _LINK_FIELDS
    )
    earliest_windows, new_links = _keep_earliest(windows)
    return earliest_windows, np.hstack([existing_links, new_links])


def _serialise_table(table: np.ndarray) -> bytes:
    """Split each field into byte planes and compress with zstd. Most planes are constant."""
    planes = np.ascontiguousarray(table).view(np.uint8).reshape(len(table), -1, 8)
    return zstandard.compress(np.ascontiguousarray(planes.transpose(0, 2, 1)), 1)


def _deserialise_table(payloads: list[bytes], num_fields: int) -> np.ndarray:
    sizes = [
        zstandard.frame_content_size(payload) // (8 * num_fields)
        for payload in payloads
    ]
    table = np.empty((num_fields, sum(sizes), 8), np.uint8)
    start = 0
    for payload, size in zip(payloads, sizes):
        planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            num_fields, 8, size
        )
        for byte in range(8):
            table[:, start : start + size, byte] = planes[:, byte]
        start += size
    return table.view(np.int64)[:, :, 0]
