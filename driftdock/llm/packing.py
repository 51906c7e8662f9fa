"""Pack tokenised documents into training sequences of roughly equal compute cost.

With attention masked between documents, each piece of a sequence has a cost with a linear and a
quadratic term in its length. Pieces are assigned greedily, longest first, to the lowest-cost
sequence with enough free space. Each task packs its own partition, in pools of bounded size, so
there is no shuffle and no key skew.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from driftdock.llm.batches import (
    BLOCK_BYTES,
    Batches,
    Columns,
    split_batches,
    column,
    map_batches,
    text_or_empty,
)
from driftdock.llm.vocabularies import broadcast_vocabulary
from driftdock.llm.word_tokenizer import load_tokenizer
from driftdock.llm.words import counts_to_offsets

_PIECE_SCHEMA = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, sequence_cost DOUBLE, ids BINARY
"""


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of ``capacity`` tokens for a transformer of hidden size ``model_width``."""

    capacity: int = 1024
    model_width: int = 768

    def __post_init__(self):
        if self.capacity < 1 or self.model_width < 1:
            raise ValueError("capacity and model_width must be at least 1")

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the per-layer cost of a piece, relative to one token's dense matrix products.

        These take ``24 * width^2`` FLOPs per token; causal attention takes ``2 * width * length``.
        """
        return length + length * length / (12 * self.model_width)

    def arrange(self, lengths: list[int]) -> np.ndarray:
        """Pack documents, returning a ``(document, start, length, sequence, offset)`` row per piece.

        Uses the minimum number of sequences that can hold all tokens. Documents longer than the
        capacity are split. A piece that fits nowhere fills the sequence with the most free space,
        and its remainder is requeued.
        """
        capacity = self.capacity
        pieces = [
            (-min(capacity, length - start), document, start)
            for document, length in enumerate(lengths)
            for start in range(0, length, capacity)
        ]
        heapq.heapify(pieces)
        space_heap = [
            (-capacity, 0.0, sequence)
            for sequence in range(-(-sum(lengths) // capacity))
        ]
        cost_heap, placements = [], []
        while pieces:
            neg_length, document, start = heapq.heappop(pieces)
            length = -neg_length
            # Pieces come longest first, so a sequence that fits this one also fits any later one.
            while space_heap and (-space_heap[0][0] >= length or not cost_heap):
                neg_free_space, cost, sequence = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, sequence, -neg_free_space))
            cost, sequence, free_space = heapq.heappop(cost_heap)
            if length > free_space:
                heapq.heappush(
                    pieces, (free_space - length, document, start + free_space)
                )
                length = free_space
            placements.append(
                (document, start, length, sequence, capacity - free_space)
            )
            if length < free_space:
                heapq.heappush(
                    space_heap,
                    (length - free_space, cost + self.cost(length), sequence),
                )
        return np.array(sorted(placements), np.int64).reshape(-1, 5)


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str | Path,
    packer: SequencePacker = SequencePacker(),
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    pool_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and return one row per piece of a packed sequence.

    A piece holds ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``,
    encoded in ``ids`` as little-endian uint32. It is placed at ``offset`` in ``sequence_id``,
    whose pieces are contiguous and emitted in adjacent rows. Each pool of ``pool_bytes`` of
    text needs less than one sequence's worth of padding.

    A null or empty text is just its end token, and a long one spans multiple sequences. Every row
    is packed, including duplicates and null ids. Ties go to the smaller id and the earlier
    sequence. Other columns are ignored, and empty input gives empty output. Sequence ids are
    unique and stable across task retries, but not consecutive.
    """
    definition = broadcast_vocabulary(documents.sparkSession, tokenizer_file)
    texts = documents.select(
        text_or_empty(text_column).alias("text"),
        column(id_column).cast("bigint").alias("doc_id"),
    )
    pack = partial(_pack_partition, definition, packer, end_id, pool_bytes)
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack, _PIECE_SCHEMA
    )


def _pack_partition(
    definition: Broadcast,
    packer: SequencePacker,
    end_id: int,
    pool_bytes: int,
    batches: Batches,
) -> Iterator[Columns]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    for pool in split_batches(batches, pool_bytes):
        token_ids, counts = load_tokenizer(definition.value).encode(pool["text"])
        token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
        counts = counts + 1
        document, start, length, sequence, offset = packer.arrange(counts.tolist()).T
        costs = np.bincount(sequence, packer.cost(length))

        # In document order, the pieces are consecutive slices of the token ids.
        ids_uint32 = token_ids.astype("<u4", copy=False)
        buffers = [
            None,
            pa.py_buffer(ids_uint32.itemsize * counts_to_offsets(length)),
            pa.py_buffer(ids_uint32),
        ]
        encoded_pieces = pa.Array.from_buffers(pa.large_binary(), len(length), buffers)
        order = np.lexsort((offset, sequence))
        columns = (
            pool["doc_id"].take(document),
            start,
            length,
            counts[document],
            base_sequence_id + sequence,
            offset,
            costs[sequence],
            encoded_pieces,
        )
        yield [values.take(order) for values in columns]
        base_sequence_id += len(costs)
