"""Document fingerprints from content-defined chunking, based on FastCDC (Xia et al., 2016).

A rolling gear hash of the last few bytes determines chunk boundaries, so an insertion or deletion
changes only nearby chunks, and the rest still match at their new offsets. Chunking is normalised:
boundaries are less likely before the target size and more likely after it. A fingerprint is the
set of a text's chunks, each packed into a ``BIGINT`` as a 48-bit digest and a 16-bit length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_intersect, lit, size, when
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from driftdock.functions.sql_text import quoted
from driftdock.llm.batches import Columns, text_or_empty, with_derived_columns

_LENGTH_MASK = 2**16 - 1

# Gear table: one pseudo-random 16-bit word per byte value. A 16-bit hash has a 16-byte window.
_GEAR = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# Factor by which the boundary probability is lowered before the target size and raised after it.
_NORMALISATION = 4


@dataclass(frozen=True)
class Chunker:
    """Splits data into chunks of ``smallest`` to ``largest`` bytes, with target size ``usual``."""

    smallest: int = 16
    usual: int = 40
    largest: int = 256

    def __post_init__(self):
        if not 16 <= self.smallest <= self.usual <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                f"sizes must rise from at least 16 to at most {_LENGTH_MASK}"
            )

    def split(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Yield the chunks of each text. Only its last chunk can be shorter than ``smallest``."""
        # The minimum chunk size covers the hash window, so no boundary depends on a previous text.
        data = b"".join(texts)
        hashes = _GEAR.take(np.frombuffer(data, np.uint8))
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        find_strict = (
            (hashes < max(1, 2**16 // (self.usual * _NORMALISATION))).tobytes().find
        )
        find_relaxed = (hashes < 2**16 * _NORMALISATION // self.usual).tobytes().find

        start = 0
        for text in texts:
            chunks, text_end = [], start + len(text)
            while start < text_end:
                chunk_end = (
                    1
                    + find_strict(1, start + self.smallest - 1, start + self.usual - 1)
                    or 1 + find_relaxed(1, start + self.usual - 1, start + self.largest)
                    or start + self.largest
                )
                chunk_end = chunk_end if chunk_end < text_end else text_end
                chunks.append(data[start:chunk_end])
                start = chunk_end
            yield chunks

    def fingerprints(self, *columns: pa.Array) -> Columns:
        """Compute fingerprints for each text column, chunking each distinct text only once."""
        texts = [values.cast(pa.large_binary()).to_pylist() for values in columns]
        unique_texts = list({text for values in texts for text in values})
        fingerprint_by_text = dict(
            zip(unique_texts, map(_fingerprint, self.split(unique_texts)))
        )
        return [[fingerprint_by_text[text] for text in values] for values in texts]


def _fingerprint(chunks: list[bytes]) -> np.ndarray:
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks)).view(
        np.int64
    )
    lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
    entries = np.sort(digests & ~_LENGTH_MASK | lengths)
    return np.concatenate([entries[:1], entries[1:][entries[1:] != entries[:-1]]])


def with_fingerprints(
    documents: DataFrame,
    columns: dict[str, str] | None = None,
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Add the fingerprint of each text as a sorted ``ARRAY<BIGINT>``, without a shuffle.

    ``columns`` maps text columns to output columns, by default ``text`` to ``fingerprint``.
    Existing columns with those output names are replaced; other columns and all rows pass through.
    A fingerprint depends only on the text, so duplicates get identical fingerprints. It covers the
    whole text, regardless of length, and is empty for a null or empty text.
    """
    columns = columns or {"text": "fingerprint"}
    schema = ", ".join(f"{quoted(name)} ARRAY<BIGINT>" for name in columns.values())
    texts = [text_or_empty(name) for name in columns]
    return with_derived_columns(
        documents, texts, chunker.fingerprints, schema, block_bytes=2**20
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the length-weighted fraction (0 to 1) of a text's distinct chunks found in ``other``.

    An empty fingerprint scores 1 if ``other`` is also empty, and 0 otherwise.
    """
    shared_bytes = _total_chunk_bytes(array_intersect(fingerprint, other))
    both_empty = (size(other) == 0).cast("double")
    return when(
        size(fingerprint) > 0, shared_bytes / _total_chunk_bytes(fingerprint)
    ).otherwise(both_empty)


def _total_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )
