"""Vectorised helpers for processing the words of a block of texts as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Flattened words with offsets; text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. A null text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, raw, [seed] * len(raw)), np.uint64, len(raw)
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    positions = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    positions += np.arange(len(positions))
    return positions


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. The offsets must span all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_non_empty = offsets[:-1] < offsets[1:]
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
