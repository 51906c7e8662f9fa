"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from driftdock.llm.batches import Columns, column, text_or_empty, with_derived_columns
from driftdock.llm.vocabularies import broadcast_vocabulary

# Pre-tokenisation pattern of GPT-2-style tokenisers; no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends, regardless of context: non-whitespace followed
# by whitespace, and a letter or digit followed by ASCII or CJK punctuation.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，！？])"
)

_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec backed by ``rank_file``, which has one base64 token and its rank per line.

    Long texts are encoded in pieces of about ``piece_characters``, split only at pre-tokenisation
    boundaries, so the ids match those of the unsplit text. There are no special tokens.

    No method shuffles. Each preserves all rows, including duplicates, and replaces existing columns
    with the same names as its output. A null text or id list is treated as empty.
    """

    rank_file: str | Path
    piece_characters: int = 2**15

    def encode(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of each text."""
        return self._apply(
            documents, text_or_empty(text_column), _Coder.encode, "ids ARRAY<INT>"
        )

    def decode(self, encoded_df: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Add a ``decoded`` column with the decoded bytes, or null if any id is null or unknown.

        The output is binary because a token sequence can begin or end inside a character.
        """
        ids = column(ids_column).cast("array<bigint>")
        return self._apply(encoded_df, ids, _Coder.decode, "decoded BINARY")

    def encode_and_decode(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Add ``ids`` and ``decoded`` in one pass, to check that the round trip is lossless."""
        schema = "ids ARRAY<INT>, decoded BINARY"
        return self._apply(
            documents, text_or_empty(text_column), _Coder.encode_and_decode, schema
        )

    def _apply(
        self, df: DataFrame, source: Column, method: Callable, schema: str
    ) -> DataFrame:
        ranks_broadcast = broadcast_vocabulary(df.sparkSession, self.rank_file)

        def apply_coder(values: pa.Array) -> Columns:
            return method(
                _get_coder(ranks_broadcast.value, self.piece_characters), values
            )

        return with_derived_columns(df, [source], apply_coder, schema, _BLOCK_BYTES)


def split_at_safe_boundaries(text: str, min_length: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``min_length`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + max(min_length, 1)):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Coder:
    def __init__(self, rank_lines: bytes, piece_characters: int):
        entries = (line.split() for line in rank_lines.splitlines() if line.strip())
        ranks = {b64decode(token): int(rank) for token, rank in entries}
        self.piece_characters = piece_characters
        self.options = {"mergeable_ranks": ranks, "special_tokens": {}}
        self.encoding = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, **self.options
        )

    def encode(self, texts: pa.Array) -> Columns:
        return [
            pa.array(map(self._encode_text, texts.to_pylist()), pa.list_(pa.int32()))
        ]

    def decode(self, id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        return [
            [
                self._decode_ids(ids[start:end])
                for start, end in pairwise(offsets - offsets[0])
            ]
        ]

    def encode_and_decode(self, texts: pa.Array) -> Columns:
        encoded = self.encode(texts)
        return [*encoded, *self.decode(*encoded)]

    def _encode_text(self, text: str) -> np.ndarray:
        pieces = split_at_safe_boundaries(text, self.piece_characters)
        return np.concatenate(
            [np.array(self._encode_piece(piece), np.int32) for piece in pieces]
        )

    def _encode_piece(self, piece: str) -> list[int]:
        if len(piece) <= 2 * self.piece_characters:
            return self.encoding.encode_ordinary(piece)
        # tiktoken's regex engine overflows its stack on very long runs without a boundary.
        encode = self._unsplit_encoding.encode_ordinary
        return [
            token
            for match in regex.findall(SPLIT_PATTERN, piece)
            for token in encode(match)
        ]

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("unsplit", pat_str="(?s).+", **self.options)

    def _decode_ids(self, ids: np.ndarray) -> bytes | None:
        try:
            return self.encoding.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


@lru_cache(maxsize=1)
def _get_coder(rank_lines: bytes, piece_characters: int) -> _Coder:
    """Return a cached coder, so each worker builds its tables once and reuses them across tasks."""
    return _Coder(rank_lines, piece_characters)
