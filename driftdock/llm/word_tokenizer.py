"""Fast batch tokenisation using a ``tokenizers`` definition file."""

import json
import os
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from driftdock.llm.words import (
    counts_to_offsets,
    dictionary_encode,
    concat_ranges,
    segment_sums,
)

_WORD_BATCH_SIZE = 256

# Lookup table of the UTF-8 lead bytes that cannot start a whitespace character.
_IS_NON_WHITESPACE_LEAD_BYTE = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class WordTokenizer:
    """Produces the same token ids as ``tokenizers``, without special tokens.

    Special token strings in the input are encoded as ordinary text.

    A byte-level BPE always starts a new token at the space before a word. For those models, each
    distinct word of a block is tokenised only once, which is several times faster.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.by_word = _splits_before_words(json.loads(definition))
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must be non-null."""
        if not self.by_word:
            ids_per_text = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words, text_offsets = _pretokenize(texts)
        distinct_words, codes = dictionary_encode(words)
        ids, word_offsets = self._encode_words(distinct_words)
        counts = np.diff(word_offsets)[codes]
        return ids[concat_ranges(word_offsets[codes], counts)], segment_sums(
            counts, text_offsets
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each word's offset into them.

        Words are passed to the tokenizer in batches. A text's first word has no leading space to
        separate it from the previous word, so it always starts a new batch.
        """
        data, offsets = _bytes_and_offsets(words)
        is_batch_start = ~_is_word_start(data)[offsets[:-1]] | (np.diff(offsets) < 2)
        is_batch_start[::_WORD_BATCH_SIZE] = True
        bounds = [*offsets[:-1][is_batch_start].tolist(), len(data)]
        ids_per_batch = (
            self._ids(data[start:end].tobytes().decode())
            for start, end in pairwise(bounds)
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.uint32)
        return ids, np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> WordTokenizer:
    """Load a tokenizer once per worker, single-threaded by default as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def _splits_before_words(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens match the input bytes exactly."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    raw = texts.cast(pa.large_binary())
    list_array = pa.LargeListArray.from_arrays([0, len(raw)], raw)
    joined = pc.binary_join(list_array, pa.scalar(b"", raw.type))[0].as_buffer()
    return np.frombuffer(joined, np.uint8), counts_to_offsets(
        pc.binary_length(raw).to_numpy()
    )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed by a non-whitespace character."""
    is_start = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[:-1] == 32)
    is_start[spaces] = _IS_NON_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    return is_start


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space. Return the pieces and each text's offsets."""
    data, offsets = _bytes_and_offsets(texts)
    is_boundary = np.append(_is_word_start(data), True)
    # A text's trailing space must not count as the start of the next text's first word.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return pieces, np.searchsorted(bounds, offsets)
