"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton over a sample of its labelled text. A document is
parsed greedily into the longest phrases that occur in that sample. Closer languages yield longer
and therefore fewer phrases, so the cheapest parse gives the prediction. Each phrase costs the bits
needed to encode an offset into the sample, which makes low-resource languages comparable to others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from driftdock.llm.batches import (
    Batches,
    Columns,
    map_groups,
    text_or_empty,
    valid_text,
    with_derived_columns,
)
from driftdock.llm.suffix_automaton import SuffixAutomaton
from driftdock.llm.words import counts_to_offsets, segment_sums
from driftdock.runtime.scratch import checkpoint

UNDETERMINED = "und"

# Length of the excerpts that are concatenated into each language's training sample.
_EXCERPT_CHARACTERS = 256

# Texts are split into lanes of this size, so NumPy can parse all lanes of a block in lockstep.
_LANE_BYTES = 512

_PADDING = b"\0"

# Translation table that maps every non-letter ASCII character to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_AUTOMATON_SCHEMA = "language STRING, size INT, origins ARRAY<INT>, symbols ARRAY<SMALLINT>, targets ARRAY<INT>"


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class PhraseCounter:
    """Suffix automaton transitions built from ``size`` bytes of one language's training text."""

    size: int
    origins: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> PhraseCounter:
        """Build a counter from non-empty training text."""
        transitions = SuffixAutomaton(text).moves
        triples = [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ]
        return cls(len(text), *np.array(triples, np.int32).T)

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase as an offset into the training text or a literal byte."""
        return math.log2(self.size + 256)

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches covering each column of ``lanes``, ignoring padding."""
        alphabet = np.unique(self.symbols)
        width = len(alphabet) + 2
        unmatched_state = int(self.targets.max()) + 1
        byte_to_column = np.ones(256, np.uint8)
        byte_to_column[alphabet], byte_to_column[_PADDING[0]] = np.arange(2, width), 0

        # Each entry is twice the row offset of the next state, plus 1 if a new phrase starts. A
        # missing transition starts one from the root, or enters unmatched_state on an unseen byte.
        fallback = np.full(width, 2 * unmatched_state * width + 1, np.int32)
        from_root = self.origins == 0
        fallback[byte_to_column[self.symbols[from_root]]] = (
            2 * self.targets[from_root] * width + 1
        )
        fallback[0] -= 1
        transitions = np.tile(fallback, unmatched_state + 1)
        transitions[self.origins * width + byte_to_column[self.symbols]] = (
            2 * self.targets * width
        )

        entries = np.full(lanes.shape[1], fallback[0])
        phrase_counts = np.zeros_like(entries)
        for current_bytes in lanes:
            entries = transitions.take(
                (entries >> 1) + byte_to_column.take(current_bytes)
            )
            phrase_counts += entries & 1
        return phrase_counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language identification model with one ``PhraseCounter`` per trained language."""

    languages: dict[str, PhraseCounter]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        sample_bytes: int = 2**16,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Train on at most ``sample_bytes`` of text per label, sampled across many documents.

        Sampling uses a hash of the text, so it is independent of ids, order and partitioning, and
        duplicates count once. Rows without a label or a letter are ignored. The model uses at most
        30 bytes per sampled byte. Raises ``ValueError`` for more than ``max_languages`` labels.

        Excerpts that quote other languages would add label noise, so an initial model trained on
        half of the excerpts scores the other half, and those nearest the median margin go first.
        """
        labelled_df = documents.select(
            valid_text(label_column).alias("language"),
            valid_text(text_column).alias("text"),
        ).filter(col("language").isNotNull() & has_letter(col("text")))
        # Oversample to fill the sample even if most documents are far shorter than an excerpt.
        docs_per_language = math.ceil(8 * sample_bytes / _EXCERPT_CHARACTERS)
        excerpts = checkpoint(
            _sample_excerpts(labelled_df, docs_per_language, max_languages)
        )
        is_train = col("place") % 2 == 1
        initial_model = cls._of(
            excerpts.filter(is_train).withColumn("margin", lit(0.0)), sample_bytes
        )
        margin = when(~is_train, expr("IF(lang_pred = language, score, -score)"))
        scored_df = initial_model.identify(excerpts, "excerpt").withColumn(
            "margin", margin
        )
        return cls._of(scored_df, sample_bytes)

    @classmethod
    def _of(cls, excerpts: DataFrame, sample_bytes: int) -> LanguageIdentifier:
        build = partial(_build_automaton, sample_bytes)
        automata = map_groups(
            excerpts, ["language"], build, _AUTOMATON_SCHEMA
        ).toArrow()
        counters = {}
        for language, size, *transitions in zip(*automata.sort_by("language").columns):
            arrays = (scalar.values.to_numpy() for scalar in transitions)
            counters[language.as_py()] = PhraseCounter(size.as_py(), *arrays)
        return cls(counters)

    def identify(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``fit``, computed from the full text without a shuffle.

        ``fit`` is the fraction of bits that the best language saves over the uncompressed text, and
        is low for noise and unseen languages. ``score`` is the fraction saved over the next best
        encoding, and is also low for a mix of trained languages. Both range from 0 to 1.
        Ties score 0 and go to the label that sorts first. A text that is null or has no letters
        gets ``und`` with 0 for both, as does every text if the model has no languages.

        Existing columns with the same names are replaced. Other columns and all rows, including
        duplicates, pass through. Each prediction depends only on its text, regardless of length.
        """
        broadcast = documents.sparkSession.sparkContext.broadcast(self.languages)
        texts = [text_or_empty(text_column)]
        schema = "lang_pred STRING, score DOUBLE, fit DOUBLE"
        return with_derived_columns(
            documents, texts, partial(_identify_languages, broadcast), schema
        )


def _sample_excerpts(
    df: DataFrame, docs_per_language: int, max_languages: int
) -> DataFrame:
    """Excerpt the ``docs_per_language`` distinct texts with the lowest hashes in each language."""
    hashed_df = df.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    counts = (
        hashed_df.groupBy("language")
        .agg(approx_count_distinct("lot"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    # Hashes are uniform, so rows far above the expected cutoff can be dropped before the shuffle.
    cutoffs = [
        (lit(label), lit(2.0**64 * (docs_per_language + 64) / n)) for label, n in counts
    ]
    cutoff_map = create_map(*(literal for entry in cutoffs for literal in entry))
    start = f"1 + lot % greatest(1, length(text) - {_EXCERPT_CHARACTERS - 1})"
    window = Window.partitionBy("language").orderBy("lot")
    return (
        hashed_df.filter(
            col("lot") <= cutoff_map.cast("map<string,double>")[col("language")]
        )
        .selectExpr(
            "language",
            "lot",
            f"substr(text, {start}, {_EXCERPT_CHARACTERS}) AS excerpt",
        )
        .distinct()
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= docs_per_language)
    )


def _build_automaton(sample_bytes: int, batches: Batches) -> Iterator[Columns]:
    sample = pa.Table.from_batches(batches).sort_by("place")
    median_margin = pc.quantile(sample["margin"])[0]
    sort_order = pc.sort_indices(pc.abs(pc.subtract(sample["margin"], median_margin)))
    excerpts = dict.fromkeys(
        map(normalised, sample["excerpt"].take(sort_order).to_pylist())
    )
    counter = PhraseCounter.of(b"".join(excerpts)[:sample_bytes])
    transitions = (counter.origins, counter.symbols, counter.targets)
    yield sample["language"][:1].to_pylist(), [counter.size], *(
        [arr.tolist()] for arr in transitions
    )


def normalised(text: str) -> bytes:
    """Return lowercase words as space-delimited bytes, without ASCII digits or punctuation."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def _identify_languages(broadcast: Broadcast, block: pa.Array) -> Columns:
    counters = broadcast.value
    texts = block.to_pylist()
    if not counters:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
    normalised_texts = [
        normalised(text) if any(map(str.isalpha, text)) else b"" for text in texts
    ]
    padded = [text + _PADDING * (-len(text) % _LANE_BYTES) for text in normalised_texts]
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    offsets = counts_to_offsets([len(text) // _LANE_BYTES for text in padded])

    bits = [
        counter.phrase_bits * segment_sums(counter.count(lanes), offsets)
        for counter in counters.values()
    ]
    uncompressed_bits = 8.0 * np.array([len(text) for text in normalised_texts])
    best_bits, *other_bits = np.sort(bits, axis=0)
    runner_up_bits = np.min([*other_bits[:1], uncompressed_bits], axis=0)
    labels = list(counters)
    best_indices = np.argmin(bits, axis=0)
    return (
        [
            labels[i] if text else UNDETERMINED
            for i, text in zip(best_indices, normalised_texts)
        ],
        np.maximum(runner_up_bits - best_bits, 0) / np.maximum(runner_up_bits, 1),
        np.maximum(uncompressed_bits - best_bits, 0) / np.maximum(uncompressed_bits, 1),
    )
