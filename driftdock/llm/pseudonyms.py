"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so it is consistent across documents, tasks
and runs, without a lookup table or a shuffle. Formats are preserved: a card number still passes
its checksum, and a date is still a valid date. Anyone with the key can reverse the mapping.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftdock.functions.sql_text import quoted
from driftdock.llm.batches import Columns, valid_text, with_derived_columns
from driftdock.llm.feistel import FormatCipher
from driftdock.llm.personal_formats import (
    PII_FORMATS,
    PII_PREFILTER_PATTERN,
    PII_KINDS,
    PiiFormat,
)

_MIN_KEY_BYTES = 16

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

_may_contain_pii = re.compile(PII_PREFILTER_PATTERN).search


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    text_column: str = "text",
    kinds: Collection[str] = PII_KINDS,
) -> DataFrame:
    """Pseudonymise each text and add a ``replaced`` column with each pseudonym's kind and span.

    ``kinds`` selects from ``card``, ``iban``, ``ssn``, ``phone``, ``ip``, ``date``, ``email`` and
    ``secret``. Values that fail validation, such as a wrong check digit or 30 February, are left
    unchanged, as is all other text. No value maps to itself. Spans are character offsets.

    Null and empty texts are returned as is, with no replacements. Long texts are not truncated.
    All rows are kept, and duplicate rows give identical output. Other columns pass through
    unchanged, except that an existing ``replaced`` column is overwritten.
    """
    if len(key) < _MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {_MIN_KEY_BYTES} bytes")
    if unknown := set(kinds) - PII_KINDS:
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
    formats = [pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds]
    rewrite = partial(_pseudonymise_block, FormatCipher(key), formats)
    schema = f"{quoted(text_column)} STRING, replaced {_SPANS_TYPE}"
    return with_derived_columns(documents, [valid_text(text_column)], rewrite, schema)


def _pseudonymise_block(
    cipher: FormatCipher, formats: Sequence[PiiFormat], texts: pa.Array
) -> Columns:
    candidate_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    results = (
        pseudonymise_text(text, cipher, formats) if is_candidate else (text, [])
        for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
    )
    return list(zip(*results))


def pseudonymise_text(
    text: str, cipher: FormatCipher, formats: Sequence[PiiFormat] = PII_FORMATS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the ``(kind, start, end)`` span of each pseudonym in it."""
    parts, spans = [], []
    line_start = last_end = shift = 0
    for line in text.split("\n"):
        replacements = (
            sorted(_find_replacements(line, cipher, formats))
            if _may_contain_pii(line)
            else []
        )
        for start, end, kind, pseudonym in replacements:
            start, end = line_start + start, line_start + end
            parts += [text[last_end:start], pseudonym]
            spans.append((kind, start + shift, start + shift + len(pseudonym)))
            last_end = end
            shift = shift + len(pseudonym) - (end - start)
        line_start += len(line) + 1
    return "".join([*parts, text[last_end:]]), spans


def _find_replacements(
    line: str, cipher: FormatCipher, formats: Sequence[PiiFormat]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, pseudonym)`` for each valid PII value in a line.

    Matched spans are masked so that later formats cannot match them again.
    """
    for kind, pattern, make_pseudonym in formats:
        masked_parts, last_end, position = [], 0, 0
        while match := pattern.search(line, position):
            start, end = match.span("value")
            pseudonym = make_pseudonym(cipher, match)
            if pseudonym is None:
                position = start + 1
                continue
            yield start, end, kind, pseudonym
            masked_parts += [line[last_end:start], "\n" * (end - start)]
            last_end = position = end
        line = "".join([*masked_parts, line[last_end:]])
