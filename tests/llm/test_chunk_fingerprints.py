"""Tests for content-defined chunking and containment, the fraction of one text found in another."""

import statistics

import pytest
from pyspark.sql.functions import col

from driftdock.llm import chunk_fingerprints
from driftdock.llm.chunk_fingerprints import Chunker, containment, with_fingerprints
from driftdock.runtime.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import rows_of


def reference_chunks(data, min_size=16, avg_size=40, max_size=256):
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in data:
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + int(chunk_fingerprints._GEAR[byte])) % 2**16
        threshold = (
            2**16 // (4 * avg_size) if len(chunk) < avg_size else 4 * 2**16 // avg_size
        )
        if len(chunk) == max_size or (
            len(chunk) >= min_size and rolling_hash < threshold
        ):
            chunks.append(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return [*chunks, bytes(chunk)] if chunk else chunks


def test_chunk_boundaries_match_reference_rolling_hash():
    texts = [
        (text or "").encode()
        for text in (*EDGE_CASE_TEXTS, generate_text(1, 3000, "cc"), "x" * 999, "end")
    ]
    chunks = list(Chunker().split(texts))
    assert chunks == [reference_chunks(text) for text in texts]
    sizes = [len(chunk) for chunk in chunks[-3]]
    assert 35 < statistics.mean(sizes) < 60 and statistics.stdev(sizes) < 20


def test_containment_is_shared_byte_fraction_and_shift_resistant(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    cases = [
        (text, text, 1),
        (text, f"shifted {text}", 0.99),
        (text[3000:6000], text, 0.97),
        (text, text[: len(text) // 2] + other, 0.5),
        (text, other, 0),
    ]
    rows = [
        {"a": a, "b": b}
        for a, b, _ in [*cases, (None, "", 1), ("", text, 0), (text, "", 0)]
    ]
    df = with_fingerprints(
        create_local_df(spark, rows, "a STRING, b STRING"), {"a": "a", "b": "b"}
    )
    scores = [score for (score,) in rows_of(df.select(containment(col("a"), col("b"))))]
    for score, (a, b, expected) in zip(scores, cases):
        chunks_a = set(reference_chunks(a.encode()))
        chunks_b = set(reference_chunks(b.encode()))
        assert score == sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
        assert score == pytest.approx(expected, abs=0.05)
    assert scores[len(cases) :] == [1, 0, 0]


def test_fingerprinting_handles_edge_cases(spark):
    long_text = generate_text(3, 250_000)
    rows = [
        *enumerate([None, "", "one", long_text, long_text + "!"]),
        (2, "one"),
        (None, "one"),
    ]
    result = with_fingerprints(create_documents_df(spark, rows, partitions=1))
    null, empty, short, long, edited, *duplicates = rows_of(
        result.select("fingerprint", "score")
    )
    assert (
        null == empty == ([], "extra")
        and duplicates == [short, short]
        and long != edited
    )
    assert rows_of(with_fingerprints(create_documents_df(spark, []))) == []
