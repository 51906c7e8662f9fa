"""Test that chunked encoding matches tiktoken on the full text and that decoding round-trips."""

import hashlib
from base64 import b64decode

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as some

from driftdock.llm import queries
from driftdock.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    split_at_safe_boundaries,
)
from driftdock.llm.vocabularies import vocabulary_path
from driftdock.runtime.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, rows_of

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, vocabulary_path(RANK_FILE).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(database=None, deadline=None, max_examples=500)
@given(some.text(" \n \x1c'lsé7.。漢_", max_size=24), some.integers(1, 5))
def test_chunk_boundaries_align_with_split_pattern(text, size):
    matches = [
        regex.findall(SPLIT_PATTERN, chunk)
        for chunk in split_at_safe_boundaries(text, size)
    ]
    assert sum(matches, []) == regex.findall(SPLIT_PATTERN, text)


def test_edge_cases_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> we'll  see\n\n",
        "漢字" * 300,
        generate_text(1, 50_000, "cc"),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    codec = BytePairCodec(vocabulary_path(RANK_FILE), piece_characters=50)
    result = codec.decode(codec.encode(create_documents_df(spark, rows, partitions=1)))
    assert rows_of(result.select("doc_id", "ids", "decoded", "score")) == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert rows_of(codec.encode_and_decode(create_documents_df(spark, []))) == []


def test_encodes_whitespace_run_exceeding_tiktoken_regex_limit(spark):
    df = create_documents_df(spark, [(1, " " * 1_200_000 + "x")])
    result = BytePairCodec(vocabulary_path(RANK_FILE)).encode_and_decode(df)
    assert rows_of(result.selectExpr("decoded = CAST(text AS BINARY)")) == [(True,)]


def test_decode_returns_raw_bytes_or_null(spark, library):
    id_lists = [
        [library.encode_single_token(b"\xf0")],
        None,
        [],
        [10**6],
        [-1],
        [1, None],
    ]
    df = create_local_df(
        spark, [{"ids": ids} for ids in id_lists], "ids ARRAY<INT>"
    ).coalesce(1)
    decoded = BytePairCodec(vocabulary_path(RANK_FILE)).decode(df).select("decoded")
    assert [value for (value,) in rows_of(decoded)] == [
        b"\xf0",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_query_matches_tiktoken(spark, sample, library):
    expected = []
    for doc_id, text, _ in sample_documents(sample.folder):
        ids = library.encode_ordinary(text)
        ids_csv = ",".join(map(str, ids))
        digests = (
            hashlib.sha256(content.encode()).hexdigest() for content in (ids_csv, text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_pair_tokens(spark, sample.folder), expected)
