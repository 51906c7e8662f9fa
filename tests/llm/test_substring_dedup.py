"""Tests for substring deduplication against a brute-force comparison of all word windows."""

import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from driftdock.llm import queries
from driftdock.llm.substring_dedup import remove_repeated_passages
from driftdock.llm.suffix_automaton import SuffixAutomaton
from driftdock.llm.window_index import WindowIndex
from driftdock.runtime import frames
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def brute_force(rows, window_size):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in enumerate_windows(
            words_of(text) if doc_id is not None else []
        ):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start, window in enumerate_windows(words if doc_id is not None else []):
            if min_doc_ids[window] < doc_id:
                removed.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def overlapping_corpus():
    rng = random.Random(2)
    shared_passage = generate_text("common", 40)
    long_text = generate_text("long", 20_000)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(40)]
    texts += [
        f"{generate_text(n, 9)} {shared_passage}\n{generate_text(-n, 3)}"
        for n in range(1, 60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        f"x {long_text[5000:90_000]} y {long_text[:3000]}",
        "z " * 900,
        "z " * 700,
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**41), len(texts)), texts))
    return [
        *rows,
        *rows[38:42],
        (None, shared_passage),
        (rows[50][0], f"{shared_passage} under a taken id"),
    ]


@settings(database=None, deadline=None)
@given(
    some.text("ab", max_size=30), some.text("abc", max_size=30), some.integers(0, 30)
)
def test_matching_statistics_returns_longest_match_lengths(text, query, prefix_len):
    expected = [
        max(
            length
            for length in range(end + 1)
            if query[end - length : end] in text[:prefix_len]
        )
        for end in range(1, len(query) + 1)
    ]
    assert SuffixAutomaton(text).matching_statistics(query, prefix_len) == expected


@pytest.mark.parametrize("fits_broadcasts", [True, False])
def test_deduplication_matches_brute_force(spark, monkeypatch, fits_broadcasts):
    rows = overlapping_corpus()
    options = {"shard_words": 4000}
    if not fits_broadcasts:
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
        options = {
            "shard_words": 8,
            "broadcast_bytes": 60_000,
            "index": WindowIndex(8000, 4),
        }
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), 5, **options
    )
    actual = rows_of(deduped_df.select("doc_id", "n_words", "n_removed", "text"))
    assert_same_rows(
        [(*row[:3], words_of(row[3])) for row in actual], list(brute_force(rows, 5))
    )


def test_preserves_remaining_text_and_other_columns(spark):
    texts = [
        "a b c",
        " keep\n\na  b\tc\nthis ",
        "end a b c\n",
        "a b c",
        "d e f d e f",
        None,
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), 3
    ).orderBy("doc_id")
    assert rows_of(
        deduped_df.selectExpr("text", "removed.start", "removed.end", "spans")
    ) == [
        ("a b c", [], [], "extra"),
        (" keep\n\nthis ", [1], [4], "extra"),
        ("end", [1], [4], "extra"),
        ("", [0], [3], "extra"),
        ("d e f d e f", [], [], "extra"),
        (None, [], [], "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample.folder}/documents.parquet'")
    expected = conn.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(queries.repeated_passages(spark, sample.folder), expected)
