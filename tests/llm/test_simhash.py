"""Tests for SimHash grouping against a brute-force comparison of all fingerprint pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from driftdock.llm import pivot_join, queries
from driftdock.llm.simhash import drop_near_duplicates, near_duplicate_groups
from driftdock.runtime import frames
from driftdock.runtime.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
    sample_documents,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def near(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def brute_force(rows):
    doc_fingerprints = [(row[0], simhash(row[1])) for row in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(distinct, near(distinct, 2))
    for doc_id, fp in doc_fingerprints:
        ids = (
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        )
        yield doc_id, fp, min(ids, default=None)


def clustered_fingerprints():
    """Generate random fingerprints, a chain of 2-bit flips and a cluster varying in 14 bits."""
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(60):
        fingerprints.append(
            fingerprints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    bit_masks = [1 << bit for bit in rng.sample(range(64), 14)]
    fingerprints += [
        fingerprints[0] ^ sum(rng.sample(bit_masks, rng.randrange(12)))
        for _ in range(300)
    ]
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_pivot_filter_retains_all_near_pairs(distance):
    fingerprints = np.array(clustered_fingerprints(), np.uint64)
    pairs = pivot_join.find_near_pairs(fingerprints, distance, pivots=32)
    actual = [
        sorted(fingerprints[[a, b]].tolist())
        for left, right in pairs
        for a, b in zip(left, right)
    ]
    assert sorted(map(tuple, actual)) == near(fingerprints.tolist(), distance)


def test_pivot_filter_prunes_nearly_all_distant_pairs():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 500, np.uint64)
    distances = pivot_join.compute_pivot_distances(fingerprints, 32)
    assert (
        np.abs(distances[:, None] - distances[:, :, None]).max(axis=0) <= 2
    ).sum() < len(fingerprints) + 10


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints()
    rows = [{"fingerprint": value - (value >> 63 << 64)} for value in fingerprints]
    df = create_local_df(spark, rows, "fingerprint BIGINT").coalesce(2)
    cells_df = pivot_join._partition_into_cells(df, len(rows), parts=3, cell_size=12)
    sizes = rows_of(cells_df.groupBy("level", "cell").count())
    assert (
        max(level for level, *_ in sizes) > 0 and max(size for *_, size in sizes) <= 48
    )

    edges = rows_of(pivot_join.link_near_fingerprints(df, len(rows), 2, cell_size=12))
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert reference_components(fingerprints, unsigned_edges) == reference_components(
        fingerprints, near(fingerprints, 2)
    )


@pytest.mark.parametrize(
    "limit", [frames.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "salted"]
)
def test_handles_edge_case_inputs(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", limit)
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "😀 äö 12 !?",
        "a b c d",
        long_text,
        long_text[:-9],
        *["same"] * 30,
    ]
    rows = [
        *enumerate(texts, -3),
        (0, "one"),
        (0, "else"),
        (None, "same"),
        (None, "alone"),
    ]
    actual = rows_of(near_duplicate_groups(create_documents_df(spark, rows)))
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual],
        list(brute_force(rows)),
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, ""),
        (5, "c"),
        (None, "c"),
    ]
    deduped_df = drop_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "copies"
    )
    assert_same_rows(deduped_df, [(doc_id, "extra") for doc_id in (1, 3, 5, None)])


def test_empty_input_returns_no_rows(spark):
    assert rows_of(near_duplicate_groups(create_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, sample):
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force(sample_documents(sample.folder))
    ]
    assert_same_rows(queries.near_duplicates(spark, sample.folder), expected)
