"""Tests that pruned vector search exactly matches brute-force scoring of all pairs."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from driftdock.llm import queries, vector_search
from driftdock.llm.vector_search import quantise, top_inner_products
from driftdock.runtime.frames import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, rows_of


def create_vectors_df(spark, rows, element_type="BIGINT"):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    df = create_local_df(
        spark, records, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )
    return with_clashing_columns(df.coalesce(2))


def brute_force(query_ids, vectors, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def anisotropic_vectors(count):
    """Generate vectors with widely varying norms and variance concentrated in a few dimensions."""
    rng = np.random.default_rng(1)
    scales = rng.lognormal(3, 1, (count, 1)) * 0.7 ** np.arange(12)
    return np.rint(rng.normal(size=(count, 12)) * scales).astype(int)


@pytest.mark.parametrize("block_components", [2**21, 12 * 40])
def test_top_k_matches_brute_force_across_block_sizes(spark, block_components):
    matrix = anisotropic_vectors(300)
    matrix[::3], matrix[7] = 9 * matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    df = create_vectors_df(spark, vectors.items())
    queries_df = df.filter("vec_id < 60")
    result_df = top_inner_products(queries_df, df, 4, block_components=block_components)
    assert_same_rows(result_df, list(brute_force(range(60), vectors, 4)))


def test_bounds_prune_nearly_all_candidates_before_exact_scoring(monkeypatch):
    vectors = anisotropic_vectors(3000).tolist()
    scored_candidates = []
    original_exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_candidates.extend(args[1]) or original_exact_scores(*args),
    )
    tile = {
        "is_query": [True] * 20 + [False] * 3000,
        "id": [*range(20), *range(3000)],
        "vector": vectors[:20] + vectors,
    }
    (actual,) = vector_search._search_tile(5, True, [pa.record_batch(tile)])
    expected = brute_force(range(20), dict(enumerate(vectors)), 5)
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert len(scored_candidates) < 0.05 * 20 * 3000


def test_handles_edge_case_inputs(spark):
    valid_vectors = {1: [2, 1], 2: [3], 3: [], 4: [-1, 5, 7]}
    ignored_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (1, [2, 1]), (1, [1, 9])]
    df = create_vectors_df(spark, [*valid_vectors.items(), *ignored_rows])
    assert_same_rows(
        top_inner_products(df, df, 5),
        list(brute_force(valid_vectors, valid_vectors, 5)),
    )


def test_repeated_ids_are_deduplicated_per_tile(spark):
    df = spark.range(3000).selectExpr(
        "false AS is_query", "least(id, 9) id", "array(id) vector"
    )
    tiled_df = vector_search._replicate_to_tiles(df, block_components=100).selectExpr(
        "id", "vector[0]"
    )
    assert_same_rows(tiled_df, [*((n, n) for n in range(9)), (9, 2999)])


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    df = create_vectors_df(
        spark, enumerate([[2**40 + 1], [2**22 + 1], [2**40], [-(2**40)]])
    )
    result_df = (
        top_inner_products(df.filter("vec_id = 0"), df, 3)
        .orderBy("rank")
        .select("score")
    )
    assert rows_of(result_df) == [
        (2**63 - 1,),
        ((2**40 + 1) * (2**22 + 1),),
        (-(2**63),),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = create_vectors_df(spark, rows)
    assert rows_of(top_inner_products(df, df, 5)) == []


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None, [], [1e30]]
    df = create_vectors_df(spark, enumerate(vectors), "FLOAT").select(
        quantise(col("embedding"))
    )
    assert [vector for (vector,) in rows_of(df)] == [
        [128, -1],
        *[None] * 4,
        [],
        [2**63 - 1],
    ]


def test_query_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW embeddings AS FROM '{sample.folder}/embeddings.parquet'")
    expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, sample.folder), expected)
