"""Exact maximum inner product search (MIPS).

Queries and candidates are partitioned into blocks of bounded size. Each task searches one block of
candidates for one block of queries, as in FEXIPRO (Li et al., 2017):

- Candidates are scanned by descending norm. A query terminates early once the product of the
  norms falls below its k-th best score.
- All vectors are rotated onto the candidates' singular vectors, so that a partial sum over the
  leading coordinates captures most of an inner product. By Cauchy-Schwarz, the remainder is at
  most the product of the residual norms.
- Exact integer scores are computed only for pairs whose upper bound reaches the k-th best score.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
)

from driftdock.llm.batches import Batches, Columns, column, map_groups

# Fraction of the candidates' total squared norm captured by the leading coordinates.
_LEADING_ENERGY = 0.9

# Bounds are widened by this fraction of the norm product, well above any rounding error.
_ROUNDING_MARGIN = 1e-9

_QUERIES_AT_ONCE = 512
_CANDIDATES_AT_ONCE = 1024
_PRODUCTS_AT_ONCE = 2**20

_INT64 = np.iinfo(np.int64)


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    block_components: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``(query_id, rank, vec_id, score)``.

    Vectors are integer arrays; see ``quantise``. Ties are broken by the smaller id, and a query
    with fewer than ``k`` candidates returns all of them. Other columns are ignored.

    Rows with a null id, vector or component are skipped. Shorter vectors, including empty ones,
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Scores are clamped to the ``BIGINT`` range. Empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(
            lit(is_query).alias("is_query"),
            column(id_column).cast("bigint").alias("id"),
            column(vector_column).cast("array<bigint>").alias("vector"),
        )
        for is_query, df in ((True, queries), (False, candidates))
    ]
    rows = (
        inputs[0]
        .union(inputs[1])
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    )
    search = partial(_search_tile, k, exclude_own_id)
    schema = "query_id BIGINT, vec_id BIGINT, score BIGINT"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        map_groups(
            _replicate_to_tiles(rows, block_components), ["tile"], search, schema
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _replicate_to_tiles(rows: DataFrame, block_components: int) -> DataFrame:
    """Deduplicate rows by id and replicate each to every tile of its block.

    Blocks are hashed by id, so identical vectors are spread across them. Duplicate ids are
    aggregated map-side, so no single id can skew a tile.
    """
    n_queries, n_candidates, n_dims = rows.selectExpr(
        "count_if(is_query)", "count_if(NOT is_query)", "max(size(vector))"
    ).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    block_rows = max(1, block_components // (n_dims or 1))
    query_blocks = max(1, math.ceil(n_queries / block_rows))
    min_parallel_blocks = min(
        cores // query_blocks, n_candidates // _CANDIDATES_AT_ONCE
    )
    candidate_blocks = max(1, math.ceil(n_candidates / block_rows), min_parallel_blocks)
    tiles_sql = f"""IF(
        is_query,
        transform(sequence(0L, {candidate_blocks - 1}L),
            block -> pmod(xxhash64(id), {query_blocks}) * {candidate_blocks} + block),
        transform(sequence(0L, {query_blocks - 1}L),
            block -> block * {candidate_blocks} + pmod(xxhash64(id), {candidate_blocks}))
    )"""
    n_partitions = min(query_blocks * candidate_blocks, 16 * cores)
    deduplicated = rows.groupBy("is_query", "id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("tile", explode(expr(tiles_sql))).repartition(
        n_partitions, "tile"
    )


class _Block(NamedTuple):
    """Vectors with their norms, leading rotated coordinates and residual norms."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    leading: np.ndarray
    residuals: np.ndarray

    def part(self, rows: slice | np.ndarray) -> "_Block":
        return _Block(*(values[rows] for values in self))


def _search_tile(k: int, exclude_own_id: bool, batches: Batches) -> Iterator[Columns]:
    tile = pa.Table.from_batches(batches)
    is_query = tile["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return
    sizes = pc.list_value_length(tile["vector"]).to_numpy()
    ids = tile["id"].to_numpy()
    vectors = np.zeros((len(tile), max(1, sizes.max())), np.int64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = pc.list_flatten(
        tile["vector"]
    )

    _, singular_values, axes = np.linalg.svd(vectors[~is_query], full_matrices=False)
    energy = np.cumsum(singular_values**2)
    n_leading = 1 + np.searchsorted(energy, _LEADING_ENERGY * energy[-1])
    queries, candidates = (
        _build_rotated_block(ids[mask], vectors[mask], axes, n_leading)
        for mask in (is_query, ~is_query)
    )
    candidates = candidates.part(np.argsort(-candidates.lengths))
    for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_batch = queries.part(slice(start, start + _QUERIES_AT_ONCE))
        rows, candidate_ids, scores = _search_top_k(
            query_batch, candidates, k, exclude_own_id
        )
        yield query_batch.ids[rows], candidate_ids, scores


def _build_rotated_block(
    ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, n_leading: int
) -> _Block:
    residual_norms = np.linalg.norm(vectors @ axes[n_leading:].T, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    return _Block(ids, vectors, norms, vectors @ axes[:n_leading].T, residual_norms)


def _search_top_k(
    queries: _Block, candidates: _Block, k: int, exclude_own_id: bool
) -> np.ndarray:
    """Return each query's top ``k`` as a 3-row array of query indices, candidate ids and scores."""
    top_k = np.empty((3, 0), np.int64)
    kth_scores = np.full(len(queries.ids), -np.inf)
    start = 0
    batch_size = min(2 * k, _CANDIDATES_AT_ONCE)
    while start < len(candidates.ids):
        batch = candidates.part(slice(start, start + batch_size))
        start = start + batch_size
        batch_size = min(2 * batch_size, _CANDIDATES_AT_ONCE)
        norm_bounds = queries.lengths * batch.lengths[0]
        thresholds = kth_scores - _ROUNDING_MARGIN * norm_bounds
        active_rows = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active_rows):
            break

        upper_bounds = queries.leading[active_rows] @ batch.leading.T
        upper_bounds += np.outer(queries.residuals[active_rows], batch.residuals)
        needs_scoring = upper_bounds >= thresholds[active_rows, None]
        if exclude_own_id:
            needs_scoring &= queries.ids[active_rows, None] != batch.ids
        rows, columns = np.nonzero(needs_scoring)
        rows = active_rows[rows]

        scores = _exact_scores(
            queries.vectors, rows, batch.vectors, columns, norm_bounds.max()
        )
        new_hits = np.stack([rows, batch.ids[columns], scores])[
            :, scores >= thresholds[rows]
        ]
        top_k = np.hstack([top_k, new_hits])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = 1 + np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        kth_scores[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return top_k


def _exact_scores(
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    columns: np.ndarray,
    ceiling: float,
) -> np.ndarray:
    """Compute the given pairs' inner products, using Python integers if int64 might overflow."""
    dtype = np.int64 if ceiling < 2**62 else object
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _PRODUCTS_AT_ONCE // left.shape[1])
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        products = np.multiply(left[rows[pairs]], right[columns[pairs]], dtype=dtype)
        scores[pairs] = products.sum(axis=1).clip(_INT64.min, _INT64.max)
    return scores
