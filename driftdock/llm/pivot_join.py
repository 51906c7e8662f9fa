"""Similarity self-join of 64-bit fingerprints by Hamming distance, using pivot filtering.

Each fingerprint's Hamming distances to a few reference fingerprints, the *pivots*, are computed
once. By the triangle inequality, the largest difference between two fingerprints' pivot distances
is a lower bound on the distance between them. This prunes nearly all pairs, and only the
remaining candidates are compared (LAESA; Micó, Oncina and Vidal, 1994).

Pivot distances concentrate around 32, so they cannot partition a large corpus across tasks.
Instead, the bits are split into ``max_distance + 1`` parts. Near-duplicates match exactly on at
least one part, so hashing every fingerprint into a bucket, or *cell*, by each part's value
co-locates every near-duplicate pair.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftdock.llm.batches import Batches, Columns, map_groups
from driftdock.runtime.frames import broadcast_if_small, union_all
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics

# A cell larger than this multiple of the target size counts as skewed and is repartitioned.
_CELL_SKEW_FACTOR = 4

_ROW_BATCH_SIZE = 128


def link_near_fingerprints(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all near-duplicate pairs.

    ``fingerprints`` has ``count`` distinct values of ``fingerprint``. Each cell emits at most one
    edge per member, rather than one per pair.
    """
    if not 0 <= max_distance < 64 or 2**max_distance > _CELL_SKEW_FACTOR * cell_size:
        raise ValueError(
            "max_distance must not be negative, and a larger one needs larger cells"
        )
    cells = _partition_into_cells(fingerprints, count, max_distance + 1, cell_size)
    build_edges = partial(_link_cell, max_distance, pivots)
    return map_groups(
        cells, ["level", "cell"], build_edges, "node BIGINT, other BIGINT"
    )


def _partition_into_cells(
    fingerprints: DataFrame, count: int, parts: int, cell_size: int
) -> DataFrame:
    """Return ``(level, cell, fingerprint)`` assignments with no skewed cells.

    A large cluster of near-duplicates shares most bits and skews a cell. Its members are
    repartitioned by the bits used so far (their ``mask``) plus each part of the remaining bits.
    """
    pending, masks, completed = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        {0},
        [],
    )
    while True:
        level = len(completed)
        n_cells = max(1, math.ceil(count * parts / cell_size))
        child_masks = {mask: _extend_mask(mask, parts) for mask in masks}
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in children)})"
            for mask, children in child_masks.items()
        )
        assignments = pending.selectExpr(
            "fingerprint",
            f"explode(map({map_entries})[mask]) AS mask",
            f"{level} AS level",
        ).withColumn(
            "cell", expr(f"pmod(xxhash64(level, mask, fingerprint & mask), {n_cells})")
        )
        skewed_cells, metrics = checkpoint_with_metrics(
            assignments.groupBy("cell")
            .count()
            .filter(col("count") > _CELL_SKEW_FACTOR * cell_size),
            members="sum(count)",
            size="24 * count(*)",
        )
        if not metrics["members"]:
            return union_all([*completed, assignments]).drop("mask")
        skewed_cells = broadcast_if_small(skewed_cells, metrics["size"])
        completed.append(assignments.join(skewed_cells, "cell", "left_anti"))
        pending = checkpoint(assignments.join(skewed_cells, "cell", "left_semi"))
        count, masks = metrics["members"], {
            mask for masks in child_masks.values() for mask in masks
        }


def _extend_mask(mask: int, parts: int) -> list[int]:
    """Return ``parts`` child masks, each adding a disjoint subset of the bits unset in ``mask``."""
    unset_bits = [
        bit for bit in (*(1 << n for n in range(63)), -(1 << 63)) if not mask & bit
    ]
    return [mask + sum(unset_bits[part::parts]) for part in range(parts)]


def _link_cell(max_distance: int, pivots: int, batches: Batches) -> Iterator[Columns]:
    fingerprints = np.unique(pa.Table.from_batches(batches)["fingerprint"].to_numpy())
    roots = np.arange(len(fingerprints))
    for left, right in find_near_pairs(
        fingerprints.view(np.uint64), max_distance, pivots
    ):
        roots = _union_sets(roots, left, right)
    has_parent = roots != np.arange(len(fingerprints))
    yield fingerprints[has_parent], fingerprints[roots[has_parent]]


def compute_pivot_distances(fingerprints: np.ndarray, pivots: int) -> np.ndarray:
    """Return one row of distances per pivot, choosing pivots by farthest-first traversal."""
    table = np.empty((pivots, len(fingerprints)), np.int8)
    min_distances = np.full(len(fingerprints), 64, np.int8)
    for distances in table:
        distances[:] = np.bitwise_count(
            fingerprints ^ fingerprints[min_distances.argmax()]
        )
        np.minimum(min_distances, distances, out=min_distances)
    return table


def find_near_pairs(
    fingerprints: np.ndarray, max_distance: int, pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs of unsigned fingerprints within ``max_distance``, in batches.

    Fingerprints are sorted by distance to the first pivot, so each batch is only compared with
    the window of candidates that this pivot cannot prune.
    """
    table = compute_pivot_distances(fingerprints, pivots)
    order = np.argsort(table[0], kind="stable")
    table = table.take(order, axis=1)
    for start in range(0, len(order), _ROW_BATCH_SIZE):
        batch = table[:, start : start + _ROW_BATCH_SIZE]
        window = table[
            :, start : np.searchsorted(table[0], batch[0, -1] + max_distance, "right")
        ]
        lower_bounds = np.zeros((batch.shape[1], window.shape[1]), np.int8)
        for batch_distances, window_distances in zip(batch, window):
            differences = np.abs(batch_distances[:, None] - window_distances)
            np.maximum(lower_bounds, differences, out=lower_bounds)
        rows, columns = np.nonzero(lower_bounds <= max_distance)
        left = order[start + rows]
        right = order[start + columns]
        distances = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        is_near = (rows < columns) & (distances <= max_distance)
        yield left[is_near], right[is_near]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each element to its set's minimum."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
