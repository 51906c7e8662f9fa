"""Compact the small files produced by appends into fewer, larger files."""

import math
from functools import partial
from uuid import uuid4

from driftdock.runtime.actions import run_concurrently
from driftdock.runtime.frames import read_folders
from driftdock.storage.dataset import Batch, Dataset
from driftdock.storage.table import Table, file_schema

DEFAULT_TARGET_BYTES = 256 * 2**20


def compact_tables(dataset: Dataset, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Compact each table's small files into files near the target size, using its current schema.

    Segments whose files are already large enough are not read. The new segments replace the old
    ones in a single journal entry, so an interrupted compaction has no effect and loaders can keep
    running. The old files are left in place for readers that still use them; see
    ``retired_folders``.
    """
    dataset.refresh()
    tables = list(dataset.tables.values())
    candidates = run_concurrently(
        dataset.spark,
        (partial(_small_segments, table, target_bytes) for table in tables),
    )
    to_compact = {
        table.name: sizes for table, sizes in zip(tables, candidates) if sizes
    }
    if not to_compact:
        return
    batch = dataset.begin(f"compact-{uuid4().hex}")
    run_concurrently(
        dataset.spark,
        (
            partial(_rewrite, dataset, batch, name, to_compact[name], target_bytes)
            for name in to_compact
        ),
    )
    dataset.finish(batch, written=to_compact, replaced=to_compact)


def _small_segments(table: Table, target_bytes: int) -> dict[str, int]:
    """Return the byte size of each segment to compact; empty if the file count would not drop."""
    file_sizes = {
        label: folder.file_sizes() for label, folder in table.segments.items()
    }
    fits_one_file = sum(map(sum, file_sizes.values())) <= target_bytes
    segment_bytes = {
        label: sum(sizes)
        for label, sizes in file_sizes.items()
        if fits_one_file or sum(sizes) < len(sizes) * target_bytes / 2
    }
    file_count = sum(len(file_sizes[label]) for label in segment_bytes)
    return (
        segment_bytes if _files_needed(segment_bytes, target_bytes) < file_count else {}
    )


def _files_needed(segment_bytes: dict[str, int], target_bytes: int) -> int:
    return math.ceil(sum(segment_bytes.values()) / target_bytes)


def _rewrite(
    dataset: Dataset,
    batch: Batch,
    name: str,
    segment_bytes: dict[str, int],
    target_bytes: int,
) -> None:
    table = dataset.tables[name]
    folders = [table.segments[label] for label in segment_bytes]
    df = read_folders(dataset.spark, folders, file_schema(table.column_types))
    dataset.write_segment(
        batch, name, df.coalesce(_files_needed(segment_bytes, target_bytes))
    )


def count_files(dataset: Dataset) -> dict[str, int]:
    """Return the number of data files in each table."""
    dataset.refresh()
    return {
        name: sum(len(folder.file_sizes()) for folder in table.segments.values())
        for name, table in dataset.tables.items()
    }


def retired_folders(dataset: Dataset) -> list[str]:
    """Return the replaced folders owned by the dataset, for a retention job to delete."""
    dataset.refresh()
    return [
        folder.path
        for table in dataset.tables.values()
        for folder in table.retired.values()
        if folder.path.startswith(f"{table.folder}/") and folder.exists()
    ]
