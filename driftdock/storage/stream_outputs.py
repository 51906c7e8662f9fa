"""Idempotent streaming sinks that are written once per micro-batch and unaffected by replays."""

from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import read_folders

# Batch ID of the snapshot that holds the initial state, before the first micro-batch.
INITIAL_BATCH_ID = -1

_COMPACTION_FACTOR = 10


class BatchLog:
    """An append-only Parquet table with one subfolder per micro-batch."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows, unless they have already been written."""
        self.folder.publish(
            _subfolder(batch_id), lambda staging: rows.write.parquet(staging.path)
        )

    def has(self, batch_id: int) -> bool:
        """Return whether this micro-batch has been written."""
        return (self.folder / _subfolder(batch_id)).exists()

    def batch_ids(self) -> list[int]:
        """Return the IDs of all written micro-batches in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.folder.names())

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all micro-batches, or only ``batch_ids``, which avoids a full directory listing."""
        selected_ids = (
            self.batch_ids() if batch_ids is None else filter(self.has, batch_ids)
        )
        folders = (self.folder / _subfolder(batch_id) for batch_id in selected_ids)
        return read_folders(self.folder.spark, folders, self.schema)


def _subfolder(batch_id: int) -> str:
    return f"micro_batch={batch_id}"


class CompactingLog:
    """An append-only log with tiered compaction, keeping per-batch overhead nearly constant.

    Every ten folders are also compacted into one, every ten of those into another, and so on. The
    number of folders opened to read n micro-batches is therefore the digit sum of n. With an
    integer ``partition`` column, reads are pruned to the requested partitions.
    """

    def __init__(self, folder: Folder, schema: str, partition: str | None = None):
        self.folder = folder
        self.schema = schema
        self.partition = partition

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows and run any pending compactions, skipping completed work."""
        self._publish(rows, range(batch_id, batch_id + 1))
        for batch_range in _compaction_ranges(batch_id + 1):
            if not self._folder_of(batch_range).exists():
                merged_df = self._read([batch_range], None)
                self._publish(
                    merged_df.hint("rebalance", *filter(None, [self.partition])),
                    batch_range,
                )

    def read(self, before: int, only: Collection[int] | None = None) -> DataFrame:
        """Read micro-batches with IDs below ``before``, optionally pruned to partitions ``only``."""
        return self._read(_compaction_ranges(before), only)

    def _publish(self, rows: DataFrame, batch_range: range) -> None:
        writer = rows.withColumn("part", expr(self.partition or "0")).write.partitionBy(
            "part"
        )
        self.folder.publish(
            self._folder_of(batch_range).name,
            lambda staging: writer.parquet(staging.path),
        )

    def _read(
        self, batch_ranges: Iterable[range], only: Collection[int] | None
    ) -> DataFrame:
        partition_folders = []
        for folder in (
            folder
            for batch_range in batch_ranges
            for folder in self._holding(batch_range)
        ):
            names = (
                folder.names() if only is None else (f"part={value}" for value in only)
            )
            partition_folders += filter(
                Folder.exists, (folder / name for name in names)
            )
        return read_folders(self.folder.spark, partition_folders, self.schema)

    def _holding(self, batch_range: range) -> Iterator[Folder]:
        """Yield the range's folder or, if not yet compacted, the folders of its ten subranges."""
        if self._folder_of(batch_range).exists():
            yield self._folder_of(batch_range)
        elif subrange_size := len(batch_range) // _COMPACTION_FACTOR:
            for start in batch_range[::subrange_size]:
                yield from self._holding(range(start, start + subrange_size))

    def _folder_of(self, batch_range: range) -> Folder:
        return self.folder / f"{batch_range[0]}-{batch_range[-1]}"


def _compaction_ranges(count: int) -> Iterator[range]:
    """Split the first ``count`` micro-batches into the fewest ranges with power-of-ten lengths."""
    while count:
        length = 1
        while count % (length * _COMPACTION_FACTOR) == 0:
            length *= _COMPACTION_FACTOR
        yield range(count - length, count)
        count -= length


class StateTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only its input rows, so its cost is independent of table size. Reads merge the
    latest snapshot with subsequent upserts and keep the row with the highest ``precedence`` values
    for each key; by default, the most recently written one. A new snapshot is written after every
    ``snapshot_every`` upserts to keep read cost bounded.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = ("_batch",),
        snapshot_every: int = 20,
    ):
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.snapshot_every = snapshot_every
        self._snapshots = BatchLog(folder / "snapshots", f"{schema}, _batch BIGINT")
        self._upserts = BatchLog(folder / "upserts", f"{schema}, _batch BIGINT")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write a snapshot that replaces the table's contents as of this micro-batch."""
        self._snapshots.append(_with_batch_id(rows, batch_id), batch_id)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert rows for new keys and update existing keys, subject to ``precedence``."""
        self._upserts.append(_with_batch_id(rows, batch_id), batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.replace(self.read(as_of=batch_id), batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of a micro-batch, by default the latest.

        Passing ``as_of`` avoids listing all micro-batches.
        """
        if as_of is None:
            batch_ids = [*self._snapshots.batch_ids(), *self._upserts.batch_ids()]
            as_of = max(batch_ids, default=INITIAL_BATCH_ID)
        snapshot_id = next(
            filter(self._snapshots.has, range(as_of, -1, -1)), INITIAL_BATCH_ID
        )
        upserts_df = self._upserts.read(range(snapshot_id + 1, as_of + 1))
        return self.winners(self._snapshots.read([snapshot_id]).union(upserts_df)).drop(
            "_batch"
        )

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence.

        Partial aggregation within each task limits skew from hot keys.
        """
        value_cols = [
            name for name in rows.columns if name not in (*self.keys, *self.precedence)
        ]
        max_row = F.max(struct(*self.precedence, *value_cols)).alias("best")
        return (
            rows.groupBy(*self.keys)
            .agg(max_row)
            .select(*self.keys, "best.*")
            .select(rows.columns)
        )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.selectExpr("*", f"{batch_id}L AS _batch")
