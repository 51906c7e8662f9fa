"""Keep the latest row per key of an append-only table."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftdock.functions.sql_text import to_ddl
from driftdock.operators.envelope import filter_by_tables
from driftdock.plans.loader import Loader
from driftdock.runtime.folders import Folder
from driftdock.storage.stream_outputs import INITIAL_BATCH_ID, StateTable
from driftdock.streaming.runner import MicroBatch, for_each_batch


class LatestRows:
    """Loads one table from a stream and upserts its rows into ``state``, one row per key.

    ``columns`` maps state column names to types: the key first, then the timestamp, then any
    others. The latest row is kept, and ties are broken by the other columns in order, so late or
    duplicate rows do not affect the result. Rows with a null key or timestamp are skipped. The
    table must have these columns from the start.
    """

    def __init__(
        self, folder: Folder, loader: Loader, table: str, columns: Mapping[str, str]
    ):
        key, *order_by = self.columns = list(columns)
        self.loader = loader
        self.table = table
        self.checkpoint = folder / "checkpoint"
        self.state = StateTable(folder / "state", to_ddl(columns), [key], order_by)

    def seed(self, existing_rows: DataFrame) -> None:
        """Initialize the state from rows stored before the stream started."""
        self.state.replace(self._latest(existing_rows), INITIAL_BATCH_ID)

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume upserting from a stream of messages."""
        table_messages = filter_by_tables(messages, [self.table])
        return for_each_batch(table_messages, self._apply, self.checkpoint, interval)

    def _apply(self, batch: MicroBatch) -> None:
        self.loader.load(batch.rows, batch.name)
        loaded_rows = self.loader.dataset.rows_of_batch(self.table, batch.name)
        self.state.upsert(self._latest(loaded_rows), batch.number)

    def _latest(self, df: DataFrame) -> DataFrame:
        return self.state.winners(
            df.select(self.columns).dropna(subset=self.columns[:2])
        )
