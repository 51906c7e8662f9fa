"""Load one batch of messages: every message becomes one typed row or one dead letter.

1. Parse every message, infer its schema, and stage the events by table in the shared folder.
2. Merge their schemas and record new tables and columns in the dataset. Concurrently, convert
   events without a schema to dead letters.
3. Validate events that do not already match their table's schema, and reject or coerce them.
4. Write each table's rows and the dead letters, then commit the batch.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from driftdock.functions.sql_text import literal
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.envelope import parse_envelope
from driftdock.operators.evolution import select_added_columns, merge_shapes
from driftdock.operators.inference import infer_event_schema
from driftdock.operators.layouts import match_events_by_layout
from driftdock.operators.repairs import repair_records
from driftdock.operators.rows import to_typed_rows
from driftdock.plans.staging import RoutedBatch, StagedBatch
from driftdock.runtime.actions import RetryPolicy, run_concurrently
from driftdock.runtime.folders import Folder, safe_name
from driftdock.runtime.frames import estimated_bytes
from driftdock.runtime.scratch import shared_folder
from driftdock.storage.dataset import Batch, Dataset
from driftdock.storage.dead_letters import DeadLetters
from driftdock.storage.live_database import LiveDatabase
from driftdock.storage.table import ORIGIN_FIELDS

_log = logging.getLogger(__name__)

# Below this batch size, detecting common layouts costs about as much time as it saves.
_MIN_BYTES_FOR_LAYOUTS = 64 * 2**20


@dataclass(frozen=True)
class Loader:
    """Loads message batches into a dataset and routes rejects to a dead-letter destination.

    With ``evolve`` off, schemas are frozen: messages for unknown tables or columns are rejected.
    With ``repair`` on, records pass through ``repair_records`` before schema inference.
    """

    dataset: Dataset | LiveDatabase
    dead_letters: DeadLetters
    evolve: bool = True
    repair: bool = False
    time_rule: TimeRule = DEFAULT_TIME_RULE
    retry: RetryPolicy = RetryPolicy()

    def reopened(self) -> "Loader":
        """Return a copy with its own dataset handle, for use in another thread or run."""
        return replace(self, dataset=self.dataset.reopened())

    def load(self, messages: DataFrame, batch_name: str) -> None:
        """Load messages exactly once. ``batch_name`` must be unique within the dataset.

        Transient failures are retried. After any failure, calling again with the same name and
        messages completes the batch. Reloading a committed batch is a no-op.
        """
        if self.dataset.has_finished(batch_name):
            self.dataset.register()
            return
        self.retry.run(partial(self._attempt, messages, batch_name))

    def parse(self, messages: DataFrame, batch_name: str) -> DataFrame:
        """Parse messages into events and attach the ``origin`` metadata stored with each one."""
        records = parse_envelope(
            messages.select("seq", "payload", *_passthrough_columns(messages))
        )
        if self.repair:
            records = repair_records(records, self.time_rule)
        return _with_origin(infer_event_schema(records, self.time_rule), batch_name)

    def stage(
        self, messages: DataFrame, batch_name: str, folder: Folder
    ) -> StagedBatch:
        """Parse messages into a new staging folder (the first phase of ``load``).

        For batches known to be large, each common layout is parsed only once, unless repairs are
        enabled, since they need every message's values.
        """
        if self.repair or (estimated_bytes(messages) or 0) < _MIN_BYTES_FOR_LAYOUTS:
            return StagedBatch(self.parse(messages, batch_name), folder)
        projected_df = messages.select(
            "seq", "payload", *_passthrough_columns(messages)
        )
        events = _with_origin(
            match_events_by_layout(projected_df, self.time_rule), batch_name
        )
        return StagedBatch(events, folder, partial(self.parse, batch_name=batch_name))

    def begin(self, shapes: DataFrame, batch_name: str) -> Batch:
        """Begin a batch, adding new tables and columns from ``shapes`` if ``evolve`` is on."""

        def get_added_columns(current_schemas: DataFrame) -> DataFrame:
            return select_added_columns(merge_shapes(shapes, current_schemas))

        return self.dataset.begin(
            batch_name, get_added_columns if self.evolve else None
        )

    def land(self, staged: StagedBatch, batch_name: str) -> None:
        """Evolve schemas, then write rows and dead letters (the second phase of ``load``)."""
        dataset = self.dataset
        with shared_folder(dataset.spark).temporary_child("staged") as folder:
            routed = RoutedBatch(staged, folder)
            # Overlap the schema merge and catalog update with other work to keep the cluster busy.
            begin = partial(self.begin, staged.shapes, batch_name)
            batch, _ = run_concurrently(dataset.spark, [begin, routed.reject_invalid])
            column_types = dataset.column_types(batch)
            schemas = dataset.schemas(batch)
            run_concurrently(
                dataset.spark, [partial(routed.judge_valid, schemas), dataset.register]
            )

            def write_table(table: str) -> None:
                accepted = routed.accepted(table, column_types[table])
                dataset.write_segment(
                    batch, table, self.table_rows(accepted, column_types[table])
                )

            tables = list(filter(routed.has_events_for, column_types))
            writes = [partial(write_table, table) for table in tables]
            if (letters := routed.letters()) is not None:
                writes.insert(0, partial(self.dead_letters.write, letters, batch.label))
            run_concurrently(dataset.spark, writes)
        dataset.finish(batch, written=tables)
        _log.info(
            "batch %s is complete and wrote to %d tables", batch_name, len(tables)
        )

    def table_rows(
        self, accepted: DataFrame, column_types: Mapping[str, str]
    ) -> DataFrame:
        """Convert one table's accepted, coerced events to typed rows for a segment."""
        metadata_columns = ("seq AS _seq", "origin AS _metadata")
        return to_typed_rows(accepted, column_types, metadata_columns, self.time_rule)

    def _attempt(self, messages: DataFrame, batch_name: str) -> None:
        with shared_folder(self.dataset.spark).temporary_child("staged") as folder:
            self.land(self.stage(messages, batch_name, folder), batch_name)


def _passthrough_columns(df: DataFrame) -> list[str]:
    return [name for name in ("message_id", "file_name") if name in df.columns]


def _with_origin(events: DataFrame, batch_name: str) -> DataFrame:
    column_exprs = {
        name: name for name in ("table_name", *_passthrough_columns(events))
    }
    field_exprs = column_exprs | {"batch": literal(batch_name)}
    origin_sql = ", ".join(
        f"try_cast({field_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in ORIGIN_FIELDS.items()
    )
    return events.selectExpr(
        "CAST(seq AS BIGINT) AS seq",
        "* EXCEPT (seq)",
        f"struct({origin_sql}) AS origin",
    )


def load_into_database(
    messages: DataFrame, database: str, dead_letters: DeadLetters, batch_name: str
) -> None:
    """Load messages into an existing catalog database, exactly once per ``batch_name``.

    No schema is required; see ``LiveDatabase``. Progress is tracked alongside the dead letters.
    """
    Loader(open_live_database(database, dead_letters), dead_letters).load(
        messages, batch_name
    )


def open_live_database(database: str, dead_letters: DeadLetters) -> LiveDatabase:
    """Open an existing database, tracking load progress in a hidden dead-letter subfolder."""
    folder = dead_letters.folder
    return LiveDatabase(
        folder.spark, database, folder / "_progress" / safe_name(database)
    )
