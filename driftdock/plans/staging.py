"""Stage a batch of messages once and route its events to tables or dead letters."""

import hashlib
import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftdock.functions.json_text import replace_lone_surrogates
from driftdock.functions.sql_text import is_one_of
from driftdock.operators.dead_letters import with_dead_letter
from driftdock.operators.inference import pack_events, unpack_events
from driftdock.operators.routing import (
    NEEDS_NO_CONVERSION,
    route_events,
    flag_rejected_rows,
)
from driftdock.operators.rows import coerce_values
from driftdock.operators.shapes import event_shapes, match_columns
from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import read_folders
from driftdock.storage.dead_letters import LETTERS_SCHEMA
from driftdock.storage.table import ORIGIN_TYPE

_ROWS_SCHEMA = (
    f"seq BIGINT, origin {ORIGIN_TYPE}, table_name STRING, "
    "signature STRING, is_plain BOOLEAN, message STRING, conformed STRING"
)

# Reserved partition values. They cannot collide with table names, which never start with a digit.
# Table names over the length limit are hashed to form the folder name.
_REJECTED, _UNPARSED = "0", "2"
_MAX_NAME_LENGTH = 64

# Small row groups let a staged file be split across tasks when cores would otherwise be idle.
_ROW_GROUP_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**20


class StagedBatch:
    """Parsed ``events``, written once to a new ``folder`` and partitioned by table.

    Each table has its own schema and needs a separate write. Partitioning the batch once lets each
    write scan only its own rows. The rebalance splits a high-volume table across many tasks and
    coalesces a low-volume one into a single file. ``shapes`` is computed from the staged data's
    narrow columns.

    Events that ``match_events_by_layout`` left without a schema are staged separately, then run
    through ``parse`` and appended. Writing these few twice is cheaper than fully parsing the rest.
    """

    def __init__(
        self,
        events: DataFrame,
        folder: Folder,
        parse: Callable[[DataFrame], DataFrame] | None = None,
    ):
        reader = folder.spark.read.schema(_write_events(events, folder))
        if unparsed := _list_destination_folders(folder).get(_UNPARSED):
            raw_columns = ("seq", "CAST(message AS BINARY) AS payload", "origin.*")
            _write_events(
                parse(reader.parquet(unparsed.path).selectExpr(*raw_columns)),
                folder,
                "append",
            )
        self.folder = folder
        staged_df = reader.parquet(folder.path).filter(f"destination != '{_UNPARSED}'")
        self.events = unpack_events(staged_df)
        self.valid_events = self.events.filter(f"destination != '{_REJECTED}'")
        self.shapes = event_shapes(self.valid_events)


class RoutedBatch:
    """Splits a staged batch into per-table rows and dead letters.

    Most events load unchanged and are read directly from staging. Only the rest are written to
    the new ``folder``, as dead letters or as messages with coerced values. Call both
    ``reject_invalid`` and ``judge_valid``, in either order, before reading any results.
    """

    def __init__(self, staged: StagedBatch, folder: Folder):
        self.spark = folder.spark
        self._staged, self._folder = staged, folder
        self._as_sent = _list_destination_folders(staged.folder)
        self._invalid: dict[str, Folder] = {}
        self._exceptions: dict[str, Folder] = {}

    def reject_invalid(self) -> None:
        """Convert events without a schema to dead letters. Does not depend on table schemas."""
        if _REJECTED in self._as_sent:
            invalid_df = self._staged.events.filter(f"destination = '{_REJECTED}'")
            rejected_df = invalid_df.selectExpr(
                "*", "false AS accepted", "error AS reason"
            )
            letters = with_dead_letter(rejected_df).select(
                "seq", "origin", "letter", "destination"
            )
            _write_by_destination(letters, self._folder / "invalid")
            self._invalid = _list_destination_folders(self._folder / "invalid")

    def judge_valid(self, schemas: DataFrame) -> None:
        """Reject or coerce valid events that do not already match ``schemas``.

        This is expensive and prone to skew: most such events may belong to one table staged in a
        few files. They are therefore rebalanced across tasks before their values are read.
        """
        matched_df = match_columns(
            self._staged.valid_events, schemas, self._staged.shapes
        )
        rebalanced_df = matched_df.filter(f"NOT {NEEDS_NO_CONVERSION}").hint(
            "rebalance", "seq"
        )
        routed_df = flag_rejected_rows(route_events(rebalanced_df))
        output_df = coerce_values(with_dead_letter(routed_df)).selectExpr(
            "seq",
            "origin",
            "table_name",
            "conformed",
            "letter",
            f"IF(accepted, destination, '{_REJECTED}') AS destination",
        )
        _write_by_destination(output_df, self._folder / "exceptions")
        self._exceptions = _list_destination_folders(self._folder / "exceptions")

    def letters(self) -> DataFrame | None:
        """Return the dead letters, or ``None`` if there are none."""
        folders = [
            partitions[_REJECTED]
            for partitions in (self._invalid, self._exceptions)
            if _REJECTED in partitions
        ]
        return self._read(folders, LETTERS_SCHEMA) if folders else None

    def has_events_for(self, table: str) -> bool:
        """Return whether any valid event targets the table."""
        return _destination_key(table) in self._as_sent

    def accepted(self, table: str, column_types: Mapping[str, str]) -> DataFrame:
        """Return a table's accepted events, including the ``conformed`` column.

        ``column_types`` must match the schema that the events were validated against.
        """
        key = _destination_key(table)
        folders = [
            partitions[key]
            for partitions in (self._as_sent, self._exceptions)
            if key in partitions
        ]
        has_column = is_one_of("field", map(":".join, column_types.items()))
        matches_schema = (
            f"is_plain AND forall(split(signature, ','), field -> {has_column})"
        )
        conformed_expr = (
            f"coalesce(conformed, {replace_lone_surrogates('message')}) AS conformed"
        )
        return (
            self._read(folders, _ROWS_SCHEMA)
            .filter(f"conformed IS NOT NULL OR {matches_schema}")
            .selectExpr("seq", "origin", "table_name", conformed_expr)
        )

    def _read(self, folders: list[Folder], schema: str) -> DataFrame:
        """Read and coalesce the folders to avoid one output file per small input file."""
        num_tasks = math.ceil(
            sum(folder.total_bytes() for folder in folders) / _MIN_BYTES_PER_TASK
        )
        return read_folders(self.spark, folders, schema).coalesce(num_tasks)


def _write_events(events: DataFrame, folder: Folder, mode: str = "error") -> StructType:
    """Write events partitioned by destination table and return the written schema."""
    destination_expr = f"""CASE
        WHEN error IS NOT NULL THEN '{_REJECTED}'
        WHEN table_name IS NULL THEN '{_UNPARSED}'
        WHEN octet_length(table_name) <= {_MAX_NAME_LENGTH} THEN table_name
        ELSE '1' || sha2(table_name, 256)
    END AS destination"""
    packed_df = pack_events(events, ["origin", destination_expr])
    _write_by_destination(packed_df.hint("rebalance", "destination"), folder, mode)
    return packed_df.schema


def _destination_key(table: str) -> str:
    if len(table) <= _MAX_NAME_LENGTH:
        return table
    return f"1{hashlib.sha256(table.encode()).hexdigest()}"


def _list_destination_folders(parent: Folder) -> dict[str, Folder]:
    return {name.removeprefix("destination="): parent / name for name in parent.names()}


def _write_by_destination(df: DataFrame, folder: Folder, mode: str = "error") -> None:
    writer = df.write.partitionBy("destination").option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.mode(mode).parquet(folder.path)
