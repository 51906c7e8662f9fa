"""Schema and segment metadata for a table in a dataset."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from driftdock.functions.sql_text import to_ddl
from driftdock.runtime.folders import Folder

# Lineage fields of a row or dead letter. The last two are set only if the messages provide them.
ORIGIN_FIELDS = {
    "table_name": "string",
    "batch": "string",
    "message_id": "bigint",
    "file_name": "string",
}
ORIGIN_TYPE = (
    f"struct<{','.join(f'{name}:{dtype}' for name, dtype in ORIGIN_FIELDS.items())}>"
)

# Stored with every ingested row. A third metadata column, _batch, identifies the row's segment.
METADATA_COLUMNS = {"_seq": "bigint", "_metadata": ORIGIN_TYPE}


class Column(NamedTuple):
    """A column definition, with the event and the journal entry that added it."""

    name: str
    type: str
    added_seq: int | None
    entry: int


@dataclass
class Table:
    """A table's columns and segments (the folders of Parquet files that store its rows).

    ``successors`` maps each ``retired`` segment to the segment that replaced it. ``last_retyped``
    is the journal entry that last changed a column's type.
    """

    name: str
    folder: Folder
    columns: list[Column] = field(default_factory=list)
    segments: dict[str, Folder] = field(default_factory=dict)
    retired: dict[str, Folder] = field(default_factory=dict)
    successors: dict[str, str] = field(default_factory=dict)
    last_retyped: int = 0

    @property
    def column_types(self) -> dict[str, str]:
        """Column types by name, in schema order, excluding metadata columns."""
        return {column.name: column.type for column in self.columns}

    def segments_holding(self, labels: Iterable[str]) -> list[Folder]:
        """Return the active segments that contain rows from the batches with these labels."""
        active_labels = set()
        for label in labels:
            while label in self.successors:
                label = self.successors[label]
            active_labels.add(label)
        return [
            folder for label, folder in self.segments.items() if label in active_labels
        ]


def file_schema(column_types: Mapping[str, str]) -> str:
    """Return the DDL schema for reading and writing segments with these columns."""
    return to_ddl({**METADATA_COLUMNS, **column_types})
