"""Load a directory of input tables into memory and apply the reference ingestion rules."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

import pyarrow.parquet

from tests.model.rules import Warehouse, parse, strict_json


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def most_common(values):
    """Return the most frequent value, breaking ties by the smallest value."""
    values = list(values)
    return min(
        set(values), key=lambda value: (-values.count(value), value), default=None
    )


def micros(duration):
    return duration // timedelta(microseconds=1)


@dataclass
class DeadLetter:
    letter_id: int
    publish_time: datetime
    reason: str = "unreadable"
    location: str | None = None
    table: str | None = None
    sent: dict | None = None


def parse_dead_letter(letter_id, publish_time, payload):
    def string_or_none(value):
        return value if isinstance(value, str) else None

    match parsed := strict_json(payload):
        case {"error": {"reason": str(reason)} as error, "data": str()}:
            location = string_or_none(error.get("location"))
            table = string_or_none(parsed.get("table"))
            return DeadLetter(letter_id, publish_time, reason, location, table, parsed)
    return DeadLetter(letter_id, publish_time)


class ReferenceModel:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pyarrow.parquet.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def catalog(self):
        schemas = defaultdict(dict)
        for row in sorted(
            self.table("catalog_columns"), key=lambda row: row["ordinal"]
        ):
            schemas[row["table_name"]][row["column_name"]] = row["column_type"]
        return dict(schemas)

    @cached_property
    def events(self):
        return sorted(
            map(parse, self.table("broker_messages")), key=lambda event: event.seq
        )

    @property
    def split_at_march_29(self):
        partitions = group_by(self.events, lambda event: event.day >= date(2025, 3, 29))
        return partitions[False], partitions[True]

    @cached_property
    def valid(self):
        return [event for event in self.events if not event.error]

    @cached_property
    def well_formed(self):
        return [event for event in self.events if event.record]

    @cached_property
    def fields(self):
        """Return (event, key, value) for each field of each well-formed message."""
        return [
            (event, *entry)
            for event in self.well_formed
            for entry in event.record.items()
        ]

    @cached_property
    def _loaded(self):
        warehouse = Warehouse(self.catalog)
        return warehouse, warehouse.load(self.events)

    @property
    def warehouse(self):
        return self._loaded[0]

    @property
    def judged(self):
        return self._loaded[1]

    def landed(self, table):
        return [event for event in self.judged if event.row and event.table == table]

    @cached_property
    def letters(self):
        rows_by_id = {
            row["letter_id"]: row for row in self.table("dead_letter_backlog")
        }
        return [parse_dead_letter(**row) for row in rows_by_id.values()]
