"""Reference implementation of the ingestion rules, applied to messages sequentially."""

import json
import math
import re
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ENVELOPE_ERRORS = ("malformed_json", "bad_table_name", "bad_data", "bad_column_name")
NOT_JSON = object()
CAST_FAILED = object()


@dataclass(frozen=True)
class Number:
    """A JSON number that preserves its source text."""

    text: str

    @property
    def exact(self):
        return Decimal(self.text)

    def whole_between(self, low, high):
        return low <= self.exact <= high and self.exact == int(self.exact)


def strict_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
            parse_int=Number,
            parse_float=Number,
        )
    except (ValueError, TypeError):
        return NOT_JSON


def to_json(value):
    if isinstance(value, Number):
        return value.text
    if isinstance(value, list):
        return f"[{','.join(map(to_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{to_json(v)}" for k, v in value.items())
            + "}"
        )
    return json.dumps(value)


def kind(value):
    json_types = {
        str: "string",
        Number: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "null")


def parse_time(value):
    formats = {
        r"\d\d-\d\d-\d{4} \d\d:\d\d:[0-5]\d\.\d{3}": "%d-%m-%Y %H:%M:%S.%f",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\.\d{6}": "%Y-%m-%d %H:%M:%S.%f",
    }
    for regex, fmt in formats.items():
        if isinstance(value, str) and re.fullmatch(regex, value, re.ASCII):
            try:
                return datetime.strptime(value, fmt).replace(tzinfo=UTC)
            except ValueError:
                return None
    return None


def scalar_type(value):
    return {"string": "string", "number": "double", "boolean": "boolean"}.get(
        kind(value)
    )


def field_type(key, value):
    if "time" in key:
        return "timestamp" if parse_time(value) else None
    if isinstance(value, list) and value and scalar_type(value[0]):
        return f"array<{scalar_type(value[0])}>"
    return scalar_type(value)


def is_identifier(name):
    return (
        isinstance(name, str)
        and re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name) is not None
    )


def invalid_keys(keys):
    lowercase_keys = [key.lower() for key in keys]
    return [
        key
        for key in keys
        if not is_identifier(key)
        or key.lower() in ("_seq", "_batch", "_metadata")
        or lowercase_keys.count(key.lower()) > 1
    ]


def convert(value, source_type, column_type):
    """Cast a value to the column type, returning CAST_FAILED if it is incompatible."""
    if column_type.startswith("array"):
        if not isinstance(value, list):
            return CAST_FAILED
        elements = [
            convert(item, scalar_type(item), column_type[6:-1]) for item in value
        ]
        return CAST_FAILED if CAST_FAILED in elements else elements
    match source_type, column_type:
        case "timestamp", "timestamp":
            return parse_time(value)
        case ("string", "string") | ("boolean", "boolean"):
            return value
        case "double", "double":
            return float(value.text)
        case "boolean", "string":
            return json.dumps(value)
        case "double", "string":
            formatted = format(value.exact, "f") if value.exact else "0"
            return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted
        case "double", "bigint" if value.whole_between(-(2**63), 2**63 - 1):
            return int(value.exact)
        case "string", "double" if re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
        ):
            return float(value)
        case "string", "boolean" if value.isascii() and value.lower() in (
            "true",
            "false",
        ):
            return value.lower() == "true"
    return CAST_FAILED


def retype(value, old_type, new_type):
    """Cast a stored value to a new column type, returning CAST_FAILED if it is incompatible."""

    def to_json_value(stored):
        if isinstance(stored, list):
            return [to_json_value(element) for element in stored]
        if type(stored) in (int, float):
            return Number(repr(stored)) if math.isfinite(stored) else None
        return stored

    if to_json_value(value) is None:
        return None if value is None else CAST_FAILED
    return convert(to_json_value(value), old_type.replace("bigint", "double"), new_type)


@dataclass
class Event:
    """A delivered message with its parsing, validation and routing results."""

    seq: int
    payload: bytes | None
    message_id: int | None = None
    publish_time: datetime | None = None
    publisher_id: int | None = None
    attributes: list | None = None
    file_name: str | None = None

    message: str | None = None
    table: str | None = None
    data: dict | None = None
    record: dict | None = None
    was_repaired: bool = False
    error: str | None = None
    location: str | None = None
    types: dict = field(default_factory=dict)
    values: dict = field(default_factory=dict)

    route: str = "invalid"
    before: dict = field(default_factory=dict)
    after: dict = field(default_factory=dict)
    reason: str | None = None
    row: dict | None = None

    @property
    def outcome(self):
        return self.reason or "landed"

    @property
    def day(self):
        return self.publish_time.date()

    @property
    def signature(self):
        return ",".join(f"{name}:{dtype}" for name, dtype in self.types.items()) or None

    @property
    def conflicts(self):
        return [
            name
            for name, dtype in self.types.items()
            if self.before.get(name, dtype) != dtype
        ]

    def value(self, name, expected_type):
        """Return the field's value if it has the expected type, otherwise None."""
        if self.types.get(name) != expected_type:
            return None
        return convert(self.values[name], expected_type, expected_type)


def parse(delivery, repair=False):
    event = Event(**delivery)
    if event.payload is not None:
        event.message = event.payload.decode("utf-8", "replace")
    envelope = strict_json(event.message)
    if not isinstance(envelope, dict):
        return replace(event, error="malformed_json")
    if isinstance(envelope.get("data"), dict):
        event.data = envelope["data"]
    if not is_identifier(envelope.get("table_name")):
        return replace(event, error="bad_table_name")
    event.table = envelope["table_name"].lower()
    if event.data is None:
        return replace(event, error="bad_data")
    entries = list((event.data | {"table_name": event.table}).items())
    if repair and not invalid_keys([key for key, _ in entries]):
        repaired = list(repaired_entries(entries))
        event.was_repaired, entries = repaired != entries, repaired
    if invalid_names := invalid_keys([key for key, _ in entries]):
        return replace(event, error="bad_column_name", location=min(invalid_names))

    event.record = dict(entries)
    untyped_keys = [key for key, value in entries if field_type(key, value) is None]
    if invalid_timestamp_keys := [key.lower() for key in untyped_keys if "time" in key]:
        return replace(
            event, error="bad_timestamp", location=min(invalid_timestamp_keys)
        )
    if untyped_keys:
        return replace(
            event, error="untypable_value", location=min(map(str.lower, untyped_keys))
        )
    event.types = dict(
        sorted((key.lower(), field_type(key, value)) for key, value in entries)
    )
    event.values = {key.lower(): value for key, value in entries}
    return event


def spell_out_epoch(key, value):
    if (
        "time" in key
        and isinstance(value, Number)
        and value.whole_between(0, 253402300799999)
    ):
        return (
            f"{EPOCH + timedelta(milliseconds=int(value.exact)):%d-%m-%Y %H:%M:%S.%f}"[
                :-3
            ]
        )
    return value


def repaired_entries(entries, prefix=""):
    for key, value in entries:
        if isinstance(value, dict):
            yield from repaired_entries(value.items(), f"{prefix}{key}_")
        elif value is not None and value != []:
            yield prefix + key, spell_out_epoch(prefix + key, value)


def adapt_line(line):
    """Return (is_legacy, message) for an archived line, converting any legacy envelope."""
    parsed = strict_json(line)
    if (
        not isinstance(parsed, dict)
        or "eventName" not in parsed
        or "table_name" in parsed
    ):
        return False, line
    envelope = {"table_name": parsed["eventName"]}
    if "eventData" in parsed:
        envelope["data"] = data = parsed["eventData"]
        if isinstance(data, dict):
            envelope["data"] = {
                key: spell_out_epoch(key, value) for key, value in data.items()
            }
    return True, to_json(envelope)


class Warehouse:
    """In-memory table schemas that evolve one event at a time."""

    def __init__(self, schemas=None, evolve=True):
        self.schemas = {
            table: dict(columns) for table, columns in (schemas or {}).items()
        }
        self.added_seq = {}
        self.evolve = evolve

    def load(self, events):
        """Process events in seq order and return copies with their routes and outcomes."""
        return [
            self._take(replace(event)) for event in sorted(events, key=lambda e: e.seq)
        ]

    def columns(self):
        """Return each column's table, name, type, ordinal and the seq that added it."""
        return [
            (table, name, column_type, ordinal, self.added_seq.get((table, name)))
            for table, columns in self.schemas.items()
            for ordinal, (name, column_type) in enumerate(columns.items(), 1)
        ]

    def _take(self, event):
        if event.error:
            return replace(event, reason=event.error)
        if event.table not in self.schemas and not self.evolve:
            return replace(event, reason="unknown_table")
        event.before = self.schemas.get(event.table, {})
        new_columns = {
            name: dtype
            for name, dtype in event.types.items()
            if name not in event.before
        }
        if not event.before:
            event.route = "create"
        elif event.conflicts:
            event.route = "conflict"
        else:
            event.route = "evolve" if new_columns else "direct"
        if self.evolve and event.route in ("create", "evolve"):
            self.schemas[event.table] = event.before | new_columns
            self.added_seq.update(
                {(event.table, name): event.seq for name in new_columns}
            )
        event.after = self.schemas[event.table]

        if unknown_columns := [name for name in event.types if name not in event.after]:
            return replace(
                event, reason="unknown_column", location=min(unknown_columns)
            )
        row = {
            name: convert(event.values[name], source_type, event.after[name])
            for name, source_type in event.types.items()
        }
        if mismatched_columns := [
            name for name, value in row.items() if value is CAST_FAILED
        ]:
            return replace(
                event, reason="type_mismatch", location=min(mismatched_columns)
            )
        return replace(event, row=row)
