"""Infer each event's schema from its own values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftdock.functions.column_types import infer_column_type, infer_scalar_type
from driftdock.functions.json_values import as_array
from driftdock.functions.sql_text import is_one_of
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.envelope import prefilter_by_tables, parse_envelope
from driftdock.operators.parsing import with_computed
from driftdock.runtime.folders import Folder
from driftdock.runtime.scratch import stored

_SCHEMA_COLUMNS = ("seq", "table_name", "signature", "error", "location")
_VALUE_COLUMNS = ("message", "abridged", "is_plain")


def infer_event_schema(
    records: DataFrame, time_rule: TimeRule = DEFAULT_TIME_RULE
) -> DataFrame:
    """Infer field types for each parsed envelope, adding ``fields``, ``signature`` and ``cells``.

    ``fields`` is the event's schema as a sorted array of declarations such as ``score double``,
    with names in lower case. ``signature`` is that schema as a string, ``name:type,name:type``.
    ``cells`` is ``members`` keyed by those lower-case names. ``is_plain`` is true for most events:
    their message can be parsed directly as a row of their own schema.

    One invalid field fails its event. ``error`` becomes ``bad_timestamp`` or, failing that,
    ``untypable_value``, ``location`` is the first such name in sort order, and the new columns
    are null. Events without an ``error`` are valid.
    """
    field_type = infer_column_type("key", "value", time_rule)
    declarations = f"""map_values(
        transform_values(members, (key, value) -> lower(key) || ' ' || {field_type})
    )"""
    fields = f"IF(error IS NULL, sort_array(array_append({declarations}, 'table_name string')), NULL)"
    # An untypable field has a null declaration, which sorts first. Among the resulting errors,
    # bad_timestamp sorts before untypable_value.
    first_error = f"""CASE
        WHEN error IS NOT NULL THEN struct(error, location)
        WHEN fields[0] IS NULL THEN array_min(map_values(transform_values(
            map_filter(members, (key, value) -> {field_type} IS NULL),
            (key, value) -> struct(
                IF({time_rule.applies_to("key")}, 'bad_timestamp', 'untypable_value') AS error,
                lower(key) AS location
            )
        )))
    END"""
    cells = "IF(has_plain_keys, members, transform_keys(members, (key, value) -> lower(key)))"
    element_types = (
        f"transform({as_array('value')}, element -> {infer_scalar_type('element')})"
    )
    has_mixed_types = f"(array_size(array_distinct({element_types})) > 1) IS TRUE"
    is_plain = f"""error IS NULL AND abridged IS NULL AND has_plain_keys IS TRUE AND NOT (
        contains(signature, '<') AND exists(map_values(members), value -> {has_mixed_types})
    )"""
    return (
        records.selectExpr("*", f"{fields} AS fields")
        .transform(with_computed, "fault", first_error)
        .selectExpr(
            "* EXCEPT (fields, fault, error, location)",
            "IF(fault IS NULL, fields, NULL) AS fields",
            "IF(fault IS NULL, replace(array_join(fields, ','), ' ', ':'), NULL) AS signature",
            f"IF(fault IS NULL, {cells}, NULL) AS cells",
            "fault.error",
            "fault.location",
        )
        .selectExpr("*", f"{is_plain} AS is_plain")
    )


def parse_events(
    messages: DataFrame, time_rule: TimeRule = DEFAULT_TIME_RULE
) -> DataFrame:
    """Parse envelopes and infer schemas, returning one event per message, valid or not."""
    return infer_event_schema(parse_envelope(messages), time_rule)


def parse_events_for_tables(
    messages: DataFrame, tables: Sequence[str], time_rule: TimeRule = DEFAULT_TIME_RULE
) -> DataFrame:
    """Return the events for ``tables``. Most other messages are filtered out before parsing."""
    events = parse_events(prefilter_by_tables(messages, tables), time_rule)
    return events.filter(is_one_of("table_name", tables))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events whose schema was inferred without an error."""
    return events.filter("error IS NULL")


def materialise_events(
    events: DataFrame,
    keep: Sequence[str] = (),
    folder: Folder | None = None,
    with_values: bool = True,
) -> DataFrame:
    """Eagerly write parsed events to scratch storage, for a job that reads them twice.

    Writing is much cheaper than parsing again. The copy has the columns needed to validate and load
    events, plus the ``keep`` expressions. If ``with_values`` is false it omits the message text and
    takes only a few bytes per event, which is enough for schema merging and routing.
    """
    return unpack_events(stored(pack_events(events, keep, with_values), folder))


def pack_events(
    events: DataFrame, keep: Sequence[str] = (), with_values: bool = True
) -> DataFrame:
    """Select the columns to write. As a string, a schema takes one Parquet dictionary entry."""
    required_columns = (*_SCHEMA_COLUMNS, *(_VALUE_COLUMNS if with_values else ()))
    return events.selectExpr(*dict.fromkeys([*required_columns, *keep]))


def unpack_events(packed: DataFrame) -> DataFrame:
    """Restore the ``fields`` column of packed events from their ``signature``."""
    return packed.selectExpr("*", "split(replace(signature, ':', ' '), ',') AS fields")
