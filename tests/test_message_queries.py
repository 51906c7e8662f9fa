"""Test message parsing and type inference against the brute-force reference model."""

from driftdock.queries import messages
from tests.model import rules
from tests.model.world import group_by
from tests.support import assert_same_rows, canonical_json, rows_of


def test_decode_payload(spark, world):
    expected = [
        (
            e.seq,
            e.message,
            None if e.payload is None else e.message.encode() == e.payload,
        )
        for e in world.events
    ]
    assert_same_rows(messages.decode_payload(spark, world.folder), expected)


def test_extract_table_name(spark, world):
    expected = [(e.seq, e.table, None if e.table else e.error) for e in world.events]
    assert_same_rows(messages.extract_table_name(spark, world.folder), expected)


def test_parse_envelope(spark, world):
    expected = [
        (
            (e.seq, e.table, None, None)
            if e.record
            else (e.seq, e.table, e.error, e.location)
        )
        for e in world.events
    ]
    assert_same_rows(messages.parse_envelope(spark, world.folder), expected)


def test_unwrap_data(spark, world):
    actual = [
        (seq, table, keys, count, canonical_json(record))
        for seq, table, record, keys, count in rows_of(
            messages.unwrap_data(spark, world.folder)
        )
    ]
    expected = [
        (e.seq, e.table, ",".join(sorted(e.record)), len(e.record))
        + (canonical_json(rules.to_json(e.record)),)
        for e in world.well_formed
    ]
    assert_same_rows(actual, expected)


def test_explode_fields(spark, world):
    expected = [
        (
            *(event.seq, key, rules.kind(value)),
            value if isinstance(value, str) else None,
            float(value.text) if isinstance(value, rules.Number) else None,
            value if isinstance(value, bool) else None,
            len(value) if isinstance(value, list | dict) else None,
        )
        for event, key, value in world.fields
    ]
    assert_same_rows(messages.explode_fields(spark, world.folder), expected)


def test_infer_scalar_types(spark, world):
    scalar_fields = [
        (event.table, key.lower(), rules.scalar_type(value) or "untypable", event.seq)
        for event, key, value in world.fields
        if "time" not in key and not isinstance(value, list)
    ]
    expected = [
        (*group, len(fields), min(field[3] for field in fields))
        for group, fields in group_by(scalar_fields, lambda field: field[:3]).items()
    ]
    assert_same_rows(messages.infer_scalar_types(spark, world.folder), expected)


def test_infer_timestamp_fields(spark, world):
    expected = [
        (event.seq, key, rules.parse_time(value) is not None, rules.parse_time(value))
        for event, key, value in world.fields
        if "time" in key
    ]
    assert_same_rows(messages.infer_timestamp_fields(spark, world.folder), expected)


def test_infer_array_types(spark, world):
    expected = [
        (
            e.seq,
            key,
            rules.field_type(key, value),
            len(value),
            len(set(map(rules.kind, value))) > 1,
        )
        for e, key, value in world.fields
        if "time" not in key and isinstance(value, list)
    ]
    assert_same_rows(messages.infer_array_types(spark, world.folder), expected)


def test_infer_event_schema(spark, world):
    expected = [
        (e.seq, e.table, e.signature, e.error, e.location) for e in world.events
    ]
    assert_same_rows(messages.infer_event_schema(spark, world.folder), expected)


def test_adapt_legacy_envelopes(spark, world):
    def normalize_row(line_id, is_legacy, message, *rest):
        return (
            line_id,
            is_legacy,
            canonical_json(message) if is_legacy else message,
            *rest,
        )

    expected = []
    for row in world.table("archive_lines"):
        if row["line"].strip(" \t"):
            is_legacy, message = rules.adapt_line(row["line"])
            event = rules.parse({"seq": row["line_id"], "payload": message.encode()})
            time = (
                None
                if event.error
                else rules.parse_time(event.record.get("event_timestamp"))
            )
            expected.append(
                normalize_row(
                    event.seq, is_legacy, message, event.table, event.error, time
                )
            )
    actual = rows_of(messages.adapt_legacy_envelopes(spark, world.folder))
    assert_same_rows([normalize_row(*row) for row in actual], expected)
