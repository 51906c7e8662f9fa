"""Compare streaming job output with the reference model."""

import hashlib
from datetime import timedelta

import pytest

from driftdock.queries import streams
from driftdock.queries.trial import ordered_stream
from driftdock.sources.inputs import Inputs
from tests.model import rules
from tests.model.rules import Warehouse
from tests.model.world import group_by, micros
from tests.support import assert_same_rows

TEN_MINUTES = timedelta(minutes=10)


def test_read_messages(spark, world):
    expected = [
        (
            *(event.seq, event.message_id, event.publish_time),
            None if event.payload is None else len(event.payload),
            (
                None
                if event.payload is None
                else hashlib.sha256(event.payload).hexdigest()
            ),
            len(event.attributes or []),
            dict(event.attributes or []).get("sdk"),
        )
        for event in world.events
    ]
    assert_same_rows(streams.read_messages(spark, world.folder), expected)


def test_ingest_stream(spark, world):
    expected = [(e.seq, e.table, e.outcome, e.row and len(e.row)) for e in world.judged]
    assert_same_rows(streams.ingest_stream(spark, world.folder), expected)


def test_ingest_stream_deduplicated(spark, world):
    events_by_message_id = group_by(world.events, lambda event: event.message_id)
    model_events = Warehouse(world.catalog).load(
        events[0] for events in events_by_message_id.values()
    )
    expected = [(e.message_id, e.seq, e.table, e.outcome) for e in model_events]
    assert_same_rows(streams.ingest_stream_deduplicated(spark, world.folder), expected)


def test_stream_table_traffic(spark, world):
    def get_hour_and_table(event):
        return (
            event.publish_time.replace(minute=0, second=0, microsecond=0),
            event.table,
        )

    expected = []
    for group_key, events in group_by(world.events, get_hour_and_table).items():
        payload_sizes = [len(event.payload or b"") for event in events]
        invalid_count = sum(bool(event.error) for event in events)
        expected.append(
            (
                *group_key,
                len(events),
                invalid_count,
                sum(payload_sizes),
                max(payload_sizes),
            )
        )
    assert_same_rows(streams.stream_table_traffic(spark, world.folder), expected)


def test_stream_invalid_rate_alerts(spark, world):
    def get_window_starts(timestamp):
        latest_start = timestamp.replace(
            minute=timestamp.minute // 15 * 15, second=0, microsecond=0
        )
        return [latest_start - timedelta(minutes=15 * i) for i in range(4)]

    windowed_events = [
        (start, e) for e in world.events for start in get_window_starts(e.publish_time)
    ]
    expected = []
    for start, entries in group_by(windowed_events, lambda entry: entry[0]).items():
        invalid_count = sum(bool(event.error) for _, event in entries)
        rate = invalid_count / len(entries)
        expected.append(
            (
                start,
                len(entries),
                invalid_count,
                rate,
                len(entries) >= 10 and rate > 0.25,
            )
        )
    assert_same_rows(streams.stream_invalid_rate_alerts(spark, world.folder), expected)


def test_stream_new_field_alerts(spark, world):
    types_by_column = {
        (table, name): {data_type}
        for table, columns in world.catalog.items()
        for name, data_type in columns.items()
    }
    expected = []
    for event in world.valid:
        for name, data_type in event.types.items():
            seen_types = types_by_column.setdefault((event.table, name), set())
            if data_type not in seen_types:
                first_seen = (event.seq, event.publish_time, event.publisher_id)
                alert_type = "new_type" if seen_types else "new_field"
                expected.append((event.table, name, data_type, *first_seen, alert_type))
                seen_types.add(data_type)
    assert_same_rows(streams.stream_new_field_alerts(spark, world.folder), expected)


def test_stream_dead_letter_incidents(spark, world):
    expected = []
    by_table_and_reason = group_by(
        world.letters, lambda record: (record.table, record.reason)
    )
    for group_key, dead_letters in by_table_and_reason.items():
        sessions = []
        for timestamp in sorted(record.publish_time for record in dead_letters):
            if not sessions or timestamp - sessions[-1][-1] > TEN_MINUTES:
                sessions.append([])
            sessions[-1].append(timestamp)
        expected += [
            (*group_key, session[0], session[-1], len(session)) for session in sessions
        ]
    assert_same_rows(
        streams.stream_dead_letter_incidents(spark, world.folder), expected
    )


def test_stream_late_deliveries(spark, world):
    expected = []
    seen_ids = set()
    high_water_mark = None
    for event in world.events:
        high_water_mark = max(high_water_mark or event.publish_time, event.publish_time)
        if (lag := high_water_mark - event.publish_time) > TEN_MINUTES:
            is_redelivery = event.message_id in seen_ids
            expected.append((event.seq, event.publisher_id, micros(lag), is_redelivery))
        seen_ids.add(event.message_id)
    assert_same_rows(streams.stream_late_deliveries(spark, world.folder), expected)


def test_stream_upsert_latest_logins(spark, world):
    rows = world.table("stored_login") + [event.row for event in world.landed("login")]
    logins = [tuple(map(row.get, streams.LATEST_LOGIN_COLUMNS)) for row in rows]
    valid_logins = (login for login in logins if None not in login[:2])
    expected = [
        max(
            player_logins,
            key=lambda login: [(value is not None, value) for value in login],
        )
        for player_logins in group_by(valid_logins, lambda login: login[0]).values()
    ]
    assert_same_rows(streams.stream_upsert_latest_logins(spark, world.folder), expected)


def test_stream_matchmaking_waits(spark, world):
    steps = [
        (
            event.value("match_id", "string"),
            event.value("event_timestamp", "timestamp"),
            step,
        )
        for event in world.valid
        for step in ("start", "complete", "failed")
        if event.table == f"matchmaking_{step}"
    ]
    steps_by_match = group_by(
        (step for step in steps if None not in step), lambda step: step[0]
    )
    expected = []
    for match_id, match_steps in steps_by_match.items():
        if start_time := min(
            (timestamp for _, timestamp, step in match_steps if step == "start"),
            default=None,
        ):
            results = (
                (micros(timestamp - start_time), step)
                for _, timestamp, step in match_steps
                if step != "start"
                and timedelta(0) <= timestamp - start_time <= TEN_MINUTES
            )
            wait_micros, outcome = min(results, default=(None, "none"))
            expected.append((match_id, start_time, outcome, wait_micros))
    assert_same_rows(streams.stream_matchmaking_waits(spark, world.folder), expected)


@pytest.mark.parametrize(
    "check",
    [
        test_read_messages,
        test_stream_table_traffic,
        test_stream_invalid_rate_alerts,
        test_stream_dead_letter_incidents,
        test_stream_matchmaking_waits,
    ],
)
@pytest.mark.parametrize("world", ["odd", "sample"], indirect=True)
def test_results_are_independent_of_arrival_order(spark, world, monkeypatch, check):
    def stream_in_random_order(df):
        return ordered_stream(df.selectExpr("*", "rand(7) AS lot"), "lot").drop("lot")

    monkeypatch.setattr(
        Inputs,
        "message_stream",
        lambda inputs: stream_in_random_order(inputs.deliveries()),
    )
    monkeypatch.setattr(
        Inputs, "letter_stream", lambda inputs: stream_in_random_order(inputs.letters())
    )
    check(spark, world)


def test_ingest_with_headers(spark, world):
    warehouse = rules.Warehouse(world.catalog)
    seen_ids = set()
    expected = []
    for row in sorted(world.table("relay_messages"), key=lambda row: row["seq"]):
        headers = {
            header["key"]: header["value"] for header in row["headers"] or [] if header
        }
        attributes = {
            key: None if value is None else value.decode(errors="replace")
            for key, value in headers.items()
            if key is not None
        }
        sorted_attributes = sorted(attributes.items())
        pairs = (
            key if value is None else f"{key}={value}"
            for key, value in sorted_attributes
        )
        message_id = attributes.get("message-id") or None
        event = rules.parse({"seq": row["seq"], "payload": row["payload"]})
        outcome = (
            "redelivered"
            if message_id in seen_ids
            else warehouse.load([event])[0].outcome
        )
        seen_ids |= {message_id} - {None}
        expected.append((event.seq, message_id, ",".join(pairs), event.table, outcome))
    assert_same_rows(streams.ingest_with_headers(spark, world.folder), expected)
