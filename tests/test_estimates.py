"""Test the error bounds, invariants and accuracy of the approximate reports."""

import math
from collections import Counter
from datetime import timedelta

from driftdock.queries import reports
from tests.model.world import group_by
from tests.support import assert_same_rows, rows_of


def assert_percentiles_close(estimates, values, quantiles):
    values = sorted(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
        max_rank = math.ceil((quantile + 0.005) * len(values))
        assert estimate in values[min_rank - 1 : max_rank]
    assert list(estimates) == sorted(estimates)


def assert_count_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def group_typed_values(world, *dtypes):
    fields = [
        (event.table, name, dtype, event.value(name, dtype))
        for event in world.valid
        for name, dtype in event.types.items()
        if dtype in dtypes
    ]
    groups = group_by(fields, lambda entry: entry[:3])
    return {group: [entry[3] for entry in entries] for group, entries in groups.items()}


def test_approx_active_players(spark, world):
    visits = [(event.day, event.value("player_id", "string")) for event in world.valid]
    by_day = group_by((visit for visit in visits if visit[1]), lambda visit: visit[0])
    actual = rows_of(reports.approx_active_players(spark, world.folder))
    assert_same_rows(
        [row[:2] for row in actual], [(day, len(rows)) for day, rows in by_day.items()]
    )
    for day, _, daily_players, weekly_players in actual:
        week = [
            visit
            for offset in range(7)
            for visit in by_day.get(day - timedelta(days=offset), [])
        ]
        assert_count_close(daily_players, len(set(by_day[day])))
        assert_count_close(weekly_players, len({player for _, player in week}))


def test_approx_field_cardinality(spark, world):
    values_by_field = group_typed_values(world, "string", "double", "boolean")
    actual = rows_of(reports.approx_field_cardinality(spark, world.folder))
    expected = [(*group, len(values)) for group, values in values_by_field.items()]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert row[4] >= 1
        assert_count_close(row[4], len(set(values_by_field[row[:3]])))


def test_approx_frequent_values(spark, world):
    actual = rows_of(reports.approx_frequent_values(spark, world.folder))
    reported = {row[:3]: row[3:] for row in actual}
    assert len(reported) == len(actual)
    for (table, name, _), values in group_typed_values(world, "string").items():
        for text, count in Counter(values).items():
            if stats := reported.pop((table, name, text), None):
                assert name != "table_name" and count >= 0.04 * len(values)
                assert stats[0] == len(values) and abs(stats[1] - count) <= 0.01 * len(
                    values
                )
            else:
                assert name == "table_name" or count < 0.05 * len(values)
    assert not reported


def test_approx_latency_percentiles(spark, world):
    rows = world.table("stored_client_latency") + [
        e.row for e in world.landed("client_latency")
    ]
    readings_by_server = group_by(
        (row for row in rows if row.get("latency") is not None),
        lambda row: (row.get("region"), row.get("connected_server_id")),
    )
    actual = rows_of(reports.approx_latency_percentiles(spark, world.folder))
    expected = [
        (*group, len(readings)) for group, readings in readings_by_server.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for row in actual:
        latencies = [reading["latency"] for reading in readings_by_server[row[:2]]]
        assert_percentiles_close(row[3:], latencies, (0.5, 0.95, 0.99))


def test_approx_payload_sizes(spark, world):
    by_table = group_by(
        (e for e in world.events if e.payload is not None), lambda e: e.table
    )
    sizes = {
        table: [len(event.payload) for event in events]
        for table, events in by_table.items()
    }
    actual = rows_of(reports.approx_payload_sizes(spark, world.folder))
    expected = [
        (table, len(values), sum(values), max(values))
        for table, values in sizes.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert_percentiles_close(row[4:], sizes[row[0]], (0.5, 0.9, 0.99))


def test_sample_rejected_messages(spark, world):
    rejected = group_by(
        (e for e in world.judged if e.reason), lambda e: (e.table, e.reason)
    )
    actual = rows_of(reports.sample_rejected_messages(spark, world.folder))
    expected = [
        (*group, index + 1, len(events))
        for group, events in rejected.items()
        for index in range(min(5, len(events)))
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for group, rows in group_by(actual, lambda row: row[:2]).items():
        sampled = [row[4:] for row in sorted(rows, key=lambda row: row[2])]
        assert sampled == [
            (e.seq, e.message) for e in rejected[group] if e.seq in dict(sampled)
        ]


def test_predict_missing_destination(spark, world):
    def get_keys(event):
        return frozenset(map(str.lower, event.data)) - {"table_name"}

    unlabeled = [
        e for e in world.events if e.error == "bad_table_name" and e.data is not None
    ]
    training = group_by(world.well_formed, get_keys)
    actual = sorted(rows_of(reports.predict_missing_destination(spark, world.folder)))
    assert [row[0] for row in actual] == [event.seq for event in unlabeled]
    labels = {event.table for event in world.well_formed}
    predictions = {}
    for event, (_, table, confidence) in zip(unlabeled, actual):
        assert table in labels and 0 <= confidence <= 1
        assert predictions.setdefault(get_keys(event), (table, confidence)) == (
            table,
            confidence,
        )
        if label_counts := Counter(
            example.table for example in training[get_keys(event)]
        ):
            assert label_counts[table] == max(label_counts.values())
