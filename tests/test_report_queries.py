"""Test the exact reports against the brute-force reference model."""

import re
import statistics
from collections import Counter
from datetime import UTC, datetime, time, timedelta
from functools import cache
from itertools import pairwise
from math import isfinite

from driftdock.queries import reports
from tests.model import rules
from tests.model.world import most_common, group_by, micros
from tests.support import assert_same_rows


def group_events_by_table(events):
    return group_by(events, lambda event: event.table)


def test_plan_schema_changes(spark, world):
    results = group_events_by_table(world.judged)
    expected = []
    for table in (results.keys() | world.catalog.keys()) - {None}:
        old_schema = world.catalog.get(table, {})
        new_schema = world.warehouse.schemas.get(table, {})
        added = ",".join(
            f"{name}:{dtype}"
            for name, dtype in new_schema.items()
            if name not in old_schema
        )
        action = "none" if not added else "alter" if old_schema else "create"
        n_rejected = sum(bool(event.reason) for event in results[table])
        expected.append(
            (table, action, added, len(results[table]) - n_rejected, n_rejected)
        )
    assert_same_rows(reports.plan_schema_changes(spark, world.folder), expected)


def test_schema_version_history(spark, world):
    results = group_events_by_table(world.judged)
    expected = []
    for table in world.warehouse.schemas:
        changes = [
            event for event in results[table] if event.route in ("create", "evolve")
        ]
        for version, (change, next_change) in enumerate(
            pairwise([None, *changes, None])
        ):
            columns = change.after if change else world.catalog.get(table)
            if columns:
                added = change and ",".join(
                    name for name in columns if name not in change.before
                )
                n_loaded = sum(
                    not e.reason and len(e.after) == len(columns)
                    for e in results[table]
                )
                expected.append(
                    (
                        table,
                        version,
                        change and change.seq,
                        next_change and next_change.seq,
                    )
                    + (change and change.publish_time, change and change.publisher_id)
                    + (added, len(columns), n_loaded)
                )
    assert_same_rows(reports.schema_version_history(spark, world.folder), expected)


def test_find_blocked_fields(spark, world):
    blocked = [
        (event.table, name, event)
        for event in world.judged
        if event.route == "conflict"
        for name in event.types.keys() - event.before.keys()
    ]
    expected = []
    for column, entries in group_by(blocked, lambda entry: entry[:2]).items():
        events = [entry[2] for entry in entries]
        top_conflict = most_common(name for event in events for name in event.conflicts)
        added_seq = world.warehouse.added_seq.get(column)
        expected.append(
            (
                *column,
                len(events),
                events[0].seq,
                events[-1].seq,
                top_conflict,
                added_seq,
            )
        )
    assert_same_rows(reports.find_blocked_fields(spark, world.folder), expected)


def test_find_stale_columns(spark, world):
    loaded = group_events_by_table(event for event in world.judged if event.row)
    expected = []
    for table, name, *_ in world.warehouse.columns():
        times = [event.publish_time for event in loaded[table] if name in event.row]
        last_seen = max(times, default=None)
        table_last_seen = max(
            (event.publish_time for event in loaded[table]), default=None
        )
        is_stale = times and table_last_seen - last_seen > timedelta(hours=72)
        status = "stale" if is_stale else "active" if times else "unused"
        expected.append((table, name, len(times), last_seen, table_last_seen, status))
    assert_same_rows(reports.find_stale_columns(spark, world.folder), expected)


def test_signature_census(spark, world):
    expected = []
    for table, events in group_events_by_table(world.valid).items():
        groups = group_by(events, lambda event: event.signature).values()
        for rank, group in enumerate(
            sorted(groups, key=lambda g: (-len(g), g[0].seq)), 1
        ):
            publishers = {event.publisher_id for event in group} - {None}
            expected.append(
                (table, group[0].signature, len(group), len(group) / len(events))
                + (len(publishers), group[0].seq, group[-1].seq, rank)
            )
    assert_same_rows(reports.signature_census(spark, world.folder), expected)


def test_group_shape_families(spark, world):
    shapes = group_by(
        world.well_formed, lambda event: frozenset(map(str.lower, event.record))
    )
    unvisited, expected = set(shapes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = [shape for shape in unvisited if len(shape ^ node) == 1]
            unvisited.difference_update(neighbors)
            component.extend(neighbors)
        labels = {shape: ",".join(sorted(shape)) for shape in component}
        tables = {event.table for shape in component for event in shapes[shape]}
        summary = (min(labels.values()), len(component), len(tables))
        expected += [
            (labels[shape], len(shapes[shape]), *summary) for shape in component
        ]
    assert_same_rows(reports.group_shape_families(spark, world.folder), expected)


def test_profile_fields(spark, world):
    records = group_events_by_table(world.well_formed)
    expected = []
    json_types = ("string", "number", "boolean", "null", "array", "object")
    for (table, name), fields in group_by(
        world.fields, lambda f: (f[0].table, f[1].lower())
    ).items():
        values_by_type = group_by((value for *_, value in fields), rules.kind)
        numbers = [float(number.text) for number in values_by_type["number"]]
        expected.append(
            (
                *(table, name, len(fields), len(fields) / len(records[table])),
                *(len(values_by_type[json_type]) for json_type in json_types),
                *(min(numbers, default=None), max(numbers, default=None)),
                max(map(len, values_by_type["string"]), default=None),
            )
        )
    assert_same_rows(reports.profile_fields(spark, world.folder), expected)


def test_audit_time_names(spark, world):
    expected = []
    for (table, key), fields in group_by(
        world.fields, lambda f: (f[0].table, f[1])
    ).items():
        n_timestamps = sum(bool(rules.parse_time(value)) for *_, value in fields)
        n_numbers = sum(isinstance(value, rules.Number) for *_, value in fields)
        if "time" in key and n_timestamps < len(fields):
            finding = "sometimes_bad" if n_timestamps else "never_a_time"
            expected.append((table, key, finding, len(fields), n_timestamps, n_numbers))
        elif "time" not in key and n_timestamps:
            expected.append(
                (table, key, "missed_time", len(fields), n_timestamps, n_numbers)
            )
    assert_same_rows(reports.audit_time_names(spark, world.folder), expected)


def test_audit_number_precision(spark, world):
    expected = [
        (event.seq, key.lower(), event.table, value.text, float(value.text))
        for event, key, value in world.fields
        if isinstance(value, rules.Number)
        and re.fullmatch("-?[0-9]+", value.text)
        and int(value.text) != float(value.text)
    ]
    assert_same_rows(reports.audit_number_precision(spark, world.folder), expected)


def test_drift_by_app_version(spark, world):
    def get_most_common_types(events):
        names = {name for event in events for name in event.types}
        return {
            name: most_common(e.types[name] for e in events if name in e.types)
            for name in names
        }

    expected = []
    for table, events in group_events_by_table(world.valid).items():
        by_version = group_by(
            events, lambda event: event.value("app_version", "string") or ""
        )
        versions = [
            text
            for text in by_version
            if re.fullmatch(r"([0-9]{1,9}\.){3}", f"{text}.")
        ]
        versions.sort(key=lambda text: ([int(part) for part in text.split(".")], text))
        for previous, version in pairwise(versions):
            old, new = get_most_common_types(
                by_version[previous]
            ), get_most_common_types(by_version[version])
            for name in {name for name, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if name not in old
                    else "retyped" if name in new else "removed"
                )
                types = (old.get(name), new.get(name))
                expected.append((table, version, name, previous, change, *types))
    assert_same_rows(reports.drift_by_app_version(spark, world.folder), expected)


def edit_distance(left, right):
    @cache
    def prefix_distance(i, j):
        if min(i, j) == 0:
            return max(i, j)
        substitution_cost = prefix_distance(i - 1, j - 1) + (
            left[i - 1] != right[j - 1]
        )
        return min(
            substitution_cost,
            prefix_distance(i - 1, j) + 1,
            prefix_distance(i, j - 1) + 1,
        )

    return prefix_distance(len(left), len(right))


def test_find_mistyped_tables(spark, world):
    expected = []
    for table, events in group_events_by_table(world.valid).items():
        distance, nearest = min(
            (edit_distance(table, known), known) for known in world.catalog
        )
        if 0 < distance <= 2:
            names = {name for event in events for name in event.types}
            overlap_ratio = len(names & world.catalog[nearest].keys()) / len(names)
            expected.append((table, nearest, distance, len(events), overlap_ratio))
    assert_same_rows(reports.find_mistyped_tables(spark, world.folder), expected)


def test_triage_dead_letters(spark, world):
    expected = []
    by_cause = group_by(
        world.letters, lambda letter: (letter.table, letter.reason, letter.location)
    )
    for cause, letters in by_cause.items():
        times = [letter.publish_time for letter in letters]
        share = len(letters) / len(world.letters)
        example_id = min(letter.letter_id for letter in letters)
        expected.append(
            (*cause, len(letters), share, min(times), max(times), example_id)
        )
    assert_same_rows(reports.triage_dead_letters(spark, world.folder), expected)


def test_publisher_scorecard(spark, world):
    expected = []
    for publisher, events in group_by(
        world.judged, lambda event: event.publisher_id
    ).items():
        reasons = [event.reason for event in events if event.reason]
        expected.append(
            (
                *(publisher, len(events), len({event.message_id for event in events})),
                sum(len(event.payload or b"") for event in events),
                *(len(reasons), len(reasons) / len(events), most_common(reasons)),
                sum(event.route in ("create", "evolve") for event in events),
            )
        )
    assert_same_rows(reports.publisher_scorecard(spark, world.folder), expected)


def test_find_duplicate_events(spark, world):
    expected = []
    by_id = group_by(
        world.valid, lambda event: (event.table, event.value("event_id", "string"))
    )
    for (table, event_id), events in by_id.items():
        if event_id and len(events) > 1:
            n_message_ids = len({event.message_id for event in events})
            n_payloads = len({event.payload for event in events})
            times = [event.publish_time for event in events]
            cause = (
                "changed"
                if n_payloads > 1
                else "resent" if n_message_ids > 1 else "redelivered"
            )
            expected.append(
                (table, event_id, len(events), n_message_ids, n_payloads)
                + (events[0].seq, micros(max(times) - min(times)), cause)
            )
    assert_same_rows(reports.find_duplicate_events(spark, world.folder), expected)


def test_arrival_lag_by_table(spark, world):
    expected = []
    for group, events in group_by(
        world.valid, lambda event: (event.table, event.day)
    ).items():
        lags = [
            micros(event.publish_time - event_time)
            for event in events
            if (event_time := event.value("event_timestamp", "timestamp"))
        ]
        expected.append(
            (*group, len(events), len(lags))
            + ((statistics.median_low(lags), max(lags)) if lags else (None, None))
            + (sum(lag > 3_600_000_000 for lag in lags), sum(lag < 0 for lag in lags))
        )
    assert_same_rows(reports.arrival_lag_by_table(spark, world.folder), expected)


def test_detect_volume_anomalies(spark, world):
    counts = Counter(
        (event.table, event.day, event.publish_time.hour) for event in world.events
    )
    days = {event.day for event in world.events}
    expected = []
    for table in group_events_by_table(world.events).keys() - {None}:
        for hour in range(24):
            counts_by_day = {day: counts[table, day, hour] for day in days}
            median = float(statistics.median(counts_by_day.values()))
            median_abs_dev = statistics.median(
                abs(count - median) for count in counts_by_day.values()
            )
            for day, count in counts_by_day.items():
                is_anomaly = abs(count - median) > 4 * max(median_abs_dev, 1)
                status = (
                    "normal" if not is_anomaly else "high" if count > median else "low"
                )
                hour_start = datetime.combine(day, time(hour), UTC)
                expected.append(
                    (table, hour_start, count, median, median_abs_dev, status)
                )
    assert_same_rows(reports.detect_volume_anomalies(spark, world.folder), expected)


def test_daily_revenue(spark, world):
    rows = world.table("stored_iap_transaction") + [
        e.row for e in world.landed("iap_transaction")
    ]
    columns = (
        "event_timestamp",
        "currency_type",
        "currency_amount",
        "event_id",
        "transaction_id",
    )
    distinct_txns = {tuple(map(row.get, columns)) for row in rows}
    valid_txns = (
        txn for txn in distinct_txns if txn[2] is not None and isfinite(txn[2])
    )
    expected = []
    for group, txns in group_by(
        valid_txns, lambda txn: (txn[0] and txn[0].date(), txn[1])
    ).items():
        payments = [txn[2] for txn in txns if txn[2] >= 0]
        refunds = [-txn[2] for txn in txns if txn[2] < 0]
        expected.append(
            (*group, len(payments), sum(payments, 0.0), len(refunds), sum(refunds, 0.0))
        )
    assert_same_rows(
        reports.daily_revenue(spark, world.folder), expected, tolerance=1e-9
    )


def test_level_funnel(spark, world):
    def get_attempts(table):
        pairs = {
            (e.row.get("level_id"), e.row.get("player_id")) for e in world.landed(table)
        }
        return {pair for pair in pairs if None not in pair}

    completions = get_attempts("level_completed")
    failures = get_attempts("level_failed")
    expected = []
    for level, starts in group_by(
        get_attempts("level_started"), lambda pair: pair[0]
    ).items():
        n_completed = len(completions & set(starts))
        n_failed = len(failures & set(starts))
        expected.append(
            (level, len(starts), n_completed, n_failed, n_completed / len(starts))
        )
    assert_same_rows(reports.level_funnel(spark, world.folder), expected)
