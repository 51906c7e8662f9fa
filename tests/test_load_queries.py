"""Test batch job output against the brute-force reference model."""

from collections import Counter

from driftdock.queries import loads
from driftdock.sources.inputs import STORED_TABLES
from tests.model import rules
from tests.model.rules import Warehouse
from tests.model.world import group_by
from tests.support import assert_same_rows, rows_of


def group_rows_by_table(events):
    return group_by(
        (event.row for event in events if event.row), lambda row: row["table_name"]
    )


def test_ingest_batch(spark, world):
    warehouse = Warehouse()
    rows = group_rows_by_table(warehouse.load(world.events))
    expected = []
    for table, name, dtype, ordinal, _ in warehouse.columns():
        values = [row[name] for row in rows[table] if name in row]
        total = sum(values) if values and dtype == "double" else None
        expected.append(
            (table, name, dtype, ordinal, len(rows[table]), len(values), total)
        )
    assert_same_rows(loads.ingest_batch(spark, world.folder), expected, tolerance=1e-9)


def test_create_tables(spark, world):
    expected = [
        (table, name, dtype, ordinal, events[0].seq)
        for table, events in group_by(world.valid, lambda event: event.table).items()
        if table not in world.catalog
        for ordinal, (name, dtype) in enumerate(events[0].types.items(), 1)
    ]
    assert_same_rows(loads.create_tables(spark, world.folder), expected)


def test_evolve_tables(spark, world):
    expected = [
        (table, *column, added_seq)
        for table, *column, added_seq in world.warehouse.columns()
        if table in world.catalog and added_seq is not None
    ]
    assert_same_rows(loads.evolve_tables(spark, world.folder), expected)


def test_append_to_tables(spark, world):
    results = Warehouse(world.catalog, evolve=False).load(world.events)
    expected = [
        (*group, len(events), events[0].seq, events[-1].seq)
        for group, events in group_by(
            results, lambda event: (event.table, event.outcome)
        ).items()
    ]
    assert_same_rows(loads.append_to_tables(spark, world.folder), expected)


def test_ingest_into_stored_tables(spark, world):
    stored_rows = {table: world.table(f"stored_{table}") for table in STORED_TABLES}
    expected = [
        (
            *(table, name, dtype, ordinal, added_seq is not None),
            len(stored_rows[table]) + len(world.landed(table)),
            sum(row.get(name) is not None for row in stored_rows[table]),
            sum(name in event.row for event in world.landed(table)),
        )
        for table, name, dtype, ordinal, added_seq in world.warehouse.columns()
        if table in stored_rows
    ]
    assert_same_rows(loads.ingest_into_stored_tables(spark, world.folder), expected)


def test_ingest_daily_runs(spark, world):
    warehouse, expected = Warehouse(world.catalog), []
    for day, events in sorted(group_by(world.events, lambda event: event.day).items()):
        previous_schemas = dict(warehouse.schemas)
        for table, results in group_by(
            warehouse.load(events), lambda event: event.table
        ).items():
            n_loaded = sum(not event.reason for event in results)
            n_columns = len(warehouse.schemas.get(table, {}))
            n_added = n_columns - len(previous_schemas.get(table, {}))
            expected.append(
                (day, table, n_loaded, len(results) - n_loaded, n_added, n_columns)
            )
    assert_same_rows(loads.ingest_daily_runs(spark, world.folder), expected)


def test_write_dead_letters(spark, world):
    expected = [
        (e.seq, e.reason, e.location, e.table)
        + ((None, ",".join(sorted(e.record))) if e.record else (e.message, None))
        for e in world.judged
        if e.reason
    ]
    assert_same_rows(loads.write_dead_letters(spark, world.folder), expected)


def test_redrive_dead_letters(spark, world):
    def rebuild_message(letter):
        data = letter.sent["data"]
        if letter.reason in rules.ENVELOPE_ERRORS:
            return data
        if (parsed := rules.strict_json(data)) is rules.NOT_JSON:
            return ""
        return rules.to_json({"table_name": letter.sent.get("table"), "data": parsed})

    readable = {letter.letter_id: letter for letter in world.letters if letter.sent}
    results = Warehouse(world.catalog).load(
        rules.parse({"seq": letter_id, "payload": rebuild_message(letter).encode()})
        for letter_id, letter in readable.items()
    )
    expected = [
        (e.seq, readable[e.seq].reason, e.table, e.outcome) for e in results
    ] + [
        (letter.letter_id, None, None, "unreadable")
        for letter in world.letters
        if not letter.sent
    ]
    assert_same_rows(loads.redrive_dead_letters(spark, world.folder), expected)


def test_redrive_own_dead_letters(spark, world):
    old_reasons = {event.seq: event.reason for event in world.judged if event.reason}
    rejected = (event for event in world.events if event.seq in old_reasons)
    unreadable_key = (None, None, "unreadable")
    outcome_counts = Counter(
        (
            unreadable_key
            if e.payload is None
            else (e.table, old_reasons[e.seq], e.outcome)
        )
        for e in Warehouse(world.warehouse.schemas).load(rejected)
    )
    expected = [(*key, count) for key, count in outcome_counts.items()]
    assert_same_rows(loads.redrive_own_dead_letters(spark, world.folder), expected)


def test_ingest_with_repairs(spark, world):
    repaired = Warehouse(world.catalog).load(
        rules.parse(delivery, repair=True)
        for delivery in world.table("broker_messages")
    )
    expected = [
        (new.seq, new.was_repaired, old.outcome, new.outcome)
        for old, new in zip(world.judged, repaired, strict=True)
    ]
    assert_same_rows(loads.ingest_with_repairs(spark, world.folder), expected)


def test_rebuild_with_majority_types(spark, world):
    occurrences = group_by(
        ((event, name) for event in world.valid for name in event.types),
        lambda entry: (entry[0].table, entry[1]),
    )
    observed_types = {
        column: [e.types[name] for e, name in entries]
        for column, entries in occurrences.items()
    }
    schemas = {}
    for (table, name), dtypes in observed_types.items():
        schemas.setdefault(table, {})[name] = max(
            dict.fromkeys(dtypes), key=dtypes.count
        )
    rows = group_rows_by_table(Warehouse(schemas, evolve=False).load(world.events))

    expected = []
    for (table, name), dtypes in observed_types.items():
        majority_type = schemas[table][name]
        events = (event for event, _ in occurrences[table, name])
        cast_values = [
            rules.convert(e.values[name], e.types[name], majority_type) for e in events
        ]
        n_populated = sum(name in row for row in rows[table])
        n_matching = dtypes.count(majority_type)
        n_failed = cast_values.count(rules.CAST_FAILED)
        expected.append(
            (table, name, majority_type, dtypes[0], n_matching, n_failed, n_populated)
        )
    assert_same_rows(loads.rebuild_with_majority_types(spark, world.folder), expected)


def test_dedupe_stored_tables(spark, world):
    def get_event_date(row):
        return row["event_timestamp"] and row["event_timestamp"].date()

    expected = [
        (table, day, len(rows), len(set(map(repr, rows))))
        + (len({row["event_id"] for row in rows} - {None}),)
        for table in STORED_TABLES
        for day, rows in group_by(
            world.table(f"stored_{table}"), get_event_date
        ).items()
    ]
    assert_same_rows(loads.dedupe_stored_tables(spark, world.folder), expected)


def test_merge_new_purchases(spark, world):
    merged = [(None, row) for row in world.table("stored_iap_transaction")]
    seen_ids = {row["event_id"] for _, row in merged}
    for event in world.landed("iap_transaction"):
        event_id = event.row.get("event_id")
        if event_id is None or event_id not in seen_ids:
            merged.append((event.seq, event.row))
            seen_ids.add(event_id)
    actual = loads.merge_new_purchases(spark, world.folder)
    assert_same_rows(
        actual, [(seq, *map(row.get, actual.columns[1:])) for seq, row in merged]
    )


def test_compact_tables(spark, world):
    loaded = group_by(
        (event for event in world.judged if event.row), lambda event: event.table
    )
    expected = [
        (table, len(events), len(events), len(world.warehouse.schemas[table]))
        + (sum(len(event.row) for event in events), 1)
        for table, events in loaded.items()
    ]
    actual = rows_of(loads.compact_tables(spark, world.folder))
    assert_same_rows(
        [(*stats, files_after) for *stats, _, files_after in actual], expected
    )
    assert all(files_before >= files_after for *_, files_before, files_after in actual)
    assert (
        any(files_before > files_after for *_, files_before, files_after in actual)
        or not loaded
    )


def test_union_landed_events(spark, world):
    def get_typed_value(event, name, dtype):
        return event.row.get(name) if event.after.get(name) == dtype else None

    schema = {
        "event_id": "string",
        "player_id": "string",
        "event_timestamp": "timestamp",
    }
    rows = [
        (
            event.seq,
            event.table,
            *(get_typed_value(event, *field) for field in schema.items()),
        )
        for event in world.judged
        if event.row
    ]
    expected = [(*row, None, None) for row in rows if None in row[3:]]
    ordered = sorted(
        (row for row in rows if None not in row[3:]), key=lambda row: (row[4], row[0])
    )
    for timeline in group_by(ordered, lambda row: row[3]).values():
        previous_tables = [None] + [row[1] for row in timeline]
        expected += [
            (*row, i + 1, previous_tables[i]) for i, row in enumerate(timeline)
        ]
    assert_same_rows(loads.union_landed_events(spark, world.folder), expected)
