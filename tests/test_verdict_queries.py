"""Compare schema matching, routing and type coercion with the reference model."""

import json

from driftdock.queries import verdicts
from tests.model import rules
from tests.support import assert_same_rows, canonical_json, rows_of


def test_flag_existing_tables(spark, world):
    expected = [
        (e.seq, e.table, e.table in world.catalog) for e in world.events if e.table
    ]
    assert_same_rows(verdicts.flag_existing_tables(spark, world.folder), expected)


def test_attach_table_schema(spark, world):
    expected = []
    for event in world.events:
        if event.table:
            columns = world.catalog.get(event.table, {})
            schema_string = ",".join(
                f"{name}:{data_type}" for name, data_type in columns.items()
            )
            expected.append(
                (
                    event.seq,
                    event.table,
                    bool(columns),
                    schema_string or None,
                    len(columns),
                )
            )
    assert_same_rows(verdicts.attach_table_schema(spark, world.folder), expected)


def test_compare_schemas(spark, world):
    expected = [
        (
            e.seq,
            e.table,
            e.types == table_schema,
            e.types.items() <= table_schema.items(),
        )
        + (len(table_schema.keys() - e.types.keys()),)
        for e in world.valid
        if (table_schema := world.catalog.get(e.table))
    ]
    assert_same_rows(verdicts.compare_schemas(spark, world.folder), expected)


def test_diff_schemas(spark, world):
    expected = []
    for event in world.valid:
        table_schema = world.catalog.get(event.table, {})
        for name, data_type in event.types.items() - table_schema.items():
            change_type = (
                "retyped"
                if name in table_schema
                else "new_column" if table_schema else "new_table"
            )
            expected.append((event.seq, name, event.table, data_type, change_type))
    assert_same_rows(verdicts.diff_schemas(spark, world.folder), expected)


def test_merge_schemas(spark, world):
    assert_same_rows(
        verdicts.merge_schemas(spark, world.folder), world.warehouse.columns()
    )


def test_detect_type_conflicts(spark, world):
    expected = [
        (
            e.seq,
            name,
            e.table,
            e.types[name],
            e.before[name],
            len(e.types.keys() - e.before.keys()),
        )
        for e in world.judged
        for name in e.conflicts
    ]
    assert_same_rows(verdicts.detect_type_conflicts(spark, world.folder), expected)


def test_route_events(spark, world):
    expected = [(e.seq, e.table, e.route) for e in world.judged]
    assert_same_rows(verdicts.route_events(spark, world.folder), expected)


def test_coerce_values(spark, world):
    expected = []
    for event in world.judged:
        for name, source_type in event.types.items():
            target_type = event.after.get(name)
            if target_type and (
                target_type != source_type or source_type.startswith("array")
            ):
                value = rules.convert(event.values[name], source_type, target_type)
                is_castable = value is not rules.CAST_FAILED
                expected.append(
                    (
                        *(event.seq, name, source_type, target_type, is_castable),
                        value if is_castable and target_type == "string" else None,
                        (
                            float(value)
                            if is_castable and target_type in ("double", "bigint")
                            else None
                        ),
                        value if is_castable and target_type == "boolean" else None,
                    )
                )
    assert_same_rows(verdicts.coerce_values(spark, world.folder), expected)


def test_split_failed_rows(spark, world):
    expected = [
        (e.seq, e.table, not e.reason, e.reason, e.location) for e in world.judged
    ]
    assert_same_rows(verdicts.split_failed_rows(spark, world.folder), expected)


def test_dead_letter_records(spark, world):
    payloads = dict(rows_of(verdicts.dead_letter_records(spark, world.folder)))
    rejected = [event for event in world.judged if event.reason]
    assert sorted(payloads) == [event.seq for event in rejected]
    for event in rejected:
        dead_letter = json.loads(payloads[event.seq])
        data = dead_letter.pop("data")
        error = {"reason": event.reason, "location": event.location}
        assert dead_letter == {"error": error, "table": event.table}
        if event.record:
            assert canonical_json(data) == canonical_json(rules.to_json(event.record))
        else:
            assert data == event.message


def test_to_typed_rows(spark, world):
    def format_value(value):
        return "|".join(value) if isinstance(value, list) else value

    expected = [
        (
            event.seq,
            *(format_value(event.row.get(name)) for name in world.catalog["login"]),
        )
        for event in world.landed("login")
    ]
    assert_same_rows(verdicts.to_typed_rows(spark, world.folder), expected)
