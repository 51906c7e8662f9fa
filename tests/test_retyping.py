"""Test changing the data type of a populated column."""

import math
import random
import struct

import pytest
from driftdock.functions.column_types import COLUMN_TYPES, cast_stored_value
from driftdock.plans.retype import retype_column
from driftdock.queries import loads
from driftdock.runtime.frames import create_local_df
from driftdock.sources.inputs import STORED_TABLES
from tests.model import rules
from tests.support import MIDNIGHT, assert_same_rows, rows_of

DOUBLES = [
    0.0,
    -0.0,
    7.0,
    -2.5,
    1e23,
    8.41e21,
    5e-324,
    2.0**63,
    2e-3,
    math.nan,
    -math.inf,
]
STORED_VALUES = {
    "double": [*DOUBLES, *struct.unpack("300d", random.Random(1).randbytes(2400))],
    "bigint": [-7, 2**53 + 1],
    "string": ["", "+7.5e2", " 7", "NaN", "TRUE", "yes"],
    "boolean": [True],
    "timestamp": [MIDNIGHT],
    "array<string>": [[], ["1", "2e0"], ["1", "x"], ["1", None]],
    "array<double>": [[1.5, 1e21]],
}


@pytest.mark.parametrize("old_type", STORED_VALUES)
def test_stored_value_casts_match_ingestion_casts(spark, old_type):
    values = STORED_VALUES[old_type]
    target_types = [dtype for dtype in COLUMN_TYPES if dtype != old_type]
    df = create_local_df(spark, [{"old": value} for value in values], f"old {old_type}")
    actual = rows_of(
        df.selectExpr(
            *(cast_stored_value("old", old_type, dtype) for dtype in target_types)
        )
    )
    for value, row in zip(values, actual):
        expected = [rules.retype(value, old_type, dtype) for dtype in target_types]
        assert list(row) == [
            None if result is rules.CAST_FAILED else result for result in expected
        ]


def test_retype_columns(spark, world):
    warehouse, (events_before, events_after) = (
        rules.Warehouse(world.catalog),
        world.split_at_march_29,
    )
    rows = {table: world.table(f"stored_{table}") for table in STORED_TABLES} | {
        "level_failed": []
    }

    def load_events(events):
        for event in warehouse.load(events):
            if event.row and event.table in rows:
                rows[event.table].append(dict(event.row))

    load_events(events_before)
    cast_failures = {}
    for (table, name), new_type in loads.TYPE_CHANGES.items():
        old_type = warehouse.schemas[table][name]
        values = [
            rules.retype(row.get(name), old_type, new_type) for row in rows[table]
        ]
        cast_failures[table, name] = values.count(rules.CAST_FAILED)
        if not cast_failures[table, name]:
            warehouse.schemas[table] = warehouse.schemas[table] | {name: new_type}
            rows[table] = [
                row | {name: value} for row, value in zip(rows[table], values)
            ]
    load_events(events_after)

    expected = []
    for table, _ in loads.TYPE_CHANGES:
        for ordinal, (name, dtype) in enumerate(warehouse.schemas[table].items(), 1):
            values = [row[name] for row in rows[table] if row.get(name) is not None]
            n_failed = cast_failures.get((table, name))
            status = {None: "untouched", 0: "retyped"}.get(n_failed, "refused")
            total = sum(values) if values and dtype == "double" else None
            total_length = (
                sum(map(len, values)) if values and dtype == "string" else None
            )
            stats = (n_failed or 0, len(values), total, total_length)
            expected.append((table, name, dtype, ordinal, status, *stats))
    assert_same_rows(
        loads.retype_columns(spark, world.folder), expected, tolerance=1e-9
    )
