"""Helpers for building small inputs and comparing results."""

import io
import json
import math
import os
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow
import pyarrow.parquet

from driftdock.reports.written import outcomes
from driftdock.runtime.frames import create_local_df

MIDNIGHT = datetime(2025, 3, 30, tzinfo=UTC)


def envelope(table, /, **data):
    return json.dumps({"table_name": table, "data": data})


def create_messages_df(spark, payloads, first_seq=1):
    """Create a DataFrame of sequentially numbered messages from string or bytes payloads."""
    rows = [
        {
            "seq": seq,
            "payload": payload.encode() if isinstance(payload, str) else payload,
        }
        for seq, payload in enumerate(payloads, first_seq)
    ]
    return create_local_df(spark, rows, "seq BIGINT, payload BINARY").repartition(
        3, "seq"
    )


def write_deliveries(input_dir, payloads, first_seq=1, message_ids=None, minutes=None):
    """Write one Parquet file of deliveries, published ``minutes`` after ``MIDNIGHT``."""
    seqs = range(first_seq, first_seq + len(payloads))
    times = [
        MIDNIGHT + timedelta(minutes=minute)
        for minute in minutes or [0] * len(payloads)
    ]
    columns = {
        "seq": seqs,
        "message_id": message_ids or seqs,
        "publish_time": pyarrow.array(times, pyarrow.timestamp("us", "UTC")),
        "payload": [payload.encode() for payload in payloads],
    }
    os.makedirs(str(input_dir), exist_ok=True)
    pyarrow.parquet.write_table(pyarrow.table(columns), f"{input_dir}/_incoming")
    os.rename(f"{input_dir}/_incoming", f"{input_dir}/{first_seq}.parquet")


def column_list(spark, **tables):
    """Create a DataFrame of catalog columns from ``table={"column": "type"}`` arguments."""
    rows = [
        {
            "table_name": table,
            "column_name": name,
            "column_type": dtype,
            "ordinal": ordinal,
        }
        for table, columns in tables.items()
        for ordinal, (name, dtype) in enumerate(columns.items(), 1)
    ]
    schema = "table_name STRING, column_name STRING, column_type STRING, ordinal INT"
    return create_local_df(spark, rows, schema)


def rows_of(df):
    """Collect rows as tuples, using Arrow so timestamps do not depend on the local time zone."""
    return list(zip(*(column.to_pylist() for column in _columns_to_utc(df.toArrow()))))


def _columns_to_utc(table):
    for column in table.columns:
        if getattr(column.type, "tz", None):
            column = column.cast(pyarrow.timestamp("us", "UTC"))
        yield column


def assert_same_rows(actual, expected, tolerance=0.0):
    """Compare rows as multisets. ``actual`` may be a DataFrame."""
    if not isinstance(actual, list):
        actual = rows_of(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    return [normalize(value) for value in row]


def _values_equal(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def canonical_json(text):
    """Normalize JSON key order, whitespace and number formatting for comparison."""
    content = json.loads(
        text, parse_int=_normalize_json_number, parse_float=_normalize_json_number
    )
    return json.dumps(content, sort_keys=True)


def _normalize_json_number(text):
    normalized = Decimal(text).normalize(
        Context(MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX)
    )
    return {"the number": str(normalized or 0)}


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(folder):
    """Return the modification time of every file under a local folder, keyed by path."""
    paths = Path(str(folder)).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


@contextmanager
def failing(owner, method, times=1):
    """Simulate a storage outage by raising ``OSError`` on a method's first ``times`` calls."""
    original_method = getattr(owner, method)
    call_counter = count()

    def flaky_method(*args, **kwargs):
        if next(call_counter) < times:
            raise OSError("made-up outage")
        return original_method(*args, **kwargs)

    with patch.object(owner, method, flaky_method):
        yield
