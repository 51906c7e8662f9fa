"""Test that parsing once per layout gives the same results as parsing each message."""

import pytest

from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.inference import pack_events, parse_events
from driftdock.operators.layouts import match_events_by_layout
from tests.support import create_messages_df

SIMPLE_VALUES = [
    *('""', '"a"', '"é"', r'"\""', r'"\ud800"', r'"\u00e9\n"', r'"a\":1,"', '":"'),
    *(
        '"29-02-2024 23:59:59.999"',
        '"29-02-2025 23:59:59.999"',
        '"2025-03-01 00:00:00.000000"',
    ),
    *(
        '"20250301.120000"',
        "20250301.120001",
        "0",
        "-0",
        "7",
        "-1.50",
        "1e5",
        "6.04E-02",
    ),
    *("true", "false", "[1]", "[1, 2.5]", '["a",":"]', "[true,false]"),
]

# Synthetic test data: edge cases and deliberately malformed values.
OTHER_VALUES = [
    *(
        "01",
        "1.",
        ".5",
        "+1",
        "-",
        "1e",
        "1e999",
        "9" * 50,
        "NaN",
        "1 2",
        "tru",
        "truee",
        "True",
    ),
    *(
        "null",
        "[]",
        "[1,]",
        '[1,"a"]',
        "[true,1]",
        "[[1]]",
        "[null]",
        '[":",":"]',
        '[":"x":"]',
    ),
    *(
        '{"a":1}',
        r'"\x"',
        r'"\u12"',
        '"a\tb"',
        '"a""',
        '"a',
        "'a'",
        "",
        "\x01",
        '"\x01',
        "e\x01",
    ),
    *(r'"\u00329-02-2024 23:59:59.999"', f'"{"x" * 3000}"'),
]
PAYLOAD_TEMPLATES = [
    '{"table_name":"t","data":{"a":%s,"b":5}}',
    '{"table_name": "T", "data": {"A": %s}}',
    '{"table_name":"t","data":{"time":%s}}',
    '{"table_name":"t","data":{"a":%s,"a":1}}',
    '{"table_name":"t","data":{"table_name":%s}}',
    '{"table_name":"t","data":{},"extra":%s}',
    '{"table_name":"t","data":{"a":%s}} x',
    '{"table_name":"t","data":{"a":%s',
    '{"table_name":"t","data":%s}',
    '{"table_name":%s,"data":{"a":1}}',
    r'{"table\u005fname":%s,"data":{"a":1}}',
]


@pytest.mark.parametrize(
    "time_rule", [DEFAULT_TIME_RULE, TimeRule("time", ("yyyyMMdd.HHmmss",))]
)
def test_layout_matching_agrees_with_full_parse(spark, time_rule):
    payloads = [
        template % value
        for template in PAYLOAD_TEMPLATES
        for value in SIMPLE_VALUES + OTHER_VALUES
    ] * 2
    messages_df = create_messages_df(spark, [*payloads, None, b"\xff"])
    parsed = {
        row.seq: row
        for row in pack_events(parse_events(messages_df, time_rule)).collect()
    }
    actual = match_events_by_layout(messages_df, time_rule, sampled_share=1.0).collect()
    assert sorted(row.seq for row in actual) == sorted(parsed)
    assert all(
        row.message == parsed[row.seq].message and row.error is None for row in actual
    )
    matched = [row for row in actual if row.table_name is not None]
    assert matched == [parsed[row.seq] for row in matched]
    simple_payloads = {
        template % value
        for template in PAYLOAD_TEMPLATES[:2]
        for value in SIMPLE_VALUES
    }
    assert simple_payloads <= {row.message for row in matched}
