"""Test JSON that exceeds the parser's default limits. All payloads are synthetic."""

from dataclasses import replace

from driftdock.operators.inference import parse_events
from tests.support import column_list, create_messages_df, rows_of

LONG_KEY = "k" * 50_001


def build_raw_payload(table, members, extra="0"):
    return f'{{"table_name":"{table}","data":{{{members}}},"extra":{extra}}}'


def build_nested_json(depth, leaf=r'"q\"[\\"'):
    return '{"a": [' * (depth // 2) + leaf + "]\n}" * (depth // 2)


def test_detects_errors_in_oversized_payloads(spark):
    payloads = [
        build_raw_payload("t", "", extra=build_nested_json(3000, '{"k":1,"k":2}')),
        build_raw_payload("t", "", extra=build_nested_json(3000, "nonsense")),
        build_raw_payload("t", "", extra=build_nested_json(3000))[:-1],
        build_raw_payload("t", f'"{LONG_KEY}":1,"\\u006b{LONG_KEY[1:]}":2'),
        build_raw_payload("t", f'"a":0{"9" * 1001}'),
        build_raw_payload("t", f'"{LONG_KEY}-":1'),
    ]
    errors_df = (
        parse_events(create_messages_df(spark, payloads))
        .orderBy("seq")
        .select("error", "location")
    )
    assert rows_of(errors_df) == [
        *[("malformed_json", None)] * 5,
        ("bad_column_name", f"{LONG_KEY}-"),
    ]
