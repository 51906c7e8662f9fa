"""Property-based tests comparing validation results and values with the reference model."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as some

from driftdock import TimeRule
from driftdock.operators.inference import parse_events
from driftdock.operators.routing import validate_events, validate_with_schema_evolution
from driftdock.operators.rows import coerce_values, preview_rows, to_typed_rows
from driftdock.operators.schemas import columns_to_schemas, empty_schemas
from driftdock.runtime.frames import create_local_df
from tests.model import rules
from tests.odd_inputs import CATALOG
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    column_list,
    envelope,
    create_messages_df,
    rows_of,
)

keys = some.sampled_from(
    ["a", "A", "b1", "time", "Time", "_seq", "table_name"]
) | some.text(max_size=2)
timestamp_strings = some.from_regex(
    r"[0-3]\d-[01]\d-[012]\d00 [012]\d:[0-6]\d:[0-6]0\.000", fullmatch=True
)
scalars = (
    some.none()
    | some.booleans()
    | some.integers()
    | some.text(max_size=4)
    | timestamp_strings
)
values = some.recursive(
    scalars,
    lambda children: some.lists(children) | some.dictionaries(keys, children),
    max_leaves=3,
)
envelopes = some.builds(
    lambda table, data: json.dumps({"table_name": table, "data": data}).encode(),
    some.just("T") | keys,
    some.dictionaries(keys, values, max_size=3),
)
corrupted_payloads = some.builds(
    lambda payload, offset, noise: payload[:offset] + noise + payload[offset + 1 :],
    envelopes.filter(lambda payload: b"\\ud" not in payload),
    some.integers(0, 60),
    some.binary(max_size=3),
)
number_strings = some.from_regex(
    r"-?(0|[1-9][0-9]{0,6}|[1-9][0-9]{17,19}|[1-9][0-9]{35,59})(\.[0-9]{1,5}|\.[0-9]{35,60})?"
    r"([eE][-+]?[0-9]{1,3})?",
    fullmatch=True,
)


def draw_examples(strategy, count):
    """Collect Hypothesis examples into a list so that a single Spark job can check them all."""
    examples = []

    @settings(
        max_examples=count,
        database=None,
        derandomize=True,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def collect(example):
        examples.append(example)

    collect()
    return examples


def parse_with_model(payloads):
    return [
        rules.parse({"seq": seq, "payload": payload})
        for seq, payload in enumerate(payloads, 1)
    ]


def test_payload_parsing_matches_model(spark):
    payloads = draw_examples(envelopes | corrupted_payloads, 1000)
    events_df = parse_events(create_messages_df(spark, payloads))
    assert_same_rows(
        events_df.select(
            "seq", "message", "table_name", "signature", "error", "location"
        ),
        [
            (e.seq, e.message, e.table, e.signature, e.error, e.location)
            for e in parse_with_model(payloads)
        ],
    )


def test_numeric_coercion_matches_model(spark):
    columns = CATALOG["typed"]
    payloads = [
        f'{{"table_name":"typed","data":{{"{column}":{template % number}}}}}'.encode()
        for number in draw_examples(number_strings, 500)
        for column in ("s", "d", "n", "ss", "ds")
        for template in ("%s", '"%s"', "[%s]")
    ]
    schemas_df = columns_to_schemas(column_list(spark, typed=columns))
    accepted_df = validate_events(
        parse_events(create_messages_df(spark, payloads)), schemas_df
    ).filter("accepted")
    model_events = rules.Warehouse(CATALOG).load(parse_with_model(payloads))
    expected = [
        (event.seq, *map(event.row.get, columns)) for event in model_events if event.row
    ]
    assert_same_rows(to_typed_rows(coerce_values(accepted_df), columns), expected)


def test_reserialization_preserves_extreme_numbers(spark):
    columns = {"table_name": "string", "a": "double", "b": "double", "c": "bigint"}
    data = '{"A":-1e999,"b":"1e999","c":9223372036854775807.0}'
    messages_df = create_messages_df(spark, [f'{{"table_name":"T","data":{data}}}'])
    preview_df = preview_rows(
        messages_df, columns_to_schemas(column_list(spark, t=columns)), ["t"], columns
    )
    assert rows_of(preview_df) == [(1, "t", -math.inf, math.inf, 2**63 - 1)]


def test_preview_excludes_tables_with_mismatched_column_type(spark):
    messages_df = create_messages_df(
        spark, [envelope("t", a="1"), envelope("u", a=2), envelope("v", b=3)]
    )
    preview_df = preview_rows(
        messages_df, empty_schemas(spark), ["t", "u", "v"], {"a": "string"}
    )
    assert_same_rows(preview_df, [(1, "1"), (3, None)])


def test_time_rule_accepts_only_valid_calendar_dates(spark):
    candidates = [
        text
        for year in (0, 1, 4, 100, 400, 1582, 1900, 2000, 2023, 2024, 9996, 9999)
        for month in range(14)
        for day in range(33)
        for text in (
            f"{day:02}-{month:02}-{year:04} 23:59:59.999",
            f"{year:04}-{month:02}-{day:02} 00:00:00.000001",
        )
    ]
    rule = TimeRule()
    df = create_local_df(spark, [{"text": text} for text in candidates], "text STRING")
    expected = [
        (text, bool(timestamp := rules.parse_time(text)), timestamp)
        for text in candidates
    ]
    assert_same_rows(
        df.selectExpr("text", rule.is_time("text"), rule.parse("text")), expected
    )


def test_time_rule_is_configurable(spark):
    rule = TimeRule("_at", ("yyyy/MM/dd HH.mm.ss",))
    payloads = [
        envelope("t", seen_at="2025/03/30 00.00.00", timeout=5),
        envelope("t", seen_at="30-03-2025 00:00:00.000"),
    ]
    events_df = parse_events(create_messages_df(spark, payloads), rule)
    coerced_df = coerce_values(
        validate_with_schema_evolution(events_df, empty_schemas(spark), ["signature"])
    )
    typed_df = to_typed_rows(
        coerced_df, {"seen_at": "timestamp"}, ["signature", "error"], rule
    )
    signature = "seen_at:timestamp,table_name:string,timeout:double"
    assert_same_rows(
        typed_df, [(signature, None, MIDNIGHT), (None, "bad_timestamp", None)]
    )


def test_unpaired_surrogate_decodes_to_replacement_character(spark):
    payloads = [
        envelope("t", a="\ud800x\U0001f600\udc00"),
        envelope("t", a={"\ud800": 1, "b": 2}),
    ]
    validated_df = validate_with_schema_evolution(
        parse_events(create_messages_df(spark, payloads)), empty_schemas(spark)
    )
    typed_df = to_typed_rows(
        coerce_values(validated_df).orderBy("seq"), {"a": "string"}, ["error"]
    )
    assert rows_of(typed_df) == [(None, "�x\U0001f600�"), ("untypable_value", None)]
