"""A small set of input tables in which nearly every row is an edge case.

All data, including the corrupted payloads, is synthetic.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow
import pyarrow.parquet

from tests.support import envelope

START = datetime(2025, 3, 29, 22, 0, tzinfo=UTC)
NOON = "30-03-2025 12:00:00.000"

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "binary": pyarrow.binary(),
    "double": pyarrow.float64(),
    "boolean": pyarrow.bool_(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
    "array<string>": pyarrow.list_(pyarrow.string()),
    "map": pyarrow.map_(pyarrow.string(), pyarrow.string()),
    "headers": pyarrow.list_(
        pyarrow.struct({"key": pyarrow.string(), "value": pyarrow.binary()})
    ),
}

_COMMON_COLUMNS = {
    "event_id": "string",
    "event_timestamp": "timestamp",
    "event_version": "string",
    "app_version": "string",
    "player_id": "string",
}
_LEVEL_COLUMNS = {**_COMMON_COLUMNS, "level_id": "double", "table_name": "string"}
CATALOG = {
    "login": {
        **_COMMON_COLUMNS,
        "platform": "string",
        "last_login_time": "timestamp",
        "launcher_skin": "string",
        "table_name": "string",
        "remember_me": "boolean",
        "device_tags": "array<string>",
    },
    "iap_transaction": {
        **_COMMON_COLUMNS,
        "item_amount": "double",
        "currency_type": "string",
        "currency_amount": "double",
        "transaction_id": "string",
        "table_name": "string",
    },
    "client_latency": {
        **_COMMON_COLUMNS,
        "latency": "bigint",
        "connected_server_id": "string",
        "region": "string",
        "table_name": "string",
    },
    "level_started": _LEVEL_COLUMNS,
    "level_completed": _LEVEL_COLUMNS,
    "level_failed": _LEVEL_COLUMNS,
    "typed": {
        "s": "string",
        "d": "double",
        "b": "boolean",
        "n": "bigint",
        "at": "timestamp",
        "runtime": "string",
        "ss": "array<string>",
        "ds": "array<double>",
        "bs": "array<boolean>",
        "table_name": "string",
    },
    "by_hand": {"score": "double"},
    "true": {"table_name": "boolean"},
    "silent": {"topic": "string"},
    "xy": {"x": "double"},
}


def _raw_envelope(table, members):
    return f'{{"table_name":"{table}","data":{{{members}}}}}'


_VALID_ENVELOPE = envelope("t", a=1)
BROKEN_ENVELOPES = [
    *(
        None,
        "",
        " ",
        "null",
        "17",
        "[1]",
        '"text"',
        "not json",
        _VALID_ENVELOPE[:-1],
        _VALID_ENVELOPE[:20],
    ),
    *(
        f"{_VALID_ENVELOPE} x",
        _VALID_ENVELOPE * 2,
        f"{_VALID_ENVELOPE},{_VALID_ENVELOPE}",
        f"{_VALID_ENVELOPE},0]",
        f"{_VALID_ENVELOPE}]",
        f"[{_VALID_ENVELOPE}]",
    ),
    *(
        f"\ufeff{_VALID_ENVELOPE}",
        f"\x0c{_VALID_ENVELOPE}",
        f"{_VALID_ENVELOPE}\x00",
        "{table_name:'t',data:{}}",
    ),
    '{"table_name":"t","table_name":"t","data":{}}',
    '{"table_name":"t","data":{},"extra":[{"k":1,"k":1}]}',
    *(
        _raw_envelope("t", f'"a":{value}')
        for value in ("NaN", "-Infinity", "01", "1.", "+1", "1,", '"\n"')
    ),
    _raw_envelope("t", r'"a":1,"\u0061":2'),
    *("{}", '{"data":{"a":1}}', '{"Table_Name":"t","data":{"a":1,"Table_Name":2}}'),
    *(
        envelope(name, a=1)
        for name in (None, 5, True, ["t"], "", "../t", "t\n", " t", "1t", "é")
    ),
    envelope(None, never_seen=1),
    envelope(None, level_id=1, player_id="p", surprise=1),
    '{"table_name":7}',
    *(
        f'{{"table_name":"T"{data}}}'
        for data in ("", ',"data":null', ',"data":[]', ',"Data":{}')
    ),
    '{"table_name":"only_bad","data":"{}"}',
    *(
        envelope("t", **{key: 1})
        for key in ("a.b", "", "1a", "é", "a\n", "a,b", "a b", "_SEQ")
    ),
    *(envelope("t", **{key: 1}) for key in ("_batch", "_Metadata", "Table_Name", "{x")),
    envelope("t", ab=1, aB=2, Ab=3),
    envelope("t", **{"\uffee": 1, "\U0001f600": 2}),
    b'{"table_name":"t\xff","data":{}}',
    b"\xed\xa0\x80\xf0\x9f\x98",
]

TIMES = [
    *(
        NOON,
        "2025-03-30 02:30:00.000001",
        "29-02-2024 23:59:59.999",
        "01-01-0001 00:00:00.000",
    ),
    *("31-12-9999 23:59:59.999", "10-10-1582 00:00:00.000", "29-02-2025 00:00:00.000"),
    *("01-01-0000 00:00:00.000", "01-01-2025 24:00:00.000", "01-01-2025 23:59:60.000"),
    *("00-01-2025 00:00:00.000", "01-13-2025 00:00:00.000", "1-1-2025 00:00:00.000"),
    *(
        f" {NOON}",
        f"{NOON}\n",
        NOON[:-1],
        "2025-03-30 02:30:00.000",
        "2025-03-30T02:30:00Z",
    ),
    *(
        "٣٠-03-2025 12:00:00.000",
        "",
        1743336000000,
        -1,
        0.5,
        None,
        True,
        [NOON],
        {"at": 0},
    ),
]

_NUMBERS = [
    *(
        "7",
        "7.0",
        "-2.50",
        "100",
        "1e3",
        "1.5e-7",
        "-1.25E+10",
        "1.23456789125e8",
        "1e30",
        "0e0",
    ),
    *(
        "0.00000001",
        "9007199254740992",
        "9007199254740993",
        "-9007199254740995",
        "25e-1",
    ),
    *(
        "9007199254740993.0",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
    *("12345678901234567890", "12345678901234567890.0", "1e18", "9.3e18", str(2**100)),
]
INEXACT_NUMBERS = [
    *(
        "1e23",
        "8.41e21",
        "1234567890" * 4 + "123",
        "1e999",
        "123456789012345678e0",
        "1e-400",
    ),
    *(
        "1.00000000000000000001e0",
        "9.223372036854775807e18",
        "-0.0e-7",
        "0." + "0" * 40 + "10",
    ),
]
_OTHER_VALUES = [
    *(
        "true",
        "false",
        '""',
        '"x"',
        '"7"',
        '"+7.5e2"',
        '" 7"',
        '"7."',
        '"7\\n"',
        '"NaN"',
        '"1d"',
    ),
    *(
        '"TRUE"',
        '"fAlSe"',
        '"falſe"',
        '"true "',
        '"yes"',
        f'"{NOON}"',
        "null",
        "{}",
        "[]",
    ),
    *("[1,2.50,1e21]", '["a",1e-4,true]', '[1,"2"]', '[1,"x"]', "[1,null]", "[1,[2]]"),
    *('[true,"False"]', "[true,1]", '["a",{"b":1}]', "[null,1]", "[[1]]", '[{"a":1}]'),
]


def _typed_value_payloads():
    for column in ("s", "d", "b", "n", "at", "ss", "ds", "bs"):
        values = _NUMBERS if column in "sdn" else _NUMBERS[:1]
        yield from (
            _raw_envelope("typed", f'"{column}":{value}')
            for value in values + _OTHER_VALUES
        )
    for digits in (2**140, 2**140 + 1, -(10**60), int(1e300)):
        yield _raw_envelope("huge", f'"d":{digits},"text":"{digits}","list":[{digits}]')
    for number in INEXACT_NUMBERS:
        yield from (
            _raw_envelope("typed", f'"{column}":{number}') for column in ("s", "n", "b")
        )
        yield _raw_envelope("typed", f'"ss":["{number}",{number}]')
    yield envelope("typed", runtime=NOON)
    yield envelope("typed", runTime=NOON, S=5, d="x", b="x")


def _schema_drift_payloads():
    records = [
        {"a": 1, "b": "x"},
        {"a": 2},
        {"a": "3"},
        {"a": "4", "c": True},
        {"a": "4", "b": 4, "c": True, "lost": 1},
        {"a": 5, "c": "y"},
        {"a": "six"},
        {"a": "7", "c": True},
        {"d": [1, "x"]},
        {"a1": 1, "A_": 1, "a0": 1},
    ]
    yield from (envelope("drift", **data) for data in records)
    # Each event has a type conflict with the previous one, unless that one was itself rejected.
    yield from (envelope("chain", **{f"c{i}": "x", f"c{i + 1}": 1}) for i in range(6))
    yield from (
        envelope("by_hand", score="1"),
        envelope("by_hand", score=1),
        envelope("TRUE"),
    )
    yield envelope(
        "group", order=1, select="x", seq=2, cells=3, origin="o", _x=4, count=5, slot=6
    )
    yield from (
        envelope("_hidden", a=1),
        envelope("n" * 300, a=1),
        envelope("null", a=[1, "x"]),
    )
    yield from (
        envelope(name, player_id="p", zzz=1)
        for name in ("logn", "lgoin", "loginxyz", "z")
    )
    yield '\r\n\t {"extra": [1], "data": {"table_name": {"spoof": 1}}, "table_name": "Bare"} \n'
    yield b'{"table_name":"t","data":{"text":"caf\xc3\xa9 \xc3 \xe2\x82 \\ud83d\\ude00 \\\\ud800"}}'
    yield envelope("t", text="long " * 30_000)
    for version in ("1.9.0", "1.10.0", "1.010.0", "2.0.0", "2.0", "v3.0.0", 3):
        yield envelope(
            "app", app_version=version, kept=1, **{f"f{len(str(version))}": 1}
        )
        yield envelope(
            "app", app_version=version, kept="1" if version == "2.0.0" else 1
        )
    yield envelope("app", App_Version="2.0.0", kept="1")


def _malformed_payloads():
    yield envelope(
        "nested", a={"b": {"c": {"d": 1}}, "e": None, "f": [], "g": {}}, h="{{{"
    )
    yield envelope(
        "nested", start={"time": 0}, time={"end": 253402300799999}, a_b_c_d="2"
    )
    yield envelope("nested", a={"b": 1}, a_b=2)
    yield envelope("nested", a={"b": 1}, a_b=None)
    yield envelope("nested", a={"B": 1}, a_b=2)
    yield envelope("nested", table={"name": "x"})
    yield envelope("nested", a={"not ok": 1})
    yield envelope("nested", a={"not ok": None, "1": True, "": False})
    yield envelope("nested", inside=[{"a": None}], end_time=253402300800000)
    yield _raw_envelope("nested", '"end_time":1.7e12,"up_time":5.0')


def _game_event_payloads():
    def format_timestamp(minutes, seconds=0):
        return f"{START + timedelta(minutes=minutes, seconds=seconds):%Y-%m-%d %H:%M:%S.%f}"

    yield r'{"table_name":"\u006cog\u0069n","data":{"player_id":"escaped"}}'
    yield envelope(
        "LOGIN", Player_ID=7, remember_me="TRUE", device_tags=["a", 1.5, False, "a"]
    )
    for player in ("guest", "", "Ann", "ann", "old", "guest"):
        for minutes, event_id in ((5, "b"), (5, "é"), (1, "z")):
            yield envelope(
                "login",
                player_id=player,
                event_timestamp=format_timestamp(minutes),
                event_id=event_id,
            )
    yield envelope(
        "login",
        player_id="ann",
        event_timestamp=format_timestamp(5),
        event_id="é",
        platform="",
    )
    yield envelope(
        "login",
        player_id="late",
        event_timestamp=format_timestamp(1),
        platform=1,
        novel=1,
    )
    yield envelope(
        "other", player_id=5, event_id=5, Event_Timestamp=format_timestamp(1)
    )

    yield envelope(
        "iap_transaction", event_id="early", currency_amount="1", coupon="kept out"
    )
    for event_id, amount in [
        ("stored", 1),
        ("new", "2.5"),
        ("new", 3),
        ("", -4),
        ("big", "1e999"),
    ]:
        yield envelope(
            "iap_transaction",
            event_id=event_id,
            currency_amount=amount,
            event_timestamp=NOON,
        )
    yield from [
        envelope("iap_transaction", currency_amount=0, currency_type="X", coupon="c")
    ] * 2
    yield from (
        envelope("client_latency", latency=n, region="r")
        for n in (5, 7.0, 7.5, "8", 900)
    )
    for table in ("level_started", "level_completed", "level_failed"):
        for player, level in [
            ("a", 1),
            ("a", "1.0"),
            (table, 1),
            ("b", len(table)),
            (1, 2),
        ]:
            yield envelope(
                table, player_id=player, level_id=level, event_timestamp=NOON
            )
        yield envelope(table, level_id=9)

    steps = [
        ("tie", "failed", 3, 0),
        ("tie", "complete", 3, 0),
        ("tie", "start", 0, 0),
        ("edge", "start", 0, 0),
        ("edge", "failed", 10, 0),
        ("slow", "start", 0, 0),
        ("slow", "complete", 10, 1),
        ("no start", "complete", 1, 0),
        ("revised", "start", 0, 0),
        ("", "start", 5, 0),
        ("", "complete", 4, 0),
    ]
    for match_id, step, *offset in steps:
        yield envelope(
            f"matchmaking_{step}",
            match_id=match_id,
            event_timestamp=format_timestamp(*offset),
        )
    yield envelope("matchmaking_start", match_id=1, event_timestamp=NOON)


def _deliveries():
    # The match is paired in the first micro-batch; an earlier start event arrives in the last.
    initial_payloads = [
        envelope(
            f"matchmaking_{step}",
            match_id="revised",
            event_timestamp=f"29-03-2025 {time}:00.000",
        )
        for step, time in (
            ("failed", "22:02"),
            ("start", "22:30"),
            ("complete", "22:31"),
        )
    ]
    timestamp_payloads = [
        envelope("times", event_timestamp=time, seenAt=time, event_id="e")
        for time in TIMES
    ]
    timestamp_payloads += [envelope("times", sentiment="good", Zone=None, uptime=1)]
    timestamp_payloads += [envelope("times", B={}, a={})]
    payloads = [
        *initial_payloads,
        *BROKEN_ENVELOPES,
        *timestamp_payloads,
        *_schema_drift_payloads(),
        *_typed_value_payloads(),
        *_malformed_payloads(),
        *_game_event_payloads(),
    ]
    rng = random.Random(7)
    rows, publish_time = [], START
    for message_id, payload in enumerate(payloads):
        publish_time += (
            timedelta(days=2) if message_id == 400 else timedelta(seconds=90)
        )
        lateness = timedelta(seconds=rng.choice([0] * 12 + [690, 691, 9_000]))
        rows.append(
            {
                "message_id": message_id,
                "publish_time": publish_time - lateness,
                "publisher_id": rng.choice([None, 1, 1, 2, message_id]),
                "payload": payload.encode() if isinstance(payload, str) else payload,
                "attributes": rng.choice(
                    [None, [], [("sdk", "1")], [("SDK", ""), ("x", None)]]
                ),
            }
        )
        if rng.random() < 0.06:
            rows.append(dict(rng.choice(rows)))
    rows.append(rows[0] | {"payload": envelope("only_redelivered", a=1).encode()})
    numbered_rows = [
        row | {"seq": 3 * position - 20} for position, row in enumerate(rows)
    ]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _dead_letters():
    def make_dead_letter(reason, data, table="login", location=None):
        error = {"reason": reason, "location": location}
        return json.dumps({"error": error, "data": data, "table": table})

    valid_payload = make_dead_letter(
        "unknown_column", '{"platform":"pc","table_name":"login"}', location="platform"
    )
    payloads = [
        *[valid_payload] * 8,
        *(
            None,
            "",
            valid_payload[:-9],
            f"{valid_payload} x",
            "[]",
            '{"error":"x","data":"{}"}',
            '{"data":"{}"}',
        ),
        '{"error":{"reason":"a","reason":"a"},"data":"{}"}',
        *(
            make_dead_letter(5, "{}"),
            make_dead_letter("bad_data", None),
            make_dead_letter("type_mismatch", {}),
        ),
        '{"error":{"reason":"unknown_column"},"data":"{}"}',
        make_dead_letter("unreadable", "{}", table=None),
        make_dead_letter("type_mismatch", '{"a":1}', table="New_Table", location=5),
        make_dead_letter("type_mismatch", '{"a":"x"}', table="new_table"),
        make_dead_letter("type_mismatch", '{"a":1}', table=12),
        make_dead_letter("type_mismatch", '{"a":1}', table='lo"gin'),
        *(
            make_dead_letter("bad_timestamp", data)
            for data in ('{},"x":1', "{}}", "", "[1]", "null", "{")
        ),
        *(
            make_dead_letter(reason, _VALID_ENVELOPE, None)
            for reason in ("malformed_json", "bad_column_name")
        ),
        make_dead_letter("bad_table_name", "{}", None),
    ]
    minutes = [0, 0, 10, 45, 20.001, 60, 70, 52] + list(range(0, 4 * len(payloads), 4))
    rows = [
        {
            "letter_id": 5 * n,
            "publish_time": START + timedelta(minutes=minutes[n]),
            "payload": text,
        }
        for n, text in enumerate(payloads)
    ]
    gap_filling_row = {
        "letter_id": 999,
        "publish_time": START + timedelta(minutes=15),
        "payload": valid_payload,
    }
    return [*rows, gap_filling_row, *rows[::5]]


def _archive_lines():
    def legacy_envelope(name, **data):
        return json.dumps({"eventName": name, "eventData": data, "dropped": 1})

    epochs = (
        0,
        1743336000123,
        253402300799999,
        253402300800000,
        -1,
        5.0,
        5.5,
        "5",
        NOON,
        None,
    )
    files = {
        "b-2.jsonl": [
            legacy_envelope("order", a="x"),
            "",
            " \t",
            "\u00a0",
            _VALID_ENVELOPE,
            _VALID_ENVELOPE,
            _VALID_ENVELOPE[:-2],
        ],
        "b-10.jsonl": [
            legacy_envelope("order", a=1),
            legacy_envelope("order", a=True, b=1),
            legacy_envelope("Order", b="x"),
        ],
        "a.jsonl": [
            legacy_envelope("old", event_timestamp=epoch, upTime=5, n=1.5)
            for epoch in epochs
        ],
        "blank.jsonl": ["", "  "],
        "a.gz": [
            f'{{"eventName":"exact","eventData":{{"{key}":{number},"list":[{number}]}}}}'
            for number in (*INEXACT_NUMBERS, "1.743336e12")
            for key in ("n", "time")
        ],
        "marked.jsonl": [f"\ufeff{_VALID_ENVELOPE}", _VALID_ENVELOPE],
        "c": [
            *(
                '{"eventName":"old"}',
                '{"eventName":null,"eventData":{}}',
                '{"eventData":{}}',
            ),
            '{"eventName":"old","eventData":null}',
            '{"eventName":"old","eventData":[{"time":1}]}',
            '{"eventName":"old","eventData":{},"table_name":null}',
            '{"eventName":"old","eventName":"old","eventData":{}}',
            legacy_envelope("old", nested={"time": 1}, text='"é\u2028\n'),
            legacy_envelope("old", Event_timestamp=1),
            f"\ufeff{_VALID_ENVELOPE}",
        ],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    rows = [
        {"line_id": 2 * n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(lines)
    ]
    return rows[::-1]


def _deliveries_with_headers():
    def with_id(value, *extra_headers):
        return [("message-id", value), *extra_headers]

    header_cases = [
        *(
            None,
            [],
            [None, (None, b"x")],
            with_id(b"1", ("b", None), ("a", b"\xff"), ("A", b"")),
        ),
        *(
            with_id(b"1"),
            with_id(b""),
            with_id(b""),
            with_id(None),
            [("Message-Id", b"1")],
        ),
        *(with_id(b"1", ("message-id", None)), with_id(b"1", ("message-id", b"2"))),
        *(with_id(b"\xfe"), with_id(b"\xff"), with_id(b"2"), with_id(b"1 ")),
    ]
    return [
        {
            "seq": 3 * n,
            "publish_time": START,
            "payload": (
                b"{"
                if n % 7 == 6
                else envelope(f"t{n % 2}", **{f"c{n // 2}": n}).encode()
            ),
            "headers": headers,
        }
        for n, headers in enumerate(header_cases * 2)
    ][::-1]


def _stored_rows():
    login = {
        "player_id": "old",
        "event_timestamp": START + timedelta(days=900),
        "event_id": "a",
    }
    purchase = {"event_id": "stored", "event_timestamp": START, "currency_amount": 2.0}
    return {
        "login": [
            *(
                login,
                login,
                {},
                {},
                login | {"platform": "pc"},
                login | {"event_id": None},
            ),
            *(
                login | {"device_tags": tags}
                for tags in (["a", "b"], ["b", "a"], [], [None], [])
            ),
            login
            | {
                "player_id": "guest",
                "event_timestamp": datetime(1969, 12, 31, 23, tzinfo=UTC),
            },
        ],
        "iap_transaction": [
            *(purchase, purchase, {}, {"currency_amount": -1.5}),
            *(
                purchase | {"currency_amount": amount}
                for amount in (math.nan, math.nan, -math.inf)
            ),
        ],
        "client_latency": [
            {"latency": 3, "region": "r"},
            {"latency": 4},
            {"region": "none"},
        ],
    }


def write_edge_case_inputs(folder, with_rows=True):
    """Write all input tables to a folder. If ``with_rows`` is false, populate only the catalog."""
    columns = [
        {
            "table_name": table,
            "column_name": name,
            "column_type": dtype,
            "ordinal": ordinal,
        }
        for table, types in CATALOG.items()
        for ordinal, (name, dtype) in enumerate(types.items(), 1)
    ]
    column_types = dict.fromkeys(("table_name", "column_name", "column_type"), "string")
    _write(folder, "catalog_columns", column_types | {"ordinal": "int"}, columns[::-1])

    message_types = {
        "seq": "bigint",
        "message_id": "bigint",
        "publish_time": "timestamp",
        "publisher_id": "bigint",
        "payload": "binary",
        "attributes": "map",
    }
    dead_letter_types = {
        "letter_id": "bigint",
        "publish_time": "timestamp",
        "payload": "string",
    }
    line_types = {"line_id": "bigint", "file_name": "string", "line": "string"}
    relay_types = {
        name: message_types[name] for name in ("seq", "publish_time", "payload")
    }
    tables = [
        (
            "relay_messages",
            relay_types | {"headers": "headers"},
            _deliveries_with_headers(),
        ),
        ("broker_messages", message_types, _deliveries()),
        ("dead_letter_backlog", dead_letter_types, _dead_letters()),
        ("archive_lines", line_types, _archive_lines()),
        *(
            (f"stored_{table}", CATALOG[table], rows)
            for table, rows in _stored_rows().items()
        ),
    ]
    for name, types, rows in tables:
        _write(folder, name, types, rows if with_rows else [])
    return folder


def _write(folder, name, types, rows):
    schema = pyarrow.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
    )
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet"
    )
