"""Tests for the heuristic reports, using synthetic cases and held-out accuracy."""

import json
import random
from collections import Counter

from driftdock.operators.dead_letters import parse_dead_letters
from driftdock.operators.envelope import parse_envelope
from driftdock.operators.inference import parse_events
from driftdock.queries import reports
from driftdock.reports import destinations, rejections, releases
from driftdock.runtime.frames import create_local_df
from driftdock.sources.messages import LETTER_DELIVERY_SCHEMA
from tests.model import rules
from tests.model.world import group_by
from tests.support import MIDNIGHT, column_list, envelope, create_messages_df, rows_of


def collect_predictions(spark, payloads):
    predictions_df = destinations.predict_missing_destination(
        parse_envelope(create_messages_df(spark, payloads))
    )
    return [row[1:] for row in sorted(rows_of(predictions_df))]


def test_predicts_table_for_held_out_messages_even_with_unseen_key(spark, sample):
    # Tables that share all their keys with another cannot be told apart by any model.
    distinguishable_tables = (
        "login",
        "logout",
        "chat_message",
        "experiment_exposure",
        "match_end",
        "group",
    )
    held_out = [
        event
        for event in sample.well_formed[::2]
        if event.table in distinguishable_tables
    ]
    unlabeled_payloads = [
        rules.to_json({"data": event.data | extra})
        for extra in ({}, {"never_seen": "x"})
        for event in held_out
    ]
    training_payloads = [event.payload for event in sample.well_formed[1::2]]
    predictions = collect_predictions(spark, training_payloads + unlabeled_payloads)
    hits = [
        table == event.table
        for (table, _), event in zip(predictions, held_out * 2, strict=True)
    ]
    assert sum(hits) >= 0.97 * len(hits)


def test_nothing_is_predicted_without_training_messages(spark):
    assert collect_predictions(spark, [envelope(None, a=1)]) == [(None, None)]


def test_distinguishes_renames_from_unrelated_changes_in_same_release(spark):
    rng, payloads = random.Random(4), []
    for _ in range(300):
        map_name = rng.choice(["dunes", "harbour", "orchard"])
        speed = rng.gauss(50, 10)
        mood = rng.choice(["calm", "tense"])
        skin = rng.choice(["paper", "dusk"])
        old_fields = {
            "map": map_name,
            "mood": mood,
            "speed": speed,
            "slot": rng.randrange(3),
        }
        new_fields = {
            "arena": map_name,
            "skin": skin,
            "pace": speed,
            "price": rng.gauss(9000, 500),
        }
        old_fields |= {
            flag: rng.choice(["on", "off"]) for flag in ("trial_1", "trial_2")
        }
        new_fields |= {
            flag: rng.choice(["on", "off"]) for flag in ("trial_3", "trial_4")
        }
        payloads += [
            envelope("t", app_version="1.9.0", kept=map_name, **old_fields),
            envelope(
                "t", app_version="1.10.0", kept=map_name, listed=mood, **new_fields
            ),
        ]
    renames_df = releases.suggest_column_renames(
        parse_events(create_messages_df(spark, payloads)),
        column_list(spark, t={"listed": "string"}),
    )
    assert sorted(
        rows_of(renames_df.select("old_column", "new_column", "app_version", "read_as"))
    ) == [
        ("map", "arena", "1.10.0", "coalesce(`arena`, `map`)"),
        ("speed", "pace", "1.10.0", "coalesce(`pace`, `speed`)"),
    ]


def test_rename_with_few_values_is_reported_with_support_count(spark):
    payloads = [
        envelope("t", app_version=version, **{name: "dunes"})
        for version, name in (("1.0.0", "map"), ("1.1.0", "arena"))
    ]
    events_df = parse_events(create_messages_df(spark, payloads * 9))
    renames_df = releases.suggest_column_renames(events_df, column_list(spark))
    assert rows_of(renames_df.select("old_column", "score", "support")) == [
        ("map", 1.0, 9)
    ]


def test_suggest_column_renames(spark, world, sample):
    renames_df = reports.suggest_column_renames(spark, world.folder)
    actual = [row[:3] for row in rows_of(renames_df.filter("support >= 10"))]
    assert actual == (
        [("user_knockout", "map_id", "arena_id")] if world is sample else []
    )


def test_dead_letters_with_same_reason_are_clustered_by_root_cause(spark):
    def make_dead_letter(reason, data, location=None):
        error = {"reason": reason, "location": location}
        return json.dumps({"error": error, "data": data, "table": "t"})

    def make_timestamp_error(value):
        return make_dead_letter(
            "bad_timestamp", json.dumps({"n": 1, "End_time": value}), "end_time"
        )

    # Synthetic dead letters, several per root cause.
    payloads_by_cause = [
        [make_timestamp_error(1700000000000 + n) for n in range(3)],
        [make_timestamp_error(f"2025-03-0{n}T10:00:00Z") for n in range(1, 4)],
        [make_timestamp_error(word) for word in ("soon", "a while ago")],
        [
            make_dead_letter("untypable_value", json.dumps({name: None}), name)
            for name in "abcdef"
        ],
        [
            make_dead_letter("untypable_value", json.dumps({"geo": {"lat": n}}), "geo")
            for n in range(3)
        ],
        [
            make_dead_letter("untypable_value", json.dumps({"gpu": {"ram": n}}), "gpu")
            for n in range(3)
        ],
        [
            make_dead_letter("malformed_json", envelope("t", a=1)[:length])
            for length in (5, 18, 30)
        ],
        [make_dead_letter("malformed_json", f'{{"a":{n},"a":0}}') for n in range(2)],
        [
            make_dead_letter("bad_table_name", envelope(f"../{name}"))
            for name in ("login", "match_end")
        ],
        [make_timestamp_error(0)[:length] for length in (9, 40)],
        [None, None],
    ]
    payloads = [
        (cause_id, payload)
        for cause_id, group in enumerate(payloads_by_cause)
        for payload in group
    ]
    rows = [
        {
            "letter_id": 1000 * cause_id + position,
            "publish_time": MIDNIGHT,
            "payload": payload,
        }
        for position, (cause_id, payload) in enumerate(payloads)
    ]
    dead_letters_df = parse_dead_letters(
        create_local_df(spark, rows, LETTER_DELIVERY_SCHEMA)
    )
    clusters_df = rejections.cluster_dead_letters(dead_letters_df).selectExpr(
        "letter_id DIV 1000", "cluster_id"
    )
    pairs = set(rows_of(clusters_df))
    assert (
        len(pairs) == len(payloads_by_cause) == len({cluster for _, cluster in pairs})
    )


def test_cluster_dead_letters(spark, world):
    clusters_df = reports.cluster_dead_letters(spark, world.folder)
    rows = rows_of(
        clusters_df.select("letter_id", "reason", "cluster_id", "cluster_size")
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (x.letter_id, x.reason) for x in world.letters
    )
    for (_, cluster_id, size), members in group_by(rows, lambda row: row[1:]).items():
        assert (cluster_id, size) == (min(members)[0], len(members))


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    rejected_df = spark.range(4000).selectExpr(
        "id AS seq",
        "string(id DIV 10) AS table_name",
        "'bad_data' AS reason",
        "false AS accepted",
        "binary('') AS payload",
    )

    def sample_seqs(df, seed):
        sampled_df = rejections.sample_rejected_messages(df, df, per_group=2, seed=seed)
        return {seq for (seq,) in rows_of(sampled_df.select("seq"))}

    sample = sample_seqs(rejected_df, 1)
    assert (
        sample
        == sample_seqs(rejected_df.repartition(7, "seq"), 1)
        != sample_seqs(rejected_df, 2)
    )
    counts_by_position = Counter(seq % 10 for seq in sample)
    assert all(50 <= counts_by_position[position] <= 110 for position in range(10))
