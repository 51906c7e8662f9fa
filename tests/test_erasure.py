"""Tests for erasing IDs from tables and dead letters. IDs and malformed text are synthetic."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from driftdock.operators.mentions import IdList
from driftdock.plans.erasure import erase_ids
from driftdock.queries import loads
from driftdock.runtime import frames
from driftdock.runtime.frames import create_local_df
from driftdock.sources.inputs import STORED_TABLES
from tests.support import (
    assert_same_rows,
    rows_of,
)


def create_ids_df(spark, ids):
    return create_local_df(spark, [{"who": id_} for id_ in ids], "who STRING").coalesce(
        1
    )


def create_texts_df(spark, texts):
    rows = [{"key": key, "text": text} for key, text in enumerate(texts)]
    return create_local_df(spark, rows, "key INT, text STRING").coalesce(2)


def contains_any_id(text, ids):
    candidates = (id_ for id_ in ids if id_ and id_ in (text or ""))
    return any(
        re.search(f"(?<![A-Za-z0-9]){re.escape(id_)}(?![A-Za-z0-9])", text)
        for id_ in candidates
    )


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, -1])
def test_matches_ids_with_arbitrary_characters(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    ids = ["u1", "u1", "p-1", "p-22", "a.b", "名😀", "\\E(", "x\ny", "-", "", None]
    templates = ("{}", "x{}", "{}9", "é{}_", "x{0}x {0}")
    texts = [
        template.format(id_) for id_ in filter(None, ids) for template in templates
    ]
    texts += [None, "", "U1", "1 p", "a+b ."]
    id_list = IdList(create_ids_df(spark, ids))
    texts_df = create_texts_df(spark, texts)
    expected_matches = [
        (key,) for key, text in enumerate(texts) if contains_any_id(text, ids)
    ]
    assert_same_rows(id_list.in_texts(texts_df), expected_matches)
    expected_remaining = [
        (key, text) for key, text in enumerate(texts) if not (text and text in ids)
    ]
    assert_same_rows(id_list.without(texts_df, col("text")), expected_remaining)


def test_record_matches_only_on_top_level_string_id_field(spark):
    records = [
        {"WHO": "7"},
        {"who": 7},
        {"who": ["7"]},
        {"a": {"who": "7"}},
        {"b": "7"},
        None,
    ]
    texts_df = create_texts_df(spark, [*map(json.dumps, records), None])
    assert rows_of(IdList(create_ids_df(spark, ["7"])).in_records(texts_df, "who")) == [
        (0,)
    ]


def test_erase_players(spark, world):
    stored_rows = {table: world.table(f"stored_{table}") for table in STORED_TABLES}
    ids = {
        row["player_id"] for row in stored_rows["login"] if row["remember_me"] is False
    } - {None, ""}

    def has_id_to_erase(fields):
        values = (
            value for name, value in fields.items() if name.lower() == "player_id"
        )
        return any(type(value) is str and value in ids for value in values)

    outcomes = [
        ("tables", table, has_id_to_erase(row))
        for table, rows in stored_rows.items()
        for row in rows
    ]
    for event in world.judged:
        fields = event.row or event.record
        should_erase = (
            has_id_to_erase(fields) if fields else contains_any_id(event.message, ids)
        )
        outcomes.append(
            ("dead_letters" if event.reason else "tables", event.table, should_erase)
        )
    counts_before = Counter((store, table) for store, table, _ in outcomes)
    counts_after = Counter(
        (store, table) for store, table, should_erase in outcomes if not should_erase
    )
    expected = [
        (*group, count, counts_after[group]) for group, count in counts_before.items()
    ]
    assert_same_rows(loads.erase_players(spark, world.folder), expected)
