"""Parse payload bytes into a destination table name and a record.

A message is expected to be the JSON envelope ``{"table_name": ..., "data": {...}}``. These steps
preserve every row and every other column, never shuffle, and work on both batches and streams.
A message that fails a step gets an ``error`` instead of failing the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftdock.functions.json_text import restore_long_keys
from driftdock.functions.json_values import as_string
from driftdock.functions.names import are_plain_keys, first_invalid_key, is_identifier
from driftdock.functions.sql_text import is_one_of, literal
from driftdock.operators.parsing import get_json_path, parse_json, with_computed

# Envelope validation errors, in the order they are checked.
ENVELOPE_ERRORS = ("malformed_json", "bad_table_name", "bad_data", "bad_column_name")


def decode_payload(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` as UTF-8, adding ``message`` and ``was_valid``.

    Each invalid byte sequence becomes U+FFFD and makes ``was_valid`` false.
    """
    return messages.selectExpr(
        "*",
        "make_valid_utf8(CAST(payload AS STRING)) AS message",
        "is_valid_utf8(CAST(payload AS STRING)) AS was_valid",
    )


def extract_table_name(decoded: DataFrame) -> DataFrame:
    """Parse ``message`` into the document ``envelope`` and add ``table_name`` and ``error``.

    ``table_name`` is the destination in lower case, or null if the message is not a JSON object
    (``malformed_json``) or its table name is not a valid identifier (``bad_table_name``).
    """
    table_name = f"IF({is_identifier('sent_name')}, lower(sent_name), NULL)"
    error = f"""CASE
        WHEN table_name IS NOT NULL THEN NULL
        WHEN {get_json_path("envelope", "", "struct<table_name:variant>")} IS NULL THEN 'malformed_json'
        ELSE 'bad_table_name'
    END"""
    return (
        parse_json(decoded, "message", "envelope")
        .selectExpr("*", f"{get_json_path('envelope', '.table_name')} AS sent")
        .selectExpr("* EXCEPT (sent)", f"{as_string('sent')} AS sent_name")
        .transform(with_computed, "table_name", table_name)
        .selectExpr("* EXCEPT (sent_name)", f"{error} AS error")
    )


def unwrap_data(envelopes: DataFrame) -> DataFrame:
    """Extract the envelope's data object as ``members``, or flag ``bad_data`` if there is none.

    ``members`` is a map of variants that excludes the key ``table_name``: in a message's record,
    that field is always the destination.
    """
    members = f"""IF(
        map_contains_key(sent, 'table_name') OR abridged IS NOT NULL,
        map_filter({restore_long_keys("sent")}, (key, value) -> key != 'table_name'),
        sent
    )"""
    raw_data = get_json_path("envelope", ".data", "map<string,variant>")
    return with_computed(envelopes, "sent", raw_data).selectExpr(
        "* EXCEPT (envelope, sent, error)",
        f"{members} AS members",
        "coalesce(error, IF(sent IS NULL, 'bad_data', NULL)) AS error",
    )


def check_column_names(records: DataFrame) -> DataFrame:
    """Flag records with an invalid key as ``bad_column_name``, with the key as ``location``.

    ``has_plain_keys`` is true for most records: their keys can be used as column names unchanged.
    """
    keys = "map_keys(members)"
    invalid_key = (
        f"IF(has_plain_keys OR error IS NOT NULL, NULL, {first_invalid_key(keys)})"
    )
    return (
        records.selectExpr("*", f"{are_plain_keys(keys)} AS has_plain_keys")
        .transform(with_computed, "location", invalid_key)
        .selectExpr(
            "* EXCEPT (error)",
            "IF(location IS NULL, error, 'bad_column_name') AS error",
        )
    )


def parse_envelope(messages: DataFrame) -> DataFrame:
    """Decode, parse and validate each envelope. Messages without an ``error`` are well-formed."""
    return check_column_names(unwrap_data(extract_table_name(decode_payload(messages))))


def well_formed(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those with a valid envelope."""
    return parse_envelope(messages).filter("error IS NULL")


def prefilter_by_tables(messages: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Drop messages that cannot belong to any of ``tables``, without parsing them.

    A payload can only refer to a table if it contains the name (ignoring case) or Unicode escapes.
    """
    text = "lower(CAST(payload AS STRING))"
    search_terms = [*tables, "\\u00"]
    return messages.filter(
        " OR ".join(f"contains({text}, {literal(term)})" for term in search_terms)
    )


def filter_by_tables(messages: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the messages whose destination is one of ``tables``, unchanged."""
    envelopes = extract_table_name(
        decode_payload(prefilter_by_tables(messages, tables))
    )
    return envelopes.filter(is_one_of("table_name", tables)).select(messages.columns)
