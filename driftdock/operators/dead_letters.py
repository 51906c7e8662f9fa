"""Serialise and parse dead letters.

A dead letter is the JSON object ``{"error": {"reason": ..., "location": ...}, "data": ...,
"table": ...}``. ``data`` is a string: the raw message if its envelope was invalid, otherwise
its record as JSON.
"""

from pyspark.sql import DataFrame

from driftdock.functions.event_fields import RECORD_AS_JSON
from driftdock.functions.json_text import to_json_text
from driftdock.functions.json_values import as_string
from driftdock.functions.sql_text import is_one_of
from driftdock.operators.envelope import ENVELOPE_ERRORS
from driftdock.operators.parsing import get_json_path, parse_json, with_computed

DEAD_LETTER_TYPE = "STRUCT<error: STRUCT<reason: STRING, location: STRING>, data: STRING, table: STRING>"

# The ``letter`` column as JSON text, for a topic or any other text sink.
DEAD_LETTER_AS_JSON = "to_json(letter, map('ignoreNullFields', 'false'))"

HOLDS_RAW_MESSAGE = is_one_of("reason", ENVELOPE_ERRORS)


def with_dead_letter(validated: DataFrame) -> DataFrame:
    """Add the struct ``letter`` to rejected messages; it is null for accepted ones."""
    dead_letter = f"""IF(accepted, NULL, named_struct(
        'error', struct(reason, location),
        'data', IF({HOLDS_RAW_MESSAGE}, message, {RECORD_AS_JSON}),
        'table', table_name
    ))"""
    return validated.selectExpr("*", f"{dead_letter} AS letter")


def parse_dead_letters(raw_dead_letters: DataFrame) -> DataFrame:
    """Deduplicate a dead-letter topic by ``letter_id`` and parse it, as a batch or as a stream.

    Adds ``is_readable``, ``reason``, ``location``, ``table_name`` and ``data``, plus the original
    table value as the variant ``sent_table``. A dead letter is readable if its ``payload`` is a
    strict JSON object whose reason and data are strings. Any other gets the reason
    ``unreadable`` and nulls in the remaining parsed columns.
    """
    parts = get_json_path("sent", "", DEAD_LETTER_TYPE.replace("STRING", "VARIANT"))
    reason, location, data, table = (
        as_string(f"parts.{path}")
        for path in ("error.reason", "error.location", "data", "table")
    )
    return (
        parse_json(raw_dead_letters.dropDuplicates(["letter_id"]), "payload", "sent")
        .selectExpr("* EXCEPT (sent, abridged)", f"{parts} AS parts")
        .transform(
            with_computed, "is_readable", f"{reason} IS NOT NULL AND {data} IS NOT NULL"
        )
        .selectExpr(
            "* EXCEPT (parts)",
            f"IF(is_readable, {reason}, 'unreadable') AS reason",
            f"IF(is_readable, {location}, NULL) AS location",
            f"IF(is_readable, {table}, NULL) AS table_name",
            f"IF(is_readable, {data}, NULL) AS data",
            "IF(is_readable, parts.table, NULL) AS sent_table",
        )
    )


def rebuild_messages(dead_letters: DataFrame) -> DataFrame:
    """Rebuild the message of each readable dead letter, using ``letter_id`` as its ``seq``.

    Records are wrapped in an envelope again. A record that is not valid JSON stays unwrapped, so
    that it is rejected as malformed rather than made valid by the envelope's own brackets.
    """
    table = f"coalesce({to_json_text('sent_table')}, 'null')"
    message = f"""IF(
        {HOLDS_RAW_MESSAGE} OR content IS NULL,
        data,
        concat('{{"table_name":', {table}, ',"data":', data, '}}')
    )"""
    parsed = parse_json(dead_letters.filter("is_readable"), "data", "content")
    return parsed.selectExpr(
        "letter_id AS seq", f"CAST({message} AS BINARY) AS payload"
    )
