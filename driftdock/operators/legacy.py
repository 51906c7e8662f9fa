"""Support for the legacy envelope, ``{"eventName": ..., "eventData": {...}}`` with epoch times."""

from pyspark.sql import DataFrame

from driftdock.functions.json_text import (
    may_be_inexact,
    parse_exactly,
    to_json_text,
    restore_long_keys,
)
from driftdock.functions.json_values import as_map
from driftdock.functions.sql_text import let, matches
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.parsing import get_json_path, parse_json, with_computed


def adapt_legacy_envelopes(
    lines: DataFrame, time_rule: TimeRule = DEFAULT_TIME_RULE
) -> DataFrame:
    """Convert each non-blank ``line`` to a message, adding ``payload`` and ``is_legacy``.

    A line is legacy if it is a JSON object with the key ``eventName`` and without ``table_name``.
    Its two keys are renamed, any others dropped, and epoch milliseconds in its time fields are
    formatted as timestamp strings. Every other line, valid or not, passes through unchanged.
    """
    event_name = get_json_path("sent", ".eventName")
    is_legacy = (
        f"{event_name} IS NOT NULL AND {get_json_path('sent', '.table_name')} IS NULL"
    )
    lossless_json = f"IF({may_be_inexact('line')}, {parse_exactly('coalesce(abridged, line)')}, sent)"
    members = let(
        "own", as_map("data"), f"IF(abridged IS NULL, own, {restore_long_keys('own')})"
    )
    formatted_members = f"""transform_values(
        {members}, (key, value) -> {time_rule.spell_out_epoch("key", "value")}
    )"""
    # concat_ws skips nulls, so a key missing from the line is omitted from the output.
    converted = f"""'{{' || concat_ws(
        ',',
        '"table_name":' || {to_json_text(get_json_path("exact", ".eventName"))},
        '"data":' || coalesce({to_json_text(formatted_members)}, {to_json_text("data")})
    ) || '}}'"""
    message = f"IF(is_legacy, {let('data', get_json_path('exact', '.eventData'), converted)}, line)"
    is_blank = matches("line", r"[ \t]*")
    return (
        parse_json(lines.filter(f"NOT {is_blank}"), "line", "sent")
        .selectExpr("*", f"{is_legacy} AS is_legacy")
        .transform(with_computed, "exact", f"IF(is_legacy, {lossless_json}, NULL)")
        .selectExpr(
            "* EXCEPT (sent, exact, abridged, line)",
            f"CAST({message} AS BINARY) payload",
        )
    )
