"""Infer a schema once for all messages that share a layout.

A message's *layout* is its text with each simple field value replaced by a type placeholder:
timestamp, string, number, boolean, or a homogeneous array of one of the last three. Everything else
is unchanged: keys, the table name, nulls, other arrays, long numbers and anything that is not JSON.
If a layout filled with example values is a valid event, so is every message with that layout, and
they all have the same schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from driftdock.functions.sql_text import literal
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.envelope import decode_payload
from driftdock.operators.inference import pack_events, parse_events
from driftdock.operators.parsing import with_computed
from driftdock.runtime.frames import BROADCAST_LIMIT_BYTES

_MAX_MESSAGE_BYTES = 2048

# Each lookup entry holds a layout and a signature, each at most twice as long as its message.
_MAX_LAYOUTS = BROADCAST_LIMIT_BYTES // (4 * _MAX_MESSAGE_BYTES)

# Ends each replaced value. It is invalid in JSON, and a message that contains it gets no layout.
_PLACEHOLDER = "\x01"

# In JSON, a quote after a word character can only close a string, and the colon makes that a key.
_KEY_END_PATTERN = r'":(?<=\w":)(?<!"table_name":) ?+'
_STRING_PATTERN = (
    r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'
)
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+(?=[\s,\]}])"


def match_events_by_layout(
    messages: DataFrame,
    time_rule: TimeRule = DEFAULT_TIME_RULE,
    sampled_share: float = 0.02,
) -> DataFrame:
    """Return one packed event per message, looking up its schema by layout.

    Valid events with a common layout get the same result as from ``parse_events``. All others have
    only their ``message`` and must fall back to ``parse_events``. Common layouts are found by
    sampling, which reads ``messages`` a second time and affects only performance, never results.
    """
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    common_layouts = _find_common_layouts(
        messages.sample(sampled_share, seed=0), time_rule
    )
    joined = _with_layout(messages, time_rule).join(
        broadcast(common_layouts), "layout", "left"
    )
    return pack_events(joined, passthrough_columns)


def _with_layout(messages: DataFrame, time_rule: TimeRule) -> DataFrame:
    """Add ``message`` and its ``layout``, which is null for oversized messages."""
    value_patterns = (
        f'"(?:{time_rule.any_time})(")',
        _STRING_PATTERN,
        _NUMBER_PATTERN,
        "(?:tru|fals)(e)",
        rf"\[{_STRING_PATTERN}(?:, ?+{_STRING_PATTERN})*+\]",
        rf"\[{_NUMBER_PATTERN}(?:, ?+{_NUMBER_PATTERN})*+\]",
        r"\[(?:tru|fals)(e)(?:, ?+(?:true|false))*+\]",
    )
    # Capture groups encode the type: opening bracket and quote, a timestamp's closing quote,
    # a boolean's final "e".
    field_pattern = literal(
        rf'{_KEY_END_PATTERN}(?=(\[?+"?+))(?:{"|".join(value_patterns)})'
    )
    layout = f"""IF(
        octet_length(message) > {_MAX_MESSAGE_BYTES} OR contains(message, '{_PLACEHOLDER}'),
        NULL,
        regexp_replace(message, {field_pattern}, '":$1$2$3$4{_PLACEHOLDER}')
    )"""
    return with_computed(decode_payload(messages), "layout", layout)


def _find_common_layouts(sample: DataFrame, time_rule: TimeRule) -> DataFrame:
    """Return the most frequent layouts of valid events, with the metadata their events share."""
    # Skip layouts with escapes, as an escaped key could be an undetected table_name.
    candidates = _with_layout(sample, time_rule).filter(r"NOT contains(layout, '\\')")
    layout_counts = (
        candidates.groupBy("layout").count().filter("count > 1").orderBy(desc("count"))
    )
    examples = layout_counts.limit(_MAX_LAYOUTS).selectExpr(
        "layout",
        f"CAST({_fill_placeholders('layout', time_rule)} AS BINARY) AS payload",
    )
    return (
        parse_events(examples, time_rule)
        .transform(with_computed, "is_model", "error IS NULL AND abridged IS NULL")
        .filter("is_model")
        .select(
            "layout",
            "table_name",
            "signature",
            "is_plain",
            "error",
            "location",
            "abridged",
        )
    )


def _fill_placeholders(layout: str, time_rule: TimeRule) -> str:
    scalars = {'"': '""', "": "0", "e": "true"}
    arrays = {f"[{marker}": f"[{value}]" for marker, value in scalars.items()}
    for marker, value in (scalars | arrays | {'""': f'"{time_rule.example}"'}).items():
        layout = f"replace({layout}, {literal(f':{marker}{_PLACEHOLDER}')}, {literal(f':{value}')})"
    return layout
