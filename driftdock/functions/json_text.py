"""Lossless JSON parsing and serialisation that works around the limits of Spark's parser.

A variant rounds numbers with an exponent or more than 38 digits to the nearest double, and the
parser rejects very long keys and very deep nesting. These are encoded as *marked* strings before
parsing and restored by ``to_json_text``. The marker is random and never appears in output, so
publishers cannot forge it.
"""

import hashlib
from uuid import uuid4

from driftdock.functions.sql_text import let, literal

# from_json options that allow numbers and strings of any length, and optionally enforce strict JSON.
_MAX_LENGTH_OPTIONS = f"'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}'"
READER_OPTIONS = f"map({_MAX_LENGTH_OPTIONS})"
_STRICT_READER_OPTIONS = f"map({_MAX_LENGTH_OPTIONS}, 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# The parser accepts keys of up to 50,000 UTF-16 code units, which is at least this many characters.
MAX_KEY_LENGTH = 25_000
MAX_NESTING_DEPTH = 1000

# Collapsing deep nesting copies the text once per bracket. Text that would exceed this budget is
# left as is, so the parser still rejects it if it is too deep.
_MAX_COLLAPSE_BYTES = 2**32

_MARKER = f"m{uuid4().hex}"
_NUMBER, _FOLDED, _END, _KEY, _QUOTE, _BACKSLASH = (
    _MARKER + suffix for suffix in "nfekqs"
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Group 1 consumes plain text, surrogate pairs and other escapes, up to an unpaired surrogate.
_UP_TO_LONE_SURROGATE = (
    r"(?s)\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F]).)*+)"
    r"\\u\p{XDigit}{4}"
)

# Group 1 consumes strings, punctuation and exact numbers, up to the inexact number in group 2.
_UP_TO_INEXACT_NUMBER = rf'(?s)\G((?:{_STRING_PATTERN}|[^"0-9-]++|-?[0-9.]{{1,38}}+(?![0-9.eE]))*+)([0-9.eE+-]++)'


def replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogate escapes in JSON text with U+FFFD, as UTF-8 cannot encode them."""
    sanitised = rf"regexp_replace({text}, {literal(_UP_TO_LONE_SURROGATE)}, '$1\uFFFD')"
    return rf"IF(contains({text}, '\\u'), {sanitised}, {text})"


def parse_values(text: str) -> str:
    """Parse comma-separated JSON values into variants. Return null unless they are strict JSON."""
    return f"from_json(concat('[', {text}, ']'), 'array<variant>', {_STRICT_READER_OPTIONS})"


def may_be_inexact(text: str) -> str:
    """Check cheaply whether a JSON container may lose precision as a variant. No false negatives."""
    pattern = r"[0-9][eE][+-]?[0-9]++\s*+[,\]}]|(?<![0-9.])[0-9.]{39}"
    return f"({text} RLIKE {literal(pattern)})"


def parse_exactly(text: str) -> str:
    """Convert parsable JSON text to a variant, preserving inexact numbers as marked strings."""
    replace_args = f"""{literal(_UP_TO_INEXACT_NUMBER)}, '$1"{_NUMBER}$2{_END}"'"""
    return f"get({parse_values(f'regexp_replace({replace_lone_surrogates(text)}, {replace_args})')}, 0)"


def is_marked_number(value: str) -> str:
    """Check whether a scalar variant from ``parse_exactly`` is a number encoded as a string."""
    return f"startswith(CAST({value} AS STRING), '{_NUMBER}')"


def has_markers(value: str) -> str:
    """Check whether a variant is or contains a marked string."""
    return f"contains(CAST({value} AS STRING), '{_MARKER}')"


def scalar_text(value: str) -> str:
    """Convert a scalar variant to a string, restoring the original text of a marked number."""
    return f"replace(replace(CAST({value} AS STRING), '{_NUMBER}'), '{_END}')"


def to_json_text(value: str) -> str:
    """Serialise a value with ``to_json`` and restore all marked content."""
    unescaped = rf"""replace(replace(to_json({value}), '{_QUOTE}', '"'), '{_BACKSLASH}', '\\')"""
    marker_pattern = (
        f'"{_NUMBER}|"{_FOLDED}|{_END}"|"{_KEY}.{{64}}a":|,"{_KEY}.{{64}}b"'
    )
    return f"regexp_replace({unescaped}, {literal(marker_pattern)}, '')"


def abridge_json(text: str) -> str:
    """Encode long keys and deep nesting in JSON text with markers so that the parser accepts it.

    If the input is not strict JSON, the result is either null or also not strict JSON.
    """
    shortened = f"IF(octet_length({text}) > {MAX_KEY_LENGTH}, {shorten_long_keys(text)}, {text})"
    bracket_count = (
        "BIGINT(octet_length(short) - octet_length(replace(replace(short, '['), '{')))"
    )
    max_brackets = f"{_MAX_COLLAPSE_BYTES} DIV octet_length(short)"
    should_collapse = (
        f"{bracket_count} >= {MAX_NESTING_DEPTH} AND {bracket_count} <= {max_brackets}"
    )
    return let(
        "short",
        shortened,
        f"IF({should_collapse}, {_collapse_deep_nesting('short')}, short)",
    )


def shorten_long_keys(text: str) -> str:
    """Split each JSON member with an oversized key in two: one holds the key, one the value."""
    token_pattern = literal(rf'(?s){_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[^"]++|".*')
    key_prefix = f"""'"{_KEY}' || sha2(long_key, 256)"""
    replacement = f"""{key_prefix} || 'a":' || rtrim(':', token) || ',' || {key_prefix} || 'b":'"""
    key = f"""CAST(get({parse_values("rtrim(':', token)")}, 0) AS STRING)"""
    return f"""array_join(transform(regexp_extract_all({text}, {token_pattern}, 0), token -> IF(
        octet_length(token) > {MAX_KEY_LENGTH} AND startswith(token, '"') AND endswith(token, ':'),
        {let("long_key", key, f"IF(length(long_key) > {MAX_KEY_LENGTH}, {replacement}, token)")},
        token
    )), '')"""


def short_key(key: str) -> str:
    """Return the key under which ``shorten_long_keys`` stores this key's value."""
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else f"{_KEY}{hashlib.sha256(key.encode()).hexdigest()}b"
    )


def restore_long_keys(members: str) -> str:
    """Restore a map's original keys by merging the members split by ``shorten_long_keys``."""
    is_split = f"startswith(label, '{_KEY}')"
    original_key = f"CAST({members}[left(label, length(label) - 1) || 'a'] AS STRING)"
    values = f"map_filter({members}, (label, held) -> NOT ({is_split} AND endswith(label, 'a')))"
    return f"transform_keys({values}, (label, held) -> IF({is_split}, {original_key}, label))"


def _collapse_deep_nesting(text: str) -> str:
    """Split nested JSON into layers, each validated and embedded in its parent as a marked string."""
    token_pattern = literal(rf'(?s)(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|[^"]|".*')
    layer_depth = MAX_NESTING_DEPTH // 2
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    current_layer = "(so_far.layers[0] || token)"
    escaped = (
        rf"""replace(replace({current_layer}, '"', '{_QUOTE}'), '\\', '{_BACKSLASH}')"""
    )
    marked_layer = rf"""IF(
        {parse_values(current_layer)} IS NULL,
        NULL,
        '"{_FOLDED}' || replace(replace(replace({escaped}, '\t'), '\r'), '\n') || '{_END}"'
    )"""
    return f"""aggregate(
        regexp_extract_all({text}, {token_pattern}, 0),
        struct(0 AS depth, array('') AS layers),
        (so_far, token) -> struct(
            so_far.depth + INT({is_opening}) - INT({is_closing}) AS depth,
            CASE
                WHEN {is_opening} AND so_far.depth % {layer_depth} = {layer_depth - 1}
                    THEN array(token) || so_far.layers
                WHEN {is_closing} AND so_far.depth % {layer_depth} = 0 AND so_far.depth > 0
                    THEN array(so_far.layers[1] || {marked_layer})
                        || slice(so_far.layers, 3, size(so_far.layers))
                ELSE array({current_layer}) || slice(so_far.layers, 2, size(so_far.layers))
            END AS layers
        ),
        so_far -> IF(so_far.depth = 0, so_far.layers[0], NULL)
    )"""
