"""Column type inference, compatibility checks and casts.

Checks and casts operate on the output of ``parse_exactly``, so parsing loses no numeric precision.
"""

from driftdock.functions.json_text import has_markers, is_marked_number, scalar_text
from driftdock.functions.json_values import (
    OVERSIZED_EXPONENT_PATTERN,
    as_array,
    to_plain_decimal,
    scalar_tag,
    to_shortest_decimal,
    as_exact_bigint,
)
from driftdock.functions.sql_text import let, look_up, matches
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule

# All supported column types. bigint is never inferred; it only occurs in manually created tables.
COLUMN_TYPES = (
    "string",
    "double",
    "boolean",
    "timestamp",
    "bigint",
    "array<string>",
    "array<double>",
    "array<boolean>",
)

_ELEMENT_TYPES = {
    "array<string>": "string",
    "array<double>": "double",
    "array<boolean>": "boolean",
}

# Maps the prefix of a schema_of_variant result to its scalar column type.
_TYPE_BY_TAG = {
    "STRI": "string",
    "BIGI": "double",
    "DECI": "double",
    "DOUB": "double",
    "BOOL": "boolean",
}

# String formats accepted by double and boolean columns.
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_BOOLEAN_PATTERN = "(?i)true|false"


def infer_scalar_type(value: str) -> str:
    """Infer a scalar variant's column type. Return null for a JSON null, array or object."""
    return look_up(scalar_tag(value), _TYPE_BY_TAG)


def infer_array_type(value: str) -> str:
    """Infer an array's column type from its first element. Return null if that is not a scalar."""
    first_element = f"try_variant_get({value}, '$[0]', 'variant')"
    return f"concat('array<', {infer_scalar_type(first_element)}, '>')"


def infer_column_type(
    key: str, value: str, time_rule: TimeRule = DEFAULT_TIME_RULE
) -> str:
    """Infer a field's column type from its key and variant. Return null if no type applies."""
    return f"""IF(
        {time_rule.applies_to(key)},
        IF({time_rule.is_time(value)}, 'timestamp', NULL),
        coalesce({infer_scalar_type(value)}, {infer_array_type(value)})
    )"""


def is_castable(value: str, field_type: str, column_type: str) -> str:
    """Check whether a field's variant matches or can be cast to a column's type. Never null.

    The types are also SQL expressions, so rows for all tables can be validated in a single pass.
    """
    element_type = look_up(column_type, _ELEMENT_TYPES)
    source_type = f"""IF(
        {scalar_tag("element")} = 'STRI' AND {is_marked_number("element")},
        'double',
        {infer_scalar_type("element")}
    )"""
    is_element_castable = let(
        "own_type",
        source_type,
        _is_scalar_castable("element", "own_type", element_type),
    )
    return f"""CASE
        WHEN {column_type} = 'bigint' THEN {as_exact_bigint(value)} IS NOT NULL
        WHEN {element_type} IS NULL THEN {_is_scalar_castable(value, field_type, column_type)}
        ELSE coalesce(forall({as_array(value)}, element -> {is_element_castable}), false)
    END"""


def _is_scalar_castable(value: str, source_type: str, column_type: str) -> str:
    text = f"CAST({value} AS STRING)"
    return f"""CASE
        WHEN {column_type} = {source_type} THEN true
        WHEN {column_type} = 'string' AND {source_type} IN ('double', 'boolean')
            THEN NOT {matches(scalar_text(value), OVERSIZED_EXPONENT_PATTERN)}
        WHEN {column_type} = 'double' AND {source_type} = 'string' THEN {matches(text, _NUMBER_PATTERN)}
        WHEN {column_type} = 'boolean' AND {source_type} = 'string' THEN {matches(text, _BOOLEAN_PATTERN)}
        ELSE false
    END"""


def matches_json_type(value: str, column_type: str) -> str:
    """Check whether a variant that passes ``is_castable`` already has the column's JSON type."""
    source_type = f"lower(schema_of_variant({value}))"
    return f"""NOT {has_markers(value)} AND IF(
        {column_type} = 'array<double>',
        {source_type} NOT IN ('array<string>', 'array<variant>'),
        {source_type} = {column_type}
    )"""


def cast_variant(value: str, type_name: str) -> str:
    """Cast a variant that passes ``is_castable`` to the given type. Timestamps are not supported."""
    if type_name in _ELEMENT_TYPES:
        element = cast_variant("element", _ELEMENT_TYPES[type_name])
        return f"transform({as_array(value)}, element -> {element})"
    if type_name == "string":
        plain_decimal = to_plain_decimal(scalar_text(value))
        return (
            f"IF({is_marked_number(value)}, {plain_decimal}, CAST({value} AS STRING))"
        )
    if type_name == "bigint":
        return as_exact_bigint(value)
    return f"try_cast({scalar_text(value)} AS {type_name})"


def coerce_variant(value: str, column_type: str) -> str:
    """Apply ``cast_variant`` for a column type given as a SQL expression, returning a variant."""
    when_clauses = " ".join(
        f"WHEN '{type_name}' THEN CAST({cast_variant(value, type_name)} AS VARIANT)"
        for type_name in COLUMN_TYPES
        if type_name != "timestamp"
    )
    return f"CASE {column_type} {when_clauses} END"


def cast_stored_value(value: str, old_type: str, new_type: str) -> str:
    """Cast a stored value using the same rules as for variants. Return null if incompatible."""
    if old_type in _ELEMENT_TYPES and new_type in _ELEMENT_TYPES:
        element = cast_stored_value(
            "element", _ELEMENT_TYPES[old_type], _ELEMENT_TYPES[new_type]
        )
        array_or_null = (
            "IF(forall(elements, element -> element IS NOT NULL), elements, NULL)"
        )
        return let(
            "elements", f"transform({value}, element -> {element})", array_or_null
        )
    cast = f"try_cast({value} AS {new_type})"
    conversions = {
        (old_type, old_type): value,
        ("boolean", "string"): cast,
        ("bigint", "string"): cast,
        ("bigint", "double"): cast,
        ("double", "string"): to_shortest_decimal(value),
        ("double", "bigint"): f"try_cast({to_shortest_decimal(value)} AS BIGINT)",
        ("string", "double"): f"IF({matches(value, _NUMBER_PATTERN)}, {cast}, NULL)",
        ("string", "boolean"): f"IF({matches(value, _BOOLEAN_PATTERN)}, {cast}, NULL)",
    }
    return conversions.get((old_type, new_type), f"CAST(NULL AS {new_type})")
