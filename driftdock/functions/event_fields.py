"""Accessors for the event columns produced by parsing and schema inference."""

from driftdock.functions.json_text import parse_exactly, to_json_text, restore_long_keys
from driftdock.functions.sql_text import let, literal
from driftdock.functions.times import DEFAULT_TIME_RULE

_TABLE_NAME = "CAST(table_name AS VARIANT)"

# Map entries of a record: the message's data, from ``members``, plus the table_name field.
RECORD_ENTRIES = f"""array_append(
    map_entries(members), struct('table_name' AS key, {_TABLE_NAME} AS value)
)"""

# The data of a well-formed ``message`` as a map of lossless variants. Most events don't need their
# values after schema inference, so re-parsing on demand is cheaper than carrying every value along.
EXACT_DATA = let(
    "parsed",
    f"""try_variant_get(
        {parse_exactly("coalesce(abridged, message)")}, '$.data', 'map<string,variant>'
    )""",
    f"IF(abridged IS NULL, parsed, {restore_long_keys('parsed')})",
)
EXACT_MEMBERS = f"map_filter({EXACT_DATA}, (key, value) -> key != 'table_name')"
DATA_BY_COLUMN = f"transform_keys({EXACT_DATA}, (key, value) -> lower(key))"
RECORD_AS_JSON = to_json_text(
    f"map_concat({EXACT_MEMBERS}, map('table_name', {_TABLE_NAME}))"
)


def record_value(data_map: str, name_expr: str) -> str:
    """Return the variant of the field ``name_expr``, from the data map or ``table_name``."""
    return f"IF({name_expr} = 'table_name', {_TABLE_NAME}, {data_map}[{name_expr}])"


def declared_name(declaration: str) -> str:
    """Extract the name from an element of ``fields``, such as ``score double``."""
    return f"substring_index({declaration}, ' ', 1)"


def declared_type(declaration: str) -> str:
    """Extract the type from an element of ``fields``."""
    return f"substring_index({declaration}, ' ', -1)"


def field_value(name: str, type_name: str) -> str:
    """Return the named scalar from ``cells``, or null unless the event's field has this type."""
    raw_value = f"cells[{literal(name)}]"
    is_timestamp = type_name == "timestamp"
    value = (
        DEFAULT_TIME_RULE.parse(raw_value)
        if is_timestamp
        else f"CAST({raw_value} AS {type_name})"
    )
    return (
        f"IF(array_contains(fields, {literal(f'{name} {type_name}')}), {value}, NULL)"
    )
