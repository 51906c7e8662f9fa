"""Convert validated events to typed table rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from driftdock.functions.column_types import (
    coerce_variant,
    cast_variant,
    is_castable,
    matches_json_type,
)
from driftdock.functions.event_fields import DATA_BY_COLUMN
from driftdock.functions.json_text import (
    MAX_KEY_LENGTH,
    READER_OPTIONS,
    short_key,
    to_json_text,
    shorten_long_keys,
    replace_lone_surrogates,
)
from driftdock.functions.sql_text import to_ddl, is_one_of, literal, look_up, quoted
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.evolution import merge_shapes
from driftdock.operators.inference import parse_events_for_tables, materialise_events
from driftdock.operators.routing import validate_events, with_values_to_check
from driftdock.operators.shapes import event_shapes


def list_coercions(matched: DataFrame) -> DataFrame:
    """Return one row per value that must be checked against its column type, with the result.

    ``fits`` indicates whether the value is castable. A castable scalar's coerced value is in
    ``text_value``, ``number_value`` or ``boolean_value``, depending on the column type.
    """

    def cast_expr(type_name: str, *other_types: str) -> str:
        is_target_type = is_one_of("column_type", (type_name, *other_types))
        return (
            f"IF(fits AND {is_target_type}, {cast_variant('value', type_name)}, NULL)"
        )

    # With a plain inline, Catalyst would add a filter that parses every message two more times.
    inline_expr = (
        "inline_outer(doubtful) AS (column_name, field_type, column_type, value)"
    )
    return (
        with_values_to_check(matched)
        .selectExpr("seq", "table_name", inline_expr)
        .filter("column_name IS NOT NULL")
        .selectExpr("*", f"{is_castable('value', 'field_type', 'column_type')} AS fits")
        .selectExpr(
            "* EXCEPT (value)",
            f"{cast_expr('string')} AS text_value",
            f"{cast_expr('double', 'bigint')} AS number_value",
            f"{cast_expr('boolean')} AS boolean_value",
        )
    )


def coerce_values(validated: DataFrame) -> DataFrame:
    """Add ``conformed``: each accepted message, conformed to its table's column names and types.

    Most messages already conform. Only the rest are re-serialised.
    """
    has_target_type = matches_json_type("field.value", "field.column_type")
    coerced_values = f"""map_from_arrays(
        doubtful.name, transform(doubtful, field -> {coerce_variant("field.value", "field.column_type")})
    )"""
    data = f"map_zip_with({DATA_BY_COLUMN}, {coerced_values}, (name, old, new) -> coalesce(new, old))"
    conformed = f"""CASE
        WHEN NOT accepted THEN NULL
        WHEN is_plain AND forall(doubtful, field -> {has_target_type})
            THEN {replace_lone_surrogates("message")}
        ELSE {to_json_text(f"struct({data} AS data)")}
    END"""
    return validated.selectExpr("*", f"{conformed} AS conformed")


def to_typed_rows(
    accepted: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[str] = ("seq",),
    time_rule: TimeRule = DEFAULT_TIME_RULE,
) -> DataFrame:
    """Parse ``conformed`` messages into the given columns, placed after the ``keep`` expressions.

    A column is null if the event has no corresponding field.
    """

    def column_expr(name: str, type_name: str) -> str:
        if name == "table_name":
            return _table_name_as(type_name)
        raw_value = f"record.{quoted(short_key(name))}"
        return time_rule.parse(raw_value) if type_name == "timestamp" else raw_value

    read_types = {
        short_key(name): (
            "string" if name == "table_name" or type_name == "timestamp" else type_name
        )
        for name, type_name in column_types.items()
    }
    has_long_name = any(len(name) > MAX_KEY_LENGTH for name in column_types)
    json_text = shorten_long_keys("conformed") if has_long_name else "conformed"
    read_schema = literal(f"data STRUCT<{to_ddl(read_types)}>")
    record = f"from_json({json_text}, {read_schema}, {READER_OPTIONS}).data"
    struct_fields = ", ".join(
        f"{column_expr(name, type_name)} AS {quoted(name)}"
        for name, type_name in column_types.items()
    )
    # Spark interprets lambda bodies, which avoids running codegen for every table.
    columns = f"inline(transform(array({record}), record -> struct({struct_fields})))"
    return accepted.selectExpr(*keep, columns)


def _table_name_as(type_name: str) -> str:
    """Return SQL for ``table_name`` as ``type_name``; a manually created table may use any type."""
    if type_name == "string":
        return "table_name"
    return cast_variant("CAST(table_name AS VARIANT)", type_name)


def preview_rows(
    messages: DataFrame,
    known_schemas: DataFrame,
    tables: Sequence[str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Preview selected columns of the rows ingestion would write to ``tables``, without writing.

    Tables that define any of these columns with a different type are excluded.
    """
    events = materialise_events(parse_events_for_tables(messages, tables))
    shapes = event_shapes(events)
    type_conflicts = f"filter(columns, listed -> listed.type != {look_up('listed.name', column_types)})"
    schemas = merge_shapes(shapes, known_schemas).filter(f"size({type_conflicts}) = 0")
    accepted = validate_events(events, schemas, shapes).filter("accepted")
    return to_typed_rows(coerce_values(accepted), column_types)
