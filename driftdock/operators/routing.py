"""Validate events against table schemas. These steps follow ``match_columns`` and do not shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from driftdock.functions.column_types import is_castable
from driftdock.functions.event_fields import DATA_BY_COLUMN, record_value
from driftdock.functions.sql_text import let
from driftdock.operators.envelope import ENVELOPE_ERRORS
from driftdock.operators.evolution import merge_shapes
from driftdock.operators.inference import materialise_events
from driftdock.operators.parsing import with_computed
from driftdock.operators.shapes import (
    CONFLICTING_FIELDS,
    UNMATCHED_FIELDS,
    event_shapes,
    match_columns,
)

# All message rejection reasons, in the order they are checked.
REJECTION_REASONS = (
    *ENVELOPE_ERRORS,
    "bad_timestamp",
    "untypable_value",
    "unknown_table",
    "unknown_column",
    "type_mismatch",
)

# Predicate on matched events: the message conforms to its table, so no values need checking.
NEEDS_NO_CONVERSION = "(is_plain AND has_column_types)"

_TYPE_MISMATCH_FIELDS = (
    "filter(unsettled, field -> NOT (field.column_type <=> field.type))"
)


def compare_schemas(matched: DataFrame) -> DataFrame:
    """Add ``is_subset``, ``is_equal`` and ``absent_columns``, the event's missing column count."""
    return matched.selectExpr(
        "*",
        f"size({_TYPE_MISMATCH_FIELDS}) = 0 AS is_subset",
        f"column_count - size(fields) + size({UNMATCHED_FIELDS}) AS absent_columns",
    ).selectExpr("*", "is_subset AND absent_columns = 0 AS is_equal")


def diff_schemas(matched: DataFrame) -> DataFrame:
    """Return one row per field whose table has no column with the same name and type."""
    return matched.selectExpr(
        "*", f"explode({_TYPE_MISMATCH_FIELDS}) AS differing"
    ).selectExpr(
        "seq",
        "differing.name AS column_name",
        "table_name",
        "differing.type AS field_type",
        """CASE
            WHEN NOT table_exists THEN 'new_table'
            WHEN differing.column_type IS NOT NULL THEN 'retyped'
            ELSE 'new_column'
        END AS difference""",
    )


def detect_type_conflicts(matched: DataFrame) -> DataFrame:
    """Return one row per field that matches a column by name but has a different type.

    ``blocked_fields`` counts the event's new fields, which the conflict prevents from being added.
    """
    return matched.selectExpr(
        "*", f"explode({CONFLICTING_FIELDS}) AS conflict"
    ).selectExpr(
        "seq",
        "conflict.name AS column_name",
        "table_name",
        "conflict.type AS field_type",
        "conflict.column_type",
        f"size({UNMATCHED_FIELDS}) AS blocked_fields",
    )


def route_events(matched: DataFrame) -> DataFrame:
    """Add ``route``: the event's effect on its table's schema, not whether its row is accepted.

    Only ``create`` and ``evolve`` change a schema; ``invalid``, ``conflict`` and ``direct`` leave
    it unchanged.
    """
    is_new = "field.column_type IS NULL OR field.added_seq <=> seq"
    return matched.selectExpr(
        "*",
        f"""CASE
            WHEN error IS NOT NULL THEN 'invalid'
            WHEN NOT table_exists OR created_seq = seq THEN 'create'
            WHEN size({CONFLICTING_FIELDS}) > 0 THEN 'conflict'
            WHEN exists(unsettled, field -> {is_new}) THEN 'evolve'
            ELSE 'direct'
        END AS route""",
    )


def with_values_to_check(matched: DataFrame, unless: str = "false") -> DataFrame:
    """Add ``doubtful``: fields whose type alone does not guarantee compatibility with their column.

    Each is listed as ``(name, type, column_type, value)``. Events matching ``unless`` get an empty
    array, which avoids parsing them again.
    """
    needs_check = (
        "field.column_type != field.type OR startswith(field.column_type, 'array')"
    )
    field_structs = f"""transform(filter(unsettled, field -> {needs_check}), field -> struct(
        field.name AS name,
        field.type AS type,
        field.column_type AS column_type,
        {record_value("data", "field.name")} AS value
    ))"""
    fields_to_check = let("data", DATA_BY_COLUMN, field_structs)
    should_parse = f"NOT {unless} AND exists(unsettled, field -> {needs_check})"
    return matched.selectExpr(
        "*", f"IF({should_parse}, {fields_to_check}, array()) AS doubtful"
    )


def flag_rejected_rows(matched: DataFrame) -> DataFrame:
    """Add ``accepted`` and, for rejected messages, the ``reason`` and the error ``location``.

    A row is accepted only if every field has a column and every value is castable to its type.
    """
    can_cast = is_castable("field.value", "field.type", "field.column_type")
    uncastable_fields = f"filter(doubtful, field -> NOT {can_cast})"
    # Fields are sorted by name, so the invalid field that sorts first is the one reported.
    rejection = f"""CASE
        WHEN error IS NOT NULL THEN struct(error AS reason, location)
        WHEN size(unsettled) = 0 OR {NEEDS_NO_CONVERSION} THEN NULL
        WHEN NOT table_exists THEN struct('unknown_table' AS reason, NULL AS location)
        ELSE get(
            {_rejections_expr(UNMATCHED_FIELDS, "unknown_column")} || {_rejections_expr(uncastable_fields, "type_mismatch")},
            0
        )
    END"""
    values_df = with_values_to_check(matched, unless=NEEDS_NO_CONVERSION)
    return with_computed(values_df, "refusal", rejection).selectExpr(
        "* EXCEPT (refusal, location)",
        "refusal IS NULL AS accepted",
        "refusal.reason",
        "refusal.location",
    )


def _rejections_expr(fields: str, reason: str) -> str:
    return f"transform({fields}, field -> struct('{reason}' AS reason, field.name AS location))"


def validate_events(
    events: DataFrame, schemas: DataFrame, shapes: DataFrame | None = None
) -> DataFrame:
    """Return each event with its route and validation result under the given schemas."""
    return flag_rejected_rows(route_events(match_columns(events, schemas, shapes)))


def match_with_schema_evolution(
    events: DataFrame,
    known_schemas: DataFrame,
    keep: Sequence[str] = (),
    with_values: bool = True,
) -> DataFrame:
    """Match each event to its table, evolving the schemas from ``known_schemas``.

    The events are parsed and materialised; see ``materialise_events``. Only events with rare shapes
    may be shuffled.
    """
    parsed = materialise_events(events, keep, with_values=with_values)
    shapes = event_shapes(parsed)
    return match_columns(parsed, merge_shapes(shapes, known_schemas), shapes)


def validate_with_schema_evolution(
    events: DataFrame, known_schemas: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``match_with_schema_evolution`` and add each event's route and validation result."""
    return flag_rejected_rows(
        route_events(match_with_schema_evolution(events, known_schemas, keep))
    )
