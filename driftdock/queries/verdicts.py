"""Queries that expose each stage from an event's schema to a typed row or a rejection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from driftdock.operators import dead_letters, evolution, routing, rows, schemas, shapes
from driftdock.operators.envelope import decode_payload, extract_table_name
from driftdock.operators.inference import filter_valid_events, materialise_events
from driftdock.sources.inputs import Inputs


def validated_events(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each message's route and validation result as the declared schemas evolve."""
    inputs = Inputs(spark, folder)
    return routing.validate_with_schema_evolution(
        inputs.events(), inputs.schemas(), extra_columns
    )


def _with_declared_schema(inputs: Inputs) -> DataFrame:
    messages = extract_table_name(decode_payload(inputs.messages()))
    return schemas.attach_table_schema(
        messages.filter("table_name IS NOT NULL"), inputs.schemas()
    )


def _match_declared_schemas(inputs: Inputs) -> DataFrame:
    events = materialise_events(filter_valid_events(inputs.events()), with_values=False)
    return shapes.match_columns(events, inputs.schemas())


def _match_evolving_schemas(inputs: Inputs, with_values: bool = False) -> DataFrame:
    return routing.match_with_schema_evolution(
        inputs.events(), inputs.schemas(), with_values=with_values
    )


def flag_existing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each message's destination is a declared table."""
    return _with_declared_schema(Inputs(spark, folder)).select(
        "seq", "table_name", "table_exists"
    )


def attach_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declared schema, if any, of each message's destination table."""
    return _with_declared_schema(Inputs(spark, folder)).selectExpr(
        "seq",
        "table_name",
        "table_exists",
        "table_schema",
        "coalesce(array_size(columns), 0) AS column_count",
    )


def compare_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each valid event's schema equals or is a subset of the declared schema."""
    matched = _match_declared_schemas(Inputs(spark, folder)).filter("table_exists")
    return routing.compare_schemas(matched).select(
        "seq", "table_name", "is_equal", "is_subset", "absent_columns"
    )


def diff_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """List event fields that are missing from the declared schemas or have a different type."""
    return routing.diff_schemas(_match_declared_schemas(Inputs(spark, folder)))


def merge_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """List every column after merging all event schemas, with the event that added it."""
    inputs = Inputs(spark, folder)
    return schemas.list_columns(
        evolution.merge_schemas(inputs.events(), inputs.schemas())
    )


def detect_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields whose type conflicts with a column that existed when they arrived."""
    return routing.detect_type_conflicts(_match_evolving_schemas(Inputs(spark, folder)))


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Assign exactly one route to each message."""
    routed = routing.route_events(_match_evolving_schemas(Inputs(spark, folder)))
    return routed.select("seq", "table_name", "route")


def coerce_values(spark: SparkSession, folder: str) -> DataFrame:
    """List values that need checking against their column type, coercing them where safe."""
    matched = _match_evolving_schemas(Inputs(spark, folder), with_values=True)
    return rows.list_coercions(matched).drop("table_name")


def split_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each message as accepted or rejected, with the reason and field for each rejection."""
    validated = validated_events(spark, folder)
    return validated.select("seq", "table_name", "accepted", "reason", "location")


def dead_letter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each rejected message as the JSON payload for a dead-letter topic."""
    rejected = validated_events(spark, folder).filter("NOT accepted")
    return dead_letters.with_dead_letter(rejected).selectExpr(
        "seq", f"{dead_letters.DEAD_LETTER_AS_JSON} AS payload"
    )


def to_typed_rows(spark: SparkSession, folder: str, table: str = "login") -> DataFrame:
    """Convert a table's accepted messages to its declared schema, joining arrays with ``|``."""
    inputs = Inputs(spark, folder)
    declared_columns = inputs.column_list().filter(col("table_name") == table).collect()
    column_types = {
        column.column_name: column.column_type
        for column in sorted(declared_columns, key=lambda column: column.ordinal)
    }
    typed_rows = rows.preview_rows(
        inputs.messages(), inputs.schemas(), [table], column_types
    )
    array_columns = (
        name for name, dtype in column_types.items() if dtype.startswith("array")
    )
    return typed_rows.withColumns(
        {
            name: array_join(col(name).cast("array<string>"), "|")
            for name in array_columns
        }
    )
