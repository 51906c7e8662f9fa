"""Table schemas represented as DataFrames.

Schemas come in two forms. A *column list* has one row per column: ``table_name``,
``column_name``, ``column_type`` and ``ordinal``. A *schemas* DataFrame has one row per table, with
its ``columns`` in order as ``(name, type, added_seq)``. A column exists from the event at
``added_seq`` onwards, or from the start if that is null, so one DataFrame describes every schema
version within a batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftdock.runtime.frames import broadcast_if_small, create_local_df

COLUMNS_TYPE = "ARRAY<STRUCT<name: STRING, type: STRING, added_seq: BIGINT>>"
SCHEMAS_SCHEMA = f"table_name STRING, columns {COLUMNS_TYPE}"

COLUMN_KEY = ["table_name", "column_name"]


def create_schemas_df(
    spark: SparkSession, tables: Mapping[str, Sequence[Sequence]]
) -> DataFrame:
    """Build a schemas DataFrame from each table's ``(name, type, added_seq)``, broadcast if small.

    Spark's own size estimate is unreliable here because it assumes every array has one element.
    """
    rows = [
        {"table_name": name, "columns": list(map(tuple, cols))}
        for name, cols in tables.items()
    ]
    size = sum(
        len(name) + len(column[0]) + 96
        for name, cols in tables.items()
        for column in cols
    )
    return broadcast_if_small(create_local_df(spark, rows, SCHEMAS_SCHEMA), size)


def empty_schemas(spark: SparkSession) -> DataFrame:
    """Return the schemas DataFrame for a dataset with no tables."""
    return create_local_df(spark, [], SCHEMAS_SCHEMA)


def columns_to_schemas(column_list: DataFrame) -> DataFrame:
    """Convert a column list to schemas whose columns exist from the start."""
    sorted_columns = (
        "sort_array(collect_list(struct(ordinal, column_name, column_type)))"
    )
    columns = f"""transform({sorted_columns}, listed -> struct(
        listed.column_name AS name, listed.column_type AS type, CAST(NULL AS BIGINT) AS added_seq
    ))"""
    return column_list.groupBy("table_name").agg(expr(columns).alias("columns"))


def list_columns(schemas: DataFrame) -> DataFrame:
    """Explode schemas into a column list that also includes ``added_seq``."""
    return schemas.selectExpr(
        "table_name", "posexplode(columns) AS (position, listed)"
    ).selectExpr(
        "table_name",
        "listed.name AS column_name",
        "listed.type AS column_type",
        "position + 1 AS ordinal",
        "listed.added_seq",
    )


def describe_columns(columns: str) -> str:
    """Return a SQL expression that formats an array of columns as ``name:type,name:type``."""
    return f"array_join(transform({columns}, listed -> listed.name || ':' || listed.type), ',')"


def attach_table_schema(events: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``table_exists`` and the ``columns`` of each event's table, using a single join.

    ``table_schema`` holds the same columns formatted as a string.
    """
    table_schemas = schemas.selectExpr(
        "*", f"{describe_columns('columns')} AS table_schema"
    )
    joined = events.join(table_schemas, "table_name", "left")
    return joined.selectExpr("*", "columns IS NOT NULL AS table_exists")
