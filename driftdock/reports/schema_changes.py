"""Reports on the planned or applied schema changes of a load.

Each report takes parsed ``events`` and the ``schemas`` that ``merge_schemas`` returns for them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, min_by

from driftdock.functions.times import to_microseconds
from driftdock.operators.fields import explode_schema
from driftdock.operators.routing import validate_events
from driftdock.operators.schemas import describe_columns, list_columns
from driftdock.operators.shapes import (
    CONFLICTING_FIELDS,
    UNMATCHED_FIELDS,
    match_columns,
)


def plan_schema_changes(events: DataFrame, schemas: DataFrame) -> DataFrame:
    """Dry-run a load, returning each table's schema changes and accepted and rejected counts."""
    added_columns_expr = "filter(columns, listed -> listed.added_seq IS NOT NULL)"
    changes_df = schemas.selectExpr(
        "table_name",
        f"""CASE size({added_columns_expr})
            WHEN 0 THEN 'none' WHEN size(columns) THEN 'create' ELSE 'alter'
        END AS action""",
        f"{describe_columns(added_columns_expr)} AS new_columns",
    )
    validation_counts_df = (
        validate_events(events, schemas)
        .groupBy("table_name")
        .agg(count_if("accepted").alias("landing"), count("reason").alias("failing"))
    )
    return (
        changes_df.unionByName(
            validation_counts_df.filter("table_name IS NOT NULL"),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            expr("coalesce(max(action), 'none') AS action"),
            expr("coalesce(max(new_columns), '') AS new_columns"),
            expr("coalesce(max(landing), 0) AS would_land"),
            expr("coalesce(max(failing), 0) AS would_reject"),
        )
    )


def schema_version_history(events: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each table's schema versions, with their triggering events and landed row counts.

    Version 0 is the initial schema of a table that already existed.
    """
    versioned_df = schemas.selectExpr(
        "*", "array_distinct(array_compact(columns.added_seq)) AS change_seqs"
    )
    added_columns_expr = "filter(columns, listed -> listed.added_seq = from_seq)"
    version_columns_expr = "filter(columns, listed -> listed.added_seq IS NULL OR listed.added_seq <= from_seq)"
    version_numbers_expr = (
        "sequence(IF(columns[0].added_seq IS NULL, 0, 1), size(change_seqs))"
    )
    versions_df = (
        versioned_df.selectExpr("*", f"explode({version_numbers_expr}) AS version")
        .selectExpr("*", "get(change_seqs, version - 1) AS from_seq")
        .selectExpr(
            "table_name",
            "version",
            "from_seq",
            "get(change_seqs, version) AS to_seq",
            f"IF(version > 0, array_join({added_columns_expr}.name, ','), NULL) AS added_columns",
            f"size({version_columns_expr}) AS column_count",
        )
    )
    version_expr = "size(filter(change_seqs, change -> change <= seq))"
    # The first event in a version is the one that triggered the schema change.
    version_stats_df = (
        validate_events(events, versioned_df)
        .groupBy("table_name", expr(version_expr).alias("version"))
        .agg(
            min_by("publish_time", "seq").alias("first_time"),
            min_by("publisher_id", "seq").alias("first_publisher"),
            count_if("accepted").alias("landed"),
        )
    )
    return versions_df.join(
        version_stats_df, ["table_name", "version"], "left"
    ).selectExpr(
        "table_name",
        "version",
        "from_seq",
        "to_seq",
        "IF(version > 0, first_time, NULL) AS changed_at",
        "IF(version > 0, first_publisher, NULL) AS publisher_id",
        "added_columns",
        "column_count",
        "coalesce(landed, 0) AS landed_rows",
    )


def find_blocked_fields(events: DataFrame, schemas: DataFrame) -> DataFrame:
    """Find new fields that were blocked by a type conflict in the same event.

    ``usual_blocker`` is the column that caused the conflict most often.
    """
    conflicts_df = (
        match_columns(events, schemas)
        .filter(f"size({CONFLICTING_FIELDS}) > 0 AND size({UNMATCHED_FIELDS}) > 0")
        .selectExpr(
            "table_name",
            "seq",
            f"{CONFLICTING_FIELDS}.name AS blockers",
            f"explode({UNMATCHED_FIELDS}) AS blocked",
        )
        .groupBy("table_name", expr("blocked.name AS column_name"), "blockers")
        .agg(
            count("*").alias("events"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            expr("max(blocked.added_seq) AS added_seq"),
        )
    )
    seq_range_aggs = (
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return (
        conflicts_df.selectExpr("*", "posexplode(blockers) AS (position, blocker)")
        .groupBy("table_name", "column_name", "added_seq", "blocker")
        .agg(
            F.sum("events").alias("blamed"),
            expr("sum(IF(position = 0, events, 0)) AS events"),
            *seq_range_aggs,
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("events").alias("blocked_events"),
            *seq_range_aggs,
            expr("min_by(blocker, struct(-blamed, blocker)) AS usual_blocker"),
            F.max("added_seq").alias("added_seq"),
        )
    )


def find_stale_columns(
    events: DataFrame, schemas: DataFrame, grace_period: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Classify each column's ``status`` as ``unused``, ``stale`` or ``active``.

    A column is stale if it was last populated more than ``grace_period`` before its table's
    latest populated row.
    """
    column_usage_df = (
        validate_events(events, schemas)
        .filter("accepted")
        .groupBy("table_name", "fields")
        .agg(count("*").alias("landed"), F.max("publish_time").alias("latest"))
        .transform(explode_schema)
        .groupBy("table_name", "column_name")
        .agg(F.sum("landed").alias("landed"), F.max("latest").alias("last_filled"))
    )
    idle_micros_expr = "unix_micros(table_last_filled) - unix_micros(last_filled)"
    status_expr = f"""CASE
        WHEN filled_rows = 0 THEN 'unused'
        WHEN {idle_micros_expr} > {to_microseconds(grace_period)} THEN 'stale'
        ELSE 'active'
    END"""
    return (
        list_columns(schemas)
        .join(column_usage_df, ["table_name", "column_name"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "coalesce(landed, 0) AS filled_rows",
            "last_filled",
            "max(last_filled) OVER (PARTITION BY table_name) AS table_last_filled",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )
