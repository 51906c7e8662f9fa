"""Find the distinct event schemas in a batch and match them to table schemas.

A *shape* is a distinct pair of table and signature. There are far fewer shapes than events, so each
field is looked up once per shape with an equi-join, and the cost per event does not depend on the
width of its table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from driftdock.operators.inference import filter_valid_events
from driftdock.operators.parsing import with_computed
from driftdock.operators.schemas import COLUMN_KEY, list_columns
from driftdock.runtime.frames import should_broadcast_expr, is_broadcastable
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics

# Filters on ``unsettled``: fields whose type conflicts with their column, and those with no column.
CONFLICTING_FIELDS = "filter(unsettled, field -> field.column_type != field.type)"
UNMATCHED_FIELDS = "filter(unsettled, field -> field.column_type IS NULL)"

_SHAPE_KEY = ["table_name", "signature"]


def event_shapes(events: DataFrame) -> DataFrame:
    """Return each table's distinct signatures with first ``seq``, ``event_count`` and ``shape`` ID."""
    by_shape = filter_valid_events(events).groupBy(_SHAPE_KEY)
    shapes = by_shape.agg(F.min("seq").alias("seq"), count("*").alias("event_count"))
    return checkpoint(shapes.selectExpr("*", "monotonically_increasing_id() AS shape"))


def explode_shapes(shapes: DataFrame) -> DataFrame:
    """Return one row per field, with its ``position``, ``column_name`` and ``field_type``."""
    return shapes.selectExpr(
        "*", "posexplode(split(signature, ',')) (position, field)"
    ).selectExpr(
        "* EXCEPT (field)",
        "substring_index(field, ':', 1) AS column_name",
        "substring_index(field, ':', -1) AS field_type",
    )


def match_columns(
    events: DataFrame, schemas: DataFrame, shapes: DataFrame | None = None
) -> DataFrame:
    """Match each event's fields to its table's columns. Pass ``shapes`` if already computed.

    Adds ``table_exists``, ``column_count``, the ``created_seq`` of a new table, and ``unsettled``:
    the unresolved fields. A scalar field whose column already exists with the same type is
    resolved: it changes no schema and is always valid. Most events have only such fields. The rest
    are listed as ``(name, type, column_type, added_seq)``, where ``column_type`` is null unless the
    column exists after the event's own schema change. ``has_column_types`` indicates whether every
    field has a column of exactly the same type in the final schema.
    """
    tables = schemas.selectExpr(
        "* EXCEPT (columns)",
        "size(columns) AS column_count",
        "columns[0].added_seq AS created_seq",
    )
    unresolved_df = _unresolved_fields_by_shape(
        event_shapes(events) if shapes is None else shapes, schemas
    )
    unresolved_expr = """transform(coalesce(doubts, array()), field -> struct(
        field.name AS name,
        field.type AS type,
        IF(field.added_seq > seq, NULL, field.column_type) AS column_type,
        field.added_seq AS added_seq
    ))"""
    return (
        events.join(tables, "table_name", "left")
        .transform(_with_unresolved_fields, unresolved_df)
        .selectExpr(
            "* EXCEPT (differs)",
            "column_count IS NOT NULL AS table_exists",
            "error IS NULL AND differs IS NOT TRUE AS has_column_types",
        )
        .transform(with_computed, "unsettled", unresolved_expr)
        .drop("doubts")
    )


def _with_unresolved_fields(events: DataFrame, doubts: DataFrame) -> DataFrame:
    """Join ``doubts`` and ``differs`` by shape; both may be null if no fields are unresolved.

    A few shapes account for most events, so a shuffle by shape would be heavily skewed. If the
    lookup is too large to broadcast, the common shapes are still broadcast, with or without
    unresolved fields. Only events with rare shapes are then shuffled, and those distribute evenly.
    """
    entry_bytes = "2L * octet_length(table_name || signature) + 96L * size(doubts)"
    doubts, metrics = checkpoint_with_metrics(
        doubts,
        size=f"coalesce(sum(IF(size(doubts) > 0, {entry_bytes}, 0)), 0)",
        events="coalesce(sum(event_count), 1)",
        least_bytes_per_event=f"coalesce(min(({entry_bytes}) / event_count), 0)",
    )
    unresolved_shapes = doubts.filter("size(doubts) > 0").drop("event_count")
    if is_broadcastable(metrics["size"]):
        return events.join(broadcast(unresolved_shapes), _SHAPE_KEY, "left")
    has_common_shape = is_broadcastable(
        metrics["least_bytes_per_event"] * metrics["events"]
    )
    if not has_common_shape:
        return events.join(unresolved_shapes.hint("merge"), _SHAPE_KEY, "left")

    common_shapes = doubts.filter(
        should_broadcast_expr(entry_bytes, f"event_count / {metrics['events']}L")
    )
    joined = events.join(
        broadcast(common_shapes.drop("event_count")), _SHAPE_KEY, "left"
    )
    is_rare = expr("signature IS NOT NULL AND doubts IS NULL")
    rare_events = joined.filter(is_rare).drop("doubts", "differs")
    return joined.filter(~is_rare).unionByName(
        rare_events.join(unresolved_shapes.hint("merge"), _SHAPE_KEY, "left")
    )


def _unresolved_fields_by_shape(shapes: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return each shape with the unresolved fields of its first event, sorted by name."""
    type_differs = "NOT (field_type <=> column_type)"
    is_unresolved = (
        f"{type_differs} OR startswith(field_type, 'array') OR added_seq >= seq"
    )
    field = "struct(column_name AS name, field_type AS type, column_type, added_seq)"
    return (
        explode_shapes(shapes)
        # Avoid duplicating a long signature for each of its many fields.
        .withColumn("signature", expr("IF(position = 0, signature, NULL)"))
        .join(list_columns(schemas), COLUMN_KEY, "left")
        .filter(f"position = 0 OR {is_unresolved}")
        .groupBy("table_name", "shape")
        .agg(
            F.max("signature").alias("signature"),
            F.max("event_count").alias("event_count"),
            expr(
                f"sort_array(collect_list(IF({is_unresolved}, {field}, NULL))) AS doubts"
            ),
            expr(f"bool_or({type_differs}) AS differs"),
        )
        .drop("shape")
    )
