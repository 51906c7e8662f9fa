"""Schema evolution driven by incoming events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from driftdock.functions.sql_text import let
from driftdock.operators.schemas import COLUMN_KEY, list_columns
from driftdock.operators.shapes import event_shapes, explode_shapes
from driftdock.runtime.frames import broadcast_if_small, union_all
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics

# Known columns are merged as one extra shape that sorts before all others.
_KNOWN_SHAPE = ("-1L AS shape", f"{-(2**63)}L AS seq")

# Shapes are hashed into this many buckets, and a field's first occurrence in each is a candidate
# for replay. The earliest may itself be rejected, and then another one probably decides the type.
_LANES = 16


def merge_schemas(events: DataFrame, known: DataFrame) -> DataFrame:
    """Evolve the known schemas as if valid events were applied one at a time, in ``seq`` order.

    An event creates its table, or appends its new fields in name order, unless one of its fields
    conflicts with a column that exists by then. A conflicting event adds nothing at all, so a
    column's type need not be the first type seen under its name.
    """
    return merge_shapes(event_shapes(events), known)


def merge_shapes(shapes: DataFrame, known: DataFrame) -> DataFrame:
    """Merge event shapes into the known schemas, following the rules of ``merge_schemas``.

    Columns never change, so only a shape's first event matters.

    The rule is sequential, but no task replays a table's events. If no name has two types, each
    column is added by the first shape that contains it, which is one parallel aggregation however
    many columns there are. Otherwise a few early occurrences of each conflicting name, its
    candidates, are replayed to resolve the types, and the shapes that conflict with those types
    are excluded. If the others now agree, the result is exact. If not, their candidates are added
    to the next replay; one replay is usually enough.
    """
    known_fields = list_columns(known).selectExpr(
        "*", "column_type AS field_type", *_KNOWN_SHAPE
    )
    fields = explode_shapes(shapes).select(*COLUMN_KEY, "field_type", "shape", "seq")
    remaining = fields = fields.unionByName(
        known_fields.drop("column_type"), allowMissingColumns=True
    )
    name_count = "size(array_distinct(firsts.column_name))"
    conflicts, conflict_bytes, shape_bytes = [], 0, 0
    while True:
        first_occurrences, metrics = checkpoint_with_metrics(
            _find_first_occurrences(remaining),
            growing=f"count_if({name_count} > size(array_compact(firsts.ordinal)))",
            disputed=f"count_if({name_count} < size(firsts))",
            size="sum(octet_length(to_json(firsts)) + size(firsts) * BIGINT(length(table_name)))",
            fields="sum(fields)",
        )
        if not metrics["growing"]:
            return known.select("table_name", "columns")
        if not metrics["disputed"]:
            return broadcast_if_small(
                _build_schemas(first_occurrences), metrics["size"] or 0
            )
        conflicts.append(_find_type_conflicts(first_occurrences))
        conflict_bytes += metrics["size"]
        shape_bytes = max(shape_bytes, 16 * metrics["fields"])

        candidates = broadcast_if_small(union_all(conflicts), conflict_bytes)
        candidate_fields = fields.join(candidates, ["table_name", "seq"], "left_semi")
        resolved_types = checkpoint(
            _replay_shapes(candidate_fields.join(candidates, COLUMN_KEY, "left_semi"))
        )
        rejected_shapes = (
            fields.join(broadcast_if_small(resolved_types, conflict_bytes), COLUMN_KEY)
            .filter("field_type != column_type AND struct(seq, shape) > since")
            .select("shape")
        )
        remaining = fields.join(
            broadcast_if_small(rejected_shapes, shape_bytes), "shape", "left_anti"
        )


def _find_first_occurrences(fields: DataFrame) -> DataFrame:
    """Collect each table's distinct (name, type) pairs into ``firsts``, in order of appearance.

    Each entry lists the ``seq`` values of its replay candidates in ``witnesses``.
    """
    occurrence = "struct(seq, ordinal, column_name, field_type, added_seq, witnesses)"
    bucket_min_seqs = (
        f"min(IF(pmod(hash(seq), {_LANES}) = {bucket}, seq, NULL))"
        for bucket in range(_LANES)
    )
    return (
        fields.groupBy(*COLUMN_KEY, "field_type")
        .agg(
            F.min("seq").alias("seq"),
            expr(f"array_compact(array({', '.join(bucket_min_seqs)})) AS witnesses"),
            F.min("ordinal").alias("ordinal"),
            expr("IF(count(ordinal) = 0, min(seq), min(added_seq)) AS added_seq"),
            count("*").alias("fields"),
        )
        .groupBy("table_name")
        .agg(
            expr(f"sort_array(collect_list({occurrence})) firsts"),
            F.sum("fields").alias("fields"),
        )
    )


def _build_schemas(first_occurrences: DataFrame) -> DataFrame:
    columns = """transform(firsts, one -> struct(
        one.column_name AS name, one.field_type AS type, one.added_seq AS added_seq
    ))"""
    return first_occurrences.selectExpr("table_name", f"{columns} AS columns")


def _find_type_conflicts(first_occurrences: DataFrame) -> DataFrame:
    """Return each ``column_name`` that has several types, with the ``seq`` of each candidate."""
    by_name = "transform(firsts, one -> struct(one.column_name AS name, one.witnesses AS seqs))"
    has_conflict = (
        "one.name IN (get(sorted, place - 1).name, get(sorted, place + 1).name)"
    )
    conflicts = let(
        "sorted",
        f"sort_array({by_name})",
        f"filter(sorted, (one, place) -> {has_conflict})",
    )
    conflicting_columns = first_occurrences.selectExpr(
        "table_name", f"inline({conflicts}) AS (column_name, seqs)"
    )
    return conflicting_columns.selectExpr(*COLUMN_KEY, "explode(seqs) AS seq")


def _replay_shapes(candidate_fields: DataFrame) -> DataFrame:
    """Apply a few shapes in order to resolve each name's ``column_type``.

    ``since`` identifies the shape that set the type.
    """
    field_struct = """struct(
        column_name,
        field_type AS column_type,
        struct(seq, shape) AS since,
        column_name || ':' || field_type AS declaration
    )"""
    new_fields = "filter(offer.claims, claim -> NOT array_contains(taken.declaration, claim.declaration))"
    merge_if_compatible = (
        "IF(arrays_overlap(new.column_name, taken.column_name), taken, taken || new)"
    )
    resolved_types = f"""aggregate(
        offers, slice(offers[0].claims, 1, 0), (taken, offer) -> {let("new", new_fields, merge_if_compatible)}
    )"""
    return (
        candidate_fields.repartition("table_name")
        .groupBy("table_name", "seq", "shape")
        .agg(expr(f"collect_list({field_struct}) AS claims"))
        .groupBy("table_name")
        .agg(expr("sort_array(collect_list(struct(seq, shape, claims))) AS offers"))
        .selectExpr("table_name", f"inline({resolved_types})")
    )


def first_schemas(events: DataFrame, known: DataFrame) -> DataFrame:
    """Return a schema for each table missing from ``known``, using only its first valid event."""
    columns = """transform(split(founder.signature, ','), field -> struct(
        substring_index(field, ':', 1) AS name,
        substring_index(field, ':', -1) AS type,
        founder.seq AS added_seq
    ))"""
    return (
        event_shapes(events)
        .groupBy("table_name")
        .agg(F.min(struct("seq", "signature")).alias("founder"))
        .join(known, "table_name", "left_anti")
        .selectExpr("table_name", f"{columns} AS columns")
    )


def select_added_columns(schemas: DataFrame) -> DataFrame:
    """Keep only the columns added by events, dropping tables that have none."""
    added_columns = "filter(columns, listed -> listed.added_seq IS NOT NULL) AS columns"
    return schemas.selectExpr("table_name", added_columns).filter("size(columns) > 0")
