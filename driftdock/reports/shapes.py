"""Reports on event shapes and the relationships between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from driftdock.operators.components import connected_components
from driftdock.operators.inference import filter_valid_events
from driftdock.operators.running import with_running_aggregates
from driftdock.runtime.scratch import checkpoint


def signature_census(events: DataFrame) -> DataFrame:
    """Count events per table and schema signature, with a 1-based ``popularity`` rank.

    Optional keys make a table's signature count unbounded, so the ranking avoids a plain window.
    """
    signature_counts_df = checkpoint(
        filter_valid_events(events)
        .groupBy("table_name", "signature")
        .agg(
            count("*").alias("event_count"),
            count_distinct("publisher_id").alias("publisher_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    totals_df = signature_counts_df.groupBy("table_name").agg(
        F.sum("event_count").alias("table_events")
    )
    ranked_df = with_running_aggregates(
        signature_counts_df,
        ["table_name"],
        ["-event_count", "first_seq"],
        {"ahead": "1"},
    )
    return ranked_df.join(totals_df, "table_name").selectExpr(
        "table_name",
        "signature",
        "event_count",
        "event_count / table_events AS table_share",
        "publisher_count",
        "first_seq",
        "last_seq",
        "ahead + 1 AS popularity",
    )


def group_shape_families(records: DataFrame) -> DataFrame:
    """Group the shapes (key sets) of well-formed records into families.

    Two shapes share an edge if one is the other plus one key, and a family is a connected
    component. A family that spans several tables indicates that they hold the same kind of event.
    To avoid pairwise comparison, edges are found by removing each key in turn and looking up the
    resulting shape.
    """
    key_names_expr = "split(lower(sent_keys), ',')"
    usage_df = checkpoint(
        records.groupBy(
            "table_name",
            expr("concat_ws(',', map_keys(members), 'table_name') AS sent_keys"),
        )
        .count()
        .selectExpr(
            "table_name",
            "count",
            f"array_join(sort_array({key_names_expr}), ',') AS shape",
        )
        .selectExpr("*", f"{_shape_id('shape')} AS node")
    )
    components_df = connected_components(
        _links(usage_df.select("shape", "node").distinct())
    )
    members_df = usage_df.join(components_df, "node", "left").selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS component"
    )
    family_stats_df = members_df.groupBy("component").agg(
        F.min("shape").alias("family"),
        count_distinct("node").alias("family_shapes"),
        count_distinct("table_name").alias("family_tables"),
    )
    shape_counts_df = members_df.groupBy("component", "shape").agg(
        F.sum("count").alias("message_count")
    )
    return shape_counts_df.join(family_stats_df, "component").drop("component")


def _shape_id(shape_col: str) -> str:
    """Return a SQL expression for a compact ID that sorts shorter shapes first.

    Connected components converge on their minimum ID. A family's shortest shape is near its
    center, so this ordering keeps the number of iterations low.
    """
    return f"unhex(lpad(hex(length({shape_col})), 8, '0') || left(sha2({shape_col}, 256), 32))"


def _links(shapes_df: DataFrame) -> DataFrame:
    keys_df = shapes_df.selectExpr("node AS other", "split(shape, ',') AS keys")
    subsets_df = keys_df.selectExpr("*", "explode(keys) AS key").selectExpr(
        "other", "array_join(array_remove(keys, key), ',') AS remainder"
    )
    candidate_edges_df = subsets_df.selectExpr(
        f"{_shape_id('remainder')} AS node", "other"
    )
    return candidate_edges_df.join(shapes_df, "node", "left_semi")
