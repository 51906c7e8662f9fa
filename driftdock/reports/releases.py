"""Reports on schema drift across releases of the publishing application."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from driftdock.functions.event_fields import field_value
from driftdock.functions.sql_text import matches
from driftdock.operators.fields import explode_cells, explode_schema
from driftdock.operators.parsing import with_computed
from driftdock.runtime.scratch import checkpoint

_VERSION = r"[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}"
_RELEASE_WINDOW = """OVER (
    PARTITION BY table_name ORDER BY CAST(split(app_version, '[.]') AS ARRAY<INT>), app_version
)"""

_HISTOGRAM_BUCKETS = 64
# A field counts as dropped or introduced when its fill rate changes by more than this factor.
_STEP_FACTOR = 10
# A pair is unambiguous if it has at least this many times the total support of competing pairs.
_SUPPORT_FACTOR = 10


def _with_release(events: DataFrame) -> DataFrame:
    """Add an ``app_version`` column and keep the valid events with a three-part version."""
    versioned_df = with_computed(
        events, "app_version", field_value("app_version", "string")
    )
    return versioned_df.filter(matches("app_version", _VERSION))


def _compare_consecutive_releases(
    field_stats_df: DataFrame, stat_col: str
) -> DataFrame:
    """Pair each field's ``stat_col`` (``new``) with its value in the previous release (``old``)."""
    releases_df = field_stats_df.groupBy("table_name", "app_version").agg(
        expr(
            f"map_from_entries(collect_list(struct(column_name, {stat_col}))) AS traits"
        )
    )
    zipped_expr = (
        "map_zip_with(old_traits, traits, (name, old, new) -> struct(old, new))"
    )
    return (
        releases_df.selectExpr(
            "*",
            f"lag(app_version) {_RELEASE_WINDOW} AS previous_version",
            f"lag(traits) {_RELEASE_WINDOW} AS old_traits",
        )
        .selectExpr("*", f"explode({zipped_expr}) AS (column_name, step)")
        .select(
            "table_name", "app_version", "column_name", "previous_version", "step.*"
        )
    )


def drift_by_app_version(events: DataFrame) -> DataFrame:
    """Return the fields that each release ``added``, ``removed`` or ``retyped`` in each table.

    A field's type in a release is its most frequent type among that release's events.
    """
    dominant_types_df = (
        _with_release(events)
        .groupBy("table_name", "app_version", "fields")
        .count()
        .transform(explode_schema)
        .groupBy("table_name", "app_version", "column_name", "field_type")
        .agg(F.sum("count").alias("votes"))
        .groupBy("table_name", "app_version", "column_name")
        .agg(expr("min_by(field_type, struct(-votes, field_type)) AS usual_type"))
    )
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retyped' END"
    changes_df = _compare_consecutive_releases(dominant_types_df, "usual_type").filter(
        "NOT (old <=> new)"
    )
    return changes_df.selectExpr(
        "* EXCEPT (old, new)",
        f"{change_expr} AS change",
        "old AS old_type",
        "new AS new_type",
    )


def suggest_column_renames(
    events: DataFrame, known_columns_df: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return column pairs that are likely the same field, renamed in a release.

    A pair is a candidate when a single release almost entirely stops sending ``old_column`` and
    starts sending ``new_column``, which is not yet in ``known_columns_df``. Only columns with the
    same type and character classes are compared. ``value_overlap`` is the intersection of their
    histograms, and ``score`` is that overlap times the ratio of their fill rates. ``read_as`` is a
    SQL expression that coalesces the two columns.

    There is no minimum sample size. ``support`` is the smaller of the two value counts; matches
    with low support may be coincidental. Ambiguous matches are excluded: columns that each match
    several others with similar support, such as short-lived experiment flags, are not reported.
    """
    value_counts_df = checkpoint(_count_values(_with_release(events)))
    fill_counts_df = value_counts_df.groupBy(
        "table_name", "app_version", "column_name"
    ).agg(F.sum("count").alias("filled"))
    fill_rate_expr = (
        "filled / max(filled) OVER (PARTITION BY table_name, app_version) AS share"
    )
    fill_changes_df = checkpoint(
        _compare_consecutive_releases(
            fill_counts_df.selectExpr("*", fill_rate_expr), "share"
        )
        .fillna(0.0, ["old", "new"])
        .filter(f"greatest(old, new) > {_STEP_FACTOR} * least(old, new)")
        .join(_build_value_histograms(value_counts_df), ["table_name", "column_name"])
    )

    def select_join_side(side: str, df: DataFrame) -> DataFrame:
        stats_expr = (
            f"struct({side} AS fill, make_up_share, histogram, total) AS {side}"
        )
        return df.selectExpr(*join_keys, f"column_name AS {side}_column", stats_expr)

    join_keys = ["table_name", "app_version", "make_up"]
    unknown_columns_df = fill_changes_df.join(
        known_columns_df, ["table_name", "column_name"], "left_anti"
    )
    intersection_expr = """aggregate(
        map_values(map_zip_with(old.histogram, new.histogram,
            (bucket, before, after) -> least(coalesce(before, 0), coalesce(after, 0)))),
        0D, (so_far, common) -> so_far + common
    )"""
    overlap_expr = f"least(max({intersection_expr}), sum(least(old.make_up_share, new.make_up_share)))"
    competing_support_expr = " + ".join(
        f"sum(support) OVER (PARTITION BY table_name, {name}) - support"
        for name in ("old_column", "new_column")
    )
    return (
        select_join_side("old", fill_changes_df.filter("old > new"))
        .join(
            select_join_side("new", unknown_columns_df.filter("new > old")), join_keys
        )
        .groupBy("table_name", "old_column", "new_column", "app_version")
        .agg(
            expr(f"round({overlap_expr}, 6) AS value_overlap"),
            expr(
                "max(least(old.fill, new.fill) / greatest(old.fill, new.fill)) AS fill_ratio"
            ),
            expr("max(least(old.total, new.total)) AS support"),
        )
        .filter(col("value_overlap") >= min_score)
        .selectExpr(
            "* EXCEPT (fill_ratio)",
            "round(value_overlap * fill_ratio, 6) AS score",
            "format_string('coalesce(`%s`, `%s`)', new_column, old_column) AS read_as",
            f"support >= {_SUPPORT_FACTOR} * ({competing_support_expr}) AS stands_out",
        )
        .filter(col("stands_out") & (col("score") >= min_score))
        .drop("stands_out")
    )


def _count_values(events: DataFrame) -> DataFrame:
    """Count each field's values by release, value format and histogram bucket.

    The format (``make_up``) is the value's type or, for strings, its character classes. Numbers are
    bucketed by sign and magnitude, everything else by hash.
    """
    char_classes_expr = ", ".join(
        f"IF(text RLIKE '{pattern}', '{pattern}', '')"
        for pattern in ("[a-z]", "[A-Z]", "[0-9]", "-", " ")
    )
    number_expr = "CAST(text AS DOUBLE)"
    return (
        explode_cells(events)
        .selectExpr("*", "CAST(value AS STRING) AS text")
        .selectExpr(
            "table_name",
            "app_version",
            "column_name",
            f"IF(field_type = 'string', concat({char_classes_expr}), field_type) AS make_up",
            f"""IF(
                field_type = 'double',
                sign({number_expr}) * rint(2 * log2(1 + abs({number_expr}))),
                pmod(xxhash64(text), {_HISTOGRAM_BUCKETS})
            ) AS bucket""",
        )
        .groupBy("table_name", "app_version", "column_name", "make_up", "bucket")
        .count()
    )


def _build_value_histograms(value_counts_df: DataFrame) -> DataFrame:
    """Build each column's normalized ``histogram``, repeated for each of its value formats."""
    group_keys = ("table_name", "column_name")
    total_expr = f"sum(count) OVER (PARTITION BY {', '.join(group_keys)}) AS total"

    def compute_distribution(group_col: str) -> DataFrame:
        counts_df = value_counts_df.groupBy(*group_keys, group_col).agg(
            F.sum("count").alias("count")
        )
        with_totals_df = counts_df.selectExpr("*", total_expr)
        return with_totals_df.selectExpr("* EXCEPT (count)", "count / total AS share")

    histograms_df = (
        compute_distribution("bucket")
        .groupBy(*group_keys)
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list((bucket, share)))) AS histogram"
            )
        )
    )
    formats_df = compute_distribution("make_up").withColumnRenamed(
        "share", "make_up_share"
    )
    return formats_df.join(histograms_df, list(group_keys))
