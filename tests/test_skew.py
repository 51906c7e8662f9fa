"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from driftdock.operators.components import connected_components
from driftdock.runtime import frames
from driftdock.runtime.skew import skew_join_lookup, skew_join_summaries
from tests.support import session_settings

ROW_COUNT = 30_000
OVER_BROADCAST_LIMIT_BYTES = frames.BROADCAST_LIMIT_BYTES + 1


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id != 1 THEN id DIV 4 END AS key"
    return spark.range(ROW_COUNT).selectExpr(key_expr, "id")


def build_group_summaries(df):
    summaries_df = df.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("members")
    )
    return summaries_df.filter("key % 7 != 1")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("size", [0, OVER_BROADCAST_LIMIT_BYTES])
def test_summary_join_matches_plain_join(rows, how, size):
    joined_df = skew_join_summaries(
        rows, build_group_summaries(rows), "key", ROW_COUNT, size, how
    )
    expected_df = rows.join(build_group_summaries(rows).drop("members"), "key", how)
    assert (
        joined_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_summary_join_spreads_hot_key_across_partitions(spark, rows):
    joined_df = skew_join_summaries(
        rows,
        build_group_summaries(rows),
        "key",
        ROW_COUNT,
        OVER_BROADCAST_LIMIT_BYTES,
        "left",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(F.count("first")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(count for _, count in partition_counts) < ROW_COUNT / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, how):
    lookup_df = build_group_summaries(rows)
    joined_df = skew_join_lookup(
        rows, lookup_df, "key", OVER_BROADCAST_LIMIT_BYTES, how
    )
    expected_df = rows.join(lookup_df, "key", how)
    assert (
        joined_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


@pytest.mark.parametrize("hot_key", ["0", "-1", "NULL"])
def test_salted_lookup_spreads_matched_and_unmatched_hot_keys(spark, rows, hot_key):
    skewed_df = rows.selectExpr(f"IF(key = 0, {hot_key}, key) AS key", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = skew_join_lookup(
            skewed_df,
            build_group_summaries(rows),
            "key",
            OVER_BROADCAST_LIMIT_BYTES,
            "left",
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < ROW_COUNT / 5


def test_connected_components_handles_star_graph_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    edges = [(50, neighbor) for neighbor in range(100)] + [(201, 200), (202, 201)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node BIGINT, other BIGINT")
    )
    expected = dict.fromkeys(range(100), 0) | dict.fromkeys(range(200, 203), 200)
    assert dict(components_df.collect()) == expected
