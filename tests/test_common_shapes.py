"""Tests for matching events to columns when the data is skewed toward a few event shapes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from driftdock.operators.schemas import create_schemas_df
from driftdock.operators.shapes import match_columns
from driftdock.runtime import frames
from tests.support import assert_same_rows, rows_of, session_settings

EVENT_COUNT = 10_000


@pytest.fixture
def events(spark):
    signature_expr = """CASE
        WHEN id % 10 = 0 THEN NULL
        WHEN id = 1 THEN 'level:double'
        WHEN id % 10 = 1 THEN 'extra_' || id || ':string,score:double'
        WHEN id % 10 < 6 THEN 'score:double'
        ELSE 'score:string'
    END AS signature"""
    error_expr = "IF(id % 10 = 0, 'bad_data', NULL) AS error"
    table_expr = "IF(id % 20 = 0, NULL, 'games') AS table_name"
    return spark.range(0, EVENT_COUNT, 1, 8).selectExpr(
        "id AS seq", table_expr, signature_expr, error_expr
    )


@pytest.fixture
def schemas(spark):
    return create_schemas_df(
        spark, {"games": [("score", "double", None), ("level", "double", None)]}
    )


def test_avoids_partition_skew_when_shapes_exceed_broadcast_limit(
    spark, events, schemas, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 10_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        matched_df = match_columns(events, schemas)
        partition_counts = rows_of(
            matched_df.groupBy(spark_partition_id()).agg(F.count("unsettled"))
        )
    assert sum(count for _, count in partition_counts) == EVENT_COUNT
    assert max(count for _, count in partition_counts) < EVENT_COUNT / 5


@pytest.mark.parametrize("limit", [10_000, 0])
def test_match_result_is_independent_of_broadcast_limit(
    events, schemas, monkeypatch, limit
):
    expected_df = match_columns(events, schemas)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", limit)
    matched_df = match_columns(events, schemas)
    assert matched_df.dtypes == expected_df.dtypes
    assert_same_rows(matched_df, rows_of(expected_df))
